"""DuckDB reference SQL for the exact results of ``cardlake.queries.requests``."""

from cardlake.queries.loads_sql import LOAD_RELATIONS

ITEM_RELATIONS = """
logged AS MATERIALIZED (
    SELECT request_id, ts AT TIME ZONE 'UTC' AS ts, user_id,
           CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.ids') = 'ARRAY'
                THEN json_extract(doc, '$.ids[*]') END AS entries
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM (SELECT DISTINCT * FROM collection_requests))
),
raw_items AS MATERIALIZED (
    SELECT request_id, ts, user_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS item_no FROM logged
),
misshapen AS (
    SELECT request_id FROM logged WHERE entries IS NULL
    UNION
    SELECT request_id FROM raw_items
    WHERE (json_array_length(entry) = 3 AND json_type(entry, '$[0]') = 'VARCHAR'
           AND json_type(entry, '$[1]') = 'VARCHAR' AND regexp_full_match(entry ->> 2, '-?[0-9]{1,9}')) IS NOT TRUE
),
items AS (
    SELECT request_id, item_no::INTEGER AS item_no, user_id, entry ->> 0 AS set_code, entry ->> 1 AS card_ref,
           TRY_CAST(entry ->> 2 AS BIGINT) AS amount, ts
    FROM raw_items ANTI JOIN misshapen USING (request_id)
)"""

_VALIDATION_TEMPLATE = """
known AS (
    SELECT shorthand AS set_code, c.{card_ref} AS card_ref, min(c.id) AS card_id
    FROM db_cards c JOIN db_sets s ON s.id = card_set_id GROUP BY ALL HAVING count(*) = 1
),
looked_up AS (SELECT * FROM items LEFT JOIN known USING (set_code, card_ref)),
judged AS (
    SELECT *, CASE WHEN NOT EXISTS (FROM db_accounts WHERE id = user_id) THEN 'unknown_user'
                   WHEN n_items IS NULL THEN 'malformed' WHEN n_unknown > 0 THEN 'unknown_card'
                   ELSE 'accepted' END AS status
    FROM logged
    LEFT JOIN (SELECT request_id, count(item_no) AS n_items, count(item_no) - count(card_id) AS n_unknown,
                      coalesce(sum(amount), 0) AS net_amount
               FROM (SELECT request_id FROM logged EXCEPT FROM misshapen) LEFT JOIN looked_up USING (request_id)
               GROUP BY request_id) USING (request_id)
),
applied AS (
    SELECT * FROM looked_up WHERE request_id IN (SELECT request_id FROM judged WHERE status = 'accepted')
),
ledger AS (
    SELECT * EXCLUDE (quantity_after), quantity_after - amount AS quantity_before, quantity_after FROM (
        SELECT m.*, (coalesce(quantity, 0) + sum(amount) OVER (PARTITION BY user_id, card_id ORDER BY request_id)
                    )::BIGINT AS quantity_after
        FROM (SELECT request_id, card_id, user_id, ts, sum(amount)::BIGINT AS amount FROM applied GROUP BY ALL) m
        LEFT JOIN db_holdings USING (user_id, card_id))
)"""

VALIDATION_RELATIONS = (
    f"{ITEM_RELATIONS}, {_VALIDATION_TEMPLATE.format(card_ref='source_id')}"
)

CHANGE_ITEMS = f"WITH {ITEM_RELATIONS} SELECT * EXCLUDE (ts) FROM items"

REQUEST_STATUSES = f"WITH {VALIDATION_RELATIONS} SELECT request_id, user_id, status, n_items, n_unknown FROM judged"

UPDATED_HOLDINGS = f"""
WITH {VALIDATION_RELATIONS}
SELECT user_id, card_id, sum(quantity)::BIGINT AS quantity
FROM (FROM db_holdings UNION ALL SELECT user_id, card_id, amount FROM applied) GROUP BY user_id, card_id"""

HOLDINGS_CHANGED_BY_NUMBER = f"""
WITH {ITEM_RELATIONS}, {_VALIDATION_TEMPLATE.format(card_ref="collector_number")}
SELECT user_id, card_id, sum(amount)::BIGINT AS net_change,
       (coalesce(min(quantity), 0) + sum(amount))::BIGINT AS quantity
FROM applied LEFT JOIN db_holdings USING (user_id, card_id) GROUP BY user_id, card_id"""

REPLAY_OUTCOMES = f"""
WITH {VALIDATION_RELATIONS}, {LOAD_RELATIONS}
SELECT request_id, user_id, n_unknown AS unknown_before, n_unknown - n_loaded AS unknown_after,
       n_unknown = n_loaded AS replayed,
       (CASE WHEN n_unknown = n_loaded THEN net_amount ELSE 0 END)::BIGINT AS applied_amount
FROM judged
JOIN (SELECT request_id, count(source_id) AS n_loaded
      FROM items LEFT JOIN new_cards n ON n.source_id = card_ref AND n.set_code = items.set_code
      GROUP BY request_id) USING (request_id)
WHERE status = 'unknown_card'"""

HOLDING_LEDGER = f"WITH {VALIDATION_RELATIONS} SELECT * FROM ledger"

OVERDRAFTS = f"""
WITH {VALIDATION_RELATIONS}
SELECT * EXCLUDE (ts, amount) FROM ledger WHERE quantity_before >= 0 AND quantity_after < 0"""

MONTHLY_COLLECTION_SIZES = f"""
WITH {VALIDATION_RELATIONS},
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH))::DATE AS month
    FROM judged WHERE status = 'accepted'
)
SELECT id AS user_id, month,
       (SELECT coalesce(sum(amount), 0) FROM applied a
        WHERE a.user_id = id AND date_trunc('month', ts) = month)::BIGINT AS net_change,
       ((SELECT coalesce(sum(amount), 0) FROM applied a WHERE a.user_id = id AND date_trunc('month', ts) <= month)
        + (SELECT coalesce(sum(quantity), 0) FROM db_holdings h WHERE h.user_id = id))::BIGINT AS closing_copies
FROM db_accounts, months"""

UNKNOWN_ITEM_CAUSES = f"""
WITH {VALIDATION_RELATIONS}
SELECT set_code, card_ref,
       CASE WHEN card_ref IN (SELECT source_id FROM db_cards) THEN 'wrong_set'
            WHEN card_ref IN (SELECT id FROM card_feed) THEN 'not_loaded'
            WHEN EXISTS (FROM db_cards JOIN db_sets s ON s.id = card_set_id
                         WHERE shorthand = set_code AND collector_number = card_ref) THEN 'collector_number'
            ELSE 'unknown' END AS cause,
       count(*) AS n_items, count(DISTINCT request_id) AS n_requests, min(ts) AS first_ts
FROM looked_up WHERE card_id IS NULL GROUP BY set_code, card_ref"""

COLLECTOR_RETENTION = """
WITH active AS (
    SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort
    FROM (SELECT DISTINCT user_id, date_trunc('month', ts AT TIME ZONE 'UTC')::DATE AS month
          FROM collection_requests WHERE user_id IN (SELECT id FROM db_accounts))
)
SELECT *, n_active / cohort_size AS retention FROM (
    SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, count(*) AS n_active,
           (SELECT count(DISTINCT user_id) FROM active a WHERE a.cohort = active.cohort) AS cohort_size
    FROM active GROUP BY cohort, month)"""

HOURLY_OUTCOMES = f"""
WITH {VALIDATION_RELATIONS}
SELECT date_trunc('hour', ts) AS hour_start, status, count(*) AS n_requests,
       coalesce(sum(n_items), 0)::BIGINT AS n_items, coalesce(sum(net_amount), 0)::BIGINT AS net_amount
FROM judged GROUP BY ALL"""

EDITING_SESSIONS = f"""
WITH {ITEM_RELATIONS},
marked AS (
    SELECT user_id, ts, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true)
           AS opens
    FROM logged WHERE user_id IS NOT NULL
)
SELECT user_id, session_start, max(ts) AS session_end, count(*) AS n_requests
FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_start FROM marked)
GROUP BY user_id, session_start"""
