"""DuckDB reference SQL for the queries in ``cardlake.queries.upkeep``."""

from cardlake.queries.crawls_sql import STALE_RELATIONS, STORED_CODES
from cardlake.queries.feed_sql import CATALOG_RELATIONS, FEED_RELATIONS

STALE_SETS = (
    f"WITH {CATALOG_RELATIONS}, {STORED_CODES}, {STALE_RELATIONS} SELECT * FROM stale"
)

CARDS_PER_SET = f"WITH {STORED_CODES} SELECT shorthand, count(*) AS db_count FROM stored_codes GROUP BY shorthand"

INCOMPLETE_SETS = f"""
WITH {CATALOG_RELATIONS}
SELECT source_id, s.shorthand, s.icon, s.release_date, u.icon AS upstream_icon, u.release_date AS upstream_date
FROM db_sets s LEFT JOIN listed_sets u USING (source_id) WHERE s.icon IS NULL OR s.release_date IS NULL"""

WITHDRAWN_CARDS = """
SELECT c.id AS card_id, c.source_id, c.name, shorthand, count(user_id) AS n_holders,
       coalesce(sum(quantity), 0)::BIGINT AS n_copies
FROM db_cards c LEFT JOIN db_sets s ON s.id = card_set_id LEFT JOIN db_holdings h ON h.card_id = c.id AND quantity > 0
WHERE c.source_id NOT IN (SELECT id FROM card_feed) GROUP BY 1, 2, 3, 4"""

SET_MEMBERSHIP_DRIFT = f"""
WITH {FEED_RELATIONS}, {STORED_CODES}
SELECT *, n_feed = n_stored AND n_missing > 0 AS hidden FROM (
    SELECT coalesce(set_code, shorthand) AS set_code, count(id) AS n_feed, count(source_id) AS n_stored,
           count(*) - count(source_id) AS n_missing, count(*) - count(id) AS n_surplus
    FROM (FROM first_docs WHERE set_code IS NOT NULL)
    FULL JOIN stored_codes ON source_id = id AND shorthand = set_code
    GROUP BY 1)"""

LINK_DRIFT = f"""
WITH {FEED_RELATIONS}
SELECT source_id, object, component, related_card, min(side) AS side
FROM (SELECT *, 'feed' AS side FROM feed_links
      UNION ALL
      SELECT source_id, object, component, related_card, 'stored' FROM db_links JOIN db_cards ON id = card_id)
GROUP BY ALL HAVING count(*) = 1"""

TYPE_LINE_DRIFT = f"""
WITH {FEED_RELATIONS}
SELECT id AS source_id, type_order, type_name, min(side) AS side
FROM (SELECT *, 'feed' AS side FROM feed_tokens
      UNION ALL
      SELECT source_id, type_order, l.name, 'stored'
      FROM db_type_lines JOIN db_cards c ON c.id = card_id LEFT JOIN db_lookups l ON l.id = type_id)
GROUP BY ALL HAVING count(*) = 1"""

_UNPIVOT_FIELDS = """
    UNPIVOT INCLUDE NULLS (content FOR field IN (name, mana_cost, text, flavor, artist, collector_number,
        power, toughness, loyalty, oracle_id, image, set_code, rarity, layout))"""

CARD_FIELD_DRIFT = f"""
WITH {FEED_RELATIONS},
stored_cards AS (
    SELECT c.*, s.shorthand AS set_code, r.name AS rarity, l.name AS layout
    FROM db_cards c LEFT JOIN db_sets s ON s.id = card_set_id
    LEFT JOIN db_lookups r ON r.id = rarity_id LEFT JOIN db_lookups l ON l.id = layout_id
)
SELECT source_id, field, s.content AS stored_value, f.content AS feed_value
FROM (FROM stored_cards {_UNPIVOT_FIELDS}) s JOIN (FROM feed_cards {_UNPIVOT_FIELDS}) f USING (source_id, field)
WHERE s.content IS DISTINCT FROM f.content"""

_ORPHAN_CHECK_TEMPLATE = """
SELECT 'orphan' AS kind, '{0}.{1}' AS subject, count(*) AS n_rows, count(*) - count(parent.id) AS n_bad
FROM {0} child LEFT JOIN {2} parent ON parent.id = child.{1}"""

_DUPLICATE_CHECK_TEMPLATE = """
SELECT 'duplicate', '{0}', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT {1} FROM {0})) FROM {0}"""

AUDIT_TOTALS = " UNION ALL ".join(
    [
        _ORPHAN_CHECK_TEMPLATE.format("db_sets", "set_type_id", "db_lookups"),
        _ORPHAN_CHECK_TEMPLATE.format("db_cards", "card_set_id", "db_sets"),
        _ORPHAN_CHECK_TEMPLATE.format("db_cards", "rarity_id", "db_lookups"),
        _ORPHAN_CHECK_TEMPLATE.format("db_cards", "layout_id", "db_lookups"),
        _ORPHAN_CHECK_TEMPLATE.format("db_faces", "card_id", "db_cards"),
        _ORPHAN_CHECK_TEMPLATE.format("db_links", "card_id", "db_cards"),
        _ORPHAN_CHECK_TEMPLATE.format("db_type_lines", "card_id", "db_cards"),
        _ORPHAN_CHECK_TEMPLATE.format("db_type_lines", "type_id", "db_lookups"),
        _ORPHAN_CHECK_TEMPLATE.format("db_holdings", "user_id", "db_accounts"),
        _ORPHAN_CHECK_TEMPLATE.format("db_holdings", "card_id", "db_cards"),
        _DUPLICATE_CHECK_TEMPLATE.format("db_lookups", "kind, name"),
        _DUPLICATE_CHECK_TEMPLATE.format("db_sets", "shorthand"),
        _DUPLICATE_CHECK_TEMPLATE.format("db_links", "*"),
        _DUPLICATE_CHECK_TEMPLATE.format("db_type_lines", "card_id, type_order"),
        _DUPLICATE_CHECK_TEMPLATE.format("db_accounts", "username"),
    ]
)

COMPACTED_LINKS = """
SELECT *, count(*) AS copies FROM db_links WHERE card_id IN (SELECT id FROM db_cards) GROUP BY ALL"""

REPAIRED_TYPE_LINES = f"""
WITH {FEED_RELATIONS}
SELECT c.id AS card_id, type_order, type_name,
       (SELECT count(*) FROM db_type_lines l WHERE l.card_id = c.id) AS rows_before
FROM db_cards c JOIN feed_tokens t ON t.id = c.source_id
WHERE c.id IN (SELECT card_id FROM db_type_lines GROUP BY card_id, type_order
               HAVING count(*) > 1 OR count(type_id) = 0)"""

MERGED_KEYS = """
WITH pointers AS (
    SELECT 'db_sets' AS table_name, card_set_id AS id, true AS stays FROM db_cards
    UNION ALL SELECT 'db_lookups', unnest([rarity_id, layout_id]), true FROM db_cards
    UNION ALL SELECT 'db_lookups', set_type_id, id = max(id) OVER (PARTITION BY shorthand) FROM db_sets
    UNION ALL SELECT 'db_lookups', type_id, true FROM db_type_lines
),
counted AS (
    SELECT table_name, id, kept_id, count(stays) AS refs_before, count(*) FILTER (stays) AS staying
    FROM (SELECT 'db_lookups' AS table_name, id, max(id) OVER (PARTITION BY kind, name) AS kept_id FROM db_lookups
          UNION ALL SELECT 'db_sets', id, max(id) OVER (PARTITION BY shorthand) FROM db_sets)
    LEFT JOIN pointers USING (table_name, id) GROUP BY ALL
)
SELECT * EXCLUDE (staying),
       IF(id = kept_id, sum(staying) OVER (PARTITION BY table_name, kept_id), 0)::BIGINT AS refs_after
FROM counted"""
