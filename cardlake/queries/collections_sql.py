"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``cardlake.queries.collections``."""

from cardlake.queries.feed_sql import FEED_RELATIONS

HELD = """
held AS (
    SELECT user_id, card_id, quantity, c.* EXCLUDE (id) FROM db_holdings JOIN db_cards c ON id = card_id
    WHERE quantity > 0
)"""

_PROGRESS = """
progress AS (
    SELECT user_id, card_set_id, count(*) AS n_held, sum(quantity)::BIGINT AS n_copies,
           (SELECT count(*) FROM db_cards c WHERE c.card_set_id = held.card_set_id) AS set_size
    FROM held GROUP BY user_id, card_set_id
)"""

COLLECTION_LISTING = f"""
WITH {HELD}
SELECT *, (line_no + 49) // 50 AS page_no FROM (
    SELECT user_id, card_id, username, held.name, shorthand, collector_number, r.name AS rarity, quantity,
           row_number() OVER (PARTITION BY user_id ORDER BY shorthand NULLS LAST, held.name NULLS LAST, card_id)
               AS line_no
    FROM held JOIN db_accounts a ON a.id = user_id
    LEFT JOIN db_sets s ON s.id = card_set_id LEFT JOIN db_lookups r ON r.id = rarity_id)"""

COLLECTION_PAYLOADS = """
SELECT user_id, (entry_no + 99) // 100 AS batch_no, count(*) AS n_items,
       '{"ids":[' || string_agg(entry, ',' ORDER BY entry_no) || ']}' AS payload
FROM (SELECT user_id, json_array(shorthand, c.source_id, quantity)::VARCHAR AS entry,
             row_number() OVER (PARTITION BY user_id ORDER BY c.source_id) AS entry_no
      FROM db_holdings JOIN db_cards c ON c.id = card_id JOIN db_sets s ON s.id = card_set_id
      WHERE quantity <> 0)
GROUP BY user_id, batch_no"""

SET_COMPLETION = (
    f"WITH {HELD}, {_PROGRESS} SELECT *, n_held / set_size AS completion FROM progress"
)

WANT_LIST_OFFERS = f"""
WITH {HELD}, {_PROGRESS}
SELECT p.user_id, c.id AS card_id, p.card_set_id, count(seller.user_id) AS n_sellers,
       coalesce(sum(seller.quantity - 1), 0)::BIGINT AS n_spare,
       first(seller.user_id ORDER BY seller.quantity DESC, seller.user_id) AS best_seller
FROM progress p JOIN db_cards c ON c.card_set_id = p.card_set_id
LEFT JOIN held seller ON seller.card_id = c.id AND seller.quantity >= 2
WHERE 5 * n_held >= 4 * set_size AND NOT EXISTS (FROM held h WHERE h.user_id = p.user_id AND h.card_id = c.id)
GROUP BY p.user_id, c.id, p.card_set_id"""

MISSING_TOKENS = f"""
WITH {HELD}
SELECT user_id, related_card, (SELECT id FROM db_cards WHERE source_id = related_card) AS token_card_id,
       count(DISTINCT card_id) AS n_cards
FROM held JOIN db_links USING (card_id)
WHERE component = 'token' AND related_card <> source_id
  AND NOT EXISTS (FROM held h WHERE h.user_id = held.user_id AND h.source_id = related_card)
GROUP BY user_id, related_card"""

COLLECTION_VALUES = f"""
WITH {HELD}, {FEED_RELATIONS},
priced AS (
    SELECT id AS source_id, TRY_CAST(prices.usd AS DECIMAL(18, 2)) AS price FROM first_docs
    WHERE regexp_full_match(prices.usd, '[0-9]{{1,9}}([.][0-9]{{1,2}})?')
)
SELECT user_id, count(*) AS n_cards, count(*) - count(price) AS n_unpriced,
       coalesce(sum(quantity * price::DECIMAL(38, 2)), 0)::DECIMAL(38, 2) AS value_usd,
       first(card_id ORDER BY price DESC, card_id) FILTER (price IS NOT NULL) AS top_card_id
FROM held LEFT JOIN priced USING (source_id) GROUP BY user_id"""

TOP_CARDS_PER_SET = f"""
WITH {HELD}
SELECT card_set_id,
       (row_number() OVER (PARTITION BY card_set_id ORDER BY count(*) DESC, sum(quantity) DESC, card_id))::INTEGER
           AS place,
       card_id, name, count(*) AS n_holders, sum(quantity)::BIGINT AS n_copies
FROM held GROUP BY card_set_id, card_id, name QUALIFY place <= 3"""

CARDS_HELD_TOGETHER = f"""
WITH {HELD}
SELECT card_id, (row_number() OVER (PARTITION BY card_id ORDER BY n_both DESC, partner_id))::INTEGER AS place,
       partner_id, n_both, n_both / n_holders AS confidence
FROM (SELECT a.card_id, b.card_id AS partner_id, count(*) AS n_both
      FROM held a JOIN held b ON a.user_id = b.user_id AND a.card_id <> b.card_id
      GROUP BY a.card_id, b.card_id HAVING count(*) >= 3)
JOIN (SELECT card_id, count(*) AS n_holders FROM held GROUP BY card_id) USING (card_id)
QUALIFY place <= 5"""

SIMILAR_COLLECTIONS = f"""
WITH {HELD},
sized AS (SELECT user_id, card_id, count(*) OVER (PARTITION BY user_id) AS n FROM held QUALIFY n >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.card_id = b.card_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))"""
