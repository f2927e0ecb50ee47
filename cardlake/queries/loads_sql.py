"""DuckDB reference SQL for the queries in ``cardlake.queries.loads``."""

from cardlake.queries.crawls_sql import STALE_RELATIONS, STORED_CODES
from cardlake.queries.feed_sql import CATALOG_RELATIONS, FEED_RELATIONS

_IS_NEW_VALID_SET = """
    source_id NOT IN (SELECT source_id FROM db_sets) AND shorthand IS NOT NULL AND set_type IS NOT NULL"""

# Requires the CTEs from ``FEED_RELATIONS`` and a ``new_sets`` CTE.
_INSERT_RELATIONS = """
new_cards AS (
    SELECT * FROM feed_cards
    WHERE source_id NOT IN (SELECT source_id FROM db_cards) AND rarity IS NOT NULL AND layout IS NOT NULL
      AND set_code IN (SELECT shorthand FROM db_sets UNION SELECT shorthand FROM new_sets)
),
final_cards AS (
    SELECT source_id, id AS stored_id FROM db_cards UNION ALL SELECT source_id, NULL FROM new_cards
),
new_faces AS (
    SELECT source_id, f.* EXCLUDE (id) RENAME (cmc AS converted_cost)
    FROM feed_faces f JOIN final_cards ON source_id = f.id
    WHERE NOT EXISTS (FROM db_faces WHERE card_id = stored_id)
),
new_links AS (
    SELECT * FROM feed_links WHERE source_id IN (SELECT source_id FROM final_cards)
    EXCEPT SELECT source_id, object, component, related_card FROM db_links JOIN db_cards ON id = card_id
),
new_type_rows AS (
    SELECT source_id, type_order, type_name FROM feed_tokens JOIN final_cards ON source_id = id
    WHERE NOT EXISTS (FROM db_type_lines WHERE card_id = stored_id)
),
load_state AS (
    SELECT source_id, stored_id IS NULL AS is_new,
           (SELECT count(*) FROM db_faces WHERE card_id = stored_id)
               + (SELECT count(*) FROM new_faces n WHERE n.source_id = c.source_id) AS n_faces,
           (SELECT count(*) FROM db_links WHERE card_id = stored_id)
               + (SELECT count(*) FROM new_links n WHERE n.source_id = c.source_id) AS n_links,
           (SELECT count(*) FROM db_type_lines WHERE card_id = stored_id)
               + (SELECT count(*) FROM new_type_rows n WHERE n.source_id = c.source_id) AS n_type_rows
    FROM final_cards c
)"""

LOAD_RELATIONS = f"""{FEED_RELATIONS},
new_names AS (SELECT kind, name FROM feed_names EXCEPT SELECT kind, name FROM db_lookups),
new_sets AS (SELECT * FROM feed_sets WHERE {_IS_NEW_VALID_SET}),
{_INSERT_RELATIONS}"""

# A sync reuses the feed load logic, with the crawled documents as input.
_SYNC_RELATIONS = f"""{CATALOG_RELATIONS}, {STORED_CODES}, {STALE_RELATIONS},
crawled_feed AS (
    FROM card_feed WHERE false
    UNION ALL BY NAME
    SELECT row_number() OVER (ORDER BY id) AS feed_pos, doc ->> 'set' AS set_code, unnest(from_json(doc, '{{
        "id": "VARCHAR", "rarity": "VARCHAR", "layout": "VARCHAR", "type_line": "VARCHAR", "oracle_id": "VARCHAR",
        "image_uris": {{"small": "VARCHAR", "normal": "VARCHAR"}},
        "all_parts": [{{"object": "VARCHAR", "component": "VARCHAR", "id": "VARCHAR"}}],
        "card_faces": [{{"object": "VARCHAR", "name": "VARCHAR", "mana_cost": "VARCHAR", "type_line": "VARCHAR",
            "oracle_text": "VARCHAR", "cmc": "DOUBLE", "flavor_text": "VARCHAR", "loyalty": "VARCHAR",
            "oracle_id": "VARCHAR", "power": "VARCHAR", "toughness": "VARCHAR",
            "image_uris": {{"small": "VARCHAR", "normal": "VARCHAR"}}}}]}}'))
    FROM crawled
),
{FEED_RELATIONS.replace("card_feed", "crawled_feed")},
new_sets AS (SELECT * FROM listed_sets WHERE {_IS_NEW_VALID_SET}),
{_INSERT_RELATIONS}"""

_BACKFILLED_SETS_CTE = """
backfilled AS (
    SELECT s.id, s.source_id, coalesce(u.icon, s.icon) AS icon,
           coalesce(u.release_date, s.release_date) AS release_date,
           coalesce(u.icon, s.icon) IS DISTINCT FROM s.icon
               OR coalesce(u.release_date, s.release_date) IS DISTINCT FROM s.release_date AS changed
    FROM db_sets s
    LEFT JOIN listed_sets u ON u.source_id = s.source_id AND (s.icon IS NULL OR s.release_date IS NULL)
)"""

NEXT_ID = "(SELECT coalesce(max(id), 0) FROM (SELECT id FROM {})) + row_number() OVER (ORDER BY {}) AS id"

_NEXT_NAME_ID = NEXT_ID.format(
    """db_lookups UNION SELECT set_type_id FROM db_sets UNION SELECT greatest(rarity_id, layout_id) FROM db_cards
       UNION SELECT type_id FROM db_type_lines""",
    "kind, name",
)
_NEXT_SET_ID = NEXT_ID.format(
    "db_sets UNION SELECT card_set_id FROM db_cards", "source_id"
)
_NEXT_CARD_ID = NEXT_ID.format(
    """db_cards UNION SELECT card_id FROM db_faces UNION SELECT card_id FROM db_links
       UNION SELECT card_id FROM db_type_lines UNION SELECT card_id FROM db_holdings""",
    "source_id",
)

INITIAL_CARDS = f"""
WITH {FEED_RELATIONS}
SELECT source_id, name, set_code AS shorthand, rarity, layout,
       (SELECT count(*) FROM feed_faces WHERE id = c.source_id) AS n_faces,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_links) l WHERE l.source_id = c.source_id) AS n_links,
       (SELECT string_agg(type_name, ' ' ORDER BY type_order) FROM feed_tokens WHERE id = c.source_id) AS type_text
FROM feed_cards c
WHERE rarity IS NOT NULL AND layout IS NOT NULL
  AND set_code IN (SELECT shorthand FROM feed_sets WHERE set_type IS NOT NULL)"""

LOAD_ROW_COUNTS = f"""
WITH {LOAD_RELATIONS}
SELECT *, rows_before + rows_added AS rows_after FROM (
    SELECT table_name, (SELECT count(*) FROM db_lookups WHERE kind = table_name) AS rows_before,
           (SELECT count(*) FROM new_names WHERE kind = table_name) AS rows_added
    FROM (VALUES ('set_type'), ('rarity'), ('layout'), ('card_type')) kinds(table_name)
    UNION ALL SELECT 'sets', count(*), (SELECT count(*) FROM new_sets) FROM db_sets
    UNION ALL SELECT 'cards', count(*), (SELECT count(*) FROM new_cards) FROM db_cards
    UNION ALL SELECT 'faces', count(*), (SELECT count(*) FROM new_faces) FROM db_faces
    UNION ALL SELECT 'links', count(*), (SELECT count(*) FROM new_links) FROM db_links
    UNION ALL SELECT 'type_lines', count(*), (SELECT count(*) FROM new_type_rows) FROM db_type_lines)"""

CHILD_COUNTS_AFTER_LOAD = f"WITH {LOAD_RELATIONS} SELECT * FROM load_state"

CHILD_COUNTS_OF_NEW_CARDS = f"""
WITH {LOAD_RELATIONS}
SELECT source_id, name, set_code AS shorthand, n_faces, n_links, n_type_rows
FROM new_cards JOIN load_state USING (source_id)"""

CHILD_COUNTS_AFTER_SYNC = f"""
WITH {_SYNC_RELATIONS} SELECT * FROM load_state WHERE source_id IN (SELECT id FROM crawled)"""

SYNC_OUTCOMES = f"""
WITH {_SYNC_RELATIONS}, {_BACKFILLED_SETS_CTE}
SELECT *, coalesce(cards_after = card_count, false) AS in_step FROM (
    SELECT id AS source_id, code, card_count,
           CASE WHEN id IN (SELECT source_id FROM new_sets) THEN 'inserted'
                WHEN id NOT IN (SELECT source_id FROM db_sets) THEN 'rejected'
                WHEN id IN (SELECT source_id FROM backfilled WHERE changed) THEN 'backfilled'
                ELSE 'unchanged' END AS set_action,
           (SELECT count(*) FROM stored_codes WHERE shorthand = code) AS cards_before,
           (SELECT count(*) FROM stored_codes WHERE shorthand = code)
               + (SELECT count(*) FROM new_cards WHERE set_code = code) AS cards_after
    FROM upstream_sets)"""

SETS_AFTER_LOAD_AND_SYNC = f"""
WITH {LOAD_RELATIONS}, {CATALOG_RELATIONS},
stored_codes AS (
    SELECT c.source_id, s.shorthand FROM db_cards c JOIN db_sets s ON s.id = c.card_set_id
    UNION ALL SELECT source_id, set_code FROM new_cards
),
{STALE_RELATIONS},
loaded_sets AS (
    SELECT source_id, shorthand, s.name, t.name AS set_type, icon, release_date
    FROM db_sets s LEFT JOIN db_lookups t ON t.id = set_type_id
    UNION ALL SELECT * EXCLUDE (search_uri) FROM new_sets
),
final_sets AS (
    SELECT s.* REPLACE (coalesce(u.icon, s.icon) AS icon, coalesce(u.release_date, s.release_date) AS release_date)
    FROM loaded_sets s
    LEFT JOIN listed_sets u ON u.source_id = s.source_id AND (s.icon IS NULL OR s.release_date IS NULL)
    UNION ALL
    SELECT * EXCLUDE (search_uri) FROM listed_sets
    WHERE {_IS_NEW_VALID_SET} AND source_id NOT IN (SELECT source_id FROM new_sets)
),
final_codes AS (
    SELECT shorthand AS code FROM stored_codes
    UNION ALL
    SELECT doc ->> 'set' FROM crawled
    WHERE id NOT IN (SELECT source_id FROM final_cards)
      AND (doc ->> 'rarity') IS NOT NULL AND (doc ->> 'layout') IS NOT NULL
)
SELECT *, (SELECT count(*) FROM final_codes WHERE code = shorthand) AS n_cards FROM final_sets"""

NEW_NAMES = f"WITH {LOAD_RELATIONS} SELECT *, {_NEXT_NAME_ID} FROM new_names"

NEW_FEED_SETS = f"WITH {LOAD_RELATIONS} SELECT *, {_NEXT_SET_ID} FROM new_sets"

NEW_CATALOG_SETS = f"WITH {CATALOG_RELATIONS} SELECT *, {_NEXT_SET_ID} FROM listed_sets WHERE {_IS_NEW_VALID_SET}"

BACKFILLED_SETS = (
    f"WITH {CATALOG_RELATIONS}, {_BACKFILLED_SETS_CTE} SELECT * FROM backfilled"
)

RESOLVED_CARD_KEYS = f"""
WITH {FEED_RELATIONS}
SELECT *, CASE WHEN rarity_id IS NULL THEN 'rarity' WHEN layout_id IS NULL THEN 'layout'
               WHEN card_set_id IS NULL THEN 'set' END AS unresolved
FROM (SELECT d.id,
             (SELECT max(l.id) FROM db_lookups l WHERE kind = 'rarity' AND l.name = d.rarity) AS rarity_id,
             (SELECT max(l.id) FROM db_lookups l WHERE kind = 'layout' AND l.name = d.layout) AS layout_id,
             (SELECT max(s.id) FROM db_sets s WHERE shorthand = d.set_code) AS card_set_id
      FROM first_docs d)"""

CARD_KEYS = f"""
SELECT source_id, id, false AS is_new FROM db_cards
UNION ALL
SELECT source_id, {NEXT_ID.format("db_cards", "source_id")}, true
FROM (SELECT id AS source_id FROM card_feed EXCEPT SELECT source_id FROM db_cards)"""

NEW_CARDS = f"WITH {LOAD_RELATIONS} SELECT * RENAME (set_code AS shorthand), {_NEXT_CARD_ID} FROM new_cards"

REJECTIONS = f"""
WITH {LOAD_RELATIONS}
SELECT 'card' AS kind, source_id, name, set_code,
       CASE WHEN rarity IS NULL THEN 'no_rarity' WHEN layout IS NULL THEN 'no_layout'
            WHEN set_code IS NULL THEN 'no_set' ELSE 'unknown_set' END AS reason
FROM feed_cards ANTI JOIN final_cards USING (source_id)
UNION ALL
SELECT 'set', source_id, name, shorthand, CASE WHEN shorthand IS NULL THEN 'no_code' ELSE 'no_set_type' END
FROM feed_sets WHERE source_id NOT IN (SELECT source_id FROM db_sets UNION SELECT source_id FROM new_sets)"""

NEW_FACES = f"WITH {LOAD_RELATIONS} SELECT * FROM new_faces"

NEW_LINKS = f"WITH {LOAD_RELATIONS} SELECT * FROM new_links"

NEW_TYPE_LINES = f"""
WITH {LOAD_RELATIONS}
SELECT *, (SELECT max(id) FROM db_lookups WHERE kind = 'card_type' AND name = type_name) AS stored_type_id
FROM new_type_rows"""

MERGED_CARDS = f"""
WITH {LOAD_RELATIONS},
same AS (
    SELECT * EXCLUDE (set_code, rarity, layout) FROM feed_cards
    INTERSECT SELECT * EXCLUDE (id, card_set_id, rarity_id, layout_id) FROM db_cards
)
SELECT source_id, CASE WHEN source_id IN (SELECT source_id FROM same) THEN 'unchanged' ELSE 'updated' END AS action,
       id AS kept_id, f.name, f.text, f.artist, f.image
FROM db_cards JOIN feed_cards f USING (source_id)
UNION ALL SELECT source_id, 'absent', id, name, text, artist, image FROM db_cards ANTI JOIN feed_cards USING (source_id)
UNION ALL SELECT source_id, 'inserted', NULL, name, text, artist, image FROM new_cards"""
