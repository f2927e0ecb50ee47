"""DuckDB SQL equivalents of the queries in ``cardlake.queries.feed``."""

FEED_RELATIONS = """
first_docs AS (
    SELECT * FROM card_feed WHERE feed_pos IN (SELECT min(feed_pos) FROM card_feed GROUP BY id)
),
feed_cards AS (
    SELECT id AS source_id, name, nullif(mana_cost, '') AS mana_cost, oracle_text AS text,
           flavor_text AS flavor, artist, collector_number, power, toughness, loyalty,
           cmc AS converted_cost, oracle_id,
           CASE WHEN card_faces IS NULL THEN image_uris.normal END AS image, set_code, rarity, layout
    FROM first_docs
),
listed_faces AS (
    SELECT id, place, image_uris IS NOT NULL AS shares_image, f.object AS object, f.name AS name,
           f.mana_cost AS mana_cost, f.oracle_text AS oracle_text, f.cmc AS cmc,
           f.flavor_text AS flavor_text, f.loyalty AS loyalty,
           coalesce(root_oracle_id, f.oracle_id) AS oracle_id, f.power AS power, f.toughness AS toughness,
           CASE WHEN image_uris IS NULL THEN f.image_uris.normal ELSE image_uris.normal END AS image
    FROM (SELECT id, image_uris, oracle_id AS root_oracle_id, unnest(card_faces) AS f,
                 generate_subscripts(card_faces, 1) AS place
          FROM first_docs)
),
feed_faces AS (
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY place))::INTEGER AS face_index, object, name,
           nullif(mana_cost, '') AS mana_cost, nullif(oracle_text, '') AS oracle_text, cmc, flavor_text,
           loyalty, oracle_id, power, toughness, image
    FROM (SELECT * FROM listed_faces
          QUALIFY shares_image OR place = min(place) OVER (
              PARTITION BY id, object, name, mana_cost, oracle_text, cmc, flavor_text, loyalty,
                           oracle_id, power, toughness, image))
),
feed_links AS (
    SELECT id AS source_id, p.object AS object, p.component AS component, p.id AS related_card
    FROM (SELECT id, unnest(all_parts) AS p FROM first_docs)
),
all_tokens AS (
    SELECT feed_pos, id, generate_subscripts(words, 1)::INTEGER AS type_order, unnest(words) AS type_name
    FROM (SELECT feed_pos, id, string_split(coalesce(type_line,
                 list_aggregate([f.type_line FOR f IN card_faces], 'string_agg', ' ')), ' ') AS words
          FROM card_feed)
),
feed_tokens AS (
    SELECT id, type_order, type_name FROM all_tokens WHERE feed_pos IN (SELECT feed_pos FROM first_docs)
),
feed_names AS (
    SELECT kind, name, count(DISTINCT id) AS n_cards
    FROM (SELECT id, 'set_type' AS kind, set_type AS name FROM card_feed
          UNION ALL SELECT id, 'rarity', rarity FROM card_feed
          UNION ALL SELECT id, 'layout', layout FROM card_feed
          UNION ALL SELECT id, 'card_type', type_name FROM all_tokens)
    WHERE name IS NOT NULL GROUP BY kind, name
),
feed_sets AS (
    SELECT set_id AS source_id, set_code AS shorthand, set_name AS name, set_search_uri AS search_uri,
           set_type, NULL::VARCHAR AS icon, NULL::DATE AS release_date
    FROM card_feed
    WHERE feed_pos IN (SELECT min(feed_pos) FROM card_feed WHERE set_id IS NOT NULL GROUP BY set_id)
)"""

CATALOG_RELATIONS = """
readable AS MATERIALIZED (
    SELECT * EXCLUDE (body), page ->> 'next_page' AS next_page,
           coalesce((page -> 'has_more')::VARCHAR = 'true', false) AS has_more
    FROM (SELECT *, TRY_CAST(body AS JSON) AS page FROM api_responses WHERE status_code = 200)
    WHERE json_type(page) = 'OBJECT' AND json_type(page, '$.data') = 'ARRAY'
),
elements AS MATERIALIZED (
    SELECT response_id, fetched_at, set_code AS asked_for, unnest(docs) AS doc,
           generate_subscripts(docs, 1) AS place
    FROM (SELECT *, json_extract(page, '$.data[*]') AS docs FROM readable)
),
upstream_sets AS (
    SELECT doc ->> 'id' AS id, doc ->> 'code' AS code, doc ->> 'name' AS name, doc ->> 'set_type' AS set_type,
           doc ->> 'search_uri' AS search_uri, doc ->> 'icon_svg_uri' AS icon_svg_uri,
           CASE WHEN regexp_full_match(doc ->> 'released_at', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(doc ->> 'released_at' AS DATE) END AS released_at,
           CASE WHEN json_type(doc, '$.card_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> 'card_count' AS BIGINT) END AS card_count
    FROM elements WHERE asked_for IS NULL AND (doc ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc ->> 'id' ORDER BY response_id DESC, place DESC) = 1
),
listed_sets AS (
    SELECT id AS source_id, code AS shorthand, name, search_uri, set_type, icon_svg_uri AS icon,
           released_at AS release_date
    FROM upstream_sets
)"""

CONFORMED_DOCUMENTS = """
SELECT feed_pos, name, mana_cost, oracle_text, flavor_text, artist, collector_number, power, toughness,
       set_code, id, cmc, oracle_id, rarity, layout, len(card_faces)::INTEGER AS n_faces,
       image_uris.normal AS image, loyalty, type_line, len(all_parts)::INTEGER AS n_links
FROM card_feed"""

CONTROL_TOTALS = """
SELECT set_code, count(*) AS n_rows, count(DISTINCT id) AS n_cards,
       coalesce(sum(len(card_faces)), 0)::BIGINT AS n_faces, coalesce(sum(len(all_parts)), 0)::BIGINT AS n_links,
       coalesce(sum(length(oracle_text)), 0)::BIGINT AS text_chars
FROM card_feed GROUP BY set_code"""

STAGING_ROW_COUNTS = f"""
WITH {FEED_RELATIONS}
SELECT 'cards' AS relation, count(*) AS n_rows FROM feed_cards
UNION ALL SELECT 'faces', count(*) FROM feed_faces
UNION ALL SELECT 'links', count(*) FROM feed_links
UNION ALL SELECT 'type_lines', count(*) FROM feed_tokens
UNION ALL SELECT 'sets', count(*) FROM feed_sets
UNION ALL SELECT 'rarities', count(*) FROM feed_names WHERE kind = 'rarity'
UNION ALL SELECT 'layouts', count(*) FROM feed_names WHERE kind = 'layout'
UNION ALL SELECT 'types', count(*) FROM feed_names WHERE kind = 'card_type'"""

FLAT_CARDS = f"WITH {FEED_RELATIONS} SELECT * FROM feed_cards"

FLAT_FACES = f"WITH {FEED_RELATIONS} SELECT * FROM feed_faces"

FLAT_LINKS = f"WITH {FEED_RELATIONS} SELECT * FROM feed_links"

TYPE_TOKENS = f"WITH {FEED_RELATIONS} SELECT * FROM feed_tokens"

DIMENSION_VALUES = f"WITH {FEED_RELATIONS} SELECT * FROM feed_names"

CONFORMED_SETS = f"""
WITH {FEED_RELATIONS}, {CATALOG_RELATIONS}
SELECT *, source_id NOT IN (SELECT source_id FROM db_sets) AS is_new
FROM (SELECT 'bulk' AS origin, * FROM feed_sets UNION ALL SELECT 'catalog', * FROM listed_sets)"""

FEED_PROFILE = """
SELECT shape, field, count(*) AS n_rows, count(*) - count(content) AS n_null,
       count(*) FILTER (content = '') AS n_empty, count(DISTINCT content) AS n_distinct,
       max(length(content))::INTEGER AS max_length
FROM (SELECT *, CASE WHEN card_faces IS NULL THEN 'plain' WHEN image_uris IS NOT NULL THEN 'shared_image'
                     WHEN type_line IS NOT NULL THEN 'own_images' ELSE 'reversible' END AS shape
      FROM card_feed)
UNPIVOT INCLUDE NULLS (content FOR field IN (name, mana_cost, oracle_text, flavor_text, artist,
    collector_number, power, oracle_id, rarity, layout, type_line, set_code))
GROUP BY shape, field"""

FEED_CONFLICTS = """
SELECT kind, source_id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions, min(first_pos) AS kept_pos
FROM (SELECT 'card' AS kind, id AS source_id, n, first_pos
      FROM (SELECT * EXCLUDE (feed_pos), count(*) AS n, min(feed_pos) AS first_pos FROM card_feed GROUP BY ALL)
      UNION ALL
      SELECT 'set', set_id, count(*), min(feed_pos) FROM card_feed WHERE set_id IS NOT NULL
      GROUP BY set_id, set_code, set_name, set_type, set_search_uri)
GROUP BY kind, source_id HAVING count(*) > 1"""
