"""DuckDB SQL equivalents of the queries in ``cardlake.queries.crawls``."""

from cardlake.queries.feed_sql import CATALOG_RELATIONS

STORED_CODES = """
stored_codes AS (
    SELECT c.source_id, s.shorthand FROM db_cards c JOIN db_sets s ON s.id = c.card_set_id
)"""

# Requires a ``stored_codes`` CTE with the set code of every card that is considered stored.
STALE_RELATIONS = """
stale AS (
    SELECT id, code, card_count, search_uri, db_count
    FROM upstream_sets
    LEFT JOIN (SELECT shorthand, count(*) AS db_count FROM stored_codes GROUP BY shorthand) ON shorthand = code
    WHERE card_count > 0 AND db_count IS DISTINCT FROM card_count
),
crawled AS (
    SELECT doc ->> 'id' AS id, response_id, doc, count(*) OVER (PARTITION BY doc ->> 'id') AS n_seen
    FROM elements WHERE asked_for IN (SELECT code FROM stale) AND (doc ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc ->> 'id' ORDER BY response_id DESC, place DESC) = 1
)"""

SET_CATALOG = f"WITH {CATALOG_RELATIONS} SELECT * FROM upstream_sets"

CARDS_OF_STALE_SETS = f"""
WITH {CATALOG_RELATIONS}, {STORED_CODES}, {STALE_RELATIONS}
SELECT id, response_id, doc ->> 'set' AS set_code, doc ->> 'name' AS name, doc ->> 'rarity' AS rarity,
       doc ->> 'layout' AS layout, doc ->> 'type_line' AS type_line, doc ->> 'power' AS power,
       CASE WHEN json_type(doc, '$.card_faces') = 'ARRAY'
            THEN json_array_length(doc, '$.card_faces')::INTEGER END AS n_faces, n_seen
FROM crawled"""

PAGE_CHAIN_GAPS = f"""
WITH {CATALOG_RELATIONS}
SELECT *, (SELECT count(*) FROM api_responses WHERE uri = missing_uri) AS n_failed,
       (SELECT status_code FROM api_responses WHERE uri = missing_uri ORDER BY response_id DESC LIMIT 1)
           AS last_status
FROM (SELECT set_code, next_page AS missing_uri, count(*) AS n_referrers
      FROM readable
      WHERE set_code IS NOT NULL AND has_more AND (next_page IS NULL OR next_page NOT IN (SELECT uri FROM readable))
      GROUP BY set_code, next_page)"""

PAGE_SCHEMA_DRIFT = f"""
WITH {CATALOG_RELATIONS}
SELECT entry.key AS field, count(*) AS n_documents, count(*) FILTER (entry.type = 'NULL') AS n_null,
       min(fetched_at) AT TIME ZONE 'UTC' AS first_seen, max(fetched_at) AT TIME ZONE 'UTC' AS last_seen,
       entry.key IN ('name', 'mana_cost', 'oracle_text', 'flavor_text', 'artist', 'collector_number', 'power',
           'toughness', 'set', 'id', 'cmc', 'oracle_id', 'rarity', 'layout', 'card_faces', 'image_uris',
           'loyalty', 'type_line', 'all_parts') AS is_loaded
FROM elements, json_each(doc) AS entry
WHERE asked_for IS NOT NULL AND json_type(doc) = 'OBJECT'
GROUP BY entry.key"""

PAGE_WALKS = f"""
WITH RECURSIVE {CATALOG_RELATIONS},
newest_pages AS (
    SELECT set_code, uri, has_more, next_page, json_array_length(page, '$.data')::BIGINT AS n
    FROM readable QUALIFY response_id = max(response_id) OVER (PARTITION BY set_code, uri)
),
walk AS (
    SELECT id, code, card_count, search_uri AS at_uri, []::VARCHAR[] AS visited, 0::BIGINT AS n_documents,
           NULL::VARCHAR AS outcome
    FROM upstream_sets WHERE card_count > 0
    UNION ALL
    SELECT id, code, card_count, p.next_page,
           CASE WHEN p.uri IS NULL THEN visited ELSE list_append(visited, p.uri) END,
           n_documents + coalesce(p.n, 0),
           CASE WHEN p.uri IS NULL AND len(visited) = 0 THEN 'not_saved' WHEN p.uri IS NULL THEN 'broken'
                WHEN NOT p.has_more THEN 'complete'
                WHEN list_contains(list_append(visited, p.uri), p.next_page) THEN 'loop' END
    FROM walk LEFT JOIN newest_pages p ON p.set_code = code AND p.uri = at_uri
    WHERE outcome IS NULL
)
SELECT id, code, card_count, outcome, len(visited) AS n_pages, n_documents FROM walk WHERE outcome IS NOT NULL"""

CARD_VERSION_HISTORY = f"""
WITH {CATALOG_RELATIONS},
sightings AS (
    SELECT doc ->> 'id' AS id, doc ->> 'name' AS name, doc ->> 'oracle_text' AS oracle_text,
           doc ->> 'type_line' AS type_line, doc ->> 'rarity' AS rarity, fetched_at,
           row_number() OVER (PARTITION BY doc ->> 'id' ORDER BY fetched_at, response_id, place) AS seq
    FROM elements WHERE asked_for IS NOT NULL AND (doc ->> 'id') IS NOT NULL
),
runs AS (
    SELECT id, name, oracle_text, type_line, rarity, island, min(seq) AS first_seq,
           min(fetched_at) AT TIME ZONE 'UTC' AS valid_from, count(*) AS n_seen
    FROM (SELECT *, seq - row_number() OVER (
                        PARTITION BY id, name, oracle_text, type_line, rarity ORDER BY seq) AS island
          FROM sightings)
    GROUP BY id, name, oracle_text, type_line, rarity, island
)
SELECT id, row_number() OVER in_time AS version_no, name, oracle_text, type_line, rarity, valid_from,
       lead(valid_from) OVER in_time AS valid_to, n_seen
FROM runs WINDOW in_time AS (PARTITION BY id ORDER BY first_seq)"""

NEWEST_DOCUMENTS = f"""
WITH {CATALOG_RELATIONS}
SELECT doc ->> 'id' AS id, response_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, doc ->> 'set' AS set_code,
       doc ->> 'name' AS name, doc ->> 'rarity' AS rarity, doc ->> 'type_line' AS type_line,
       doc ->> 'oracle_text' AS oracle_text, count(*) OVER (PARTITION BY doc ->> 'id') AS n_seen
FROM elements WHERE asked_for IS NOT NULL AND (doc ->> 'id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc ->> 'id' ORDER BY response_id DESC, place DESC) = 1"""

CRAWL_HEALTH = f"""
WITH {CATALOG_RELATIONS}
SELECT (r.fetched_at AT TIME ZONE 'UTC')::DATE AS day,
       CASE WHEN r.set_code IS NULL THEN 'set_list' ELSE 'card_page' END AS kind,
       CASE WHEN page IS NOT NULL THEN 'readable' WHEN r.status_code IS NULL THEN 'no_answer'
            WHEN r.status_code <> 200 THEN 'error_status' WHEN json_valid(body) THEN 'no_data'
            ELSE 'not_json' END AS outcome,
       count(*) AS n_responses, count(DISTINCT r.uri) AS n_uris,
       coalesce(sum(json_array_length(page, '$.data')), 0)::BIGINT AS n_documents
FROM api_responses r LEFT JOIN readable USING (response_id) GROUP BY 1, 2, 3"""
