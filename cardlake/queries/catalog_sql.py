"""DuckDB SQL equivalents of the queries in ``cardlake.queries.catalog``."""

_CARD_WORDS = """
card_words AS (
    SELECT DISTINCT card_id, name AS word FROM db_type_lines JOIN db_lookups ON id = type_id
    WHERE card_id IS NOT NULL
)"""

_EDGES = """
resolved AS (
    SELECT DISTINCT card_id AS src, other.id AS dst, related_card
    FROM db_links JOIN db_cards own ON own.id = card_id LEFT JOIN db_cards other ON other.source_id = related_card
    WHERE related_card IS NOT NULL
),
edges AS (SELECT src, dst FROM resolved WHERE src <> dst)"""

CARD_CATALOG = """
WITH lines AS (
    SELECT card_id, string_agg(word, ' ' ORDER BY type_order) AS type_line
    FROM (SELECT card_id, type_order, arg_max(name, id) AS word
          FROM db_type_lines JOIN db_lookups ON id = type_id GROUP BY card_id, type_order)
    GROUP BY card_id
)
SELECT c.id AS card_id, c.name, shorthand, s.name AS set_name, release_date, t.name AS set_type,
       r.name AS rarity, l.name AS layout, type_line,
       coalesce(c.image, (SELECT f.image FROM db_faces f WHERE f.card_id = c.id AND f.image IS NOT NULL
                          ORDER BY face_index, f.image LIMIT 1)) AS image
FROM db_cards c LEFT JOIN db_sets s ON s.id = card_set_id LEFT JOIN db_lookups t ON t.id = set_type_id
LEFT JOIN db_lookups r ON r.id = rarity_id LEFT JOIN db_lookups l ON l.id = layout_id
LEFT JOIN lines ON lines.card_id = c.id"""

DOCUMENT_SUMMARIES = """
WITH faces AS (SELECT DISTINCT card_id, face_index, name, oracle_text, image FROM db_faces),
links AS (SELECT DISTINCT card_id, component, related_card FROM db_links)
SELECT c.source_id, c.name, text, shorthand, r.name AS rarity,
       (SELECT count(*) FROM faces WHERE card_id = c.id)::INTEGER AS n_faces,
       (SELECT count(*) FROM links WHERE card_id = c.id)::INTEGER AS n_links,
       (SELECT string_agg(f.name, ' // ' ORDER BY face_index, f.name) FROM faces f WHERE card_id = c.id) AS face_names
FROM db_cards c LEFT JOIN db_sets s ON s.id = card_set_id LEFT JOIN db_lookups r ON r.id = rarity_id"""

TEXT_TOTALS_PER_SET = """
SELECT shorthand, count(*) AS db_count, count(*) - count(text) AS n_null_text,
       coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM db_cards JOIN db_sets s ON s.id = card_set_id GROUP BY shorthand"""

PUBLISHED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table_name}' AS table_name, count(*) AS rows_sent, count(*) AS n_rows FROM {table_name}"
    for table_name in (
        "db_lookups",
        "db_sets",
        "db_cards",
        "db_faces",
        "db_links",
        "db_type_lines",
    )
)

CARDS_BY_TYPE = f"""
WITH {_CARD_WORDS}
SELECT card_id, source_id, name, count(*) AS n_words FROM card_words JOIN db_cards ON id = card_id
GROUP BY ALL HAVING bool_or(word = 'Fabled') AND bool_or(word = 'Minion') AND NOT bool_or(word = 'Clockwork')"""

TYPE_PAIRS = f"""
WITH {_CARD_WORDS},
words AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n FROM card_words WHERE word NOT IN ('', '//', '—')
)
SELECT a.word AS type_a, b.word AS type_b, count(*) AS n_cards,
       count(*) * (SELECT count(DISTINCT card_id) FROM words) / (a.n * b.n) AS lift
FROM words a JOIN words b ON a.card_id = b.card_id AND a.word < b.word GROUP BY a.word, b.word, a.n, b.n"""

REPRINT_HISTORY = """
SELECT source_id, oracle_id, release_date, row_number() OVER by_release AS printing_no,
       count(*) OVER (PARTITION BY oracle_id) AS n_printings,
       (release_date - lag(release_date) OVER by_release)::INTEGER AS days_since_previous,
       coalesce(rarity_id <> lag(rarity_id) OVER by_release, false) AS rarity_changed
FROM (SELECT c.source_id, release_date, rarity_id,
             coalesce(c.oracle_id, (SELECT min(f.oracle_id) FROM db_faces f WHERE card_id = c.id)) AS oracle_id
      FROM db_cards c LEFT JOIN db_sets s ON s.id = card_set_id)
WHERE oracle_id IS NOT NULL
WINDOW by_release AS (PARTITION BY oracle_id ORDER BY release_date NULLS LAST, source_id)"""

CATALOG_ROLLUP = """
SELECT (3 - bit_count(grouping(t.name, shorthand, r.name)))::INTEGER AS level, t.name AS set_type, shorthand,
       r.name AS rarity, count(*) AS n_cards, count(DISTINCT oracle_id) AS n_oracle_ids,
       avg(converted_cost) AS avg_cost
FROM db_cards JOIN db_sets s ON s.id = card_set_id
LEFT JOIN db_lookups t ON t.id = set_type_id LEFT JOIN db_lookups r ON r.id = rarity_id
GROUP BY ROLLUP (t.name, shorthand, r.name) HAVING count(*) > 0"""

DANGLING_LINKS = """
SELECT related_card, count(DISTINCT card_id) AS n_cards,
       count(DISTINCT card_id) FILTER (component = 'token') AS n_token_cards,
       related_card IN (SELECT id FROM card_feed) AS in_feed
FROM db_links
WHERE card_id IN (SELECT id FROM db_cards) AND related_card NOT IN (SELECT source_id FROM db_cards)
GROUP BY related_card"""

CARD_FAMILIES = f"""
WITH RECURSIVE {_EDGES},
both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reached AS (
    SELECT id AS card_id, id AS origin FROM db_cards
    UNION SELECT dst, origin FROM reached JOIN both_ways ON src = card_id WHERE origin < dst
)
SELECT card_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY card_id"""

NEAREST_MISSING_CARDS = f"""
WITH RECURSIVE {_EDGES},
nearest(card_id, hops, missing_card) USING KEY (card_id) AS (
    SELECT src, 1, min(related_card) FROM resolved WHERE dst IS NULL GROUP BY src
    UNION ALL
    SELECT src, min(hops) + 1, min(missing_card) FROM nearest JOIN edges ON dst = card_id
    WHERE src NOT IN (SELECT card_id FROM recurring.nearest) GROUP BY src
)
SELECT * FROM nearest"""

_RANK_ITERATION = """
rank_{after} AS MATERIALIZED (
    SELECT id, (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM rank_{before} ANTI JOIN edges ON src = id))
               / count(*) OVER () + 0.85 * coalesce(inflow, 0) AS score
    FROM db_cards
    LEFT JOIN (SELECT dst, sum(score / n) AS inflow FROM shares JOIN rank_{before} ON id = src GROUP BY dst)
        ON dst = id
)"""

CARD_RANKS = f"""
WITH {_EDGES},
shares AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM edges),
rank_0 AS (SELECT id, 1 / count(*) OVER () AS score FROM db_cards),
{",".join(_RANK_ITERATION.format(before=step, after=step + 1) for step in range(10))}
SELECT id AS card_id, (SELECT count(*) FROM edges WHERE dst = id) AS n_incoming, score FROM rank_10"""
