"""Reports on the stored catalog: denormalized cards, type words and reprints."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, expr, size

from cardlake.functions.sql import named_exprs
from cardlake.operators.joins import skew_join
from cardlake.operators.keys import join_parent_columns
from cardlake.operators.ordering import nulls_last, scan_in_order
from cardlake.sources.scratch import materialize_with_metrics

# Type line tokens that are separators rather than type words.
TYPE_LINE_SEPARATORS = ("", "//", "—")


def assemble_type_lines(type_lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return ``card_id, type_line``. If two words share a position, keep the one with the higher ``type_id``."""
    return (
        join_parent_columns(
            type_lines.filter("card_id IS NOT NULL"),
            "type_id",
            lookups,
            "inner",
            word="name",
        )
        .groupBy("card_id", "type_order")
        .agg(*named_exprs(word="max_by(word, type_id)"))
        .groupBy("card_id")
        .agg(
            *named_exprs(
                type_line="array_join(sort_array(collect_list(struct(type_order, word))).word, ' ')"
            )
        )
    )


def card_catalog(
    cards: DataFrame,
    sets: DataFrame,
    lookups: DataFrame,
    faces: DataFrame,
    type_lines: DataFrame,
) -> DataFrame:
    """Return one denormalized row per card. A missing image falls back to the first available face image."""
    face_images = (
        faces.filter("image IS NOT NULL")
        .groupBy("card_id")
        .agg(*named_exprs(face_image="min(struct(face_index, image)).image"))
    )
    enriched = join_parent_columns(
        cards.withColumnRenamed("id", "card_id"),
        "card_set_id",
        join_parent_columns(sets, "set_type_id", lookups, set_type="name"),
        shorthand="shorthand",
        set_name="name",
        release_date="release_date",
        set_type="set_type",
    )
    enriched = join_parent_columns(
        join_parent_columns(enriched, "rarity_id", lookups, rarity="name"),
        "layout_id",
        lookups,
        layout="name",
    )
    return (
        enriched.join(assemble_type_lines(type_lines, lookups), "card_id", "left")
        .join(face_images, "card_id", "left")
        .selectExpr(
            *(
                "card_id",
                "name",
                "shorthand",
                "set_name",
                "release_date",
                "set_type",
                "rarity",
                "layout",
            ),
            "type_line",
            "coalesce(image, face_image) AS image",
        )
    )


def _collect_type_words(type_lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Collect each card's distinct type words into a sorted ``words`` array, bounded by the vocabulary size."""
    words = join_parent_columns(
        type_lines.filter("card_id IS NOT NULL"),
        "type_id",
        lookups,
        "inner",
        word="name",
    )
    return words.groupBy("card_id").agg(
        *named_exprs(words="sort_array(collect_set(word))")
    )


def search_cards_by_type(
    cards: DataFrame,
    type_lines: DataFrame,
    lookups: DataFrame,
    required: Collection[str],
    excluded: Collection[str] = (),
) -> DataFrame:
    """Return the cards whose type line contains all ``required`` words and no ``excluded`` words."""
    candidates = cards.selectExpr("id AS card_id", "source_id", "name")
    # Cards without a type line can only match when no words are required.
    candidates = candidates.join(
        _collect_type_words(type_lines, lookups),
        "card_id",
        "inner" if required else "left",
    )
    words = expr("coalesce(words, array())")
    for word in required:
        candidates = candidates.filter(array_contains(words, word))
    for word in excluded:
        candidates = candidates.filter(~array_contains(words, word))
    return candidates.select(
        "card_id", "source_id", "name", size(words).cast("bigint").alias("n_words")
    )


def type_pairs(type_lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` of each pair of type words.

    Cards are pre-aggregated by word set, so pairs are generated once per distinct set of words.
    """
    word_lookups = lookups.filter(~col("name").isin(*TYPE_LINE_SEPARATORS))
    distinct_word_sets = (
        _collect_type_words(type_lines, word_lookups)
        .groupBy("words")
        .agg(*named_exprs(n="count(*)"))
    )
    word_sets, _, metrics = materialize_with_metrics(
        distinct_word_sets, n_all="coalesce(sum(n), 0)"
    )
    word_counts = (
        word_sets.selectExpr("explode(words) AS word", "n")
        .groupBy("word")
        .agg(*named_exprs(n="sum(n)"))
    )
    pairs = (
        word_sets.selectExpr("*", "posexplode(words) AS (position, type_a)")
        .selectExpr(
            "type_a", "explode(slice(words, position + 2, size(words))) AS type_b", "n"
        )
        .groupBy("type_a", "type_b")
        .agg(*named_exprs(n_cards="sum(n)"))
    )
    pairs = skew_join(pairs, word_counts.toDF("type_a", "n_a"), "type_a")
    pairs = skew_join(pairs, word_counts.toDF("type_b", "n_b"), "type_b")
    lift_expr = f"double(n_cards) * {metrics['n_all']} / (double(n_a) * n_b)"
    return pairs.selectExpr("type_a", "type_b", "n_cards", f"{lift_expr} AS lift")


def reprint_history(cards: DataFrame, sets: DataFrame, faces: DataFrame) -> DataFrame:
    """Number the printings of each oracle id by release date and compare each with the previous one."""
    face_oracle_ids = (
        faces.filter("oracle_id IS NOT NULL")
        .groupBy(*named_exprs(id="card_id"))
        .agg(*named_exprs(on_faces="min(oracle_id)"))
    )
    printings = (
        join_parent_columns(
            cards.join(face_oracle_ids, "id", "left"),
            "card_set_id",
            sets,
            release_date="release_date",
        )
        .selectExpr(
            "source_id",
            "coalesce(oracle_id, on_faces) AS oracle_id",
            "release_date",
            "rarity_id",
        )
        .filter("oracle_id IS NOT NULL")
    )
    ordered = scan_in_order(
        printings,
        ["oracle_id"],
        [*nulls_last("release_date"), "source_id"],
        number="printing_no",
        size="n_printings",
        previous={"previous_date": "release_date", "previous_rarity": "rarity_id"},
    )
    return ordered.selectExpr(
        *("source_id", "oracle_id", "release_date", "printing_no", "n_printings"),
        "datediff(release_date, previous_date) AS days_since_previous",
        "coalesce(rarity_id <> previous_rarity, false) AS rarity_changed",
    )


def catalog_rollup(cards: DataFrame, sets: DataFrame, lookups: DataFrame) -> DataFrame:
    """Roll up card counts by set type, set and rarity. ``level`` is the number of columns a row is grouped by."""
    sets_with_type = join_parent_columns(sets, "set_type_id", lookups, set_type="name")
    cards_with_set = join_parent_columns(
        cards,
        "card_set_id",
        sets_with_type,
        "inner",
        set_type="set_type",
        shorthand="shorthand",
    )
    rollup_columns = ("set_type", "shorthand", "rarity")
    return (
        join_parent_columns(cards_with_set, "rarity_id", lookups, rarity="name")
        .rollup(*rollup_columns)
        .agg(
            *named_exprs(
                level="int(3 - bit_count(grouping_id()))",
                n_cards="count(*)",
                n_oracle_ids="count(DISTINCT oracle_id)",
                avg_cost="avg(converted_cost)",
            )
        )
        .select("level", *rollup_columns, "n_cards", "n_oracle_ids", "avg_cost")
    )
