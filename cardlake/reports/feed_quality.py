"""Profiling and data quality reports for a bulk feed. All rows are included, even those with duplicate ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardlake.functions.cards import CARD_SHAPE
from cardlake.functions.sql import named_exprs
from cardlake.plans.normalise import extract_lookup_values

PROFILED_FIELDS = (
    *("name", "mana_cost", "oracle_text", "flavor_text", "artist", "collector_number"),
    *("power", "oracle_id", "rarity", "layout", "type_line", "set_code"),
)


def dimension_values(feed: DataFrame) -> DataFrame:
    """Count the distinct cards for each set type, rarity, layout and type word."""
    return (
        extract_lookup_values(feed)
        .groupBy("kind", "name")
        .agg(*named_exprs(n_cards="count(DISTINCT id)"))
    )


def control_totals(feed: DataFrame) -> DataFrame:
    """Compute control totals per set code for reconciling two copies of a feed."""
    return feed.groupBy("set_code").agg(
        *named_exprs(
            n_rows="count(*)",
            n_cards="count(DISTINCT id)",
            n_faces="coalesce(sum(array_size(card_faces)), 0)",
            n_links="coalesce(sum(array_size(all_parts)), 0)",
            text_chars="coalesce(sum(length(oracle_text)), 0)",
        )
    )


def feed_profile(feed: DataFrame, fields: Sequence[str] = PROFILED_FIELDS) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length per card shape and text field."""
    unpivoted = feed.selectExpr(f"{CARD_SHAPE} AS shape", *fields).unpivot(
        "shape", list(fields), "field", "value"
    )
    return (
        unpivoted.groupBy("shape", "field", "value")
        .agg(*named_exprs(n="count(*)"))
        .groupBy("shape", "field")
        .agg(
            *named_exprs(
                n_rows="sum(n)",
                n_null="sum(IF(value IS NULL, n, 0))",
                n_empty="sum(IF(value = '', n, 0))",
                n_distinct="count(value)",
                max_length="max(length(value))",
            )
        )
    )


def feed_conflicts(feed: DataFrame) -> DataFrame:
    """Return the card and set ids with conflicting duplicates, and the feed position of the row a load keeps.

    Versions are compared by SHA-256 hash, so the documents themselves are never shuffled.
    """
    card_json_expr = f"to_json(struct({', '.join(name for name in feed.columns if name != 'feed_pos')}))"
    set_json_expr = "to_json(struct(set_code, set_name, set_type, set_search_uri))"
    records = feed.selectExpr(
        "feed_pos",
        f"stack(2, 'card', id, {card_json_expr}, 'set', set_id, {set_json_expr}) AS (kind, source_id, content)",
    )
    return (
        records.filter("source_id IS NOT NULL")
        .groupBy("kind", "source_id", *named_exprs(version="unhex(sha2(content, 256))"))
        .agg(*named_exprs(n="count(*)", first_pos="min(feed_pos)"))
        .groupBy("kind", "source_id")
        .agg(
            *named_exprs(
                n_rows="sum(n)", n_versions="count(*)", kept_pos="min(first_pos)"
            )
        )
        .filter("n_versions > 1")
    )
