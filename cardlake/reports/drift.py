"""Reports that reconcile the warehouse with upstream. ``documents`` must have one feed document per card."""

from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.operators.diff import (
    count_occurrences_by_side,
    find_singleton_rows,
    find_rows_with_new_keys,
)
from cardlake.operators.joins import skew_join
from cardlake.operators.keys import join_parent_columns
from cardlake.plans import normalise
from cardlake.reports.collections import card_demand

COMPARED_FIELDS = (
    *("name", "mana_cost", "text", "flavor", "artist", "collector_number", "power"),
    *("toughness", "loyalty", "oracle_id", "image", "set_code", "rarity", "layout"),
)

_SIDES = ("feed", "stored")


def cards_per_set(sets: DataFrame, cards: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return ``shorthand, db_count`` for each set code with cards, plus ``extra_aggs``, which must be additive."""
    per_set = cards.groupBy("card_set_id").agg(
        *named_exprs(db_count="count(*)", **extra_aggs)
    )
    with_set_code = join_parent_columns(
        per_set, "card_set_id", sets, "inner", shorthand="shorthand"
    )
    return with_set_code.groupBy("shorthand").agg(
        *named_exprs(**{name: f"sum({name})" for name in ("db_count", *extra_aggs)})
    )


def stale_sets(catalog: DataFrame, sets: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the non-empty upstream sets whose card count differs from the stored count for their set code."""
    stored_counts = cards_per_set(sets, cards).withColumnRenamed("shorthand", "code")
    return (
        skew_join(catalog.filter("card_count > 0"), stored_counts, "code", "left")
        .filter("NOT db_count <=> card_count")
        .select("id", "code", "card_count", "search_uri", "db_count")
    )


def with_card_dimensions(
    cards: DataFrame, sets: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Add ``shorthand``, ``rarity`` and ``layout`` columns by resolving each stored card's foreign keys."""
    cards = join_parent_columns(cards, "card_set_id", sets, shorthand="shorthand")
    cards = join_parent_columns(cards, "rarity_id", lookups, rarity="name")
    return join_parent_columns(cards, "layout_id", lookups, layout="name")


def set_membership_drift(
    documents: DataFrame, sets: DataFrame, cards: DataFrame
) -> DataFrame:
    """Count feed-only and warehouse-only cards per set code. ``hidden`` flags drift despite equal row counts."""
    upstream = documents.filter("set_code IS NOT NULL").selectExpr(
        "set_code", "id AS source_id"
    )
    stored = join_parent_columns(
        cards, "card_set_id", sets, "inner", set_code="shorthand"
    )
    return (
        count_occurrences_by_side(upstream, stored)
        .groupBy("set_code")
        .agg(
            *named_exprs(
                n_feed="sum(n_batch)",
                n_stored="sum(n_stored)",
                n_missing="count_if(n_stored = 0)",
                n_surplus="count_if(n_batch = 0)",
            )
        )
        .selectExpr("*", "n_feed = n_stored AND n_missing > 0 AS hidden")
    )


def link_drift(documents: DataFrame, cards: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links that occur exactly once across the feed and the warehouse combined."""
    stored = join_parent_columns(
        links, "card_id", cards, "inner", source_id="source_id"
    )
    return find_singleton_rows(normalise.flatten_links(documents), stored, _SIDES)


def type_line_drift(
    documents: DataFrame, cards: DataFrame, type_lines: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the (card, position, type word) rows that occur exactly once across the feed and the warehouse combined."""
    stored = join_parent_columns(
        type_lines, "card_id", cards, "inner", source_id="source_id"
    )
    stored = join_parent_columns(stored, "type_id", lookups, type_name="name")
    return find_singleton_rows(
        normalise.type_tokens(documents).withColumnRenamed("id", "source_id"),
        stored,
        _SIDES,
    )


def card_field_drift(
    documents: DataFrame, cards: DataFrame, sets: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return one row per field that differs between a stored card and its feed document, with both values."""
    stored = with_card_dimensions(cards, sets, lookups).withColumnRenamed(
        "shorthand", "set_code"
    )
    upstream = normalise.project_cards(documents).selectExpr(
        "source_id", f"struct({', '.join(COMPARED_FIELDS)}) AS upstream"
    )
    stack_args = ", ".join(
        f"'{name}', {name}, upstream.{name}" for name in COMPARED_FIELDS
    )
    return (
        stored.join(upstream, "source_id")
        .selectExpr(
            "source_id",
            f"stack({len(COMPARED_FIELDS)}, {stack_args}) AS (field, stored_value, feed_value)",
        )
        .filter("NOT stored_value <=> feed_value")
    )


def withdrawn_cards(
    feed: DataFrame, cards: DataFrame, sets: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Return the stored cards no longer in the feed, with the holders and copies that deleting each would affect."""
    withdrawn = find_rows_with_new_keys(
        cards, feed.selectExpr("id AS source_id"), "source_id"
    )
    return (
        join_parent_columns(
            withdrawn.withColumnRenamed("id", "card_id"),
            "card_set_id",
            sets,
            shorthand="shorthand",
        )
        .join(card_demand(holdings), "card_id", "left")
        .fillna({"n_holders": 0, "n_copies": 0})
        .select("card_id", "source_id", "name", "shorthand", "n_holders", "n_copies")
    )
