"""Warehouse maintenance queries: upstream drift detection, integrity audits and repairs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.diff import count_occurrences_by_side
from cardlake.operators.keys import join_parent_columns
from cardlake.plans import load, maintenance
from cardlake.plans.normalise import deduplicate_documents
from cardlake.queries.dataset import Dataset
from cardlake.reports import drift
from cardlake.sources import responses as saved
from cardlake.sources.store import Store
from cardlake.tables import FOREIGN_KEYS, LINKS, LOOKUPS, SETS, TYPE_LINES


def stale_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets whose stored card count differs from the upstream catalog's."""
    data = Dataset(spark, data_dir)
    return drift.stale_sets(
        saved.build_set_catalog(saved.parse_set_lists(data.responses)),
        data.sets,
        data.cards,
    )


def cards_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored cards by set code."""
    data = Dataset(spark, data_dir)
    return drift.cards_per_set(data.sets, data.cards)


def incomplete_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored sets missing an icon or release date, joined with the upstream values."""
    data = Dataset(spark, data_dir)
    upstream_sets = saved.build_set_catalog(saved.parse_set_lists(data.responses))
    stored_sets = load.find_incomplete_sets(data.sets).select(
        "source_id", "shorthand", "icon", "release_date"
    )
    return join_parent_columns(
        stored_sets,
        "source_id",
        upstream_sets,
        upstream_icon="icon_svg_uri",
        upstream_date="released_at",
    )


def withdrawn_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored cards that are no longer in the feed, with their holder counts."""
    data = Dataset(spark, data_dir)
    return drift.withdrawn_cards(data.feed, data.cards, data.sets, data.holdings)


def set_membership_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards in each set that appear only in the feed or only in the warehouse."""
    data = Dataset(spark, data_dir)
    return drift.set_membership_drift(
        deduplicate_documents(data.feed), data.sets, data.cards
    )


def link_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that occur exactly once across the feed and the warehouse."""
    data = Dataset(spark, data_dir)
    return drift.link_drift(deduplicate_documents(data.feed), data.cards, data.links)


def type_line_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type-line rows that occur exactly once across the feed and the warehouse."""
    data = Dataset(spark, data_dir)
    return drift.type_line_drift(
        deduplicate_documents(data.feed), data.cards, data.type_lines, data.lookups
    )


def card_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level upstream changes to stored cards, which an insert-only load misses."""
    data = Dataset(spark, data_dir)
    return drift.card_field_drift(
        deduplicate_documents(data.feed), data.cards, data.sets, data.lookups
    )


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows per foreign key and duplicates per natural key."""
    data = Dataset(spark, data_dir)
    return maintenance.audit_warehouse(
        data.warehouse_copy(), data.new_store("findings")
    )


def compact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and orphaned links and return the remaining rows with their original occurrence counts."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    maintenance.compact_links(warehouse)
    link_counts = count_occurrences_by_side(warehouse.read(LINKS), data.links)
    return link_counts.filter("n_batch > 0").selectExpr(
        *LINKS.fields, "n_stored AS copies"
    )


def repair_type_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild corrupt type lines from the feed and return the repaired rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    maintenance.repair_type_lines(warehouse, data.feed)
    repaired_rows = warehouse.read(TYPE_LINES).join(
        warehouse.read(maintenance.TYPE_LINE_REPAIRS), "card_id"
    )
    repaired_rows = join_parent_columns(
        repaired_rows, "type_id", warehouse.read(LOOKUPS), type_name="name"
    )
    return repaired_rows.select("card_id", "type_order", "type_name", "rows_before")


def merge_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate lookups and sets, returning each one's surviving id and reference counts before and after."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    maintenance.merge_duplicate_keys(warehouse)
    parent_tables = (LOOKUPS, SETS)

    def read_foreign_keys(source: Dataset | Store) -> DataFrame:
        foreign_key_dfs = [
            source.read(table).selectExpr(
                f"'{parent.name}' AS table_name", f"{column} AS id"
            )
            for table, column, parent in FOREIGN_KEYS
            if parent in parent_tables
        ]
        return reduce(DataFrame.union, foreign_key_dfs)

    ref_counts = count_occurrences_by_side(
        read_foreign_keys(data), read_foreign_keys(warehouse)
    ).toDF("table_name", "id", "refs_before", "refs_after")
    lookup_id_mapping, set_id_mapping = [
        maintenance.surviving_ids(data.read(table), table).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in parent_tables
    ]
    return (
        lookup_id_mapping.union(set_id_mapping)
        .join(ref_counts, ["table_name", "id"], "left")
        .fillna(0)
    )
