"""Queries that read, flatten and profile the bulk feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import loader, normalise
from cardlake.queries.dataset import Dataset
from cardlake.reports import feed_quality
from cardlake.schemas import CARD_FIELDS
from cardlake.sources import responses as saved
from cardlake.sources.dumps import read_dump
from cardlake.tables import CARD_FEED


def scan_bulk_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as JSON array files and read it back with the loader's 19-field schema."""
    fields = {"feed_pos": "bigint", **CARD_FIELDS}
    summary_exprs = {
        "card_faces": "array_size(card_faces) AS n_faces",
        "image_uris": "image_uris.normal AS image",
        "all_parts": "array_size(all_parts) AS n_links",
    }
    documents = read_dump(spark, Dataset(spark, data_dir).feed_as_dump(), fields)
    return documents.selectExpr(*[summary_exprs.get(name, name) for name in fields])


def land_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the same dump twice in a raw snapshot and return control totals per set."""
    dataset = Dataset(spark, data_dir)
    snapshot = dataset.new_store("snapshot")
    dump_dir = dataset.feed_as_dump()
    loader.land_snapshot(snapshot, dump_dir)
    loader.land_snapshot(snapshot, dump_dir)
    return feed_quality.control_totals(snapshot.read(CARD_FEED))


def normalise_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the feed into the eight staging tables and return their row counts."""
    dataset = Dataset(spark, data_dir)
    staging = dataset.new_store("staging")
    normalise.stage_feed(staging, dataset.feed)
    row_counts = [
        staging.read(table).selectExpr(
            f"'{table.name}' AS relation", "count(*) AS n_rows"
        )
        for table in normalise.STAGING_TABLES
    ]
    return reduce(DataFrame.union, row_counts)


def project_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat row per card in the feed, using the warehouse column names."""
    return normalise.project_cards(
        normalise.deduplicate_documents(Dataset(spark, data_dir).feed)
    )


def flatten_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per card face in the feed."""
    return normalise.flatten_faces(
        normalise.deduplicate_documents(Dataset(spark, data_dir).feed)
    )


def flatten_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's related cards as an edge list."""
    return normalise.flatten_links(
        normalise.deduplicate_documents(Dataset(spark, data_dir).feed)
    )


def type_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the type line of each card in the feed into ordered tokens."""
    return normalise.type_tokens(
        normalise.deduplicate_documents(Dataset(spark, data_dir).feed)
    )


def conform_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the sets from the feed and the upstream catalog to one schema and flag the new ones."""
    dataset = Dataset(spark, data_dir)
    feed_sets = normalise.extract_feed_sets(dataset.feed)
    catalog_sets = normalise.extract_catalog_sets(
        saved.build_set_catalog(saved.parse_set_lists(dataset.responses))
    )
    all_sets = feed_sets.selectExpr("'bulk' AS origin", "*").union(
        catalog_sets.selectExpr("'catalog'", "*")
    )
    existing_sets = dataset.sets.select("source_id", "id")
    return all_sets.join(existing_sets, "source_id", "left").selectExpr(
        *all_sets.columns, "id IS NULL AS is_new"
    )


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's set types, rarities, layouts and type tokens, with the card count for each."""
    return feed_quality.dimension_values(Dataset(spark, data_dir).feed)


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed for null, empty and overlong values, per field and card shape."""
    return feed_quality.feed_profile(Dataset(spark, data_dir).feed)


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card and set ids that have conflicting records in the feed."""
    return feed_quality.feed_conflicts(Dataset(spark, data_dir).feed)
