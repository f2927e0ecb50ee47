"""Queries that list, export and compare the stored collections."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import exports
from cardlake.plans.normalise import deduplicate_documents
from cardlake.queries.dataset import Dataset
from cardlake.reports import collections


def collection_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the listing of every collection, with line and page numbers."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_store("listing")
    exports.export_listing(dataset.warehouse_copy(), target)
    return target.read(exports.COLLECTION_LISTING)


def export_collection_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the change request payloads that would rebuild every collection."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_store("payloads")
    exports.export_payloads(dataset.warehouse_copy(), target)
    return target.read(exports.COLLECTION_PAYLOADS)


def set_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion ratio per collector and set."""
    dataset = Dataset(spark, data_dir)
    return collections.set_completion(dataset.holdings, dataset.cards)


def want_list_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards missing from collectors' nearly complete sets, and who has spare copies."""
    dataset = Dataset(spark, data_dir)
    return collections.want_list_offers(dataset.holdings, dataset.cards)


def missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token cards that each collector's cards link to but the collector does not own."""
    dataset = Dataset(spark, data_dir)
    return collections.missing_tokens(dataset.holdings, dataset.cards, dataset.links)


def collection_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each collection at the feed's prices."""
    dataset = Dataset(spark, data_dir)
    return collections.collection_value(
        dataset.holdings, dataset.cards, deduplicate_documents(dataset.feed)
    )


def top_cards_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cards in each set by number of holders."""
    dataset = Dataset(spark, data_dir)
    return collections.top_cards_per_set(dataset.holdings, dataset.cards)


def cards_held_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each card, the five cards that most often co-occur with it in collections."""
    dataset = Dataset(spark, data_dir)
    return collections.cards_held_together(dataset.holdings, dataset.cards)


def similar_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of users whose collections have a high Jaccard similarity."""
    dataset = Dataset(spark, data_dir)
    return collections.similar_collections(dataset.holdings, dataset.cards)


def approx_collectors_per_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct collector counts per set, per set type and overall."""
    dataset = Dataset(spark, data_dir)
    return collections.approx_collectors_per_set(
        dataset.holdings, dataset.cards, dataset.sets
    )


def approx_collection_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the number of copies that collectors own, per rarity."""
    dataset = Dataset(spark, data_dir)
    return collections.approx_collection_sizes(dataset.holdings, dataset.cards)
