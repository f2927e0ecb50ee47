"""Queries that parse and validate saved upstream API responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import sync
from cardlake.queries.dataset import Dataset
from cardlake.reports import crawls
from cardlake.schemas import CARD_FIELDS, select_fields
from cardlake.sources import responses as saved
from cardlake.sources.scratch import materialize
from cardlake.streaming import inbox, pages
from cardlake.tables import API_RESPONSES


def scan_set_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current upstream sets from the latest parseable set lists."""
    dataset = Dataset(spark, data_dir)
    return sync.read_catalog(dataset.new_store("quarantine"), dataset.responses)


def scan_card_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest crawled document for each card on the pages of stale sets."""
    dataset = Dataset(spark, data_dir)
    quarantine = dataset.new_store("quarantine")
    columns = ("set_code", "name", "rarity", "layout", "type_line", "power")
    stale_codes = sync.stale_codes(
        saved.build_set_catalog(saved.parse_set_lists(dataset.responses)),
        dataset.sets,
        dataset.cards,
    )
    stale_pages = sync.read_pages(
        quarantine,
        dataset.responses,
        stale_codes,
        select_fields(CARD_FIELDS, ["id", *columns, "card_faces"]),
    )
    documents = saved.explode_documents(stale_pages).selectExpr(
        "* EXCEPT (card_faces)", "array_size(card_faces) AS n_faces"
    )
    return saved.newest_documents(documents).select(
        "id", "response_id", *columns, "n_faces", "n_seen"
    )


def page_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pagination gaps: expected next pages that have no parseable saved response."""
    return crawls.page_chain_gaps(
        materialize(crawls.parse_response_envelopes(Dataset(spark, data_dir).responses))
    )


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of parseable responses and of failures by reason."""
    return crawls.crawl_health(Dataset(spark, data_dir).responses)


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields observed in crawled documents, and when each was first and last seen."""
    return crawls.page_schema_drift(Dataset(spark, data_dir).responses)


def walk_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each upstream set's saved pagination links and report whether they reach the last page."""
    dataset = Dataset(spark, data_dir)
    return crawls.walk_page_chains(
        saved.build_set_catalog(saved.parse_set_lists(dataset.responses)),
        dataset.responses,
    )


def card_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each crawled card's versions and validity periods."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_store("history")
    target.replace(crawls.CARD_HISTORY, crawls.card_version_history(dataset.responses))
    return target.read(crawls.CARD_HISTORY)


def stream_card_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document per card after streaming all responses out of order and with restarts."""
    dataset = Dataset(spark, data_dir)
    target = dataset.new_store("pages")
    inbox.replay(
        API_RESPONSES,
        inbox.split_at_random(dataset.responses),
        partial(pages.stream_card_pages, target),
    )
    return pages.LATEST_DOCUMENTS.read(target.refresh()).select(
        "id",
        "response_id",
        "fetched_at",
        "set_code",
        "name",
        "rarity",
        "type_line",
        "oracle_text",
        "n_seen",
    )
