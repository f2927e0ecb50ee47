"""Load the catalog incrementally, with the same result as a single bulk load of all the input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cardlake.operators.diff import find_rows_with_new_keys
from cardlake.operators.joins import matching
from cardlake.plans import normalise
from cardlake.plans.load import REJECTED_CARDS, CatalogLoader
from cardlake.schemas import CARD_FIELDS, text
from cardlake.sources.dumps import with_feed_positions
from cardlake.sources.scratch import MaterializedResult, materialize
from cardlake.sources.store import Append, Replace, Store, Write
from cardlake.streaming.runner import start_stream
from cardlake.tables import SETS, Table

# Deduplication state: only the first document for a card or set is used, even if it was rejected.
SEEN_CARDS = Table("seen_cards", text("id"))
SEEN_SETS = Table("seen_sets", text("source_id"))

# Full documents of otherwise valid cards whose set has not arrived yet.
PENDING_CARDS = Table("waiting_cards", CARD_FIELDS)


def stream_feed(
    warehouse: Store, feed: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Load a stream of bulk documents. Cards with an unknown set are buffered until the set arrives."""
    return start_stream("feed", feed, warehouse, _load_batch, every)


def _load_batch(warehouse: Store, batch: MaterializedResult) -> list[Write]:
    """Load a micro-batch. The load steps are idempotent, so only the stream's state writes are deferred."""
    # A single task numbers the file names, so read them as one partition.
    files_df = materialize(batch.rows.select("file").distinct()).coalesce(1)
    feed = with_feed_positions(batch.rows, files_df)
    loader = CatalogLoader(warehouse, small_batch=True)
    new_sets_df = materialize(
        normalise.extract_feed_sets(feed).join(
            warehouse.read(SEEN_SETS), "source_id", "anti"
        )
    )
    loader.add_names(normalise.extract_lookup_values(feed))
    loader.add_sets(new_sets_df)

    set_codes_df = warehouse.read(SETS).selectExpr("shorthand AS set_code")
    pending_df = warehouse.read(PENDING_CARDS)
    # Pending documents predate this batch, so they get a null position, which sorts first.
    ready_df = matching(pending_df, set_codes_df, "set_code").selectExpr(
        *CARD_FIELDS, "NULL AS feed_pos", "false AS is_new"
    )
    candidates_df = feed.selectExpr(*CARD_FIELDS, "feed_pos", "true AS is_new").union(
        ready_df
    )
    ids_df = batch.rows.select("id").union(pending_df.select("id"))
    seen_df = matching(warehouse.read(SEEN_CARDS), ids_df, "id").selectExpr(
        "id AS seen_id"
    )
    to_load_df = normalise.deduplicate_documents(candidates_df).join(
        seen_df, expr("is_new AND id = seen_id"), "anti"
    )
    documents_df = loader.look_up_cards(to_load_df.drop("feed_pos"), ids_df)
    loader.add_children(loader.add_cards(documents_df))
    loader.stamp()

    unknown_set_df = (
        warehouse.read(REJECTED_CARDS)
        .filter("reason = 'unknown_set'")
        .selectExpr("source_id AS id")
    )
    new_pending_df = documents_df.join(unknown_set_df, "id", "semi").select(
        *CARD_FIELDS
    )
    return [
        Append(SEEN_SETS, new_sets_df),
        Append(SEEN_CARDS, documents_df.filter("is_new").select("id").distinct()),
        Replace(
            PENDING_CARDS,
            find_rows_with_new_keys(pending_df, set_codes_df, "set_code").unionByName(
                new_pending_df
            ),
        ),
    ]
