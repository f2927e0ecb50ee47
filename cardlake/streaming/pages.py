"""Maintain the latest upstream document for each card while a crawl is running."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardlake.plans.sync import UNREADABLE_RESPONSES
from cardlake.schemas import CARD_FIELDS
from cardlake.sources import responses as saved
from cardlake.sources.running import MergeOnReadTable
from cardlake.sources.scratch import MaterializedResult
from cardlake.sources.store import Append, Store, Write
from cardlake.streaming.runner import start_stream
from cardlake.tables import Table

LATEST_DOCUMENTS = MergeOnReadTable(
    Table(
        "newest_documents",
        {
            "response_id": "bigint",
            "fetched_at": "timestamp",
            "position": "int",
            **CARD_FIELDS,
            "n_seen": "bigint",
        },
    ),
    ("id",),
    saved.newest_documents,
)


def stream_card_pages(
    store: Store, responses: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Upsert into ``LATEST_DOCUMENTS`` from saved responses, which may arrive out of order."""

    def process_batch(current_store: Store, batch: MaterializedResult) -> list[Write]:
        latest_df = saved.newest_documents(saved.explode_documents(batch.rows))
        unreadable_df = batch.rows.filter("reason IS NOT NULL")
        return [
            *LATEST_DOCUMENTS.upsert(current_store, latest_df),
            Append(UNREADABLE_RESPONSES, unreadable_df),
        ]

    return start_stream(
        "card_pages", saved.parse_card_pages(responses), store, process_batch, every
    )
