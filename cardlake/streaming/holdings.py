"""Apply collection change requests from a stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardlake.operators.joins import matching
from cardlake.plans import changes
from cardlake.plans.holdings import (
    CURRENT_HOLDINGS,
    REQUEST_STATUS,
    get_quantity_deltas,
    build_status_writes,
)
from cardlake.sources.scratch import MaterializedResult, materialize
from cardlake.sources.store import Append, Store, Write
from cardlake.streaming.requests import REQUEST_RANGE, judge_unanswered
from cardlake.streaming.runner import start_stream
from cardlake.tables import Table

OVERDRAFTS = Table(
    "overdrafts",
    dict.fromkeys(
        ("request_id", "card_id", "user_id", "quantity_before", "quantity_after"),
        "bigint",
    ),
)


def stream_changes(
    warehouse: Store,
    requests: DataFrame,
    *,
    card_ref: str = "source_id",
    alerts: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``CURRENT_HOLDINGS`` up to date from a stream of requests.

    The status table records the requests processed by this stream or the batch job, so duplicates
    are detected however late they arrive. With ``alerts``, each request that takes a quantity from
    non-negative to negative is appended to ``OVERDRAFTS``; this requires requests to arrive in id order.
    """
    process_batch = partial(_apply_batch, card_ref=card_ref, alerts=alerts)
    return start_stream(
        "changes",
        changes.with_items(requests),
        warehouse,
        process_batch,
        every,
        **REQUEST_RANGE,
    )


def _apply_batch(
    warehouse: Store, batch: MaterializedResult, card_ref: str, alerts: bool
) -> list[Write]:
    validated_df = materialize(
        judge_unanswered(warehouse, batch, warehouse.read(REQUEST_STATUS), card_ref)
    )
    writes = build_status_writes(batch.rows, validated_df) + CURRENT_HOLDINGS.upsert(
        warehouse, get_quantity_deltas(validated_df)
    )
    if alerts:
        key_filter = partial(
            matching, batch=get_quantity_deltas(validated_df), on=["user_id", "card_id"]
        )
        ledger_df = changes.build_holding_ledger(
            validated_df, CURRENT_HOLDINGS.read(warehouse, key_filter)
        )
        writes.append(
            Append(
                OVERDRAFTS,
                ledger_df.filter("quantity_before >= 0 AND quantity_after < 0"),
            )
        )
    return writes
