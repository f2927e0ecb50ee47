"""Apply collection requests to the stored holdings.

A request's status is committed atomically with its changes. Requests that already have a status
are skipped, so processing is idempotent across reruns and duplicate deliveries.
"""

from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.plans import changes
from cardlake.schemas import text
from cardlake.sources.running import MergeOnReadTable
from cardlake.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from cardlake.sources.store import Append, Replace, Store, Write
from cardlake.tables import ACCOUNTS, CARDS, COLLECTION_REQUESTS, HOLDINGS, SETS, Table

# The output of ``changes.validate_requests``, stored so ledgers and reports need not decode the log again.
REQUEST_STATUS = Table(
    "request_status",
    {
        "request_id": "bigint",
        "ts": "timestamp",
        "user_id": "bigint",
        "status": "string",
        "n_items": "bigint",
        "n_unknown": "bigint",
        "net_amount": "bigint",
        "changes": "array<struct<card_id bigint, amount bigint>>",
    },
)

# The latest status of each retried request.
RETRY_STATUS = Table("retry_status", REQUEST_STATUS.fields)

REJECTED_REQUESTS = Table(
    "rejected_requests", {**COLLECTION_REQUESTS.fields, **text("reason")}
)

CHANGE_ITEMS = Table(
    "change_items",
    {
        "request_id": "bigint",
        "item_no": "int",
        "user_id": "bigint",
        **text("set_code", "card_ref"),
        "amount": "bigint",
    },
)

MALFORMED_REQUESTS = Table("malformed_requests", COLLECTION_REQUESTS.fields)


def _aggregate_quantities(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "card_id").agg(
        *named_exprs(quantity="sum(quantity)")
    )


# Zero and negative totals are kept so that the result does not depend on request order.
CURRENT_HOLDINGS = MergeOnReadTable(
    HOLDINGS, ("user_id", "card_id"), _aggregate_quantities
)


def get_quantity_deltas(validated: DataFrame) -> DataFrame:
    """Return the accepted items as quantity deltas for ``CURRENT_HOLDINGS``."""
    return changes.get_accepted_changes(validated).selectExpr(
        "user_id", "card_id", "amount AS quantity"
    )


def build_status_writes(requests: DataFrame, validated: DataFrame) -> list[Write]:
    """Build the writes that log each status and quarantine the rejected requests with their payloads."""
    reasons = validated.filter("status <> 'accepted'").selectExpr(
        "request_id", "status AS reason"
    )
    rejected = changes.deduplicate_requests(
        requests.join(reasons, "request_id").select(*REJECTED_REQUESTS.fields)
    )
    return [Append(REQUEST_STATUS, validated), Append(REJECTED_REQUESTS, rejected)]


def update_collections(
    warehouse: Store,
    requests: DataFrame,
    card_ref: str = "source_id",
    *,
    settle: bool = True,
) -> dict[str, int]:
    """Validate unprocessed requests, apply the accepted ones, and return counts by status.

    ``card_ref`` is the column that the requests use to identify cards; see ``changes.CARD_REFS``.
    ``settle`` compacts the holdings. Disable it for frequent small runs to avoid a full rewrite each time.
    """
    with scratch_scope(warehouse.spark):
        unprocessed = requests.join(
            warehouse.read(REQUEST_STATUS), "request_id", "anti"
        )
        validated, count, status_counts = _validate_requests(
            warehouse, unprocessed, card_ref
        )
        if count:
            merge = CURRENT_HOLDINGS.settle if settle else CURRENT_HOLDINGS.upsert
            warehouse.write(
                *build_status_writes(requests, validated),
                *merge(warehouse, get_quantity_deltas(validated)),
            )
    return status_counts


def replay_rejected(warehouse: Store, card_ref: str = "source_id") -> dict[str, int]:
    """Retry the quarantined requests that referenced unknown cards. Run this after a catalog load.

    Newly accepted requests are applied and removed from quarantine. Write volume scales with the
    quarantine table, not with the holdings or the status log.
    """
    with scratch_scope(warehouse.spark):
        quarantined = warehouse.read(REJECTED_REQUESTS)
        validated, count, status_counts = _validate_requests(
            warehouse, quarantined.filter("reason = 'unknown_card'"), card_ref
        )
        if count:
            not_retried = warehouse.read(RETRY_STATUS).join(
                validated, "request_id", "anti"
            )
            still_rejected = quarantined.join(
                validated.filter("status = 'accepted'"), "request_id", "anti"
            )
            warehouse.write(
                Replace(RETRY_STATUS, not_retried.unionByName(validated)),
                Replace(REJECTED_REQUESTS, still_rejected),
                *CURRENT_HOLDINGS.upsert(warehouse, get_quantity_deltas(validated)),
            )
    return status_counts


def current_statuses(warehouse: Store) -> DataFrame:
    """Return each request's latest retry status, falling back to its original status."""
    retried = warehouse.read(RETRY_STATUS)
    return (
        warehouse.read(REQUEST_STATUS)
        .join(retried, "request_id", "anti")
        .unionByName(retried)
    )


def _validate_requests(
    warehouse: Store, requests: DataFrame, card_ref: str
) -> MaterializedResult:
    validated = changes.validate_request_log(
        requests, *map(warehouse.read, (CARDS, SETS, ACCOUNTS)), card_ref
    )
    return materialize_with_metrics(
        validated,
        **{status: f"count_if(status = '{status}')" for status in changes.STATUSES},
    )


def stage_change_items(staging: Store, requests: DataFrame) -> dict[Table, int]:
    """Decode a request log into ``CHANGE_ITEMS``, routing malformed requests to ``MALFORMED_REQUESTS``."""
    with scratch_scope(staging.spark):
        decoded = changes.with_items(changes.deduplicate_requests(requests))
        payload_if_malformed = "IF(items IS NULL, payload, NULL) AS payload"
        decoded = materialize(
            decoded.selectExpr(
                "request_id", "ts", "user_id", "items", payload_if_malformed
            )
        )
        return staging.write(
            Replace(CHANGE_ITEMS, changes.explode_change_items(decoded)),
            Replace(MALFORMED_REQUESTS, decoded.filter("items IS NULL")),
        )
