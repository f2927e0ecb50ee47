"""Decode and validate collection change requests. This module performs no writes.

Each request is accepted or rejected as a whole, independently of all other requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardlake.errors import SettingsError
from cardlake.functions.payloads import decode_payload, entry_columns
from cardlake.functions.sql import named_exprs, evaluate_once
from cardlake.operators.keys import join_parent_columns
from cardlake.operators.ordering import scan_in_order

# Card columns that a request can use to identify a card within its set.
CARD_REFS = ("source_id", "collector_number")

STATUSES = ("unknown_user", "malformed", "unknown_card", "accepted")

_STATUS = """
    CASE WHEN account IS NULL THEN 'unknown_user'
         WHEN n_items IS NULL THEN 'malformed'
         WHEN n_unknown > 0 THEN 'unknown_card'
         ELSE 'accepted' END
"""


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, since a request may be delivered more than once."""
    return requests.dropDuplicates(["request_id"])


def with_items(requests: DataFrame) -> DataFrame:
    """Add the decoded payload as ``items``, which is null if the payload is malformed."""
    return requests.selectExpr(
        "*", f"{evaluate_once(decode_payload('payload'))} AS items"
    )


def explode_change_items(decoded_requests: DataFrame) -> DataFrame:
    """Explode well-formed requests into one row per item, with a 1-based ``item_no``."""
    items = decoded_requests.selectExpr(
        "request_id", "ts", "user_id", "posexplode(items) AS (position, item)"
    )
    return items.selectExpr(
        "request_id", "position + 1 AS item_no", "ts", "user_id", *entry_columns("item")
    )


def build_card_lookup(
    cards: DataFrame, sets: DataFrame, card_ref: str = "source_id"
) -> DataFrame:
    """Return ``set_code, card_ref, card_id`` for each reference that matches exactly one stored card."""
    if card_ref not in CARD_REFS:
        raise SettingsError(
            f"cards are named by {' or '.join(CARD_REFS)}, not by {card_ref!r}"
        )
    lookup = join_parent_columns(
        cards, "card_set_id", sets, "inner", set_code="shorthand"
    )
    lookup = lookup.selectExpr("set_code", f"{card_ref} AS card_ref", "id AS card_id")
    if card_ref == "source_id":
        return lookup
    grouped = lookup.groupBy(*named_exprs(name="struct(set_code, card_ref)"))
    unambiguous = grouped.agg(
        *named_exprs(card_id="min(card_id)", n="count(*)")
    ).filter("n = 1")
    return unambiguous.select("name.*", "card_id")


def validate_requests(
    decoded_requests: DataFrame, card_lookup: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Assign each deduplicated, decoded request a ``status`` from ``STATUSES``.

    ``n_items``, ``n_unknown`` and ``net_amount`` summarise its items and are null if the payload
    is malformed. ``changes`` lists the resolved items as ``card_id, amount`` structs.
    """
    request_cols = ["request_id", "ts", "user_id"]
    items = decoded_requests.selectExpr(
        *request_cols,
        "bigint(array_size(items)) AS n_items",
        "explode_outer(items) AS item",
    )
    summaries = (
        items.selectExpr(*request_cols, "n_items", *entry_columns("item"))
        # Salt null join keys to avoid skew. Requests without items have no set code, so they still match nothing.
        .withColumn("card_ref", expr("coalesce(card_ref, string(request_id))"))
        .join(card_lookup, ["set_code", "card_ref"], "left")
        .groupBy(*request_cols, "n_items")
        .agg(
            *named_exprs(
                n_known="count(card_id)",
                total="sum(amount)",
                changes="collect_list(struct(card_id, amount)) FILTER (WHERE card_id IS NOT NULL)",
            )
        )
        .selectExpr(
            "*",
            "n_items - n_known AS n_unknown",
            "IF(n_items = 0, 0, total) AS net_amount",
        )
    )
    return join_parent_columns(summaries, "user_id", accounts, account="id").selectExpr(
        *request_cols,
        f"{_STATUS} AS status",
        "n_items",
        "n_unknown",
        "net_amount",
        "changes",
    )


def validate_request_log(
    requests: DataFrame,
    cards: DataFrame,
    sets: DataFrame,
    accounts: DataFrame,
    card_ref: str = "source_id",
) -> DataFrame:
    """Deduplicate and decode a raw request log, then run ``validate_requests`` against the stored tables."""
    return validate_requests(
        with_items(deduplicate_requests(requests)),
        build_card_lookup(cards, sets, card_ref),
        accounts,
    )


def get_accepted_changes(validated: DataFrame) -> DataFrame:
    """Return ``request_id, ts, user_id, card_id, amount`` for each item of an accepted request."""
    return validated.filter("status = 'accepted'").selectExpr(
        "request_id", "ts", "user_id", "inline(changes)"
    )


def build_holding_ledger(validated: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each card's quantity before and after each accepted request, applied in ``request_id`` order."""
    key_cols = ["user_id", "card_id"]
    deltas = (
        get_accepted_changes(validated)
        .groupBy("request_id", "ts", *key_cols)
        .agg(*named_exprs(amount="sum(amount)"))
    )
    deltas = scan_in_order(
        deltas, key_cols, ["request_id"], running={"moved": "amount"}
    )
    return deltas.join(holdings, key_cols, "left").selectExpr(
        "request_id",
        "card_id",
        "user_id",
        "ts",
        "amount",
        "coalesce(quantity, 0) + moved - amount AS quantity_before",
        "coalesce(quantity, 0) + moved AS quantity_after",
    )
