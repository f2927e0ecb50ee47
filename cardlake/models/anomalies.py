"""Anomaly detection for accounts, based on their request behaviour."""

from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.functions.times import period_number
from cardlake.sources.scratch import materialize

# Signal name -> (SQL expression, suspected cause of a high value). Ratios are smoothed with
# pseudo-counts so that a single mistake by a low-activity account is not flagged.
SIGNALS = {
    "volume": ("ln(n_requests)", "script"),
    "burst": ("ln(peak_hour_requests)", "script"),
    "request_size": ("ln(1 + n_items / n_requests)", "script"),
    "repeated_payloads": (
        "(n_requests - n_payloads) / (n_requests + 10)",
        "faulty_client",
    ),
    "malformed_payloads": ("n_malformed / (n_requests + 10)", "faulty_client"),
    "unknown_cards": ("n_unknown_card / (n_requests + 10)", "faulty_client"),
    "huge_amounts": (
        "ln(1 + peak_hour_additions / peak_hour_requests)",
        "faulty_client",
    ),
    "sell_off": ("least(peak_hour_removals / (copies + 20), 1)", "hijacked_login"),
}

# The 95th percentile of a standard normal distribution.
_Z_95 = 1.645


def account_behaviour(
    requests: DataFrame, request_outcomes: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Aggregate the counts used by ``SIGNALS`` for every account that sent a request."""
    hourly_stats = (
        request_outcomes.filter("status <> 'unknown_user'")
        .groupBy("user_id", *named_exprs(hour=period_number("ts", 60)))
        .agg(
            *named_exprs(
                requests="count(*)",
                items="coalesce(sum(n_items), 0)",
                malformed="count_if(status = 'malformed')",
                unknown_card="count_if(status = 'unknown_card')",
                net="sum(IF(status = 'accepted', net_amount, 0))",
            )
        )
    )
    account_stats = hourly_stats.groupBy("user_id").agg(
        *named_exprs(
            n_requests="sum(requests)",
            n_items="sum(items)",
            n_malformed="sum(malformed)",
            n_unknown_card="sum(unknown_card)",
            peak_hour_requests="max(requests)",
            peak_hour_additions="greatest(max(net), 0)",
            peak_hour_removals="greatest(-min(net), 0)",
            added="sum(greatest(net, 0))",
        )
    )
    payload_counts = requests.groupBy("user_id").agg(
        *named_exprs(n_payloads="count(DISTINCT xxhash64(payload))")
    )
    owned_counts = (
        holdings.filter("quantity > 0")
        .groupBy("user_id")
        .agg(*named_exprs(owned="sum(quantity)"))
    )
    joined = account_stats.join(payload_counts, "user_id").join(
        owned_counts, "user_id", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (owned, added)", "coalesce(owned, 0) + added AS copies"
    )


def score_accounts(behaviour: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compute each account's anomaly score, strongest signal and suspected cause.

    Each signal is standardized using a median and scale estimated from all accounts. The ``score``
    is the L2 norm of an account's z-scores, with negative values clipped to 0. Accounts scoring
    at least ``threshold`` are flagged ``is_unusual`` and given a ``suspicion``.
    """
    signals = materialize(
        behaviour.select(
            "user_id",
            "n_requests",
            *named_exprs(**{n: s[0] for n, s in SIGNALS.items()}),
        )
    )
    stats_template = (
        "array_append(percentile_approx({0}, array(0.5, 0.95)), stddev_pop({0}))"
    )
    stats_exprs = {name: stats_template.format(name) for name in SIGNALS}
    signal_stats = signals.agg(*named_exprs(**stats_exprs)).first()

    z_score_structs = []
    for name, (_, suspected_cause) in SIGNALS.items():
        median, p95, stddev = signal_stats[name] or (0.0, 0.0, 0.0)
        # Percentiles are robust to outliers, but give a zero scale for a signal that is 0 for almost all accounts.
        scale = max((p95 - median) / _Z_95, stddev) or 1.0
        z_score = f"greatest(({name} - {median!r}D) / {scale!r}D, 0)"
        z_score_structs.append(
            f"struct({z_score} AS excess, '{name}' AS signal, '{suspected_cause}' AS suspicion)"
        )
    score = "sqrt(aggregate(excesses.excess, 0D, (total, excess) -> total + excess * excess))"
    return (
        signals.selectExpr(
            "user_id", "n_requests", f"array({', '.join(z_score_structs)}) AS excesses"
        )
        .selectExpr(
            "user_id",
            "n_requests",
            f"{score} AS score",
            "array_max(excesses) AS strongest",
        )
        .select(
            "user_id",
            "n_requests",
            "score",
            *named_exprs(
                is_unusual=f"score >= {threshold}",
                top_signal="IF(score > 0, strongest.signal, NULL)",
                suspicion=f"IF(score >= {threshold}, strongest.suspicion, NULL)",
            ),
        )
    )
