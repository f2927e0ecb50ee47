"""Reports on user activity and client errors, built from the collection request log."""

from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.functions.times import utc_day, utc_month
from cardlake.operators.joins import skew_join
from cardlake.operators.keys import join_parent_columns
from cardlake.reports.collections import HLL_PRECISION
from cardlake.sources.scratch import materialize_with_metrics

_UNKNOWN_ITEM_CAUSE_EXPR = """
    CASE WHEN is_stored THEN 'wrong_set'
         WHEN is_in_feed THEN 'not_loaded'
         WHEN is_number THEN 'collector_number'
         ELSE 'unknown' END
"""


def monthly_collection_size(
    validated_requests: DataFrame, holdings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each account's month-end copy count for every month spanned by the accepted requests."""
    monthly_changes, _, month_range = materialize_with_metrics(
        validated_requests.filter("status = 'accepted'")
        .groupBy("user_id", *named_exprs(month=utc_month("ts")))
        .agg(*named_exprs(net_change="sum(net_amount)")),
        first="coalesce(unix_date(min(month)), 0)",
        last="coalesce(unix_date(max(month)), -1)",
    )
    start, end = (
        f"date_from_unix_date({month_range[bound]})" for bound in ("first", "last")
    )
    months_expr = f"IF({start} <= {end}, sequence({start}, greatest({start}, {end}), INTERVAL 1 MONTH), NULL)"
    opening_balances = holdings.groupBy("user_id").agg(
        *named_exprs(opening="sum(quantity)")
    )
    changes_map_expr = "map_from_entries(collect_list(struct(month, net_change)))"
    changes_by_user = monthly_changes.groupBy("user_id").agg(
        *named_exprs(changes=changes_map_expr)
    )
    return (
        accounts.selectExpr("id AS user_id")
        .join(opening_balances, "user_id", "left")
        .join(changes_by_user, "user_id", "left")
        .selectExpr("*", f"explode({months_expr}) AS month")
        .selectExpr(
            "user_id", "month", "opening", "coalesce(changes[month], 0) AS net_change"
        )
        .selectExpr(
            "user_id",
            "month",
            "net_change",
            "coalesce(opening, 0) + sum(net_change) OVER (PARTITION BY user_id ORDER BY month) AS closing_copies",
        )
    )


def unknown_item_causes(
    items: DataFrame, cards: DataFrame, sets: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return each ``set_code, card_ref`` pair that matches no stored card, with the most likely cause."""
    key_columns = ["set_code", "card_ref"]
    requested = items.groupBy(*key_columns).agg(
        *named_exprs(
            n_items="count(*)",
            n_requests="count(DISTINCT request_id)",
            first_ts="min(ts)",
        )
    )
    stored = join_parent_columns(cards, "card_set_id", sets, shorthand="shorthand")
    by_id = stored.selectExpr("source_id AS card_ref", "shorthand", "true AS is_stored")
    by_number = stored.selectExpr(
        "shorthand AS set_code", "collector_number AS card_ref", "true AS is_number"
    )
    unmatched = requested.join(by_id, "card_ref", "left").filter(
        "NOT shorthand <=> set_code"
    )
    unmatched = skew_join(
        unmatched,
        feed.selectExpr("id AS card_ref", "true AS is_in_feed").distinct(),
        "card_ref",
        "left",
    )
    return unmatched.join(by_number.distinct(), key_columns, "left").selectExpr(
        *key_columns,
        f"{_UNKNOWN_ITEM_CAUSE_EXPR} AS cause",
        "n_items",
        "n_requests",
        "first_ts",
    )


def collector_retention(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping accounts by their first active month."""
    active_months = requests.groupBy("user_id").agg(
        *named_exprs(months=f"collect_set({utc_month('ts')})")
    )
    return (
        join_parent_columns(active_months, "user_id", accounts, "semi")
        .selectExpr("array_min(months) AS cohort", "explode(months) AS month")
        .groupBy(
            "cohort", *named_exprs(months_since="int(months_between(month, cohort))")
        )
        .agg(*named_exprs(n_active="count(*)"))
        .selectExpr("*", "max(n_active) OVER (PARTITION BY cohort) AS cohort_size")
        .selectExpr("*", "n_active / cohort_size AS retention")
    )


def approx_active_users(requests: DataFrame, window_days: int = 7) -> DataFrame:
    """Return daily request counts and estimated distinct users over the trailing ``window_days``.

    The log is scanned once to build an HLL sketch per day; only the sketches are replicated per window.
    """
    daily_sketches = (
        requests.filter("user_id IS NOT NULL")
        .selectExpr("request_id", "user_id", f"{utc_day('ts')} AS active_day")
        .distinct()
        .groupBy("active_day")
        .agg(
            *named_exprs(
                n="count(*)", users=f"hll_sketch_agg(user_id, {HLL_PRECISION})"
            )
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1:d})) AS age"
        )
        .groupBy(*named_exprs(day="date_add(active_day, age)"))
        .agg(
            *named_exprs(
                n_requests="sum(IF(age = 0, n, 0))",
                active_users="hll_sketch_estimate(hll_union_agg(users))",
            )
        )
        .filter("n_requests > 0")
    )


def approx_hot_cards(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the ``card_ref`` values that make up at least ``min_share`` of all items, with estimated counts.

    A fixed-size frequent-items sketch replaces an exact count per card. Its error is below a quarter
    of ``min_share``, so a cutoff at three quarters of ``min_share`` gives no false negatives and no
    false positives below half of it. Sketches are merged in two stages so no task receives them all.
    """
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    sketches = (
        items.selectExpr("card_ref", "spark_partition_id() div 256 AS bundle")
        .groupBy("bundle")
        .agg(
            *named_exprs(
                n="count(*)",
                sketch=f"approx_top_k_accumulate(card_ref, {max_items_tracked})",
            )
        )
        # Group by a constant key so that empty input yields no rows instead of merging zero sketches.
        .groupBy(*named_exprs(everything="'all'"))
        .agg(
            *named_exprs(
                n_total="sum(n)",
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            )
        )
    )
    return sketches.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (card_ref, n_items)",
        "n_total",
    ).filter(f"n_items >= {0.75 * min_share!r}D * n_total")
