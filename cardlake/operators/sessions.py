"""Gap-based sessionization of events."""

from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.functions.times import period_number

_SESSION_AGGREGATES = {
    "session_start": "min(session_start)",
    "session_end": "max(session_end)",
    "n_events": "sum(n_events)",
}


def merge_sessions(intervals: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """Merge each key's intervals into sessions wherever they are at most ``gap_minutes`` apart.

    An interval is ``session_start, session_end, n_events``: a single event or an existing session.
    Intervals that start in the same ``gap_minutes`` time bucket always belong to the same session, so
    they are pre-aggregated. The window function then sees at most one row per key and bucket, even
    for hot keys.
    """
    time_buckets = intervals.groupBy(
        key, *named_exprs(period=period_number("session_start", gap_minutes))
    )
    window = f"PARTITION BY {key} ORDER BY period"
    previous_end = f"max(session_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gap_micros = f"unix_micros(session_start) - unix_micros({previous_end})"
    return (
        time_buckets.agg(*named_exprs(**_SESSION_AGGREGATES))
        .selectExpr("*", f"{gap_micros} > {gap_minutes * 60_000_000} AS after_pause")
        .selectExpr("*", f"count_if(after_pause) OVER ({window}) AS session_no")
        .groupBy(key, "session_no")
        .agg(*named_exprs(**_SESSION_AGGREGATES))
        .drop("session_no")
    )
