"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    ``order_by`` holds SQL sort expressions such as ``"n DESC"``. Spark pushes the rank limit down to
    each map task before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS place").filter(
        f"place <= {limit}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_per_key(df, keys, order_by, 1).drop("place")
