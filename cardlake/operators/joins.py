"""Join helpers for skewed keys, small-batch lookups in large tables, and self-joins.

None of them forces a broadcast; Spark chooses one when its size estimates allow.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def skew_join(
    skewed_df: DataFrame, per_key_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to one that was aggregated or deduplicated by the join keys."""
    return skewed_df.join(
        _hide_partitioning_from_planner(per_key_df, on), key_list(on), how
    )


def _hide_partitioning_from_planner(df: DataFrame, keys: Keys) -> DataFrame:
    """Wrap the keys in an identity expression that is opaque to the planner.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle. An input that is already partitioned by the keys would otherwise skip that shuffle.
    """
    return df.withColumns(
        {key: expr(f"greatest({key}, {key})") for key in key_list(keys)}
    )


def matching(
    stored: DataFrame, batch: DataFrame, on: Keys, *, unique: bool = False
) -> DataFrame:
    """Return the stored rows whose key occurs in ``batch``. Set ``unique`` if the batch has no duplicate keys.

    Outer and anti joins can't broadcast their left side, so they shuffle an entire stored table to
    look up a few rows. This semi join can broadcast the batch, so it prefilters the table for them.
    """
    batch_keys = batch.select(*key_list(on))
    if unique:
        return stored.join(batch_keys, key_list(on), "semi")
    return _hide_partitioning_from_planner(
        skew_join(stored, batch_keys.distinct(), on, "semi"), on
    )


def tiled_self_join(df: DataFrame, on: str, row_id: str, tile: int = 256) -> DataFrame:
    """Join each row to the other rows with the same key, distributing hot keys across tasks.

    Non-key columns are suffixed with ``_a`` and ``_b``, and each pair appears in both orders. A key's
    cross product is split by the hash of ``row_id`` into tiles of about ``tile`` by ``tile`` rows.
    """
    bucket_counts = (
        df.groupBy(on)
        .count()
        .filter("count > 1")
        .selectExpr(on, f"ceil(count / {tile}) AS _lanes")
    )
    with_bucket_counts = skew_join(df, bucket_counts, on)

    def build_join_side(
        suffix: str, salt_column: str, replica_column: str
    ) -> DataFrame:
        return with_bucket_counts.selectExpr(
            on,
            *[f"{name} AS {name}{suffix}" for name in df.columns if name != on],
            f"pmod(xxhash64({row_id}), _lanes) AS {salt_column}",
            f"explode(sequence(0L, _lanes - 1)) AS {replica_column}",
        )

    tile_keys = [on, "_row", "_column"]
    pairs = repartition_for_fan_out(
        build_join_side("_a", "_row", "_column"), tile_keys
    ).join(build_join_side("_b", "_column", "_row"), tile_keys)
    return pairs.filter(f"{row_id}_a <> {row_id}_b").drop("_row", "_column")


def fan_out_join(
    left: DataFrame, right: DataFrame, on: str, tile: int = 256
) -> DataFrame:
    """Run a salted inner join for many-to-many keys, whose output is far larger than their input.

    AQE sees only the input sizes and would leave such a key to a single task. Instead, its ``left`` rows
    are salted into buckets of about ``tile`` rows, and its ``right`` rows are replicated to every bucket.
    """
    bucket_counts = (
        left.groupBy(on).count().selectExpr(on, f"ceil(count / {tile}) AS _lanes")
    )
    salt_expr = f"pmod(xxhash64({', '.join(left.columns)}), _lanes) AS _lane"
    salted = skew_join(left, bucket_counts, on).selectExpr(*left.columns, salt_expr)
    replicated = skew_join(right, bucket_counts, on).selectExpr(
        *right.columns, "explode(sequence(0L, _lanes - 1)) AS _lane"
    )
    return (
        repartition_for_fan_out(salted, [on, "_lane"])
        .join(replicated.hint("merge"), [on, "_lane"])
        .drop("_lane")
    )


def explode_range(
    df: DataFrame, limit_expr: str, output_column: str, block: int = 4096
) -> DataFrame:
    """Repeat each row with ``output_column`` running from 1 to ``limit_expr``, a positive SQL expression.

    The range is generated in blocks after a shuffle, so a very large range is spread across tasks.
    """
    blocks = df.selectExpr(
        "*", f"explode(sequence(1L, bigint({limit_expr}), {block}L)) AS _first"
    )
    range_expr = f"sequence(_first, least(_first + {block - 1}, {limit_expr}))"
    return repartition_for_fan_out(blocks, blocks.columns).selectExpr(
        *df.columns, f"explode({range_expr}) AS {output_column}"
    )


def repartition_for_fan_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a fan-out, however small the input is."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
