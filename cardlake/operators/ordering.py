"""Row numbers, running totals and lags over groups of any size.

A window function sends each group to a single task, so plain windows are used only for groups that
are known to be small. Larger groups are range-partitioned by group and sort order into consecutive
slices. Windows run within each slice, and values carried over from earlier slices come from a summary
of at most two rows per slice. Both strategies give the same result, provided that the sort order has
no ties between distinct rows.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardlake.functions.sql import POSITION_IN_PARTITION, named_exprs
from cardlake.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
    release,
)

# Maximum number of rows to sort in a single task without slicing.
MAX_UNSLICED_ROWS = 100_000


def sort_into_slices(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition, sort and materialize the rows, adding 0-based ``_slice`` and ``_position`` columns.

    ``order_by`` holds SQL expressions, which sort ascending with nulls first. Partition boundaries are
    sampled, so the result is materialized before anything depends on them.
    """
    sort_keys = [expr(expression) for expression in order_by]
    sliced = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sliced.select(
            "*",
            *named_exprs(
                _slice="spark_partition_id()", _position=POSITION_IN_PARTITION
            ),
        )
    )


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    first: int = 1,
    /,
    **aggregates: str,
) -> MaterializedResult:
    """Add a global row number starting at ``first``, ordered by ``order_by``, and compute ``aggregates``.

    Needs at most one shuffle: a row's number is its position in its slice plus the sizes of earlier slices.
    The input is materialized first so that sampling the partition boundaries doesn't recompute it.
    """
    materialized, n_rows, metrics = materialize_with_metrics(rows, **aggregates)
    if n_rows <= MAX_UNSLICED_ROWS:
        sorted_df = materialized.coalesce(1).sortWithinPartitions(*map(expr, order_by))
        row_number_expr = f"{first}L + {POSITION_IN_PARTITION}"
    else:
        sorted_df = sort_into_slices(materialized, order_by)
        release(materialized)
        slice_sizes = dict(sorted_df.groupBy("_slice").count().collect())
        offsets = accumulate(
            (slice_sizes.get(index, 0) for index in range(max(slice_sizes))),
            initial=first,
        )
        row_number_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _position"
    return MaterializedResult(
        sorted_df.selectExpr(*rows.columns, f"{row_number_expr} AS {name}"),
        n_rows,
        metrics,
    )


def nulls_last(column: str) -> list[str]:
    """Return sort expressions that order by ``column`` with nulls last."""
    return [f"{column} IS NULL", column]


def scan_in_order(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    *,
    number: str | None = None,
    size: str | None = None,
    running: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns computed over the ordered rows of each group.

    ``number`` names the 1-based row number column and ``size`` the group row count column.
    ``running`` maps output names to non-null columns for a running total that includes the current row.
    ``previous`` maps output names to columns to lag by one row. Group columns must not be null.

    Small groups are shuffled and sorted once; only large groups incur the cost of ``scan_in_slices``.
    """
    output_spec = {
        "number": number,
        "size": size,
        "running": running or {},
        "previous": previous or {},
    }
    materialized, n_rows, _ = materialize_with_metrics(rows)
    if n_rows > MAX_UNSLICED_ROWS:
        group_sizes = materialized.groupBy(*group).agg(*named_exprs(_rows="count(*)"))
        large_groups = materialize_with_metrics(
            group_sizes.filter(f"_rows > {MAX_UNSLICED_ROWS}")
        )
        if large_groups.count:
            small_group_rows, large_group_rows = [
                materialized.join(large_groups.rows, list(group), how)
                for how in ("anti", "semi")
            ]
            windowed = _scan_with_window_functions(
                small_group_rows.select(*rows.columns), group, order_by, **output_spec
            )
            return windowed.unionByName(
                scan_in_slices(large_group_rows, group, order_by, **output_spec)
            )
    return _scan_with_window_functions(materialized, group, order_by, **output_spec)


def _scan_with_window_functions(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    number: str | None,
    size: str | None,
    running: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    group_window = f"PARTITION BY {', '.join(group)}"
    ordered_window = f"{group_window} ORDER BY {', '.join(order_by)}"
    window_exprs = {}
    if number:
        window_exprs[number] = f"bigint(row_number() OVER ({ordered_window}))"
    if size:
        window_exprs[size] = f"count(*) OVER ({group_window})"
    for name, column in running.items():
        window_exprs[name] = (
            f"sum({column}) OVER ({ordered_window} ROWS UNBOUNDED PRECEDING)"
        )
    for name, column in previous.items():
        window_exprs[name] = f"lag({column}) OVER ({ordered_window})"
    return rows.select("*", *named_exprs(**window_exprs))


def scan_in_slices(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    *,
    number: str | None = None,
    size: str | None = None,
    running: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the same columns as ``scan_in_order``, for groups known to be too large for a single task."""
    running, previous = running or {}, previous or {}
    sliced = sort_into_slices(rows, [*group, *order_by])
    carry_over = _compute_slice_carry_over(sliced, group, running, previous)

    slice_window = f"PARTITION BY _slice, {', '.join(group)}"
    ordered_window = f"{slice_window} ORDER BY _position"
    window_exprs = {}
    if number:
        window_exprs[number] = (
            f"row_number() OVER ({ordered_window}) + coalesce(_rows_before, 0)"
        )
    if size:
        window_exprs[size] = f"coalesce(_group_size, count(*) OVER ({slice_window}))"
    for name, column in running.items():
        window_exprs[name] = (
            f"sum({column}) OVER ({ordered_window} ROWS UNBOUNDED PRECEDING) + coalesce(_{name}, 0)"
        )
    for name, column in previous.items():
        window_exprs[name] = (
            f"IF(_position = 0, _{name}, lag({column}) OVER ({ordered_window}))"
        )
    joined = sliced.join(broadcast(carry_over), ["_slice", *group], "left")
    return joined.select(*rows.columns, *named_exprs(**window_exprs))


def _compute_slice_carry_over(
    sliced: DataFrame,
    group: Sequence[str],
    running: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Summarize earlier slices for each group that may span a slice boundary, in at most two rows per slice."""
    boundary_groups = sliced.filter("_position = 0").select(*group)
    per_slice = (
        sliced.join(broadcast(boundary_groups), list(group), "semi")
        .groupBy("_slice", *group)
        .agg(
            *named_exprs(
                _rows="count(*)",
                **{name: f"sum({column})" for name, column in running.items()},
                **{
                    name: f"max_by({column}, _position)"
                    for name, column in previous.items()
                },
            )
        )
    )
    group_window = f"PARTITION BY {', '.join(group)}"
    preceding_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return per_slice.selectExpr(
        "_slice",
        *group,
        f"sum(_rows) OVER ({preceding_window}) AS _rows_before",
        f"sum(_rows) OVER ({group_window}) AS _group_size",
        *[f"sum({name}) OVER ({preceding_window}) AS _{name}" for name in running],
        *[
            f"lag({name}) OVER ({group_window} ORDER BY _slice) AS _{name}"
            for name in previous
        ],
    )
