"""Comparison of an incoming batch with a stored table."""

from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.operators.joins import Keys, key_list, skew_join


def find_rows_with_new_keys(batch: DataFrame, stored: DataFrame, on: Keys) -> DataFrame:
    """Return the batch rows whose key is not in ``stored``. Either side may contain duplicate keys."""
    return skew_join(batch, stored.select(*key_list(on)).distinct(), on, "anti")


def find_new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct batch rows that are not in ``stored``, using null-safe equality."""
    return (
        count_occurrences_by_side(batch, stored)
        .filter("n_stored = 0")
        .select(*batch.columns)
    )


def find_singleton_rows(
    batch: DataFrame, stored: DataFrame, labels: tuple[str, str]
) -> DataFrame:
    """Return the rows that occur exactly once across both inputs, with their input's label in ``side``.

    Unlike a symmetric difference, this excludes rows that are duplicated within one input.
    """
    side_expr = f"IF(n_batch = 1, '{labels[0]}', '{labels[1]}') AS side"
    return (
        count_occurrences_by_side(batch, stored)
        .filter("n_batch + n_stored = 1")
        .selectExpr(*batch.columns, side_expr)
    )


def count_occurrences_by_side(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return every distinct row of either input with its occurrence counts ``n_batch`` and ``n_stored``.

    Uses a single aggregation, so duplicates are combined map-side before the only shuffle.
    """
    columns = batch.columns
    combined = batch.selectExpr("*", "true AS _in_batch").union(
        stored.selectExpr(*columns, "false")
    )
    return combined.groupBy(*columns).agg(
        *named_exprs(n_batch="count_if(_in_batch)", n_stored="count_if(NOT _in_batch)")
    )
