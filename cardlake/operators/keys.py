"""Assignment of integer surrogate keys and their lookup by natural key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from cardlake.functions.sql import named_exprs
from cardlake.operators.joins import skew_join
from cardlake.operators.ordering import number_rows
from cardlake.sources.scratch import MaterializedResult


def assign_surrogate_keys(
    new_rows: DataFrame, order_by: Sequence[str], after: int, **aggregates: str
) -> MaterializedResult:
    """Assign each new row a sequential ``id`` starting at ``after + 1``, ordered by ``order_by``.

    The ids are contiguous and deterministic. ``aggregates`` are computed over the new rows while
    they are materialized.
    """
    return number_rows(new_rows, order_by, "id", after + 1, **aggregates)


def get_max_id(stored: DataFrame, *referencing_tables: DataFrame) -> int:
    """Return the maximum ``id`` across all the tables, or 0 if there is none.

    ``referencing_tables`` are searched only for ids above the stored maximum, so Parquet can skip
    row groups whose statistics rule out such ids.
    """
    max_row = _get_max_id_row([stored], "id IS NOT NULL")
    if referencing_tables:
        max_row = (
            _get_max_id_row(
                referencing_tables,
                f"id > {max_row['id']}" if max_row else "id IS NOT NULL",
            )
            or max_row
        )
    return max_row["id"] if max_row else 0


def _get_max_id_row(tables: Sequence[DataFrame], condition: str) -> Row | None:
    ids = reduce(DataFrame.union, [table.select("id") for table in tables])
    return ids.filter(condition).orderBy(desc("id")).first()


def lookup_surrogate_key(
    rows: DataFrame, column: str, parent: DataFrame, natural_key: str, key: str
) -> DataFrame:
    """Add a ``key`` column with the id of the parent row whose natural key equals ``column``.

    If several parent rows match, the highest id is used, so no row is duplicated. If none does, the key is null.
    """
    parent_ids = parent.groupBy(*named_exprs(**{column: natural_key})).agg(
        *named_exprs(**{key: "max(id)"})
    )
    return skew_join(rows, parent_ids, column, "left")


def join_parent_columns(
    rows: DataFrame, key: str, parent: DataFrame, how: str = "left", **columns: str
) -> DataFrame:
    """Join on the foreign key ``key`` to add parent columns, given as ``new_name="parent column"``."""
    return rows.join(parent.select(*named_exprs(**{key: "id"}, **columns)), key, how)
