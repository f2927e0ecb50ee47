"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cardlake.tables import INPUT_TABLES, WAREHOUSE_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input and warehouse table in ``data_dir``."""
    connection = duckdb.connect()
    for table in (*INPUT_TABLES, *WAREHOUSE_TABLES):
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps converted to naive UTC."""
    if isinstance(data, DataFrame):
        data = (data.selectExpr(*columns) if columns else data).toArrow()
    values = [
        [
            (
                cell.replace(tzinfo=None) - cell.utcoffset()
                if _is_timezone_aware(cell)
                else cell
            )
            for cell in column.to_pylist()
        ]
        for column in data.columns
    ]
    return sorted(
        zip(*values, strict=True),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is filled on exit with the shuffle write record count of each stage run in the block."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is filled on exit with the input record count of each stage run in the block."""
    return _track_stage_metric(spark, "inputRecords")


@contextmanager
def _track_stage_metric(spark: SparkSession, counter: str) -> Iterator[list[int]]:
    sc, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield counts
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            counts.append(
                getattr(sc.statusStore().lastStageAttempt(stage_id), counter)()
            )


def _is_timezone_aware(cell: object) -> bool:
    return isinstance(cell, datetime) and cell.tzinfo is not None


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query. Floats are compared with a relative tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows = rows(actual.select(exact_cols + float_cols))
    expected_rows = rows(expected.select(exact_cols + float_cols))
    actual_counts, expected_counts = (
        Counter(row[: len(exact_cols)] for row in side)
        for side in (actual_rows, expected_rows)
    )
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus {surplus[:3]}, {len(missing)} missing {missing[:3]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            assert actual_row[len(exact_cols) :] == pytest.approx(
                expected_row[len(exact_cols) :], rel=1e-9, abs=0
            ), actual_row


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
