"""Materialize intermediate results on shared storage.

A result that is read more than once, or that ends a loop iteration, is written as Parquet under
``spark.checkpoint.dir``. This truncates its lineage, survives executor loss and gives Spark
accurate size statistics for choosing between a broadcast join and a shuffle join.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from cardlake.errors import SettingsError
from cardlake.functions.sql import named_exprs
from cardlake.sources.files import Location

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

# Maps each DataFrame materialized in this run to its scratch directory.
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class MaterializedResult(NamedTuple):
    """A materialized DataFrame, its row count and any other metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return (
        f"{_current_scope.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a dedicated directory that is deleted on exit.

    Use this for jobs that commit their output to a store before the block ends.
    """
    scope_dir = new_scratch_path(spark, "job")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        Location(spark, scope_dir).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a scan of the result."""
    return _write_and_scan(rows, rows.sparkSession)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate results it created."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _write_and_scan(compute(), spark, path)


def materialize_with_metrics(
    rows: DataFrame, read_session: SparkSession | None = None, /, **aggregates: str
) -> MaterializedResult:
    """Materialize ``rows`` and compute SQL aggregates over them in the same pass.

    The result is read back through ``read_session`` if one is given.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *named_exprs(_count="count(*)", **aggregates)
    )
    materialized_df = _write_and_scan(observed_df, read_session or rows.sparkSession)
    metrics = dict(observation.get)
    return MaterializedResult(materialized_df, metrics.pop("_count"), metrics)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. They must not be read afterwards."""
    for df in dfs:
        Location(df.sparkSession, _scratch_folders.pop(df)).remove()


def _write_and_scan(
    rows: DataFrame, spark: SparkSession, path: str | None = None
) -> DataFrame:
    path = path or new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_folders[materialized_df] = path
    return materialized_df


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="cardlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
