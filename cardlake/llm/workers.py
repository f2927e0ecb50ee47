"""Helpers for running Python functions on the executors as Arrow UDFs over size-bounded shards."""

import io
import math
import os
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import cardlake
from cardlake.llm.columns import Text, null_to_empty
from cardlake.sources.files import Location
from cardlake.sources.scratch import get_scratch_root

SHARD_BYTES = 2 * 2**20

_applications_with_library: set[str] = set()


def to_valid_utf8(text: Text) -> Column:
    """Sanitize text for Python UDFs: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def apply_per_shard(
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column | str,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Call ``func`` with one Arrow array per column, on row-aligned shards of about ``shard_bytes``."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for shard in cut(
                len(arrays[0]), sum(array.nbytes for array in arrays), shard_bytes
            ):
                yield func(*[array[shard] for array in arrays])

    return arrow_udf(process_batches, result_type)(*columns)


def apply_per_row(func: Callable, result_type: str, *columns: Column | str) -> Column:
    """Call ``func`` with the Python values of each row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[array.to_pylist() for array in arrays])), arrow_type
        )

    return apply_per_shard(map_rows, result_type, *columns)


def cut(n_rows: int, n_bytes: int, shard_bytes: int = SHARD_BYTES) -> list[slice]:
    """Split a batch into row slices that average about ``shard_bytes`` each."""
    rows_per_shard = max(math.ceil(n_rows * shard_bytes / max(n_bytes, 1)), 1)
    return [
        slice(start, start + rows_per_shard)
        for start in range(0, n_rows, rows_per_shard)
    ]


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(cardlake.__file__).parent
    if not package_dir.is_dir():
        return
    if sc.master.partition("[")[0] == "local":
        # Local workers share the driver's filesystem, and addPyFile would fail tasks that start during the copy.
        paths = [
            *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
            str(package_dir.parent),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, dict.fromkeys(paths))
        )
    elif sc.applicationId not in _applications_with_library:
        target = Location(
            spark, f"{get_scratch_root(spark)}/cardlake-{uuid.uuid4().hex}.zip"
        )
        target.write_bytes(_build_package_archive(package_dir))
        sc.addPyFile(target.uri())
        _applications_with_library.add(sc.applicationId)


def _build_package_archive(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
