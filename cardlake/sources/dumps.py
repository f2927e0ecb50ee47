"""Read and write bulk dumps: UTF-8 files that each contain one JSON array of card documents."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from cardlake.errors import InputError
from cardlake.functions.json_text import is_single_json_value
from cardlake.functions.sql import POSITION_IN_PARTITION, evaluate_once
from cardlake.schemas import (
    BULK_CARD_FIELDS,
    Fields,
    to_upstream_fields,
    to_struct_type,
)
from cardlake.sources.files import Location

# Optional manifest in a dump directory that maps each data file's name to its size.
MANIFEST_FILE = "_files.json"

_STRICT_JSON_OPTIONS = "map('mode', 'FAILFAST', 'allowSingleQuotes', 'false')"

_LEFT_TRIM_EXPR = r"trim(LEADING ' \t\r\n\uFEFF' FROM value)"


def read_dump(
    spark: SparkSession, path: str, fields: Fields = BULK_CARD_FIELDS
) -> DataFrame:
    """Read a single dump file, or all files under a directory recursively.

    Missing fields are null and undeclared fields are dropped. Documents without a ``feed_pos`` are
    assigned one by file path and position in the file. A missing or empty file raises ``InputError``
    immediately; a malformed file fails the first action (see ``refusing_malformed``).
    """
    if not validate_delivery(spark, path):
        raise InputError(f"there is no dump at {path}")
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file"
    )
    return with_feed_positions(parse_files(raw_df, fields), files_df)


def parse_files(raw_df: DataFrame, fields: Fields = BULK_CARD_FIELDS) -> DataFrame:
    """Parse a whole-text scan into one row per document, with its source ``file`` and ``position``.

    Each file must contain exactly one array of objects, regardless of size and whitespace. Spark's
    JSON source would also accept a single object and ignore anything after the first value. Files
    are parsed in parallel, each by a single task.
    """
    schema = f"array<{to_struct_type(to_upstream_fields(fields))}>"
    error_expr = "raise_error('MALFORMED_RECORD in ' || file)"
    is_single_array = f"startswith(text, '[') AND is_valid_utf8(text) AND {is_single_json_value('text')}"
    array_expr = f"from_json(IF({is_single_array}, text, {error_expr}), '{schema}', {_STRICT_JSON_OPTIONS})"
    documents_expr = f"transform({array_expr}, item -> coalesce(item, {error_expr}))"
    return (
        raw_df.selectExpr(
            "_metadata.file_path AS file", f"{evaluate_once(_LEFT_TRIM_EXPR)} AS text"
        )
        .selectExpr("file", f"posexplode({documents_expr}) AS (position, document)")
        .select("file", "position", "document.*")
        .toDF("file", "position", *fields)
    )


def with_feed_positions(documents_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Fill in missing ``feed_pos`` values from the file order and each document's position in its file.

    ``files_df`` has one row per ``file``, so it is no larger than the listing Spark holds for the scan.
    """
    file_index_df = files_df.selectExpr(
        "posexplode(sort_array(collect_list(file))) AS (file_no, file)"
    )
    feed_pos = expr("coalesce(feed_pos, shiftleft(bigint(file_no), 32) + position)")
    joined_df = documents_df.join(broadcast(file_index_df), "file", "left").withColumn(
        "feed_pos", feed_pos
    )
    return joined_df.drop("file", "file_no", "position")


@contextmanager
def refusing_malformed(path: str) -> Iterator[None]:
    """Re-raise Spark failures caused by a malformed dump as ``InputError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error) and "MALFORMED_RECORD" not in str(
            error
        ):
            raise
        raise InputError(f"the dump {path} has a cut-off or malformed file") from error


def write_dump(
    documents_df: DataFrame, output_dir: str, documents_per_file: int = 20_000
) -> None:
    """Write documents to a new directory in the upstream dump format.

    Each file is parsed whole, so ``documents_per_file`` determines how much memory a reader needs.
    """
    spark = documents_df.sparkSession
    count = documents_df.count()
    min_files = min(spark.sparkContext.defaultParallelism, count // 500 + 2)
    n_files = max(math.ceil(count / documents_per_file), min_files)
    entries_df = documents_df.withColumnRenamed("set_code", "set").selectExpr(
        f"int(pmod(xxhash64(feed_pos), {n_files})) AS file",
        "feed_pos",
        "struct(*) AS document",
    )
    closing_brackets_df = spark.range(n_files).selectExpr("int(id) AS file")
    prefix_expr = f"CASE WHEN {POSITION_IN_PARTITION} = 0 THEN '[\\n' WHEN document IS NULL THEN '' ELSE ',' END"
    (
        entries_df.unionByName(closing_brackets_df, allowMissingColumns=True)
        .repartitionById(n_files, "file")
        .sortWithinPartitions(expr("document IS NULL"), "feed_pos")
        .selectExpr(f"{prefix_expr} || coalesce(to_json(document), ']')")
        .write.option("maxRecordsPerFile", 0)
        .text(output_dir)
    )
    dump = Location(spark, output_dir)
    (dump / MANIFEST_FILE).write_text(json.dumps(dump.data_files()))


def validate_delivery(spark: SparkSession, path: str) -> int:
    """Validate the data files at ``path`` and return their count.

    Raises ``InputError`` for empty or missing files, which Spark would silently skip, and for files
    whose size differs from the manifest.
    """
    dump = Location(spark, path)
    sizes = dump.data_files() if dump.exists() else {}
    manifest = dump / MANIFEST_FILE
    expected_sizes = (
        json.loads(manifest.read_bytes())
        if "" not in sizes and manifest.exists()
        else {}
    )
    for name, size in (sizes | expected_sizes).items():
        if not size or sizes.get(name) != size:
            raise InputError(f"{(dump / name).uri()} is missing, empty or cut off")
    return len(sizes)
