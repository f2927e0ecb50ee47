"""Read table files using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.schemas import to_ddl
from cardlake.sources.files import Location
from cardlake.tables import Table


def read_table(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read files using the table's declared schema. Returns an empty DataFrame if no paths are given."""
    if not paths:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.fields.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")
    reader = (
        spark.read.format(table.format)
        .schema(to_ddl(table.fields))
        .option("mode", "FAILFAST")
    )
    return reader.load(list(paths))


def read_for_parsing(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read a raw JSON log, repartitioning a single large file so that it is parsed in parallel."""
    df = read_table(spark, table, *paths)
    return repartition_single_file(df, paths[0]) if len(paths) == 1 else df


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if its source is a single large file, which may not be splittable."""
    spark = df.sparkSession
    if (Location(spark, path).file_size() or 0) > 4 * 2**20:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
