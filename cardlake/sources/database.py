"""Access to an external SQL database over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from cardlake.errors import SettingsError
from cardlake.sources.scans import read_table
from cardlake.sources.scratch import materialize
from cardlake.tables import Table

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.cardlake.jdbc"


def get_partition_column(table: Table) -> str:
    """Return the table's first column, the integer column used to partition JDBC reads."""
    return next(iter(table.fields))


def format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


@dataclass(frozen=True)
class Database:
    """A JDBC client with a URL, connection properties (such as user and password) and a connection limit.

    Statements use standard SQL, with double-quoted column names and ``MERGE`` for updates.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database in ``spark.cardlake.jdbc.url``, ``.user``, ``.password`` and ``.connections``."""
        names = ("url", "user", "password", "connections")
        settings = {
            name: value
            for name in names
            if (value := spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None))
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, connections)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read its result over a single connection."""
        return self._reader().option("query", sql).load()

    def numbers(self, sql: str) -> list[int]:
        """Run a single-row query and return its values as integers, with nulls as 0."""
        with closing(self.connect()) as connection:
            result_set = connection.createStatement().executeQuery(sql)
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def key_range(self, table: Table, column: str | None = None) -> list[int]:
        """Return the minimum and maximum of an integer column, by default the partition column."""
        column = column or get_partition_column(table)
        return self.numbers(
            f'SELECT MIN("{column}"), MAX("{column}") FROM {table.name}'
        )

    def read(self, table: Table, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a table in parallel by key range, or only the rows matching one of the disjoint SQL ``predicates``."""
        if predicates is None:
            min_key, max_key = self.key_range(table)
            reader = self._reader().options(
                lowerBound=min_key, upperBound=max_key, numPartitions=self.connections
            )
            df = reader.load(
                dbtable=table.name, partitionColumn=get_partition_column(table)
            )
        else:
            df = (
                self._reader()
                .jdbc(self.url, table.name, predicates=list(predicates))
                .coalesce(self.connections)
            )
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in table.fields.items()
            ]
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert rows by column name, in one transaction per connection."""
        self._writer(df).save(
            dbtable=table.name, numPartitions=self.connections, batchsize=10_000
        )

    def insert(
        self,
        table: Table,
        df: DataFrame,
        key: Sequence[str] = ("id",),
        max_attempts: int = 3,
    ) -> None:
        """Insert rows exactly once into a table with a unique index on ``key``.

        A task that is lost after committing violates the index when Spark retries it. The insert
        is then retried with only the missing rows.
        """
        try:
            self.append(table, df.select(*table.fields))
        except Py4JJavaError:
            if max_attempts == 1:
                raise
            log.warning(
                "inserting into %s failed; sending what is still missing", table.name
            )
            self.insert(
                table,
                materialize(df.join(self.read(table), list(key), "anti")),
                key,
                max_attempts - 1,
            )

    def execute(self, *statements: str | tuple) -> list[int]:
        """Run statements in one transaction and return the number of rows each affected.

        A tuple holds a statement followed by its bind parameters.
        """
        with closing(self.connect()) as connection:
            connection.setAutoCommit(False)
            try:
                counts = []
                for sql, *params in [
                    (item,) if isinstance(item, str) else item for item in statements
                ]:
                    statement = connection.prepareStatement(sql)
                    for index, value in enumerate(params, 1):
                        statement.setObject(index, value)
                    counts.append(statement.executeUpdate())
                connection.commit()
                return counts
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def staged(self, df: DataFrame, key: Sequence[str] = ("id",)) -> Iterator[str]:
        """Load rows into a staging table in parallel, yield its name and drop it on exit."""
        staging_table = Table(f"stage_{uuid.uuid4().hex[:20]}", dict(df.dtypes))
        self.create(staging_table, key)
        try:
            self.insert(staging_table, df, key)
            yield staging_table.name
        finally:
            self.execute(f"DROP TABLE {staging_table.name}")

    def has(self, table: Table) -> bool:
        with suppress(Py4JJavaError, PySparkException):
            self.numbers(f"SELECT COUNT(*) FROM {table.name} WHERE 1 = 0")
            return True
        return False

    def ensure_table(self, table: Table, key: Sequence[str] = ("id",)) -> None:
        if not self.has(table):
            self.create(table, key)

    def create(self, table: Table, key: Sequence[str] = ()) -> None:
        """Create a table, with a unique index on ``key`` so that task retries cannot insert duplicates."""
        varchar_columns = ", ".join(
            f"`{name}` VARCHAR(255)" for name in key if table.fields[name] == "string"
        )
        type_options = (
            {"createTableColumnTypes": varchar_columns} if varchar_columns else {}
        )
        self._writer(read_table(self.spark, table)).save(
            dbtable=table.name, **type_options
        )
        if key:
            self.execute(
                f"CREATE UNIQUE INDEX {table.name}_key ON {table.name} ({format_column_list(key)})"
            )

    def connect(self):
        """Open a JDBC connection on the Spark driver. The caller must close it."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format("jdbc")
            .options(url=self.url, **self.properties)
            .mode("append")
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=10_000, **self.properties
        )


@contextmanager
def configured_or_embedded(
    spark: SparkSession, *, from_executors: bool = True
) -> Iterator[Database]:
    """Yield the configured database, or fall back to an in-memory one that is dropped on exit.

    The fallback is the embedded Derby engine that ships with Spark. Only the driver can reach it, so
    outside local mode it is limited to jobs that do no JDBC I/O on executors (``from_executors=False``).
    """
    if configured := Database.from_settings(spark):
        yield configured
        return
    if from_executors and spark.sparkContext.master.partition("[")[0] != "local":
        raise SettingsError(
            f"set {SETTINGS_PREFIX}.url to a database that all executors can reach"
        )
    java = spark._jvm.java
    url = f"jdbc:derby:memory:cardlake{uuid.uuid4().hex}"
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby signals a successful drop by throwing an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
