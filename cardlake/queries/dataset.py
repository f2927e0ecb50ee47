"""Access to a query's input directory.

The directory either contains one ``<table name>.parquet`` per raw input and warehouse table, or is a
live warehouse whose raw inputs are stored alongside its tables in that layout or registered with it.
"""

from pyspark.sql import DataFrame, SparkSession

from cardlake import tables
from cardlake.plans.holdings import CURRENT_HOLDINGS
from cardlake.session import SKEW_DEFAULTS, apply_defaults
from cardlake.sources.dumps import write_dump
from cardlake.sources.scans import read_for_parsing, read_table
from cardlake.sources.scratch import new_scratch_path
from cardlake.sources.store import Store
from cardlake.tables import Table


def _table_property(table: Table) -> property:
    return property(
        lambda dataset: dataset.read(table), doc=f"A scan of ``{table.name}``."
    )


class Dataset:
    """Read-only view of an input directory. All job output is written to shared scratch storage."""

    feed = _table_property(tables.CARD_FEED)
    requests = _table_property(tables.COLLECTION_REQUESTS)
    signups = _table_property(tables.ACCOUNT_REQUESTS)
    lookups = _table_property(tables.LOOKUPS)
    sets = _table_property(tables.SETS)
    cards = _table_property(tables.CARDS)
    faces = _table_property(tables.FACES)
    links = _table_property(tables.LINKS)
    type_lines = _table_property(tables.TYPE_LINES)
    accounts = _table_property(tables.ACCOUNTS)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark, SKEW_DEFAULTS)
        self.folder = str(folder).rstrip("/")
        self._live = Store(spark, self.folder)

    def paths(self, table: Table) -> list[str]:
        """Return the paths that contain the table's data files."""
        stored_tables = self._live.contents()
        if table.name in stored_tables or (
            stored_tables and table in tables.WAREHOUSE_TABLES
        ):
            return self._live.folders(table)
        return [f"{self.folder}/{table.name}.parquet"]

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, table, *self.paths(table))

    def read_for_parsing(self, table: Table) -> DataFrame:
        return read_for_parsing(self.spark, table, *self.paths(table))

    @property
    def responses(self) -> DataFrame:
        return self.read_for_parsing(tables.API_RESPONSES)

    @property
    def holdings(self) -> DataFrame:
        """The current holdings, including any streamed changes that have not been compacted yet."""
        return (
            CURRENT_HOLDINGS.read(self._live)
            if self._live.contents()
            else self.read(tables.HOLDINGS)
        )

    def new_store(self, label: str) -> Store:
        """Create an empty, isolated store for a job's output."""
        return Store(self.spark, new_scratch_path(self.spark, label))

    def warehouse_copy(self) -> Store:
        """Create a shallow clone of the warehouse that can be modified without affecting the original."""
        table_paths = self._live.contents() or {
            table.name: self.paths(table) for table in tables.WAREHOUSE_TABLES
        }
        return self.new_store("warehouse").adopt(table_paths)

    def feed_as_dump(self) -> str:
        """Write the feed as JSON files in the upstream dump format and return their directory."""
        dump_dir = new_scratch_path(self.spark, "dump")
        write_dump(self.feed, dump_dir)
        return dump_dir
