"""A single-writer store of plain tables at ``<root>/<table>``, readable by any tool.

Spark can neither overwrite a table that it is reading nor append to two tables atomically. New
files are therefore written to ``_staging`` first. The commit is then recorded in ``_state.json``
and the files are moved into place. If a job fails before the commit is recorded, the tables are
unchanged; if it fails afterwards, the next job to open the store completes the moves.

A replaced table is not deleted but archived under ``_replaced``, which is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from cardlake.errors import SettingsError
from cardlake.functions.sql import named_exprs
from cardlake.sources.files import Location
from cardlake.sources.scans import read_table
from cardlake.tables import Table

_STATE_FILE = "_state.json"

# On file systems without atomic overwrite, the state briefly exists only under this name.
_NEXT_STATE_FILE = "_state.next.json"


@dataclass(frozen=True)
class Append:
    """Append rows to a table by column name. The ``notes`` metadata is committed only if there are rows."""

    table: Table
    rows: DataFrame
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Replace:
    """Overwrite a table, or truncate it if no rows are given. The ``notes`` metadata is always committed."""

    table: Table
    rows: DataFrame | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)


Write = Append | Replace

# A stream's checkpoint id and a micro-batch number within that checkpoint.
BatchId = tuple[str, int]


class Store:
    """The tables under ``root``. Replacing a table invalidates any DataFrame previously read from it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._home = Location(spark, self.root)
        self.refresh()

    def refresh(self) -> Store:
        """Reload the state to pick up other jobs' writes, and complete any interrupted commit."""
        state_file = next(
            (
                file
                for name in (_STATE_FILE, _NEXT_STATE_FILE, _STATE_FILE)
                if (file := self._home / name).exists()
            ),
            None,
        )
        self._state = (
            json.loads(state_file.read_bytes())
            if state_file
            else {"tables": {}, "notes": {}, "batches": {}}
        )
        if (commit := self._state.get("switch")) and (
            self._home / f"_staging/{commit['folder']}"
        ).exists():
            self._move_into_place(**commit)
        return self

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return read_table(self.spark, table, *self.folders(table))

    def read_own(self, table: Table) -> DataFrame:
        """Return only the rows written to this store, excluding external files registered with ``adopt``."""
        managed_paths = (
            [f"{self.root}/{table.name}"] if self._has_own_folder(table.name) else []
        )
        return read_table(self.spark, table, *managed_paths)

    def folders(self, table: Table) -> list[str]:
        """Return the table's data paths: its managed directory and any external paths."""
        return self.contents().get(table.name, [])

    def contents(self) -> dict[str, list[str]]:
        """Return the data paths of every table, keyed by table name."""
        return {
            name: [f"{self.root}/{name}" if path == name else path for path in paths]
            for name, paths in self._state["tables"].items()
        }

    def note(self, key: str, default: Any = None) -> Any:
        """Return the last committed metadata value for ``key``."""
        return self._state["notes"].get(key, default)

    def last_batch(self, stream_name: str) -> BatchId | None:
        """Return the id of the stream's last committed micro-batch."""
        return self._state["batches"].get(stream_name)

    def adopt(self, paths_by_table: Mapping[str, Sequence[str]]) -> Store:
        """Initialize tables from existing external files, which are never copied or modified."""
        if existing_tables := sorted(
            name for name in paths_by_table if self._state["tables"].get(name)
        ):
            raise SettingsError(f"{self.root} has {', '.join(existing_tables)} already")
        for name, paths in paths_by_table.items():
            self._state["tables"][name] = [
                Location(self.spark, path).uri() for path in paths
            ]
        self._save()
        return self

    def write(
        self, *writes: Write, batches: Mapping[str, BatchId] | None = None
    ) -> dict[Table, int]:
        """Stage writes to distinct tables in parallel, commit them atomically and return their row counts.

        ``batches`` maps each source stream to its micro-batch id and is recorded in the same commit.
        """
        if not writes and not batches:
            return {}
        commit = {"folder": uuid.uuid4().hex, "retired": [], "staged": []}
        staging_dir = f"{self.root}/_staging/{commit['folder']}"
        try:
            counts = self._stage(writes, staging_dir)
        except BaseException:
            Location(self.spark, staging_dir).remove()
            raise

        effective_writes = [
            write
            for write in writes
            if isinstance(write, Replace) or counts[write.table]
        ]
        if effective_writes or batches:
            self.refresh()
            for write in effective_writes:
                self._plan(write, commit)
            self._state |= {
                "switch": commit,
                "batches": {**self._state["batches"], **(batches or {})},
            }
            self._save()
            self._move_into_place(**commit)
        Location(self.spark, staging_dir).remove()
        return counts

    def append(self, table: Table, df: DataFrame) -> int:
        return self.write(Append(table, df))[table]

    def replace(self, table: Table, df: DataFrame) -> int:
        return self.write(Replace(table, df))[table]

    def _has_own_folder(self, name: str) -> bool:
        return name in self._state["tables"].get(name, [])

    def _stage(self, writes: Sequence[Write], staging_dir: str) -> dict[Table, int]:
        def write_files(table: Table, df: DataFrame | None) -> int:
            if df is None:
                return 0
            observation = Observation()
            observed_df = df.select(*table.fields).observe(
                observation, *named_exprs(rows="count(*)")
            )
            observed_df.write.save(
                f"{staging_dir}/{table.name}",
                table.format,
                partitionBy=table.partition_by or None,
            )
            return observation.get["rows"]

        # Wrapping once per write gives each thread its own copy of the caller's job properties.
        wrap_target = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                write.table: pool.submit(
                    wrap_target(write_files), write.table, write.rows
                )
                for write in writes
            }
        return {table: future.result() for table, future in futures.items()}

    def _plan(self, write: Write, commit: dict) -> None:
        name = write.table.name
        tables = self._state["tables"]
        if isinstance(write, Replace):
            commit["retired"] += [name] if self._has_own_folder(name) else []
            tables[name] = []
        if write.rows is not None:
            commit["staged"].append(name)
            tables[name] = list(dict.fromkeys([*tables.get(name, []), name]))
        self._state["notes"] |= write.notes

    def _save(self) -> None:
        next_state_file = self._home / _NEXT_STATE_FILE
        next_state_file.write_text(json.dumps(self._state, indent=1))
        next_state_file.become(self._home / _STATE_FILE)

    def _move_into_place(
        self, folder: str, retired: list[str], staged: list[str]
    ) -> None:
        """Archive replaced tables and publish staged files. Idempotent, so a commit can resume at any point."""
        for name in retired:
            if not (archive_dir := self._home / f"_replaced/{folder}/{name}").exists():
                (self._home / name).move_to(archive_dir)
        for name in staged:
            staged_dir = self._home / f"_staging/{folder}/{name}"
            table_dir = self._home / name
            if not table_dir.exists():
                staged_dir.move_to(table_dir)
            elif staged_dir.exists():
                for file in staged_dir.data_files():
                    (staged_dir / file).move_to(table_dir / file)
