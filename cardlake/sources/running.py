"""Merge-on-read tables maintained by streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardlake.operators.diff import find_rows_with_new_keys
from cardlake.operators.joins import matching
from cardlake.sources.store import Append, Replace, Store, Write
from cardlake.tables import Table


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that supports frequent upserts without a full rewrite for each.

    Deltas are appended to the ``pending`` table. ``combine`` merges them with the rows of the base
    table (``settled``) that have the same ``key``, which must be non-null; all other base rows are
    scanned but not shuffled. Once ``max_pending`` deltas have accumulated, the next upsert compacts
    them into the base table.
    """

    settled: Table
    key: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame]
    max_pending: int = 24

    @property
    def pending(self) -> Table:
        return Table(f"{self.settled.name}_pending", self.settled.fields)

    def read(
        self, store: Store, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows.

        ``key_filter`` can select a small set of keys before the merge. It must keep all rows of those keys.
        """
        base_df = store.read(self.settled)
        if not store.folders(self.pending):
            return key_filter(base_df) if key_filter else base_df
        delta_df = store.read(self.pending)
        return (
            self.combine(key_filter(base_df.unionByName(delta_df)))
            if key_filter
            else self._merge(base_df, delta_df)
        )

    def upsert(self, store: Store, delta_df: DataFrame) -> list[Write]:
        """Return the writes that upsert a delta: a cheap append, or a compaction once ``max_pending`` is reached."""
        n_pending = store.note(self.pending.name, 0)
        if n_pending < self.max_pending:
            return [Append(self.pending, delta_df, {self.pending.name: n_pending + 1})]
        return self.settle(store, delta_df)

    def settle(self, store: Store, delta_df: DataFrame) -> list[Write]:
        """Return the writes that compact the pending deltas and ``delta_df`` into the base table."""
        all_deltas_df = store.read(self.pending).unionByName(
            delta_df.select(*self.settled.fields)
        )
        merged_df = self._merge(store.read(self.settled), all_deltas_df)
        return [
            Replace(self.settled, merged_df),
            Replace(self.pending, notes={self.pending.name: 0}),
        ]

    def _merge(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        upserted_df = self.combine(
            matching(base_df, delta_df, self.key).unionByName(delta_df)
        )
        return (
            find_rows_with_new_keys(base_df, delta_df, self.key)
            .unionByName(upserted_df)
            .select(*self.settled.fields)
        )
