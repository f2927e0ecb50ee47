"""Tests for the table store and scratch storage."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cardlake.errors import SettingsError
from cardlake.sources.files import Location
from cardlake.sources.running import MergeOnReadTable
from cardlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
)
from cardlake.sources.store import Append, Replace, Store
from cardlake.tables import Table
from tests.builders import make_df
from tests.compare import rows

LEFT_TABLE = Table("left", {"key": "string", "n": "bigint"})
RIGHT_TABLE = Table("right", LEFT_TABLE.fields)


def test_append_matches_columns_by_name(spark, store):
    store.append(LEFT_TABLE, make_df(LEFT_TABLE, [("a", 1)]))
    store.append(LEFT_TABLE, make_df("helper int, n bigint, key string", [(0, 2, "b")]))
    assert rows(Store(spark, store.root).read(LEFT_TABLE)) == [("a", 1), ("b", 2)]
    assert rows(store.read(RIGHT_TABLE)) == []


def test_direct_parquet_read_returns_exactly_the_current_rows(spark, store):
    for i in range(3):
        store.append(LEFT_TABLE, make_df(LEFT_TABLE, [("a", i)]))
        store.replace(
            LEFT_TABLE, store.read(LEFT_TABLE).selectExpr("key", "n + 10 AS n")
        )
    assert rows(spark.read.parquet(f"{store.root}/left")) == [
        ("a", 12),
        ("a", 21),
        ("a", 30),
    ]


def test_metadata_does_not_grow_with_writes(store):
    metadata_sizes = set()
    for _ in range(4):
        store.append(LEFT_TABLE, make_df(LEFT_TABLE, [("a", 1)]))
        metadata_sizes.add(
            sum(path.stat().st_size for path in Path(store.root).rglob("*.json"))
        )
    assert len(metadata_sizes) == 1 and not any(Path(store.root, "_staging").iterdir())


def test_failed_write_commits_no_tables(store):
    store.append(LEFT_TABLE, make_df(LEFT_TABLE, [("a", 1)]))
    failing_df = store.read(LEFT_TABLE).selectExpr(
        "key", "bigint(raise_error('stopped')) AS n"
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        store.write(
            Append(RIGHT_TABLE, make_df(RIGHT_TABLE, [("b", 2)])),
            Replace(LEFT_TABLE, failing_df),
        )
    assert rows(store.refresh().read(LEFT_TABLE)) == [("a", 1)]
    assert rows(store.read(RIGHT_TABLE)) == []


@pytest.mark.parametrize("moves_done", range(3))
def test_interrupted_commit_is_completed_on_reopen(
    spark, store, monkeypatch, moves_done
):
    store.write(
        Append(LEFT_TABLE, make_df(LEFT_TABLE, [("a", 1)])),
        Append(RIGHT_TABLE, make_df(RIGHT_TABLE, [("b", 1)])),
    )
    original_move_to = Location.move_to
    allowed_moves = iter(range(moves_done))

    def failing_move_to(source, target):
        if next(allowed_moves, None) is None:
            raise OSError("lost")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", failing_move_to)
        store.write(
            Replace(LEFT_TABLE, make_df(LEFT_TABLE, [("a", 2)])),
            Append(RIGHT_TABLE, make_df(RIGHT_TABLE, [("b", 2)]), {"seen": 2}),
        )
    reopened_store = Store(spark, store.root).refresh()
    assert (
        rows(reopened_store.read(LEFT_TABLE)),
        rows(reopened_store.read(RIGHT_TABLE)),
    ) == ([("a", 2)], [("b", 1), ("b", 2)])
    assert reopened_store.note("seen") == 2


def test_state_file_is_recovered_after_interrupted_rename(spark, store):
    store.append(LEFT_TABLE, make_df(LEFT_TABLE, [("a", 1)]))
    Location(spark, f"{store.root}/_state.json").move_to(
        Location(spark, f"{store.root}/_state.next.json")
    )
    Store(spark, store.root).append(LEFT_TABLE, make_df(LEFT_TABLE, [("b", 2)]))
    assert rows(store.refresh().read(LEFT_TABLE)) == [("a", 1), ("b", 2)]


def test_adopted_external_files_are_never_modified(store, tmp_path):
    make_df(LEFT_TABLE, [("a", 1)]).write.parquet(str(tmp_path / "given"))
    original_files = sorted((tmp_path / "given").iterdir())
    store.adopt({LEFT_TABLE.name: [str(tmp_path / "given")]}).append(
        LEFT_TABLE, make_df(LEFT_TABLE, [("b", 2)])
    )
    assert (rows(store.read(LEFT_TABLE)), rows(store.read_own(LEFT_TABLE))) == (
        [("a", 1), ("b", 2)],
        [("b", 2)],
    )
    with pytest.raises(SettingsError):
        store.adopt({LEFT_TABLE.name: [str(tmp_path / "given")]})
    store.write(Replace(LEFT_TABLE))
    assert sorted((tmp_path / "given").iterdir()) == original_files


def test_merge_on_read_table_compacts_automatically(store):
    totals_table = MergeOnReadTable(
        LEFT_TABLE,
        ("key",),
        lambda df: df.groupBy("key").sum("n").toDF(*LEFT_TABLE.fields),
        max_pending=2,
    )
    for expected_total in range(1, 5):
        store.write(*totals_table.upsert(store, make_df(LEFT_TABLE, [("a", 1)])))
        assert rows(totals_table.read(store)) == [("a", expected_total)]
    assert rows(store.read(LEFT_TABLE)) == [("a", 3)]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scoped_result = materialize_with_metrics(spark.range(4), total="sum(id)")
        scoped_path = Path(scoped_result.rows.inputFiles()[0].removeprefix("file://"))
        assert (
            scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_path.exists()
        )
    assert (scoped_result.count, scoped_result.figures) == (4, {"total": 6})
    assert not scoped_path.exists()
    assert rows(unscoped_df) == [(0,), (1,)]
    unscoped_path = Path(unscoped_df.inputFiles()[0].removeprefix("file://"))
    release(unscoped_df)
    assert not unscoped_path.exists()
