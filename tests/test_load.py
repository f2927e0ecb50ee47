"""Tests for bulk load writes, preservation of existing rows and failure recovery."""

from pathlib import Path

import pytest

from cardlake.errors import InputError, SettingsError
from cardlake.plans import load
from cardlake.plans.freshness import FRESHNESS
from cardlake.plans.loader import LoaderSettings, run_loader
from cardlake.queries.dataset import Dataset
from cardlake.sources.dumps import write_dump
from cardlake.sources.store import Store
from cardlake.tables import (
    API_RESPONSES,
    CARDS,
    CATALOG_TABLES,
    FACES,
    LINKS,
    LOOKUPS,
    SETS,
    TYPE_LINES,
)
from tests.builders import (
    make_card,
    feed,
    populate_store,
    make_df,
    make_page,
    make_response,
    make_set_entry,
    make_small_warehouse,
)
from tests.compare import rows


def collect_catalog_rows(warehouse):
    tables = (*CATALOG_TABLES, load.REJECTED_CARDS, load.REJECTED_SETS)
    return {table.name: rows(warehouse.read(table)) for table in tables}


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    warehouse = dataset.warehouse_copy()
    load.load_feed(warehouse, dataset.feed)
    return dataset, warehouse, collect_catalog_rows(warehouse)


def test_load_preserves_existing_rows(loaded):
    dataset, warehouse, _ = loaded
    for table in CATALOG_TABLES:
        assert dataset.read(table).exceptAll(warehouse.read(table)).isEmpty()


def test_reload_is_idempotent_and_keeps_freshness_timestamp(loaded):
    dataset, warehouse, first_load_rows = loaded
    freshness_rows = rows(warehouse.read(FRESHNESS))
    report = load.load_feed(warehouse, dataset.feed)
    assert report.added.total() == 0 and not report.stamped
    assert collect_catalog_rows(warehouse) == first_load_rows
    assert (
        len(freshness_rows) == 1 and rows(warehouse.read(FRESHNESS)) == freshness_rows
    )


@pytest.mark.parametrize("step", ["names", "sets", "cards", "children"])
def test_restarted_load_matches_uninterrupted_load(spark, loaded, step):
    dataset, _, expected = loaded
    interrupted_store = dataset.warehouse_copy()
    load.load_feed(interrupted_store, dataset.feed, stop_after=step)
    assert not interrupted_store.folders(FRESHNESS)
    restarted_store = Store(spark, interrupted_store.root)
    assert load.load_feed(restarted_store, dataset.feed).stamped
    assert collect_catalog_rows(restarted_store) == expected


def test_rejected_rows_stay_quarantined_until_loaded(store):
    report = load.load_feed(
        store,
        feed(
            *(
                make_card("ok"),
                make_card(None),
                make_card("r", rarity=None),
                make_card("l", layout=None),
            ),
            *(
                make_card("n", set_code=None),
                make_card("t", set_code="bbb", set_type=None),
            ),
        ),
    )
    assert (
        report.added["cards"],
        report.rejected["cards"],
        report.rejected["sets"],
    ) == (1, 5, 2)
    assert rows(store.read(load.REJECTED_SETS), "shorthand", "reason") == [
        (None, "no_code"),
        ("bbb", "no_set_type"),
    ]
    still_rejected = [
        (None, "no_id"),
        ("l", "no_layout"),
        ("n", "no_set"),
        ("r", "no_rarity"),
    ]
    assert rows(store.read(load.REJECTED_CARDS), "source_id", "reason") == [
        *still_rejected,
        ("t", "unknown_set"),
    ]

    load.load_feed(store, feed(make_card("t", set_code="bbb")))
    assert (
        rows(store.read(load.REJECTED_CARDS), "source_id", "reason") == still_rejected
    )
    assert rows(store.read(CARDS), "id", "source_id") == [(1, "ok"), (2, "t")]


def test_reloading_edited_card_only_adds_links(store):
    link = {"object": "related_card", "component": None, "id": "z"}
    load.load_feed(
        store,
        feed(make_card("a", card_faces=[{"name": "Front"}], all_parts=[link, link])),
    )
    faces = [{}, {"name": "Back"}]
    links = [link | {"id": "y"}]
    edited_card = make_card(
        "a", name="New", type_line="Relic Relic", card_faces=faces, all_parts=links
    )
    report = load.load_feed(store, feed(edited_card))
    assert +report.added == {"links": 1}
    assert rows(store.read(LINKS), "related_card") == [("y",), ("z",)]
    assert rows(store.read(CARDS), "name") == [("Card a",)]


def test_new_card_does_not_reuse_id_referenced_by_orphaned_rows(store):
    populate_store(
        make_small_warehouse(store), {FACES: [{"card_id": 21, "face_index": 1}]}
    )
    load.load_feed(store, feed(make_card("new")))
    assert rows(store.read(CARDS).filter("source_id = 'new'"), "id") == [(22,)]
    assert rows(store.read(TYPE_LINES), "card_id") == [(22,)]


def test_resolve_card_keys_picks_highest_key_and_raises_on_unresolved_when_strict(
    store,
):
    lookup_rows = [
        (1, "rarity", "common"),
        (5, "rarity", "common"),
        (2, "layout", "normal"),
        (9, "layout", "rare"),
    ]
    lookups = make_df(LOOKUPS, lookup_rows)
    sets = make_small_warehouse(store).read(SETS)
    valid_df = feed(make_card("a"))
    unmatched_df = feed(make_card("b", rarity="rare"))
    assert rows(
        load.resolve_card_keys(valid_df, lookups, sets, strict=True),
        "rarity_id",
        "layout_id",
    ) == [(5, 2)]
    assert rows(
        load.resolve_card_keys(unmatched_df, lookups, sets), "rarity_id", "unresolved"
    ) == [(None, "rarity")]
    with pytest.raises(InputError, match="rarity"):
        load.resolve_card_keys(unmatched_df, lookups, sets, strict=True)


def test_upsert_updates_attributes_and_preserves_keys(store):
    documents = feed(make_card("x", name="Corrected", rarity="rare"), make_card("new"))
    report = load.upsert_cards(make_small_warehouse(store), documents)
    assert (report.added["cards"], report.updated["cards"]) == (1, 1)
    assert rows(store.read(CARDS), "id", "name", "collector_number", "rarity_id") == [
        (10, "Corrected", None, 2),
        (20, None, "8", 2),
        (21, "Card new", None, 2),
    ]
    files_before = store.read(CARDS).inputFiles()
    assert not load.upsert_cards(store, documents).stamped
    assert store.read(CARDS).inputFiles() == files_before


@pytest.mark.parametrize(
    "given",
    [
        {"strategy": "FTP"},
        {"strategy": "LOCAL"},
        {"strategy": "API"},
        {"strategy": "DOWNLOAD", "delivery": "d"},
    ],
)
def test_invalid_loader_settings_raise(given):
    with pytest.raises(SettingsError):
        LoaderSettings(warehouse="w", **given)


@pytest.mark.parametrize("strategy", ["LOCAL", "DOWNLOAD", "API"])
def test_missing_source_raises_before_any_write(spark, tmp_path, strategy):
    paths = {
        name: str(tmp_path / name)
        for name in ("warehouse", "snapshot", "delivery", "responses")
    }
    with pytest.raises(InputError):
        run_loader(spark, LoaderSettings(strategy, **paths))
    assert not any(Path(tmp_path).iterdir())


def test_local_and_download_strategies_load_same_data(spark, tmp_path):
    dump = str(tmp_path / "dump")
    snapshot = str(tmp_path / "snapshot")
    write_dump(
        feed(
            make_card("a", card_faces=[{"name": "Front"}]), make_card("b", rarity=None)
        ),
        dump,
    )
    configs = [
        LoaderSettings("DOWNLOAD", str(tmp_path / "one"), snapshot, delivery=dump),
        LoaderSettings("LOCAL", str(tmp_path / "two"), snapshot),
        LoaderSettings("LOCAL", str(tmp_path / "three"), dump),
    ]
    download_result, *local_results = [
        (
            run_loader(spark, config),
            collect_catalog_rows(Store(spark, config.warehouse)),
        )
        for config in configs
    ]
    assert download_result[0].added["faces"] == 1
    assert local_results == [download_result, download_result]


def test_api_load_reads_responses_from_multiple_directories(spark, store, tmp_path):
    responses = [
        make_response(1, {"data": [make_set_entry("bbb", 1)]}),
        make_page(2, "bbb", "bbb/1", [make_card("b1", "bbb")]),
    ]
    response_dirs = [str(tmp_path / name) for name in ("lists", "pages")]
    for row, response_dir in zip(responses, response_dirs, strict=True):
        make_df(API_RESPONSES, [row]).write.parquet(response_dir)
    run_loader(spark, LoaderSettings("API", store.root, responses=response_dirs))
    assert rows(store.refresh().read(CARDS), "source_id") == [("b1",)]
