"""Tests for exports to files and to a SQL database."""

import pytest

from cardlake.functions.payloads import entry_columns
from cardlake.plans import changes, exports
from cardlake.queries.dataset import Dataset
from cardlake.sources.store import Store
from cardlake.tables import CARDS, SETS
from tests.builders import make_small_warehouse
from tests.compare import rows


def test_exported_payloads_round_trip_to_holdings(spark, awkward_dir, many_partitions):
    dataset = Dataset(spark, awkward_dir)
    payloads = exports.build_collection_payloads(
        dataset.holdings, dataset.cards, dataset.sets, batch_size=4
    )
    card_lookup = changes.build_card_lookup(dataset.cards, dataset.sets)
    entries = changes.with_items(payloads).selectExpr(
        "user_id", "explode(items) AS entry"
    )
    decoded = entries.selectExpr("user_id", *entry_columns("entry")).join(
        card_lookup, ["set_code", "card_ref"]
    )
    expected = dataset.holdings.filter("quantity <> 0").join(card_lookup, "card_id")
    assert rows(decoded, "user_id", "card_id", "amount") == rows(
        expected, "user_id", "card_id", "quantity"
    )
    assert rows(payloads, "max(n_items)") == [(4,)]


def test_catalog_export_overwrites_and_is_readable_by_set_type(
    spark, awkward_dir, store
):
    dataset = Dataset(spark, awkward_dir)
    for _ in range(2):
        exports.export_catalog(dataset.warehouse_copy(), store)
    all_rows = rows(exports.read_exported_catalog(store), "set_type", "card_id")
    assert len(all_rows) == dataset.cards.count()
    for set_type in {name for name, _ in all_rows} - {None}:
        filtered_df = exports.read_exported_catalog(store, set_type)
        assert rows(filtered_df, "set_type", "card_id") == [
            row for row in all_rows if row[0] == set_type
        ]


def test_repeated_document_export_leaves_one_line_per_card(spark, store, tmp_path):
    target = Store(spark, str(tmp_path / "exports"))
    make_small_warehouse(store)
    for _ in range(2):
        exports.export_documents(store, target)
    assert (
        spark.read.text(
            f"{target.root}/card_documents", recursiveFileLookup=True
        ).count()
        == 2
    )
