"""Tests for load scan and shuffle volume, and for edge-case rows across the three load paths."""

import pytest

from cardlake.plans.ids import get_max_used_id
from cardlake.plans.load import REJECTED_CARDS, REJECTED_SETS, load_feed
from cardlake.tables import (
    API_RESPONSES,
    CARD_FEED,
    CARDS,
    FACES,
    HOLDINGS,
    LINKS,
    SETS,
    TYPE_LINES,
)
from tests.builders import (
    make_card,
    feed,
    populate_store,
    make_small_warehouse,
    make_stored_card,
)
from tests.compare import rows, track_scanned_rows, track_shuffled_rows


def by_bulk_load(store, documents):
    load_feed(store, feed(*documents))


def create_warehouse_with_cards(store, n_cards):
    return populate_store(
        make_small_warehouse(store),
        {CARDS: [make_stored_card(i, f"c{i}") for i in range(n_cards)]},
    )


@pytest.mark.parametrize("load", [by_bulk_load])
def test_documents_are_shuffled_once_for_cards_and_child_tables(
    spark, store, settings, load
):
    n_cards = 1000
    create_warehouse_with_cards(store, n_cards)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with track_shuffled_rows(spark) as shuffle_counts:
        load(
            store,
            [
                make_card("new"),
                *[make_card(f"c{i}", type_line=None) for i in range(n_cards)],
            ],
        )
    assert rows(store.read(TYPE_LINES), "card_id") == [(n_cards,)]
    assert sum(shuffle_counts) < 4 * n_cards


def test_max_used_id_does_not_scan_rows_referencing_existing_ids(spark, store):
    populate_store(
        make_small_warehouse(store),
        {
            HOLDINGS: [
                (user_id, card_id, 1) for user_id in range(500) for card_id in (10, 20)
            ]
        },
    )
    with track_scanned_rows(spark) as scan_counts:
        assert get_max_used_id(store, CARDS) == 20
    assert sum(scan_counts) == 2


@pytest.mark.parametrize(
    ("stored", "pointers", "expected"),
    [
        ([], [], 0),
        ([None], [None], 0),
        ([], [None, -3, -4], -3),
        ([-5], [-7], -5),
        ([0], [-1], 0),
        ([5, 5, None], [5, None, 2], 5),
        ([5], [2, 6, 2**40, 2**40, None], 2**40),
    ],
)
def test_max_used_id_includes_orphaned_foreign_keys_and_ignores_nulls(
    store, stored, pointers, expected
):
    populate_store(
        store,
        {
            CARDS: [{"id": key} for key in stored],
            LINKS: [{"card_id": key} for key in pointers],
        },
    )
    assert get_max_used_id(store, CARDS) == expected
