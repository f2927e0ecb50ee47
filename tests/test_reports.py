"""Tests for collection, catalog and activity reports against hand-computed results."""

from datetime import date
from decimal import Decimal

from cardlake.plans.changes import validate_request_log
from cardlake.reports import activity, catalog, collections
from cardlake.tables import (
    ACCOUNTS,
    CARDS,
    COLLECTION_REQUESTS,
    FACES,
    HOLDINGS,
    LINKS,
    SETS,
)
from tests.builders import (
    make_card,
    feed,
    make_df,
    make_request,
    make_small_warehouse,
    make_stored_card,
)
from tests.compare import rows

MINUTES_PER_DAY = 24 * 60


def create_cards_df(source_ids):
    return make_df(
        CARDS,
        [
            make_stored_card(card_id, source_id)
            for card_id, source_id in enumerate(source_ids, 1)
        ],
    )


def test_want_list_requires_80_percent_set_completion_and_breaks_ties_by_lowest_seller_id():
    buyer_holdings = [(1, 1, 1), (1, 2, 1), (1, 3, 1), (1, 4, 9), (1, 5, 0)]
    other_holdings = [(2, 1, 1), (2, 2, 1), (2, 5, 3), (3, 5, 3), (4, 5, 2), (5, 5, 1)]
    offers = collections.want_list_offers(
        make_df(HOLDINGS, buyer_holdings + other_holdings), create_cards_df("abcde")
    )
    assert rows(offers) == [(1, 5, 1, 3, 5, 2)]


def test_missing_tokens_counts_each_referencing_card_once():
    links = [(1, None, "token", name) for name in ("t", "t", "a", "unstored")]
    links += [(2, None, "token", "t"), (2, None, "combo_piece", "a")]
    holdings = make_df(
        HOLDINGS, [(7, 1, 4), (7, 2, 1), (7, 3, 0), (8, 1, 0), (8, 2, 1), (8, 3, 1)]
    )
    missing = collections.missing_tokens(
        holdings, create_cards_df("abt"), make_df(LINKS, links)
    )
    assert rows(missing) == [(7, "t", 3, 2), (7, "unstored", None, 1)]


def test_collection_value_sums_only_priced_copies():
    documents = feed(
        *[
            make_card(name, prices={"usd": usd})
            for name, usd in {"a": "0.10", "b": "2.5", "c": "?"}.items()
        ]
    )
    holdings = make_df(
        HOLDINGS, [(1, 1, 30), (1, 2, 1), (1, 3, 5), (2, 2, -1), (2, 4, 1)]
    )
    values = collections.collection_value(holdings, create_cards_df("abcd"), documents)
    assert rows(values) == [
        (1, 3, 1, Decimal("5.50"), 2),
        (2, 1, 1, Decimal("0.00"), None),
    ]


def test_reprints_are_ordered_by_release_date():
    release_dates = {1: date(2020, 3, 1), 2: date(2020, 1, 1)}
    sets = make_df(
        SETS,
        [
            {"id": set_id, "release_date": release_date}
            for set_id, release_date in release_dates.items()
        ],
    )
    printings = [
        make_stored_card(1, "new", oracle_id="o", rarity_id=9),
        make_stored_card(2, "old", oracle_id="o", card_set_id=2),
    ]
    history = catalog.reprint_history(
        make_df(CARDS, printings), sets, make_df(FACES, [])
    )
    assert rows(history) == [
        ("new", "o", release_dates[1], 2, 2, 60, True),
        ("old", "o", release_dates[2], 1, 2, None, False),
    ]


def test_late_arriving_request_is_bucketed_by_event_month(store):
    make_small_warehouse(store)
    requests = [
        make_request(1, 1, ("aaa", "x", 5), minute=70 * MINUTES_PER_DAY),
        make_request(2, 1, ("aaa", "y", 1), minute=31 * MINUTES_PER_DAY - 1),
    ]
    request_log = make_df(
        COLLECTION_REQUESTS, [*requests, make_request(3, 2, ("aaa", "unknown", 9))]
    )
    validated = validate_request_log(
        request_log, *map(store.read, (CARDS, SETS, ACCOUNTS))
    )
    sizes = activity.monthly_collection_size(
        validated, store.read(HOLDINGS), store.read(ACCOUNTS)
    )
    assert rows(sizes, "user_id", "month(month)", "net_change", "closing_copies") == [
        *[(1, 1, 1, 3), (1, 2, 0, 3), (1, 3, 5, 8)],
        *[(2, month, 0, 0) for month in (1, 2, 3)],
    ]


def test_retention_is_computed_per_monthly_cohort(store):
    visits = [(1, 0), (1, 1), (2, 30), (2, 59), (9, 0)]
    request_log = make_df(
        COLLECTION_REQUESTS,
        [
            make_request(n, user_id, minute=day * MINUTES_PER_DAY)
            for n, (user_id, day) in enumerate(visits)
        ],
    )
    retention = activity.collector_retention(
        request_log, make_small_warehouse(store).read(ACCOUNTS)
    )
    assert rows(retention) == [
        (date(2025, 1, 1), 0, 2, 2, 1.0),
        (date(2025, 1, 1), 2, 1, 2, 0.5),
    ]
