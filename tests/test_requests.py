"""Tests for parsing, validating and applying collection requests. The malformed payloads are synthetic."""

import json
import random
import re

import pytest

from cardlake.errors import SettingsError
from cardlake.plans import changes, holdings
from cardlake.plans.load import load_feed
from cardlake.tables import COLLECTION_REQUESTS, HOLDINGS
from tests.awkward import BAD_ENTRIES, BAD_PAYLOADS
from tests.builders import make_card, feed, make_df, make_request, make_small_warehouse
from tests.compare import rows


def create_requests_df(*requests):
    return make_df(COLLECTION_REQUESTS, list(requests))


def test_accepts_quoted_amounts_and_ignores_extra_keys():
    payload = ' {"note": [1], "ids": [["17", "\\u00e9", -0], ["", " a", "-007"], ["a", "b", 999999999]]} '
    items_df = changes.explode_change_items(
        changes.with_items(create_requests_df(make_request(1, None, payload=payload)))
    )
    assert rows(items_df, "item_no", "set_code", "card_ref", "amount") == [
        (1, "17", "é", 0),
        (2, "", " a", -7),
        (3, "a", "b", 999999999),
    ]


def test_one_invalid_entry_marks_whole_payload_malformed(store):
    payloads = BAD_PAYLOADS + [
        f'{{"ids": [["aaa", "x", 1], {entry}]}}' for entry in BAD_ENTRIES
    ]
    payloads += ['{"ids":[["a","b",1]]}' + ",0" * count + "]" for count in range(5)]
    holdings.stage_change_items(
        store,
        create_requests_df(
            *[
                make_request(request_id, 1, payload=payload)
                for request_id, payload in enumerate(payloads)
            ]
        ),
    )
    assert rows(store.read(holdings.CHANGE_ITEMS)) == []
    assert rows(
        store.read(holdings.MALFORMED_REQUESTS), "request_id", "payload"
    ) == list(enumerate(payloads))


def decode_payload_in_python(payload):
    try:
        document = json.loads(payload)
    except ValueError:
        return None
    entries = document.get("ids") if isinstance(document, dict) else None
    is_well_formed = isinstance(entries, list) and all(
        isinstance(entry, list)
        and [type(value) for value in entry] in ([str, str, int], [str, str, str])
        and re.fullmatch("-?[0-9]{1,9}", str(entry[2]))
        for entry in entries
    )
    return (
        [[set_code, card_ref, int(amount)] for set_code, card_ref, amount in entries]
        if is_well_formed
        else None
    )


def test_decoding_matches_python_reference_on_fuzzed_payloads():
    rng = random.Random(1)
    valid_payloads = [
        '{"ids":[["a","b",1],["7","é",-20]]}',
        '{"ids": [["a", "b", "3"]], "n": [0]}',
    ]
    fuzz_tokens = [*"{}[]\",:\\-+.019e \n\t'/", "", "", "null", "\\u0041", "99999999"]
    payloads = [json.dumps({"ids": [["aaa", "x", 1]] * 20_000})]
    for _ in range(20_000):
        text = rng.choice(valid_payloads)
        for offset in rng.sample(range(len(text) + 1), rng.randint(1, 2)):
            text = (
                text[:offset]
                + rng.choice(fuzz_tokens)
                + text[offset + rng.randint(0, 1) :]
            )
        payloads.append(text)
    decoded_df = changes.with_items(
        make_df("number int, payload string", list(enumerate(payloads)))
    )
    for _, payload, items in rows(decoded_df):
        assert (
            items
            and [
                [set_code, card_ref, int(amount)]
                for set_code, card_ref, amount in items
            ]
        ) == decode_payload_in_python(payload), payload


def test_requests_are_applied_atomically_and_idempotently(store):
    repeated_card_request = make_request(
        1, 1, ("aaa", "x", -2), ("aaa", "x", -1), ("aaa", "y", 0)
    )
    unknown_card_request = make_request(3, 1, ("aaa", "x", 5), ("AAA", "y", 5))
    malformed_requests = [
        make_request(4, 9, payload="{"),
        make_request(5, 2, payload="{"),
    ]
    requests_df = create_requests_df(
        repeated_card_request,
        repeated_card_request,
        make_request(2, 2),
        unknown_card_request,
        *malformed_requests,
    )

    status_counts = holdings.update_collections(
        make_small_warehouse(store), requests_df
    )
    assert status_counts == {
        "accepted": 2,
        "unknown_card": 1,
        "unknown_user": 1,
        "malformed": 1,
    }
    assert not any(holdings.update_collections(store, requests_df).values())
    assert rows(store.read(HOLDINGS)) == [(1, 10, -1), (1, 20, 0)]
    assert rows(
        store.read(holdings.REQUEST_STATUS),
        "request_id",
        "status",
        "n_items",
        "n_unknown",
    ) == [
        *[(1, "accepted", 3, 0), (2, "accepted", 0, 0), (3, "unknown_card", 2, 1)],
        *[(4, "unknown_user", None, None), (5, "malformed", None, None)],
    ]
    assert rows(
        store.read(holdings.REJECTED_REQUESTS), "request_id", "payload", "reason"
    ) == [
        (3, unknown_card_request["payload"], "unknown_card"),
        (4, "{", "unknown_user"),
        (5, "{", "malformed"),
    ]


def test_collector_number_must_match_exactly_one_card(store):
    load_feed(
        make_small_warehouse(store),
        feed(make_card("twin", collector_number="8")),
        stop_after="cards",
    )
    requests_df = create_requests_df(
        *[
            make_request(request_id, 2, ("aaa", card_ref, 1))
            for request_id, card_ref in enumerate(["007", "7", "8", "x"])
        ]
    )
    assert (
        holdings.update_collections(store, requests_df, "collector_number")[
            "unknown_card"
        ]
        == 3
    )
    assert rows(store.read(HOLDINGS)) == [(1, 10, 2), (2, 10, 1)]
    with pytest.raises(SettingsError):
        holdings.update_collections(store, requests_df, "name")


def test_replay_applies_newly_valid_requests_exactly_once(store):
    requests_df = create_requests_df(
        make_request(1, 1, ("aaa", "x", 1), ("aaa", "new", 4)),
        make_request(2, 1, ("aaa", "new", 1), ("aaa", "never", 1)),
    )
    holdings.update_collections(make_small_warehouse(store), requests_df)
    load_feed(store, feed(make_card("new")), stop_after="cards")
    assert [holdings.replay_rejected(store)["accepted"] for _ in range(2)] == [1, 0]
    holdings.update_collections(store, requests_df)
    assert rows(holdings.CURRENT_HOLDINGS.read(store)) == [(1, 10, 3), (1, 21, 4)]
    assert rows(store.read(holdings.REJECTED_REQUESTS), "request_id") == [(2,)]
    assert rows(holdings.current_statuses(store), "status", "n_unknown") == [
        ("accepted", 0),
        ("unknown_card", 1),
    ]
