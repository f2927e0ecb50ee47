"""Tests for parsing saved API responses and syncing from them. The malformed response bodies are synthetic."""

import json
import random

import pytest
from cardlake.reports import crawls
from cardlake.reports.drift import stale_sets
from cardlake.sources import responses as saved
from cardlake.tables import API_RESPONSES, CARDS, SETS, TYPE_LINES
from tests.builders import (
    make_card,
    make_df,
    make_page,
    make_response,
    make_set_entry,
    make_small_warehouse,
)
from tests.compare import rows


def responses(*response_rows):
    return make_df(API_RESPONSES, list(response_rows))


def catalog(*entries):
    return saved.build_set_catalog(
        saved.parse_set_lists(responses(make_response(1, {"data": entries})))
    )


def test_invalid_responses_are_tagged_with_failure_reason():
    responses_df = responses(
        make_response(1, None, status_code=None),
        make_response(2, {"data": []}, status_code=503),
        make_response(3, '{"data": [{"id": "a"}'),
        make_response(4, {"data": {"id": "a"}}),
        make_response(5, {"data": []}),
        make_response(6, {"data": [7, {"id": "a", "card_count": "many"}]}),
    )
    assert rows(
        saved.parse_set_lists(responses_df), "response_id", "reason", "array_size(data)"
    ) == [
        *[
            (1, "no_answer", None),
            (2, "error_status", None),
            (3, "not_json", None),
            (4, "no_data", None),
        ],
        *[(5, None, 0), (6, None, 2)],
    ]


def test_injected_suffix_or_string_encoded_document_yields_no_card():
    injected_body = '{"data": [{"id": "a"}]},0,0,0]'
    string_encoded_body = {"data": ['{"id": "ghost"}', {"id": "real"}]}
    pages_df = saved.parse_card_pages(
        responses(
            make_response(1, injected_body, "aaa"),
            make_response(2, string_encoded_body, "aaa"),
        )
    )
    assert rows(pages_df, "response_id", "reason") == [(1, "not_json"), (2, None)]
    assert rows(saved.explode_documents(pages_df), "id", "position") == [("real", 1)]


def test_parsing_matches_python_reference_on_fuzzed_bodies():
    def parse_ids_in_python(body):
        try:
            data = json.loads(body)["data"]
        except (ValueError, KeyError, TypeError):
            return None
        return (
            [entry.get("id") if isinstance(entry, dict) else None for entry in data]
            if type(data) is list
            else None
        )

    rng = random.Random(1)
    values = [
        None,
        1,
        "",
        "x",
        True,
        [],
        {},
        ["x", {"id": "in"}],
        [{"cmc": []}],
        {"id": "in"},
    ]
    bodies = []
    for _ in range(5000):
        fields = {
            name: rng.choice(values)
            for name in rng.sample(["cmc", "card_faces", "image_uris", "name"], 2)
        }
        entries = [
            rng.choice([{"id": "a"} | fields, fields | {"id": "b"}, rng.choice(values)])
            for _ in range(2)
        ]
        body = json.dumps(
            {
                "has_more": rng.choice(values),
                "data": rng.choice([entries, entries, rng.choice(values)]),
            }
        )
        bodies.append(body[: rng.randrange(len(body))] if rng.random() < 0.2 else body)
    pages_df = saved.parse_card_pages(
        responses(
            *[
                make_response(response_id, body, "aaa")
                for response_id, body in enumerate(bodies)
            ]
        )
    )
    for (_, ids), body in zip(
        rows(pages_df, "response_id", "data.id"), bodies, strict=True
    ):
        assert ids == parse_ids_in_python(body), body


def test_catalog_keeps_latest_set_entry_without_merging_fields():
    newer_entries = [
        make_set_entry("aaa", 5),
        {"id": "set-aaa", "released_at": "2021-02-29", "card_count": "6"},
    ]
    responses_df = responses(
        make_response(2, {"data": newer_entries}),
        make_response(1, {"data": [make_set_entry("aaa", 4), {"code": "no-id"}]}),
    )
    assert rows(saved.build_set_catalog(saved.parse_set_lists(responses_df))) == [
        ("set-aaa", *[None] * 7)
    ]


@pytest.mark.parametrize(
    ("code", "card_count", "expected"),
    [
        ("aaa", 1, [(2,)]),
        ("aaa", 2, []),
        ("aaa", 3, [(2,)]),
        ("aaa", 0, []),
        ("aaa", None, []),
        ("new", 1, [(None,)]),
    ],
)
def test_set_is_stale_when_card_counts_differ(store, code, card_count, expected):
    make_small_warehouse(store)
    stale_df = stale_sets(
        catalog(make_set_entry(code, card_count)), store.read(SETS), store.read(CARDS)
    )
    assert rows(stale_df, "db_count") == expected


def test_page_chain_traversal_reports_all_four_outcomes():
    long_chain = [
        make_page(
            100 + n,
            "long",
            f"long/{n}",
            [make_card("a")],
            f"long/{n + 1}" if n < 300 else None,
        )
        for n in range(1, 301)
    ]
    responses_df = responses(
        *long_chain,
        *(
            make_page(1, "loop", "loop/1", [], "loop/2"),
            make_page(2, "loop", "loop/2", [make_card("a"), make_card("a")], "loop/2"),
        ),
        *(
            make_page(3, "cut", "cut/1", []),
            make_page(4, "cut", "cut/1", [make_card("a")], "cut/2"),
            make_page(5, "none", "none/2", []),
        ),
    )
    sets_df = catalog(
        *[make_set_entry(code, 1) for code in ("long", "loop", "cut", "none")]
    )
    assert rows(
        crawls.walk_page_chains(sets_df, responses_df),
        "code",
        "outcome",
        "n_pages",
        "n_documents",
    ) == [
        ("cut", "broken", 1, 1),
        ("long", "complete", 300, 300),
        ("loop", "loop", 2, 2),
        ("none", "not_saved", 0, 0),
    ]


def test_reverting_to_earlier_values_creates_new_version(many_partitions):
    names = ["A"] * 20 + [None] * 3 + ["A"] * 9
    responses_df = responses(
        *[
            make_page(hour, "aaa", "aaa/1", [make_card("x", name=name)])
            for hour, name in enumerate(names)
        ]
    )
    valid_hours_expr = "(unix_seconds(valid_to) - unix_seconds(valid_from)) div 3600"
    assert rows(
        crawls.card_version_history(responses_df),
        "version_no",
        "name",
        "n_seen",
        valid_hours_expr,
    ) == [
        (1, "A", 20, 20),
        (2, None, 3, 3),
        (3, "A", 9, None),
    ]
