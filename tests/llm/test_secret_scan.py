"""Tests for password guess-cost estimation and secret detection. All passwords and keys are synthetic."""

import hashlib
import random
import re
from functools import cache

import pyarrow.parquet as pq
import pytest

from cardlake.llm import queries
from cardlake.llm.guesses import (
    CHARACTER_COST,
    SEGMENT_PENALTY,
    find_min_cost_segments,
    estimate_guess_cost,
    match_patterns,
)
from cardlake.llm.secret_scan import (
    COMMON_WORDS,
    PATTERN_KINDS,
    find_secrets,
    rank_words,
    scan_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    make_df,
    prose,
    with_conflicting_columns,
)

WORD_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}


def find_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_credentials(text, spans=None):
    return [
        text[start:end]
        for kind, start, end, _ in spans or scan_text(text, WORD_RANKS)
        if kind == "credential"
    ]


@pytest.mark.parametrize(
    "password, parts",
    [
        ("Dragon24.12.1987", [("word", "Dragon"), ("date", "24.12.1987")]),
        ("p@ssw0rdasdfghjk", [("word", "p@ssw0rd"), ("walk", "asdfghjk")]),
        ("x9x9x9x9yeknom", [("repeat", "x9x9x9x9"), ("word", "yeknom")]),
        ("G#7vq2024", [("brute_force", "G#7vq"), ("date", "2024")]),
        ("", []),
    ],
)
def test_segments_password_by_pattern(password, parts):
    assert [
        (segment.pattern, password[segment.start : segment.end])
        for segment in find_min_cost_segments(password, WORD_RANKS)
    ] == parts


@pytest.mark.parametrize("seed", range(40))
def test_guess_cost_is_minimum_over_all_segmentations(seed):
    rng = random.Random(seed)
    password = "".join(
        rng.choices(
            ("my", "Pass", "word", "1999", "0", "qwer", "ty", "aaa", "x!", "é"), k=6
        )
    )
    segments_by_start = dict(match_patterns(password, WORD_RANKS))

    @cache
    def compute_min_cost(start):
        candidates = [
            (end, (end - start) * CHARACTER_COST)
            for end in range(start + 1, len(password) + 1)
        ]
        candidates += [
            (segment.end, segment.cost) for segment in segments_by_start.get(start, ())
        ]
        return min(
            (
                SEGMENT_PENALTY + cost + compute_min_cost(end)
                for end, cost in candidates
            ),
            default=-SEGMENT_PENALTY,
        )

    assert estimate_guess_cost(password, WORD_RANKS) == pytest.approx(
        compute_min_cost(0)
    )


@pytest.mark.parametrize(
    "text, values",
    [
        ("db_pwd = G#7vq!zT2, then", ["G#7vq!zT2"]),
        ('{"Passphrase": "k3 Vu!p 9qz"}', ["k3 Vu!p 9qz"]),
        ("My password is zK4$wq81.", ["zK4$wq81"]),
        (
            "postgres://ann:r7!Lq0zm@db.example/x --token Jd8wQ2pz",
            ["r7!Lq0zm", "Jd8wQ2pz"],
        ),
        (
            "password: changeme\nsecret=YourPasswordHere token=qwertyuiop The password is incorrect.",
            [],
        ),
        (
            "password=${DB_PASS_7} token: <insert-Zq8> api_key=os.environ['K'] G#7vq!zT2",
            [],
        ),
        ("password = " + "*" * 20_000, []),
    ],
)
def test_only_hard_to_guess_values_are_flagged_as_credentials(text, values):
    assert extract_credentials(text) == values


def test_fixed_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = (
        "ToKen",
        "api_key",
        "toKen",
        "ſecret",
        '"',
        " ",
        "=",
        ":",
        "AKIA",
        "ABCDEF12",
        "abcdef01",
        "é",
        "\n",
    )
    for text in ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]:
        assert [
            span[:3] for span in scan_text(text, WORD_RANKS) if span[0] in PATTERN_KINDS
        ] == find_pattern_spans(text)


def test_ignores_corpus_words_but_flags_frequently_duplicated_password(spark):
    prompt_text = "password: erforderlich"
    leaked_text = "password: zkwqhvmtrx"
    texts = [
        "Das ist erforderlich.",
        prompt_text,
        *[leaked_text] * 20,
        prose(random.Random(0), 50_000) + " 😀 " + leaked_text,
    ]
    results = collect_sorted(find_secrets(make_documents_df(spark, texts)))
    assert extract_credentials(prompt_text) and [
        span.kind for span in results[1].spans
    ] == ["assign"]
    assert all(
        extract_credentials(row.text, row.spans) == ["zkwqhvmtrx"] and row.spans
        for row in results[2:]
    )


def test_word_cost_uses_lowest_cost_dictionary_match():
    assert (
        estimate_guess_cost("drowssap", WORD_RANKS | {"drowssap": 90_000})
        == estimate_guess_cost("drowssap", WORD_RANKS)
        < 1
    )


@pytest.mark.parametrize(
    "room, expected", [(0, {}), (2, {"zz": 1}), (3, {"zz": 1, "xx": 3, "yy": 3})]
)
def test_words_are_ranked_by_document_frequency_with_max_rank_for_ties(
    spark, room, expected
):
    ranks = rank_words(
        make_documents_df(
            spark, ["zz yy xx once once once", "ZZ yy xx the", "zz 123 the"]
        ),
        len(WORD_RANKS) + room,
    )
    assert ranks == WORD_RANKS | {
        word: len(WORD_RANKS) + rank for word, rank in expected.items()
    }


def test_bounded_dictionary_gives_same_findings_as_full_vocabulary(spark):
    rng = random.Random(0)
    texts = [prose(rng, 200) + f"\npwd: {prose(rng, 1).lower()}" for _ in range(300)]
    docs = make_documents_df(spark, texts)
    all_word_ranks = rank_words(docs)
    results = collect_sorted(find_secrets(docs, min_guess_cost=3.2))
    expected = [
        [span[:3] for span in scan_text(text, all_word_ranks, 3.2)] for text in texts
    ]
    assert len(all_word_ranks) > 2 * 10**3.2 and 0 < sum(map(len, expected)) < len(
        texts
    )
    assert [[span[:3] for span in row.spans] for row in results] == expected


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(None, text) for text in EDGE_CASE_TEXTS * 2],
    )
    results = find_secrets(
        with_conflicting_columns(docs, "spans", "term", "copies")
    ).collect()
    assert [(row.spans, row.term) for row in results] == [([], "mine")] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_regexes(spark, tiny_dir):
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        collect_sorted(queries.secret_findings(spark, tiny_dir)), texts, strict=True
    ):
        spans = [":".join(map(str, span)) for span in find_pattern_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in PATTERN_KINDS
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))
