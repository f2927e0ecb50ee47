"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq

from cardlake.llm import queries
from cardlake.llm.identifiers import KINDS, find_identifiers
from cardlake.llm.pii import PrivacyPolicy, find_personal_data, sanitise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    make_df,
    prose,
    with_conflicting_columns,
)


def plain_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifiers_match_reference_regexes():
    rng = random.Random(0)
    fragments = (
        "a",
        "_",
        "@",
        "b.c",
        "@b.c",
        ".",
        "1.",
        "255.",
        "256",
        "007",
        " ",
        "-",
        "+1",
        "(",
        "4242424242424242",
        "é",
    )
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(20_000)]
    assert {span[0] for text in texts for span in plain_spans(text)} == set(KINDS)
    assert [[span[:3] for span in find_identifiers(text)] for text in texts] == list(
        map(plain_spans, texts)
    )


def test_long_character_runs_do_not_cause_excessive_backtracking():
    assert (
        find_identifiers(
            "a" * 10**6 + " @ " + "1" * 10**6 + " x " + "9" * 10**4 + ".1.1.1"
        )
        == []
    )


def test_quasi_identifiers_match_brute_force(spark):
    rng = random.Random(0)
    policy = PrivacyPolicy(strictness=1.3, min_support=2)
    doc_entities = [rng.sample(range(12), rng.choice((0, 1, 1, 2))) for _ in range(70)]
    doc_terms = [
        {f"w{n}" for n in (*entities, *rng.sample(range(40), 3)) if rng.random() < 0.9}
        for entities in doc_entities
    ]
    corpus = list(zip(doc_entities, doc_terms)) + list(zip(doc_entities, doc_terms))[:6]
    distinct_docs = {(tuple(entities), frozenset(terms)) for entities, terms in corpus}
    entity_counts = Counter(
        entity for entities, _ in distinct_docs for entity in entities
    )
    term_counts = Counter(term for _, terms in distinct_docs for term in terms)
    pair_counts = Counter(
        pair for entities, terms in distinct_docs for pair in product(entities, terms)
    )

    def is_quasi_identifier(entity, term):
        pmi = math.log(
            pair_counts[entity, term]
            * len(distinct_docs)
            / (entity_counts[entity] * term_counts[term])
        )
        return (
            pair_counts[entity, term] >= 2
            and pmi >= -math.log(entity_counts[entity] / len(distinct_docs)) / 1.3
        )

    texts = [
        " ".join([*sorted(terms), *[f"p{n}@example.org 10.0.0.{n}" for n in entities]])
        for entities, terms in corpus
    ]
    results = collect_sorted(
        find_personal_data(make_documents_df(spark, texts), policy)
    )
    expected = [
        {
            term
            for entity, term in product(entities, terms)
            if is_quasi_identifier(entity, term)
        }
        for entities, terms in corpus
    ]
    assert any(expected)
    assert [
        {row.text[s.start : s.end] for s in row.spans if s.kind == "removed"}
        for row in results
    ] == expected


def test_redacts_low_support_names_and_preserves_incidental_words(spark):
    filler = "and so on " * 4
    cases = {
        "Ask Quillby at q@example.org soonish": "Ask [REDACTED] at [EMAIL] soonish",
        "Marrowby is at m@example.org": "[REDACTED] is at [EMAIL]",
        "ask fenwick at fenwick@example.org": "ask [REDACTED] at [EMAIL]",
        "Ask at 94117 or 10.0.0.1": "Ask at 94xxx or [IP]",
        f"See Faraway {filler}at f@example.org": f"See Faraway {filler}at [EMAIL]",
        "ask thistlow at t@example.org": "ask [REDACTED] at [EMAIL]",
        f"see thistlow {filler}at t@example.org": f"see [REDACTED] {filler}at [EMAIL]",
        f"Ask Oakum oddly {filler}at o@example.org": f"Ask [REDACTED] oddly {filler}at [EMAIL]",
        f"See Oakum oddly {filler}at o@example.org": f"See [REDACTED] oddly {filler}at [EMAIL]",
        "Ask Bigton at b@example.org": "Ask Bigton at [EMAIL]",
    }
    background_texts = [
        f"Ask or see Bigton {filler}as it is at 9420{i}" for i in range(5)
    ]
    assert [
        row.text
        for row in collect_sorted(
            sanitise(make_documents_df(spark, [*cases, *background_texts]))
        )
    ] == [*cases.values(), *background_texts]


def test_duplicate_texts_do_not_affect_redaction(spark):
    pii_texts = [f"{verb} Quillby at q@example.org" for verb in ("Ask", "See", "Call")]
    background_texts = [f"Ask or see or call at {i}" for i in range(20)]
    texts = [*pii_texts, "soonish at s@example.org", "Quillby", *background_texts]
    expected = [
        *[f"{verb} [REDACTED] at [EMAIL]" for verb in ("Ask", "See", "Call")],
        "soonish at [EMAIL]",
        *texts[4:],
    ]
    for duplicates in ([], texts[3:5] * 9):
        results = collect_sorted(
            sanitise(
                make_documents_df(spark, texts + duplicates),
                PrivacyPolicy(strictness=1.3),
            )
        )
        assert [row.text for row in results[: len(texts)]] == expected


def test_terms_are_minimally_generalised(spark):
    pii_texts = [
        f"{verb} Quillby in Tinyford 94117 at Q@example.org"
        for verb in ("Ask", "See", "Call")
    ]
    background_texts = [
        "Ask or see or call us in Bigton 94210 at noon",
        "Shops in Bigton 94333 open at nine",
    ] * 5
    policy = PrivacyPolicy(
        broader={
            "tinyford": "dale",
            "dale": "shire",
            "bigton": "shire",
            "shire": "bigton",
        }
    )
    texts = [
        row.text
        for row in collect_sorted(
            sanitise(make_documents_df(spark, pii_texts + background_texts), policy)
        )
    ]
    assert (
        texts
        == [
            f"{verb} [REDACTED] in shire 94xxx at [EMAIL]"
            for verb in ("Ask", "See", "Call")
        ]
        + background_texts
    )


def test_protected_terms_and_overlapping_spans_are_fully_redacted():
    policy = PrivacyPolicy(protected_terms=frozenset({"gout"}))
    assert (
        policy.rewrite("😀 Gout: +1 555 010 99 10.0.0.1@example.org.", None)[1]
        == "😀 [PROTECTED]: [PHONE][EMAIL]."
    )


def test_handles_edge_case_long_and_duplicate_rows_with_conflicting_columns(spark):
    long_text = prose(random.Random(0), 50_000)
    rows = [
        (doc_id, text, -1)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, long_text + " a@example.org"])
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string, n_chars bigint",
        rows + [(None, "at 10.0.0.1", None)] * 2,
    )
    docs = with_conflicting_columns(
        docs, "spans", "document", "digest", "terms", "entities"
    )
    result_df = sanitise(docs, length_column="n_chars")
    assert result_df.dtypes == docs.dtypes
    redacted_rows = [
        (long_text + " [EMAIL]", len(long_text) + 8),
        ("at [IP]", 7),
        ("at [IP]", 7),
    ]
    assert [(row.text, row.n_chars) for row in collect_sorted(result_df)] == [
        (text, -1) for text in EDGE_CASE_TEXTS
    ] + redacted_rows


def test_handles_empty_input(spark):
    assert (
        find_personal_data(
            with_conflicting_columns(make_documents_df(spark, []), "spans")
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference_regexes(spark, tiny_dir):
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        collect_sorted(queries.personal_data_findings(spark, tiny_dir)),
        texts,
        strict=True,
    ):
        spans = [":".join(map(str, span)) for span in plain_spans(text)]
        counts = [sum(span.startswith(kind) for span in spans) for kind in KINDS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )
