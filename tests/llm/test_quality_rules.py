"""Tests for line rules on handwritten examples and quality metrics against a pure-Python reference."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from cardlake.llm import queries
from cardlake.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    make_df,
    junk,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(("a ", "b\n", "a\r\n", "😀# "), (9, 3, 1, 1), k=size))
        for size in range(0, 90, 3)
    ]
    long_text = prose(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *[junk(rng, 50) for _ in range(8)],
        long_text + " " + long_text[:500],
        "a " * 50_000,
    ]
    results = collect_sorted(
        apply_quality_rules(make_documents_df(spark, texts)).select(
            "doc_id", *METRIC_COLUMNS
        )
    )
    assert [row[1:] for row in results] == list(map(brute_force, texts))


def test_failing_lines_are_removed_and_counted(spark):
    body = prose(random.Random(1), 120)
    navigation = ["Home | News | Shop", "» Read more", "Start > Games > Cards."]
    boilerplate = ["All Rights Reserved.", "This site uses cookies."]
    punctuation = ["a headline without a stop", "WIN!! BIG!! NOW!!"]
    valid_lines = ["", 'She said "yes."\r', "Is 3 > 2?", "We are open. Call 555 0100"]
    text = "\n".join([*navigation, body, *boilerplate, *punctuation, *valid_lines])
    (row,) = apply_quality_rules(make_documents_df(spark, [text])).collect()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (3, 2, 2)
    assert row.cleaned_text == "\n".join([body, *valid_lines])
    assert row.lost_share == len("".join(navigation + boilerplate + punctuation)) / len(
        text.replace("\n", "")
    )
    assert row.kept


def test_long_lines_are_filtered_by_boilerplate_ratio(spark):
    # These notices are synthetic.
    purposes = (
        "to remember your settings, to count visits and to show you offers that suit you, "
        * 2
    )
    notices = [
        f"We use cookies {purposes}and for nothing else. Thank you.",
        f"Version 2.0 of this tool {purposes}is Licensed Under the terms at example.org.",
    ]
    body = prose(random.Random(1), 120).replace("\n", " ")
    valid_lines = [
        f"{body} She read the privacy policy.",
        f'"I use cookies." {body[:-1].replace(".", ",")}.',
    ]
    text = "\n".join(notices + valid_lines)
    (row,) = apply_quality_rules(make_documents_df(spark, [text])).collect()
    assert min(map(len, notices + valid_lines)) > QualityRules().max_boilerplate_chars
    assert (row.n_boilerplate_lines, row.cleaned_text) == (2, "\n".join(valid_lines))
    assert row.lost_share == len("".join(notices)) / len("".join(notices + valid_lines))


def test_document_is_rejected_when_removed_fraction_exceeds_threshold(spark):
    sentence = " ".join(f"w{i}" for i in range(25)) + "."
    texts = [
        f"{sentence}\n{'x' * (len(sentence) + extra_chars)}" for extra_chars in (0, 1)
    ] + ["Too short.", None]
    assert [
        row.kept
        for row in collect_sorted(apply_quality_rules(make_documents_df(spark, texts)))
    ] == [True, False, False, False]


def test_rules_can_be_disabled(spark):
    rules = QualityRules(min_words=1, stock_phrases=(), menu_labels=())
    assert (
        apply_quality_rules(
            make_documents_df(spark, ["Home.\nAll rights reserved."]), rules
        )
        .first()
        .lost_share
        == 0
    )


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs = make_df(
        spark, "doc_id bigint, text string", [(None, "a b."), (None, "a b.")]
    )
    result_df = apply_quality_rules(
        with_conflicting_columns(docs, "Kept", "n_words", "line", "_fields")
    )
    assert (
        result_df.select("n_words", "kept", "line", "_fields").collect()
        == [(2, False, "mine", "mine")] * 2
    )
    assert not re.search("Python|Exchange", get_physical_plan(result_df))
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force_and_labels(spark, tiny_dir):
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    results = collect_sorted(queries.line_quality(spark, tiny_dir))
    assert [row[1:7] for row in results] == list(map(brute_force, texts))
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{tiny_dir}/labels.parquet").to_pylist()
    }
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in results
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)
