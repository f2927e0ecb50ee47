"""Tests for suffix-array decontamination against a brute-force n-gram search."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm import queries
from cardlake.llm.decontamination import (
    decontaminate,
    find_contamination,
    iter_item_blocks,
)
from cardlake.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    make_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def build_ngram_index(items, window):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                "" if item_id is None else str(item_id)
            )
    return ngram_index


def brute_force(text, ngram_index):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                item_ids |= matched_ids
    return len(words), len(hit_positions), sorted(item_ids), bool(hit_positions)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 1, 2, 2**20]), max_size=60))
def test_suffixes_are_sorted(values):
    words = np.array([0, *values, 0])
    suffixes = [
        [*words[start:], *[0] * start] for start in SuffixArray(words, len(words)).order
    ]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    "window, sizes", [(4, {}), (10, {"shard_bytes": 300}), (3, {"block_bytes": 300})]
)
def test_repetitive_texts_match_brute_force_across_shard_and_block_sizes(
    spark, window, sizes
):
    rng = random.Random(window)

    def generate_text(max_words):
        return "".join(
            rng.choice(("a ", "A, ", "é-", "é\n", "b7 "))
            for _ in range(rng.randint(0, max_words))
        )

    items = [(item_id, generate_text(24)) for item_id in range(18)] + [
        (3, generate_text(9)),
        (None, "b7 b7"),
        (50, None),
        (51, "..."),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            generate_text(40) + rng.choice(("", "other ", rng.choice(items)[1] or ""))
            for _ in range(60)
        ],
    ]
    results = collect_sorted(
        find_contamination(
            make_documents_df(spark, texts),
            make_df(spark, ITEMS_SCHEMA, items * 2),
            window,
            **sizes,
        )
    )
    ngram_index = build_ngram_index(items, window)
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in results
    ] == [brute_force(text, ngram_index) for text in texts]


def test_block_size_is_bounded_with_skewed_item_ids(spark):
    rng = random.Random(0)
    items = [(None if i % 10 else i, prose(rng, 12)) for i in range(200)]
    blocks = list(
        iter_item_blocks(make_df(spark, ITEMS_SCHEMA, items * 2), block_bytes=4000)
    )
    assert sorted(item.text.decode() for block in blocks for item in block) == sorted(
        text for _, text in items
    )
    assert max(sum(len(item.text) for item in block) for block in blocks) < 4200


def test_matches_for_shared_item_id_are_independent_of_block_size(spark):
    docs = make_documents_df(spark, [f"Count {PASSAGE}."])
    benchmark = make_df(
        spark, ITEMS_SCHEMA, [(1, PASSAGE), (1, PASSAGE.upper()), (1, PASSAGE[4:])]
    )
    single_block, multi_block = [
        find_contamination(docs, benchmark, block_bytes=size).first()
        for size in (1000, 50)
    ]
    assert single_block == multi_block
    assert (
        [match.n_words for match in single_block.matches],
        single_block.n_hit,
        single_block.item_ids,
    ) == ([12, 11], 12, ["1"])


def test_locates_longest_match_in_very_long_text(spark):
    prefix = "😀 " + prose(random.Random(1), 200_000) + " "
    excerpt = "Two, THREE four five six seven eight nine ten eleven\ntwelve"
    docs = make_documents_df(
        spark,
        [
            "é " * 5,
            prefix + excerpt + "!",
            "one two three four five six seven eight nine",
        ],
    )
    _, long_row, nine_word_row = collect_sorted(
        find_contamination(docs, make_df(spark, ITEMS_SCHEMA, [(7, PASSAGE)])).drop(
            "text"
        )
    )
    assert list(map(tuple, long_row.matches)) == [
        ("7", 1, 200_001, 11, len(prefix), len(prefix + excerpt))
    ]
    assert (long_row.longest_match, nine_word_row.contaminated) == (11, False)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = make_documents_df(spark, [PASSAGE[:27], PASSAGE[27:]]).coalesce(1)
    assert (
        decontaminate(docs, make_df(spark, ITEMS_SCHEMA, [(1, PASSAGE)])).count() == 2
    )


def test_decontaminate_preserves_duplicates_nulls_and_conflicting_columns_without_shuffle(
    spark,
):
    rows = [(1, "fine"), (1, "fine"), (None, None), (2, PASSAGE), (None, PASSAGE)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "matches",
        "document",
        "_fields",
        "N_HIT",
    )
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, PASSAGE)])
    clean_df = decontaminate(docs, benchmark)
    assert collect_sorted(clean_df) == [
        row for row in collect_sorted(docs) if row.text != PASSAGE
    ]
    assert "Exchange" not in get_physical_plan(clean_df)
    assert sorted(
        row.n_hit for row in find_contamination(docs, benchmark).collect()
    ) == [0, 0, 0, 12, 12]


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents_df(spark, [PASSAGE]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, PASSAGE)])
        ).collect()
        == []
    )


def test_sample_corpus_matches_brute_force(spark, tiny_dir):
    ngram_index = build_ngram_index(
        zip(*pq.read_table(f"{tiny_dir}/benchmark.parquet").to_pydict().values()), 10
    )
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        collect_sorted(queries.benchmark_overlap(spark, tiny_dir)), texts, strict=True
    ):
        n_words, n_hit, item_ids, contaminated = brute_force(text, ngram_index)
        assert row[1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
