"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from cardlake.llm import queries
from cardlake.llm.bk_tree import BKForest, find_spanning_edges
from cardlake.llm.simhash import (
    MAX_BROADCAST_BYTES,
    drop_near_duplicates,
    fingerprint,
    fingerprint_components,
    key_masks,
    near_duplicate_groups,
    build_bk_trees,
)
from cardlake.sources.scratch import materialize_with_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    make_df,
    prose,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_components(values, radius=3):
    """Return the lowest index in each value's connected component."""
    labels = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if labels[i] != labels[j] and hamming_distance(values[i], values[j]) <= radius:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_clustered_hashes(rng, size):
    """Generate distinct signed hashes from random starting values by repeatedly flipping a few bits of an existing hash."""
    values = {rng.getrandbits(64) - 2**63 for _ in range(4)}
    while len(values) < size:
        values.add(
            rng.choice(sorted(values))
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        )
    return sorted(values)


@pytest.mark.parametrize("radius", [0, 3, 8, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = [*generate_clustered_hashes(random.Random(radius), 300), 0, -1]
    trees = [values[::2], values[:1], [0, -1], values[1:40]]
    members = pa.array([[7], *trees])[1:]
    probes = np.tile(values, len(trees))
    tree_indices = np.repeat(np.arange(len(trees)), len(values))
    searches = enumerate(zip(probes.tolist(), tree_indices))
    expected = [
        (n, value)
        for n, (probe, tree) in searches
        for value in trees[tree]
        if hamming_distance(value, probe) <= radius
    ]
    for forest in (BKForest(members), BKForest(members, BKForest(members).parents())):
        probe_indices, nodes = np.hstack(
            list(forest.within(probes, tree_indices, radius))
        )
        assert sorted(
            zip(probe_indices.tolist(), forest.values[nodes].tolist())
        ) == sorted(expected)


def test_bk_tree_inserts_value_under_child_with_same_distance():
    assert BKForest(
        pa.array([[0b0, 0b1, 0b11, 0b10, 0b100], [5]])
    ).parents().to_pylist() == [[0, 0, 0, 1, 3], [0]]


def test_clique_yields_one_edge_per_non_root_member():
    clique = pa.array([[1 << bit for bit in range(60)]])
    assert len(find_spanning_edges(BKForest(clique), clique, 3)) == 59


def test_spanning_edges_of_large_tree_match_brute_force_components():
    values = generate_clustered_hashes(random.Random(1), 1200)
    edges = dict(
        zip(
            *find_spanning_edges(BKForest(pa.array([values])), pa.array([values]), 3)
            .to_pydict()
            .values()
        )
    )
    assert [edges.get(value, value) for value in values] == [
        values[label] for label in brute_force_components(values)
    ]


@pytest.mark.parametrize("n_values, n_tables", [(10**6, 4), (10**9, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_at_least_one_bucket_key_unchanged(
    n_values, n_tables
):
    masks = key_masks(n_values, 3)
    assert len(masks) == n_tables
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations([1 << n for n in range(64)], 3)
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A\x0bb",
        "a b c d",
        "a b c a b c",
        prose(random.Random(0), 70_000),
    ]
    rows = collect_sorted(
        make_documents_df(spark, texts).select(
            "doc_id", fingerprint("text").alias("value"), xxhash64("text")
        )
    )
    assert [row.value % 2**64 for row in rows] == list(map(plain_fingerprint, texts))
    assert rows[texts.index("x")][1] == rows[texts.index("x")][2]


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_sharding_hot_buckets_preserves_components(
    spark, many_partitions, max_broadcast_bytes
):
    values = generate_clustered_hashes(random.Random(0), 400)
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(values * 2))
    components = dict(
        fingerprint_components(
            fingerprints_df, 3, shard_size=4, max_broadcast_bytes=max_broadcast_bytes
        ).collect()
    )
    assert [components.get(value, value) for value in values] == [
        values[label] for label in brute_force_components(values)
    ]


def generate_colliding_hashes(size):
    """Generate hashes that share one bucket, as templated texts do. Half are random and half are close variants of those."""
    rng = random.Random(0)
    bucket_mask = key_masks(size, 3)[-1]
    free_bits = [1 << bit for bit in range(64) if not bucket_mask >> bit & 1]
    values = [rng.getrandbits(64) & ~bucket_mask for _ in range(size // 2)]
    return sorted(
        {
            *values,
            *[
                value ^ sum(rng.sample(free_bits, rng.randint(2, 5)))
                for value in values
            ],
        }
    )


def test_splitting_skewed_bucket_preserves_components(spark):
    values = generate_colliding_hashes(1000)
    components = dict(
        fingerprint_components(
            make_df(spark, "fingerprint bigint", zip(values)), 3, shard_size=8
        ).collect()
    )
    assert [components.get(value, value) for value in values] == [
        values[label] for label in brute_force_components(values)
    ]


def test_search_count_is_linear_in_skewed_bucket_size(spark):
    distinct_fingerprints = materialize_with_metrics(
        make_df(spark, "fingerprint bigint", zip(generate_colliding_hashes(20_000)))
    )
    *earlier_levels, last_level = [
        level.rows for level in build_bk_trees(distinct_fingerprints, 3, shard_size=32)
    ]
    tree_dfs = [
        last_level,
        *[trees_df.filter("n_shards = 1") for trees_df in earlier_levels],
    ]
    n_searches = sum(
        trees_df.selectExpr("sum(size(members) * (shard + 1))").first()[0]
        for trees_df in tree_dfs
    )
    assert n_searches < 10 * distinct_fingerprints.count


def test_groups_null_blank_and_duplicate_rows(spark):
    rows = [
        (5, None),
        (3, " "),
        (7, "Same text"),
        (7, "Same text"),
        (None, "same  TEXT"),
        (None, "alone here"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "fingerprint", "component"
    )
    results = [
        (row.doc_id, row.component_id, row.component_size)
        for row in near_duplicate_groups(docs).collect()
    ]
    assert sorted(results, key=str) == [
        (3, 3, 2),
        (5, 3, 2),
        (7, 7, 3),
        (7, 7, 3),
        (None, 7, 3),
        (None, None, 1),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(random.Random(0), 3000)
    rows = [
        (9, text),
        (4, text + " More."),
        (None, text),
        (2, "twice"),
        (2, "twice"),
        (None, "alone"),
        (9, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "key",
        "_key",
        "document",
        "count",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        rows[3],
        rows[1],
        rows[6],
        rows[5],
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, tiny_dir):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    values = list(map(plain_fingerprint, docs["text"]))
    expected = [
        (f"{value:016x}", docs["doc_id"][label])
        for value, label in zip(values, brute_force_components(values))
    ]
    assert [
        row[1:3] for row in collect_sorted(queries.near_duplicates(spark, tiny_dir))
    ] == expected
