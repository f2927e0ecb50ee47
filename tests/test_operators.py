"""Compare the generic operators with brute-force implementations on seeded random input with skewed keys."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, permutations
from math import comb
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cardlake.operators import diff, graph, ordering
from cardlake.operators.cooccurrence import top_partners
from cardlake.operators.joins import explode_range, fan_out_join, tiled_self_join
from cardlake.operators.keys import assign_surrogate_keys
from cardlake.operators.ordering import nulls_last, scan_in_order
from cardlake.operators.sessions import merge_sessions
from cardlake.operators.similarity import similar_baskets
from tests.builders import START, make_df
from tests.compare import rows, track_shuffled_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(params=[1, 2])
def rng(request):
    return random.Random(request.param)


@pytest.fixture(params=[0, 200, 500, 1000])
def any_slicing(request, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_UNSLICED_ROWS", request.param)


def test_scan_in_order_matches_window_functions(rng, any_slicing):
    records = [
        (
            rng.choice([0, 0, 0, 3, rng.randrange(40)]),
            rng.choice([None, "a", "b", "🜂"]),
            n,
            rng.randint(-5, 5),
        )
        for n in range(600)
    ]
    df = make_df("key int, label string, n int, amount bigint", records)
    actual = scan_in_order(
        df,
        ["key"],
        [*nulls_last("label"), "n"],
        number="place",
        size="size",
        running={"total": "amount"},
        previous={"before": "label"},
    )
    window = "OVER (PARTITION BY key ORDER BY label NULLS LAST, n)"
    size_expr = "count(*) OVER (PARTITION BY key)"
    expected_exprs = (
        f"row_number() {window}",
        size_expr,
        f"sum(amount) {window}",
        f"lag(label) {window}",
    )
    assert rows(actual) == rows(df, "*", *expected_exprs)


def test_scan_in_order_shuffles_only_large_groups_twice(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_UNSLICED_ROWS", 1000)
    df = spark.range(30_000).selectExpr("IF(id < 10000, 0, id DIV 100) AS key", "id")
    with track_shuffled_rows(spark) as shuffle_counts:
        assert rows(
            scan_in_order(df, ["key"], ["id"], number="place"), "max(place)"
        ) == [(10_000,)]
    assert sum(shuffle_counts) < 41_000


def test_surrogate_keys_are_contiguous_for_any_partitioning(rng, any_slicing):
    names = [f"{rng.random()}" for _ in range(500)] + ["", "～", "🜂"]
    df = make_df("name string", [(name,) for name in names]).repartition(
        rng.randint(1, 9)
    )
    keyed_df = assign_surrogate_keys(df, ["name"], after=40).rows
    assert rows(keyed_df, "id", "name") == list(enumerate(sorted(names), 41))
    assert rows(keyed_df.filter("name = '～'"), "max(id)") == [(542,)]


def test_diff_uses_null_safe_equality():
    batch = make_df(
        "a string, b int", [("both", None), ("twice", 1), ("twice", 1), (None, None)]
    )
    existing = make_df("b int, a string", [(None, "both"), (2, "stored")])
    assert rows(diff.find_new_rows(batch, existing)) == [(None, None), ("twice", 1)]
    assert rows(diff.find_singleton_rows(batch, existing, ("new", "old"))) == [
        (None, None, "new"),
        ("stored", 2, "old"),
    ]


def test_tiled_self_join_matches_plain_self_join(rng):
    keys = [rng.choice([0, 0, 0, rng.randrange(9)]) for _ in range(60)]
    df = make_df("n int, key int", list(enumerate(keys)))
    expected = [(a, b) for a, b in permutations(range(60), 2) if keys[a] == keys[b]]
    assert rows(tiled_self_join(df, "key", "n", tile=4), "n_a", "n_b") == expected


def test_fan_out_join_spreads_skewed_key_across_partitions(spark):
    left = spark.range(2000, numPartitions=1).selectExpr(
        "id AS a", "IF(id < 1990, 0, id) AS key"
    )
    right = spark.range(50, numPartitions=1).selectExpr(
        "id AS b", "IF(id < 49, 0, 1999) AS key"
    )
    joined = rows(
        fan_out_join(left, right, "key", tile=50), "a", "b", "spark_partition_id()"
    )
    assert [row[:2] for row in joined] == rows(left.join(right, "key"), "a", "b")
    assert max(Counter(row[2] for row in joined).values()) < len(joined) / 3


def test_explode_range_has_no_gaps_between_blocks():
    limits = [1, 4, 5, 11]
    exploded = explode_range(
        make_df("top int", [(limit,) for limit in limits]), "top", "n", block=4
    )
    assert rows(exploded) == [
        (limit, n) for limit in limits for n in range(1, limit + 1)
    ]


def generate_random_edges(rng):
    """Generate a hub, a long half-bidirectional chain, a long cycle and random edges with duplicates and self-loops."""
    ids = rng.sample(range(-1000, 1000), 900)
    chain = ids[:400]
    cycle = ids[400:501]
    other_nodes = ids[501:]
    edges = list(zip(chain, chain[1:], strict=False)) + list(
        zip(cycle, cycle[1:] + cycle[:1], strict=True)
    )
    edges += list(zip(chain[201:], chain[200:], strict=False))
    edges += [(node, other_nodes[0]) for node in other_nodes[:80]] + [
        (rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(450)
    ]
    return edges + edges[:5], chain[-1], other_nodes


def test_connected_components_matches_brute_force(rng):
    edges, _, _ = generate_random_edges(rng)
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
        if len(members) > 1
    )
    assert (
        rows(graph.connected_components(make_df("src bigint, dst bigint", edges)))
        == expected
    )


def assert_nearest_matches_bfs(edges, target_edges):
    nearest, frontier = {}, [(node, 1, target) for node, target in target_edges]
    while frontier:
        reached = {
            node: (hops, target)
            for node, hops, target in sorted(frontier, reverse=True)
            if node not in nearest
        }
        nearest |= reached
        frontier = [
            (src, reached[dst][0] + 1, reached[dst][1])
            for src, dst in edges
            if dst in reached
        ]
    actual = graph.nearest_targets(
        make_df("src bigint, dst bigint", edges),
        make_df("src bigint, target string", target_edges),
    )
    assert rows(actual) == sorted((node, *best) for node, best in nearest.items())


def test_nearest_targets_matches_bfs(rng):
    edges, chain_end, other_nodes = generate_random_edges(rng)
    target_edges = [
        (node, rng.choice("abc"))
        for node in [chain_end, chain_end, *rng.sample(other_nodes, 12)]
    ]
    assert_nearest_matches_bfs(edges, target_edges)


def test_deep_branching_graph_shuffles_only_frontiers_and_leaves_one_checkpoint(
    spark, settings
):
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    edges = [(node, node + step) for node in range(400) for step in (1, 2)]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    with track_shuffled_rows(spark) as shuffle_counts:
        assert_nearest_matches_bfs(edges, [(400, "b"), (401, "a")])
    assert len(set(checkpoint_dir.iterdir()) - checkpoints_before) == 1
    assert sum(shuffle_counts) < 20 * len(edges)


def test_page_rank_matches_power_iteration(rng):
    nodes = range(30)
    edges = sorted({(rng.randrange(20), rng.randrange(25)) for _ in range(50)})
    out_degree, scores = Counter(src for src, _ in edges), [1 / 30] * 30
    for _ in range(4):
        dangling_share = (
            sum(scores[node] for node in nodes if not out_degree[node]) / 30
        )
        scores = [
            0.005
            + 0.85
            * (
                dangling_share
                + sum(scores[s] / out_degree[s] for s, d in edges if d == node)
            )
            for node in nodes
        ]
    nodes_df = make_df("node bigint", [(node,) for node in nodes])
    edges_df = make_df("src bigint, dst bigint", edges)
    ranks = graph.page_rank(nodes_df, edges_df, damping=0.85, iterations=4)
    assert [value for _, value in rows(ranks, "node", "score")] == pytest.approx(
        scores, rel=1e-12
    )


def generate_random_baskets(rng):
    """Generate three baskets with nearly all items and many exact or near duplicates of a few templates."""
    templates = [set(rng.sample(range(80), size)) for size in (2, 4, 5, 9, 10, 15, 20)]
    small_baskets = [
        rng.choice(templates) ^ set(rng.sample(range(80), rng.randint(0, 3)))
        for _ in range(70)
    ]
    baskets = dict(
        enumerate(small_baskets + [set(rng.sample(range(80), 72)) for _ in range(3)])
    )
    return baskets, make_df(
        "basket bigint, item bigint",
        [(b, item) for b, items in baskets.items() for item in items],
    )


@pytest.mark.parametrize(
    ("top", "min_support", "n_giants"),
    [(80, 1, 0), (80, 3, 0), (80, 5, 1), (80, 3, 10), (2, 2, 3), (5, 3, 10)],
)
def test_top_partners_matches_brute_force(rng, top, min_support, n_giants):
    baskets, basket_items = generate_random_baskets(rng)
    expected = []
    for item in range(80):
        cooccurrences = Counter(
            partner for items in baskets.values() if item in items for partner in items
        )
        ranked = sorted(
            (-n, partner)
            for partner, n in cooccurrences.items()
            if partner != item and n >= min_support
        )
        expected += [
            (item, rank, partner, -n, cooccurrences[item])
            for rank, (n, partner) in enumerate(ranked[:top], 1)
        ]
    assert rows(top_partners(basket_items, top, min_support, n_giants)) == expected


@pytest.mark.parametrize(
    ("n_dealers", "n_items", "share"),
    [(30, 5000, 1.0), (30, 5000, 0.6), (260, 1100, 0.7)],
)
def test_top_partners_shuffle_is_linear_in_input_size_for_many_large_baskets(
    spark, n_dealers, n_items, share
):
    incidence = np.random.default_rng(0).random((n_dealers, n_items)) < share
    basket_items = spark.createDataFrame(
        pa.table(list(np.nonzero(incidence)), ["basket", "item"])
    )
    with track_shuffled_rows(spark) as shuffle_counts:
        actual = rows(
            top_partners(basket_items, 5, 3), "item", "place", "partner", "n_both"
        )
    assert sum(shuffle_counts) < 5 * incidence.sum()
    cooccurrences = (
        incidence.T.astype(np.float32)
        @ incidence
        * (1 - np.eye(n_items, dtype=np.float32))
    )
    top_indices = np.argsort(-cooccurrences.astype(np.int16), axis=1, kind="stable")[
        :, :5
    ]
    assert actual == [
        (item, i + 1, partner, cooccurrences[item, partner])
        for (item, i), partner in np.ndenumerate(top_indices)
    ]


def test_top_partners_shuffles_pairs_once_when_broadcast_is_disabled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Twenty groups of 100 items, each appearing in three baskets.
    basket_items = spark.range(6000).selectExpr(
        "id DIV 100 AS basket", "id % 2000 AS item"
    )
    with track_shuffled_rows(spark) as shuffle_counts:
        actual = rows(top_partners(basket_items, 1, 3))
    assert actual == [
        (item, 1, item // 100 * 100 + (item % 100 == 0), 3, 3) for item in range(2000)
    ]
    assert sum(shuffle_counts) < 60 * comb(100, 2) + 15 * 6000


def test_top_partners_sums_counts_across_basket_size_tiers(rng):
    baskets = [
        set(rng.sample(range(700), size))
        for size in (650, 600, 300, 257, 256, 255, *[30] * 20)
    ]
    basket_items = make_df(
        "basket bigint, item bigint",
        [(b, item) for b, items in enumerate(baskets) for item in items],
    )
    expected = []
    for item in range(700):
        cooccurrences = Counter(
            partner for items in baskets if item in items for partner in items
        )
        ranked = sorted(
            (-n, partner)
            for partner, n in cooccurrences.items()
            if partner != item and n >= 3
        )
        expected += [
            (item, rank, partner, -n, cooccurrences[item])
            for rank, (n, partner) in enumerate(ranked[:5], 1)
        ]
    assert rows(top_partners(basket_items, 5, 3, n_giants=1)) == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_baskets_matches_brute_force_jaccard(rng, threshold):
    baskets, basket_items = generate_random_baskets(rng)
    expected = [
        (a, b, len(items_a & items_b), len(items_a & items_b) / len(items_a | items_b))
        for (a, items_a), (b, items_b) in combinations(baskets.items(), 2)
        if min(len(items_a), len(items_b)) >= 4
        and len(items_a & items_b) >= threshold * len(items_a | items_b)
    ]
    assert rows(similar_baskets(basket_items, threshold, min_size=4)) == expected


def test_merge_sessions_is_associative(rng):
    events = [
        (rng.randrange(3), START + timedelta(minutes=5 * rng.randrange(400)))
        for _ in range(300)
    ]
    sessions = defaultdict(list)
    for user, ts in sorted(events):
        if not sessions[user] or ts - sessions[user][-1][-1] > timedelta(minutes=30):
            sessions[user].append([])
        sessions[user][-1].append(ts)
    schema = "user int, session_start timestamp, session_end timestamp, n_events bigint"
    expected = make_df(
        schema,
        [
            (user, s[0], s[-1], len(s))
            for user, user_sessions in sessions.items()
            for s in user_sessions
        ],
    )
    first_batch, second_batch = (
        make_df(schema, [(user, ts, ts, 1) for user, ts in batch])
        for batch in (events[:200], events[200:])
    )
    assert rows(
        merge_sessions(
            merge_sessions(first_batch, "user", 30).union(second_batch), "user", 30
        )
    ) == rows(expected)
