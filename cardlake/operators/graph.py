"""Graph algorithms over an edge list with integer or string columns ``src`` and ``dst``.

Each iteration runs a few joins and aggregations and materializes the result. Adjacency lists are
never collected, so the cost of a high-degree node is only that of its edges.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardlake.functions.sql import named_exprs
from cardlake.operators.joins import skew_join
from cardlake.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
    release,
)

# Broadcast threshold, in bytes, for joins against the search frontier.
_SMALL_FRONTIER_BYTES = 4 * 2**20

_FRONTIER_BYTES = "coalesce(sum(40 + octet_length(string(best.target))), 0)"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, component_size`` for each node with a neighbour, ignoring edge direction.

    A component's id is its lowest node id. Uses randomised contraction (Bögeholz, Brand and Todor,
    ICDE 2020): each iteration merges every node into the neighbour with the lowest hash.
    The graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    graph = materialize_with_metrics(_to_undirected_edges(edges, "src", "dst"))
    label_maps, to_release = [], [graph.rows]
    for salt in count():
        label_map = _label_with_min_neighbour(graph.rows, salt)
        label_maps.append(label_map)
        relabelled = skew_join(graph.rows, label_map.toDF("src", "new_src"), "src")
        relabelled = skew_join(relabelled, label_map.toDF("dst", "new_dst"), "dst")
        graph = materialize_with_metrics(
            _to_undirected_edges(relabelled, "new_src", "new_dst")
        )
        to_release.append(graph.rows)
        if not graph.count:
            break

    labels = label_maps.pop()
    for previous_labels in reversed(label_maps):
        labels = skew_join(
            previous_labels, labels.toDF("label", "later"), "label", "left"
        )
        labels = labels.selectExpr("node", "coalesce(later, label) AS label")
    labels = materialize(labels)
    release(*to_release)
    components = labels.groupBy("label").agg(
        *named_exprs(component="min(node)", component_size="count(*)")
    )
    return skew_join(labels, components, "label").drop("label")


def _to_undirected_edges(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    endpoints = f"{src_column}, {dst_column}"
    without_self_loops = edges.filter(f"{src_column} <> {dst_column}")
    return without_self_loops.selectExpr(
        f"least({endpoints}) AS src", f"greatest({endpoints}) AS dst"
    ).distinct()


def _label_with_min_neighbour(edges: DataFrame, salt: int) -> DataFrame:
    """Label each node with itself or a neighbour, whichever has the lowest hash. 64-bit integers never collide."""
    min_hash_endpoint = f"IF(xxhash64({salt}, src) < xxhash64({salt}, dst), src, dst)"
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"{min_hash_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(
        *named_exprs(label=f"min_by(offer, xxhash64({salt}, offer))")
    )


def nearest_targets(edges: DataFrame, target_edges: DataFrame) -> DataFrame:
    """Return ``node, hops, target`` with the nearest target of each node that can reach one.

    ``target_edges`` holds the ``src, target`` edges that end in a target. Ties between equally near
    targets are broken by the smallest target.

    Non-branching paths are first compressed by pointer doubling, so a chain of n nodes takes about
    log n iterations. The rest is a frontier search, where each iteration processes only changed nodes.
    """
    # A route with a null dst has reached its target.
    internal_edges = edges.filter("src <> dst").selectExpr(
        "src", "dst", "NULL AS target"
    )
    all_edges = internal_edges.unionByName(
        target_edges.selectExpr("src", "NULL AS dst", "target")
    )
    routes, max_hops, _ = materialize_with_metrics(
        _keep_shortest_routes(all_edges.selectExpr("*", "1L AS hops", "true AS is_new"))
    )
    metric_exprs = {
        "improved": "count_if(is_new AND dst IS NULL)",
        "leap": "max(IF(is_new AND dst IS NOT NULL, hops, 0))",
    }
    for iteration in count(1):
        previous_routes = routes
        extended = _extend_routes(routes).filter(
            f"NOT src <=> dst AND hops <= {max_hops}"
        )
        routes, _, metrics = materialize_with_metrics(
            _keep_shortest_routes(extended), **metric_exprs
        )
        release(previous_routes)
        resolved = routes.filter("dst IS NULL").selectExpr(
            "src AS node", "struct(hops, target) AS best"
        )
        if not metrics["improved"]:
            return resolved.select("node", "best.*")
        if metrics["leap"] < 2**iteration:
            nearest = _propagate_backwards(routes.filter("dst IS NOT NULL"), resolved)
            release(routes)
            return nearest


def _propagate_backwards(routes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Propagate improved ``node, best`` values backwards along the routes until convergence.

    Each iteration materializes only its frontier. The routes and earlier frontiers are scanned to
    compute it, and are shuffled only if the current frontier is too large to broadcast.
    """
    frontier = materialize_with_metrics(resolved, size=_FRONTIER_BYTES)
    history = []
    while frontier.count:
        maybe_broadcast = (
            broadcast
            if frontier.figures["size"] <= _SMALL_FRONTIER_BYTES
            else lambda df: df
        )
        improved = frontier.rows
        if history:
            known = (
                _union_parts(history)
                .join(maybe_broadcast(frontier.rows.select("node")), "node", "semi")
                .toDF("rival", "record")
            )
            improved = improved.join(
                maybe_broadcast(known), expr("node = rival AND record <= best"), "anti"
            )
        incoming_routes = routes.join(maybe_broadcast(improved), expr("dst = node"))
        candidates = incoming_routes.selectExpr(
            "src AS node",
            "struct(hops + best.hops AS hops, best.target AS target) AS best",
        )
        history.append(frontier)
        frontier = materialize_with_metrics(
            _best_per_node(candidates), size=_FRONTIER_BYTES
        )
        _compact_parts(history)
    nearest = materialize(
        _best_per_node(_union_parts(history)).select("node", "best.*")
    )
    release(frontier.rows, *[part.rows for part in history])
    return nearest


def _compact_parts(parts: list[MaterializedResult], fan_in: int = 8) -> None:
    """Apply size-tiered compaction to the latest parts in place, keeping the number of parts logarithmic."""
    while len(latest := parts[-fan_in:]) == fan_in and 2 * latest[0].count <= sum(
        part.count for part in latest
    ):
        parts[-fan_in:] = [
            materialize_with_metrics(_best_per_node(_union_parts(latest)))
        ]
        release(*[part.rows for part in latest])


def _union_parts(parts: list[MaterializedResult]) -> DataFrame:
    return reduce(DataFrame.union, [part.rows for part in parts])


def _best_per_node(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(*named_exprs(best="min(best)"))


def _keep_shortest_routes(routes: DataFrame) -> DataFrame:
    shortest = routes.groupBy("src", "dst").agg(
        *named_exprs(best="min(struct(hops, target, is_new))")
    )
    return shortest.select("src", "dst", "best.*")


def _extend_routes(routes: DataFrame) -> DataFrame:
    """Extend each route to the target of its ``dst`` node, and past that node unless the path branches there."""
    outgoing = routes.groupBy("src").agg(
        *named_exprs(
            n_ways="count(dst)",
            one="min(struct(dst, hops, target)) FILTER (WHERE dst IS NOT NULL)",
            other="max(struct(dst, hops, target)) FILTER (WHERE dst IS NOT NULL)",
            arrival="min(struct(dst, hops, target)) FILTER (WHERE dst IS NULL)",
        )
    )

    def extend_via(route: str) -> str:
        return f"struct({route}.dst AS dst, hops + {route}.hops AS hops, {route}.target AS target, true AS is_new)"

    is_branch = "n_ways - int(src IN (one.dst, other.dst)) > 1"
    unchanged = "struct(dst, hops, target, false AS is_new)"
    extensions = f"array({extend_via('arrival')}) || IF({is_branch}, array({unchanged}), array({extend_via('one')}, {extend_via('other')}))"
    unresolved = skew_join(
        routes.filter("dst IS NOT NULL"),
        outgoing.withColumnRenamed("src", "dst"),
        "dst",
    )
    resolved = routes.filter("dst IS NULL").selectExpr(
        "src", "dst", "hops", "target", "false AS is_new"
    )
    return (
        unresolved.selectExpr("src", f"inline({extensions})")
        .filter("hops IS NOT NULL")
        .unionByName(resolved)
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Return ``node, n_incoming, score`` after a fixed number of PageRank iterations. Edges must be distinct.

    A score is a base value shared by all nodes plus the damped inflow from incoming edges. Scores sum
    to 1, so the base is derived from the total inflow and each iteration only processes nodes with edges.
    """
    n_nodes = max(nodes.count(), 1)
    out_degrees = edges.groupBy("src").agg(*named_exprs(fan_out="count(*)"))
    edges = materialize(skew_join(edges, out_degrees, "src"))

    inflows = edges.selectExpr("dst AS node", "0D AS inflow", "0L AS n_incoming").limit(
        0
    )
    score_expr = f"{1 / n_nodes!r}D"
    for iteration in range(iterations):
        contributions = edges.join(
            inflows.selectExpr("node AS src", "inflow"), "src", "left"
        )
        next_inflows = contributions.groupBy(*named_exprs(node="dst")).agg(
            *named_exprs(inflow=f"sum(({score_expr}) / fan_out)", n_incoming="count(*)")
        )
        previous_inflows, (inflows, _, metrics) = inflows, materialize_with_metrics(
            next_inflows, total="coalesce(sum(inflow), 0)"
        )
        if iteration:
            release(previous_inflows)
        base_score = (1 - damping * metrics["total"]) / n_nodes
        score_expr = f"{base_score!r}D + {damping!r}D * coalesce(inflow, 0)"
    return nodes.join(inflows, "node", "left").select(
        "node", *named_exprs(n_incoming="coalesce(n_incoming, 0)", score=score_expr)
    )
