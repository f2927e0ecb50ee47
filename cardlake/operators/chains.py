"""Traversal of linked lists of arbitrary length."""

from pyspark.sql import DataFrame

from cardlake.sources.scratch import materialize_with_metrics, release


def reachable_along_chains(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``origin, node`` for every node reachable from a start node, including the start itself.

    ``start_nodes`` has a column ``node``. ``edges`` has ``node, next_node`` with at most one row per
    node. A traversal stops at a node with no outgoing edge or when it closes a cycle.

    Uses pointer doubling: the state holds the first n nodes of every path, plus jump pointers from
    each node to the node n steps ahead. One join doubles both, so n nodes take log n iterations.
    """
    visits = start_nodes.selectExpr("node AS origin", "node", "true AS is_visit")
    jumps = edges.selectExpr("node AS origin", "next_node AS node", "false AS is_visit")
    state = visits.union(jumps)
    n_visits = -1
    to_release = []
    while True:
        jumps = state.filter("NOT is_visit").selectExpr(
            "origin AS node", "node AS further"
        )
        advanced = state.join(jumps, "node").selectExpr(
            "origin", "further AS node", "is_visit"
        )
        next_state = state.filter("is_visit").union(advanced).distinct()
        state, _, metrics = materialize_with_metrics(
            next_state, n_visits="count_if(is_visit)"
        )
        release(*to_release)
        to_release = [state]
        if metrics["n_visits"] == n_visits:
            return state.filter("is_visit").select("origin", "node")
        n_visits = metrics["n_visits"]
