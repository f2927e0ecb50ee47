"""Graph reports on related cards. A link references its target by upstream id, and the target may not be stored."""

from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.operators import graph
from cardlake.operators.keys import join_parent_columns
from cardlake.sources.scratch import materialize


def _resolve_links(cards: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve the links of stored cards to ``src``/``dst`` edges. ``dst`` is null if the target isn't stored."""
    stored_card_links = join_parent_columns(
        links.filter("related_card IS NOT NULL"), "card_id", cards, "semi"
    )
    targets = cards.selectExpr("source_id AS related_card", "id AS dst")
    return stored_card_links.join(targets, "related_card", "left").withColumnRenamed(
        "card_id", "src"
    )


def dangling_links(cards: DataFrame, links: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the link targets that aren't stored, flagging those available in the feed."""
    missing_targets = (
        _resolve_links(cards, links)
        .filter("dst IS NULL")
        .groupBy("related_card", "src")
        .agg(*named_exprs(as_token="bool_or(component = 'token')"))
        .groupBy("related_card")
        .agg(*named_exprs(n_cards="count(*)", n_token_cards="count_if(as_token)"))
    )
    feed_ids = (
        feed.selectExpr("id AS related_card")
        .distinct()
        .selectExpr("*", "true AS in_feed")
    )
    return missing_targets.join(feed_ids, "related_card", "left").fillna(
        {"in_feed": False}
    )


def related_card_groups(cards: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each card to its connected component, identified by the component's lowest card id."""
    components = graph.connected_components(_resolve_links(cards, links))
    return (
        cards.selectExpr("id AS node")
        .join(components, "node", "left")
        .select(
            *named_exprs(
                card_id="node",
                group_id="coalesce(component, node)",
                group_size="coalesce(component_size, 1)",
            )
        )
    )


def missing_dependency_distance(cards: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cards with a path to a card that isn't stored, with the nearest such card and its hop count."""
    target_expr = "IF(dst IS NULL, related_card, NULL) AS target"
    edges = materialize(
        _resolve_links(cards, links).selectExpr("src", "dst", target_expr)
    )
    nearest = graph.nearest_targets(
        edges.filter("dst IS NOT NULL"), edges.filter("dst IS NULL")
    )
    return nearest.selectExpr(
        "node AS card_id", "int(hops) AS hops", "target AS missing_card"
    )


def related_card_rank(
    cards: DataFrame, links: DataFrame, damping: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Compute the PageRank of every stored card, ignoring duplicate links, self-loops and dangling links."""
    edges = (
        _resolve_links(cards, links)
        .filter("src <> dst")
        .select("src", "dst")
        .distinct()
    )
    ranks = graph.page_rank(cards.selectExpr("id AS node"), edges, damping, iterations)
    return ranks.withColumnRenamed("node", "card_id")
