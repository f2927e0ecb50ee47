"""K-means segmentation of collectors by the colours of the cards they hold."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, to_json
from pyspark.sql.types import StructType

from cardlake.functions.sql import named_exprs
from cardlake.operators.ordering import number_rows
from cardlake.reports.collections import held_cards
from cardlake.sources.scratch import materialize, materialize_with_metrics
from cardlake.tables import Table

SEGMENT_CENTRES = Table(
    "segment_centres",
    {"segment": "int", "n_users": "bigint", "centre": "map<string, double>"},
)


def collector_segments(
    holdings: DataFrame,
    cards: DataFrame,
    documents: DataFrame,
    n_segments: int = 5,
    restarts: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Return the segment assignments (``user_id, n_cards, segment``) and the ``SEGMENT_CENTRES`` rows.

    A user's feature vector holds the fraction of their cards that have each colour. K-means is fitted
    with several seeds and the model with the lowest training cost is used. The vectors are sparse, so
    any number of colours is supported; a centroid lists only the colours held by its segment's users.
    """
    feed_cards = cards.join(
        documents.selectExpr("id AS source_id", "colors"), "source_id"
    )
    # Add a null colour to every card, so that the count for null is the user's total number of cards.
    card_colours = feed_cards.selectExpr(
        "id", "array_union(coalesce(colors, array()), array(NULL)) AS colors"
    )
    user_colours = held_cards(holdings, card_colours, "colors").selectExpr(
        "user_id", "explode(colors) AS colour"
    )
    colour_counts = materialize(user_colours.groupBy("user_id", "colour").count())
    colour_index = number_rows(
        colour_counts.select("colour").dropna().distinct(), ["colour"], "index", 0
    )
    profiles, n_users, _ = materialize_with_metrics(
        colour_counts.join(colour_index.rows, "colour", "left")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                n_cards="max(count)",
                profile="sort_array(collect_list(struct(index, colour, count)) FILTER (WHERE colour IS NOT NULL))",
            )
        )
    )

    if n_users and colour_index.count:
        features_df = materialize(
            profiles.withColumn("features", _build_sparse_profile(colour_index.count))
        )
        k_means = KMeans(k=n_segments, tol=1e-3, predictionCol="segment")
        models = [k_means.setSeed(seed).fit(features_df) for seed in range(restarts)]
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    else:
        assignments = profiles.selectExpr("*", "0 AS segment")
    return assignments.select("user_id", "n_cards", "segment"), _compute_centroids(
        assignments
    )


def _build_sparse_profile(n_colours: int) -> Column:
    """Build the sparse feature vector via JSON, as Spark has no SQL function to construct one."""
    shares = "transform(profile.count, count -> count / n_cards)"
    vector_expr = f"struct(struct(0 AS type, {n_colours} AS size, profile.index AS indices, {shares} AS values) AS vector)"
    return from_json(
        to_json(expr(vector_expr)), StructType().add("vector", VectorUDT())
    )["vector"]


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    segment_sizes = assignments.groupBy("segment").agg(*named_exprs(n_users="count(*)"))
    colour_counts = assignments.selectExpr("segment", "n_cards", "inline(profile)")
    share_totals = colour_counts.groupBy("segment", "colour").agg(
        *named_exprs(total="sum(count / n_cards)")
    )
    mean_shares = "collect_list(struct(colour, total / n_users)) FILTER (WHERE colour IS NOT NULL)"
    return (
        segment_sizes.join(share_totals, "segment", "left")
        .groupBy("segment", "n_users")
        .agg(*named_exprs(centre=f"map_from_entries(sort_array({mean_shares}))"))
    )
