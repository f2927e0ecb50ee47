"""Model training and inference queries. Holdout metrics are logged and written to ``model_metrics``."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.models import anomalies, prices, rarity, recommend, segments, verdicts
from cardlake.plans.changes import validate_request_log
from cardlake.plans.normalise import deduplicate_documents
from cardlake.queries.dataset import Dataset
from cardlake.reports.collections import held_cards
from cardlake.tables import ACCOUNT_REVIEWS, RECENT_REQUESTS


def recommend_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten cards per collector using a model trained on 80% of the holdings."""
    data = Dataset(spark, data_dir)
    holdings = held_cards(data.holdings, data.cards, "card_set_id")
    recommendations, evaluation = recommend.recommend_with_holdout(holdings, data.cards)
    evaluation.record(data.new_store("models"))
    return recommendations


def predict_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rarity of holdout cards and cards with a missing rarity."""
    data = Dataset(spark, data_dir)
    predictions, evaluation = rarity.predict_rarity(deduplicate_documents(data.feed))
    evaluation.record(data.new_store("models"))
    return predictions


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price of holdout cards and cards with a missing price."""
    data = Dataset(spark, data_dir)
    estimates, evaluation = prices.estimate_prices(deduplicate_documents(data.feed))
    evaluation.record(data.new_store("models"))
    return estimates


def collector_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster collectors into five segments by card colour."""
    data = Dataset(spark, data_dir)
    assignments, centroids = segments.collector_segments(
        data.holdings, data.cards, deduplicate_documents(data.feed)
    )
    data.new_store("models").replace(segments.SEGMENT_CENTRES, centroids)
    return assignments


def unusual_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and a suggested explanation for each active account."""
    data = Dataset(spark, data_dir)
    return anomalies.score_accounts(_build_behaviour_features(data, data.requests))


def predict_account_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the support verdict for each recently active account, using past verdicts as training labels."""
    data = Dataset(spark, data_dir)
    recent_features = _build_behaviour_features(data, data.read(RECENT_REQUESTS))
    past_features = _build_behaviour_features(data, data.requests)
    predictions, evaluation = verdicts.predict_verdicts(
        recent_features, past_features, data.read(ACCOUNT_REVIEWS)
    )
    evaluation.record(data.new_store("models"))
    return predictions


def _build_behaviour_features(data: Dataset, requests: DataFrame) -> DataFrame:
    validated_requests = validate_request_log(
        requests, data.cards, data.sets, data.accounts
    )
    return anomalies.account_behaviour(requests, validated_requests, data.holdings)
