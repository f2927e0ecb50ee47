"""Classification of accounts as normal, scripted, faulty-client or hijacked, trained on support verdicts."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, expr

from cardlake.errors import InputError
from cardlake.models.anomalies import SIGNALS
from cardlake.models.evaluation import Evaluation
from cardlake.sources.scratch import materialize, materialize_with_metrics

VERDICTS = ("normal", "script", "faulty_client", "hijacked")

_VERDICTS_ARRAY = f"array({', '.join(map(repr, VERDICTS))})"

_SPLIT_EXPR = """
    CASE WHEN label IS NULL THEN 'missing' WHEN pmod(xxhash64(user_id), 5) = 0 THEN 'test' ELSE 'train' END
"""


def predict_verdicts(
    recent: DataFrame, earlier: DataFrame, reviews: DataFrame
) -> tuple[DataFrame, Evaluation]:
    """Predict verdicts for the held-out test accounts and for unlabelled active accounts.

    ``recent`` and ``earlier`` are the ``account_behaviour`` of two periods. A random forest is trained
    on each signal and its change between the periods. Returns ``user_id, role, verdict, predicted,
    confidence``, and the test accuracy compared with a baseline that always predicts normal.
    """
    signals_expr = (
        f"array({', '.join(expression for expression, _ in SIGNALS.values())})"
    )
    accounts, _, metrics = materialize_with_metrics(
        recent.selectExpr("user_id", f"{signals_expr} AS now")
        .join(
            earlier.selectExpr("user_id", f"{signals_expr} AS before"),
            "user_id",
            "left",
        )
        .join(reviews, "user_id", "left")
        .selectExpr(
            *("user_id", "verdict"),
            "now || transform(now, (value, at) -> value - coalesce(before[at], 0)) AS signals",
            f"double(nullif(array_position({_VERDICTS_ARRAY}, verdict), 0) - 1) AS label",
        )
        .selectExpr("*", f"{_SPLIT_EXPR} AS role"),
        n_train="count_if(role = 'train')",
    )
    if not metrics["n_train"]:
        raise InputError("no active account has a verdict to learn from")

    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(VERDICTS)}}
    features_df = accounts.withColumn(
        "features", array_to_vector("signals")
    ).withMetadata("label", label_metadata)
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=7, minInstancesPerNode=2, seed=0
    )
    scored = classifier.fit(features_df.filter("role = 'train'")).transform(
        features_df.filter("role <> 'train'")
    )
    predicted = expr(f"{_VERDICTS_ARRAY}[int(prediction)] AS predicted")
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    predictions = materialize(
        scored.select("user_id", "role", "verdict", predicted, confidence)
    )
    metric_exprs = (
        "avg(int(verdict = predicted))",
        "avg(int(verdict = 'normal'))",
        "count(*)",
    )
    test_metrics = predictions.filter("role = 'test'").selectExpr(*metric_exprs).first()
    return predictions, Evaluation("verdicts", "accuracy", *test_metrics)
