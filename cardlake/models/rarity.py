"""Rarity prediction for cards that can't be loaded because their rarity is missing."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, avg, col, count, lit

from cardlake.errors import InputError
from cardlake.models import card_features as features
from cardlake.models.evaluation import Evaluation
from cardlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)


def predict_rarity(
    documents: DataFrame, num_features: int = 2**13
) -> tuple[DataFrame, Evaluation]:
    """Predict the rarity of held-out cards and cards with a missing rarity.

    The model is a multinomial logistic regression on hashed rules words, type words and
    attributes. The label index and weights are fitted on the training set only. Returns
    ``id, role, rarity, predicted, confidence``, and the test accuracy compared with a
    majority-class baseline.
    """
    terms = f"array_distinct(concat({features.attribute_terms()}, {features.TYPE_TERMS}, {features.RULES_TERMS}))"
    cards, _, metrics = materialize_with_metrics(
        documents.selectExpr(
            "id",
            "rarity",
            f"{features.assign_split('rarity')} AS role",
            f"{terms} AS terms",
        ),
        n_train="count_if(role = 'train')",
    )
    if not metrics["n_train"]:
        raise InputError("no card has a rarity to learn from")
    train_df = cards.filter("role = 'train'")

    label_indexer = StringIndexer(inputCol="rarity", outputCol="label").fit(train_df)
    model = LogisticRegression(
        family="multinomial", regParam=0.002, standardization=False, maxIter=30
    ).fit(label_indexer.transform(features.hash_features(train_df, num_features)))
    if model.numClasses <= 2:
        model = _strip_training_summary(
            model, new_scratch_path(documents.sparkSession, "model")
        )

    scored = model.transform(
        features.hash_features(cards.filter("role <> 'train'"), num_features)
    )
    scored = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    ).transform(scored)
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    predictions = materialize(
        scored.select("id", "role", "rarity", "predicted", confidence)
    )

    prediction_cols = (col("predicted"), lit(label_indexer.labels[0]))
    accuracies = [
        avg((col("rarity") == prediction).cast("int")) for prediction in prediction_cols
    ]
    test_metrics = (
        predictions.filter("role = 'test'").agg(*accuracies, count("id")).first()
    )
    return predictions, Evaluation("rarity", "accuracy", *test_metrics)


def _strip_training_summary(
    model: LogisticRegressionModel, path: str
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    A binary model's summary references the SparkSession, which Spark 4.1 can't serialize for tasks.
    """
    model.save(path)
    return LogisticRegressionModel.load(path)
