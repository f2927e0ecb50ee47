"""Price estimation for cards that have no price in the feed."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from cardlake.errors import InputError
from cardlake.functions.cards import PRICE_USD
from cardlake.models import card_features as features
from cardlake.models.evaluation import Evaluation
from cardlake.sources.scratch import materialize, materialize_with_metrics


def estimate_prices(
    documents: DataFrame, num_features: int = 2**15
) -> tuple[DataFrame, Evaluation]:
    """Estimate prices for held-out cards and cards with a missing price.

    The model is a ridge regression of the log price on hashed card and set attributes. Returns
    ``id, role, price, estimate``, and the mean absolute log error on the test set compared with
    a median-price baseline.
    """
    terms = f"array_distinct(concat({features.attribute_terms(rarity='rarity')}, {features.TYPE_TERMS}))"
    cards, _, metrics = materialize_with_metrics(
        documents.selectExpr(
            "id", f"nullif({PRICE_USD}, 0) AS price", f"{terms} AS terms"
        ).selectExpr(
            "*", f"{features.assign_split('price')} AS role", "ln(price) AS label"
        ),
        n_train="count_if(role = 'train')",
    )
    if not metrics["n_train"]:
        raise InputError("no card has a price to learn from")
    train_df = cards.filter("role = 'train'")

    ridge = LinearRegression(
        solver="l-bfgs", regParam=0.002, standardization=False, maxIter=25
    )
    model = ridge.fit(features.hash_features(train_df, num_features))
    scored = model.transform(
        features.hash_features(cards.filter("role <> 'train'"), num_features)
    )
    estimates = materialize(
        scored.selectExpr("id", "role", "price", "exp(prediction) AS estimate")
    )

    (median,) = train_df.approxQuantile("label", [0.5], 0.0001)
    test_metrics = (
        estimates.filter("role = 'test'")
        .selectExpr(
            "avg(abs(ln(estimate) - ln(price)))",
            f"avg(abs({median!r}D - ln(price)))",
            "count(*)",
        )
        .first()
    )
    return estimates, Evaluation("prices", "mean_absolute_log_error", *test_metrics)
