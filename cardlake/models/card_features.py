"""Bag-of-terms features and the train/test split for card documents."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from cardlake.functions.cards import TYPE_WORDS

_RULES_TEXT = "concat_ws('\\n', oracle_text, card_faces.oracle_text)"

# Each attribute is encoded as one term, such as "layout=flip". Null values get their own term.
ATTRIBUTES = {
    "layout": "layout",
    "set_type": "set_type",
    "language": "lang",
    "year": "left(released_at, 4)",
    "cost": "coalesce(cmc, array_max(card_faces.cmc))",
    "symbols": "regexp_count(mana_cost, '[{]')",
    "rules_lines": f"regexp_count({_RULES_TEXT}, '\\n')",
    "rules_length": f"floor(2 * log2(1 + length({_RULES_TEXT})))",
}

TYPE_TERMS = f"transform(coalesce({TYPE_WORDS}, array()), word -> 'type=' || word)"

RULES_TERMS = rf"regexp_extract_all({_RULES_TEXT}, r'[\p{{L}}\p{{N}}]+', 0)"


def attribute_terms(**extra_attributes: str) -> str:
    """Build a SQL array expression of the terms for ``ATTRIBUTES`` and any extra named SQL expressions."""
    terms = [
        f"'{name}=' || coalesce(string({expr}), '?')"
        for name, expr in (ATTRIBUTES | extra_attributes).items()
    ]
    return f"array({', '.join(terms)})"


def hash_features(cards: DataFrame, num_features: int) -> DataFrame:
    """Add a binary ``features`` vector by hashing ``terms``. Rare terms are not filtered out."""
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    ).transform(cards)


def assign_split(label_col: str) -> str:
    """Build a SQL expression for the split: ``missing`` if unlabelled, else ``test`` or ``train`` by the id's last character."""
    return f"CASE WHEN {label_col} IS NULL THEN 'missing' WHEN right(id, 1) IN ('0', '1', '2') THEN 'test' ELSE 'train' END"
