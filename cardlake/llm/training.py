"""Label cleaning and bounded sampling of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per document whose 0/1 labels agree. Nulls and other values are ignored."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hashes, a uniform sample that is independent of partitioning."""
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(size)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
