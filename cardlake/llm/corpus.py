"""Read corpus tables and define the train/holdout splits of their labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cardlake.session import SKEW_DEFAULTS, apply_defaults
from cardlake.sources.scans import repartition_single_file


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    return repartition_single_file(
        apply_defaults(spark, SKEW_DEFAULTS).read.parquet(path), path
    )


@dataclass(frozen=True)
class LabelSplit:
    """A column of the ``labels`` table and its holdout fold, which must be excluded from training.

    A document's fold is the CRC-32 of its ID as a string, modulo ``n_folds``, so any system can reproduce the split.
    """

    column: str
    n_folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id, label`` for the training folds."""
        labels_df = read_corpus_table(spark, data_dir, "labels").filter(
            ~self.is_held_out()
        )
        return labels_df.select("doc_id", col(self.column).alias("label"))


QUALITY = LabelSplit("quality", n_folds=5, held_out_fold=0)
TOXICITY = LabelSplit("toxic", n_folds=4, held_out_fold=2)
