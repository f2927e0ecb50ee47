"""Training corpus pipeline: quality filtering, near-deduplication, decontamination, PII masking, tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full text of every row output by the
previous stage. The ``sf_dir`` directory provides the ``labels`` and ``benchmark`` tables. All stages
except the last preserve their input columns, regardless of name. Empty input produces empty output,
and nulls in columns other than ``text`` are passed through.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardlake.llm.bpe import Tokenizer
from cardlake.llm.columns import with_struct_fields
from cardlake.llm.corpus import QUALITY, read_corpus_table
from cardlake.llm.decontamination import decontaminate
from cardlake.llm.pii import sanitise
from cardlake.llm.quality_ranker import fit_quality_classifier
from cardlake.llm.simhash import drop_near_duplicates
from cardlake.session import get_session
from cardlake.sources.files import Location
from cardlake.sources.scratch import materialize_with_cleanup, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and blank texts. Duplicates get the same result."""
    return fit_quality_classifier(docs, QUALITY.training_labels(spark, sf_dir)).keep(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain all of a shorter item. Keep null texts."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them. Keep all rows and update ``n_chars`` for changed texts."""
    return sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip check ``decodes_exactly``.

    All rows are kept, and a null text has no tokens. Input columns with these names are overwritten,
    and an input column named ``decoded`` is dropped.
    """
    encoded_df = with_struct_fields(docs, Tokenizer(spark).round_trip("text"))
    derived_columns = {
        "n_tokens": expr("bigint(size(token_ids))"),
        "decodes_exactly": expr("decoded = binary(coalesce(text, ''))"),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage and read by the next stage. Once
    it is written, the stage's intermediate tables and the previous stage's output are dropped.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a job, from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, sanitise and encode a corpus."
    )
    parser.add_argument(
        "--corpus", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the tokens, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = get_session("corpus-pipeline")
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
