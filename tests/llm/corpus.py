"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "\n\n",
    "x",
    "ÀÉ İı ß K 漢字 😀 e\u0301",
    "a\0b",
    "a\u00a0b\u2028c\x1cd\x85e",
)


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Build a DataFrame via Arrow so that reading it does not require a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id bigint, label int", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in names})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences and paragraphs of random pseudo-words."""
    words = []
    for _ in range(n_words):
        syllables = rng.choices(
            ("ba", "ren", "to", "mil", "su", "ko", "é", "dran", "vi", "lo"),
            k=rng.randint(1, 4),
        )
        word = (
            "".join(syllables).capitalize()
            if not words or "." in words[-1]
            else "".join(syllables)
        )
        words.append(word + rng.choices((" ", ", ", ". ", ".\n"), (30, 2, 2, 1))[0])
    return "".join(words).rstrip(" ,.\n") + "."


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text by applying one of four corruptions to random prose."""
    words = prose(rng, n_words).split()
    return rng.choice(
        (
            " ".join(word + rng.choice(("###", "$$$", "%%%")) for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " | ".join(words),
            " ".join(word for word in words[:4] for _ in range(n_words // 4)),
        )
    )
