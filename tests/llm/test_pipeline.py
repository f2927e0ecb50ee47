"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from cardlake.llm.bpe import Codec, read_ranks
from tests.llm.corpus import (
    collect_sorted,
    make_df,
    junk,
    prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_rng = random.Random(0)
CLEAN_TEXTS = [prose(_rng, 150) for _ in range(60)] + [prose(_rng, 30_000)]
BENCHMARK_TEXT = prose(_rng, 30)
PII_BASE_TEXT = prose(_rng, 150)
INJECTED_TEXTS = [
    f"{PII_BASE_TEXT} Write to ann@example.org today.",
    *[
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[-1] + " Again.",
        f"{prose(_rng, 150)} {BENCHMARK_TEXT}",
        None,
        "",
    ],
    *[junk(_rng, 100) for _ in range(40)],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = CLEAN_TEXTS + INJECTED_TEXTS
    docs = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id < 50), None)
        for doc_id in (*range(50), *range(len(texts) - 35, len(texts)))
    ]
    make_df(spark, DOCUMENTS_SCHEMA, docs).write.parquet(f"{path}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    rows = collect_sorted(corpus_pipeline.run(spark, folder))
    texts = (
        Codec(read_ranks())
        .decode(pa.array([row.token_ids for row in rows]))
        .cast("string")
        .to_pylist()
    )
    assert texts == [*CLEAN_TEXTS, f"{PII_BASE_TEXT} Write to [EMAIL] today."]
    assert [(row.doc_id, row.n_chars) for row in rows] == list(
        enumerate(map(len, texts))
    )
    assert all(
        row.decodes_exactly and row.n_tokens == len(row.token_ids) for row in rows
    )


def test_job_writes_tokens_and_rejects_existing_output(spark, folder, tmp_path):
    output_path = str(tmp_path / "tokens")
    corpus_pipeline.main(["--corpus", folder, "--output", output_path])
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--corpus", folder, "--output", output_path])
    assert (
        spark.read.parquet(output_path).filter("decodes_exactly").count()
        == len(CLEAN_TEXTS) + 1
    )


@pytest.mark.parametrize("number, n_kept", list(enumerate([3, 2, 5, 5, 5])))
def test_each_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, number, n_kept
):
    _, stage = corpus_pipeline.STAGES[number]
    rows = [(1, CLEAN_TEXTS[1], "en", None, None)] * 2 + [
        (None, CLEAN_TEXTS[1], None, None, 7),
        (None,) * 5,
        (9, "", "", "", 0),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "fingerprint",
        "matches",
        "spans",
        "token_ids",
        "key",
    )
    result_df = stage(spark, docs, folder)
    assert len(result_df.collect()) == n_kept
    assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.encode_tokens
    assert stage(spark, docs.limit(0), folder).collect() == []
