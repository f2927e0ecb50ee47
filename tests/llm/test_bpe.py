"""Tests that the backtracking BPE encoder matches tiktoken and round-trips losslessly."""

import hashlib
import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.errors import InputError
from cardlake.llm import queries
from cardlake.llm.bpe import SPLIT_PATTERN, Codec, Tokenizer, read_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    make_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
CHARACTERS = st.characters(max_codepoint=0x52F) | st.sampled_from(
    list("the's  \n\r漢字한😀\u3000\ufeff")
)


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected():
    return make_reference_encoder(read_ranks())


@pytest.fixture(scope="module")
def codec():
    return Codec(read_ranks())


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@settings(deadline=None, max_examples=400, database=None)
@given(st.text(CHARACTERS, max_size=80))
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [expected(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_pretokenization_matches_tiktoken_for_every_character():
    # These tokens merge a letter or digit with the next character only if both are in the same pre-token.
    merges = [bytes([first, lead_byte]) for first in b"a1" for lead_byte in range(256)]
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(merges, 256)}
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{c}\n1{c}\n" for c in characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    assert Codec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_unreachable_tokens_and_out_of_order_ranks(seed):
    rng = random.Random(seed)
    candidates = [
        bytes(letters)
        for length in range(2, 6)
        for letters in itertools.product(b"ab", repeat=length)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        token: rank for rank, token in enumerate(rng.sample(candidates, 30), 256)
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(100)]
    assert Codec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_encodes_long_pretoken_in_linear_time(expected):
    codec = Codec(read_ranks())
    text = "a" * 50_001 + "".join(random.Random(0).choices("etaoin", k=50_000))
    assert codec.encode(pa.array([text])).to_pylist() == [expected(text)]
    cache_stats = codec._compatible.cache_info()
    assert cache_stats.hits + cache_stats.misses < 4 * len(text)


def test_edge_case_duplicate_and_long_rows_round_trip_without_shuffle(
    spark, tokenizer, expected
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        prose(random.Random(0), 100_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded"
    )
    encoded_df = docs_df.withColumn("token_ids", tokenizer.encode("text"))
    result_df = encoded_df.withColumn("decoded", tokenizer.decode("token_ids"))
    assert [(row.token_ids, row.decoded) for row in collect_sorted(result_df)] == [
        (expected(text or ""), (text or "").encode()) for text in texts
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_decode_handles_null_and_unknown_ids(spark, tokenizer, expected):
    id_lists = [None, [], [-1], [10**6], [None], expected("ok")]
    df = make_df(spark, "doc_id bigint, ids array<int>", enumerate(id_lists))
    decoded_rows = collect_sorted(df.withColumn("bytes", tokenizer.decode("ids")))
    assert [row.bytes for row in decoded_rows] == [b"", b"", None, None, None, b"ok"]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        make_documents_df(spark, []).select(tokenizer.round_trip("text")).collect()
        == []
    )


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(InputError):
        Codec({b"a": 0})


def test_sample_corpus_matches_tiktoken_and_round_trips(spark, tiny_dir, expected):
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        collect_sorted(queries.token_round_trip(spark, tiny_dir)), texts, strict=True
    ):
        ids = expected(text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        assert row[1:] == (len(ids), *digests)
