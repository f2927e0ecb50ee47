"""Detect benchmark contamination in a training corpus with suffix arrays (based on Lee et al., ACL 2022).

Each task splits its documents into shards, builds a word-level suffix array per shard and
binary-searches it for every benchmark suffix that meets the minimum match length. The benchmark is
broadcast in blocks of bounded size, so passages shared by many documents do not create hot keys.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. They are
compared by value, not by hash.
"""

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    sha2,
    size,
    sort_array,
    struct,
)

from cardlake.errors import SettingsError
from cardlake.llm.columns import (
    bind_once,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from cardlake.llm.suffix_array import SuffixArray
from cardlake.llm.workers import apply_per_shard, to_valid_utf8
from cardlake.operators.joins import skew_join
from cardlake.operators.ordering import scan_in_slices
from cardlake.schemas import to_struct_type
from cardlake.sources.scratch import materialize, materialize_with_metrics, release

WINDOW_WORDS = 10
BLOCK_BYTES = 16 * 2**20
SHARD_BYTES = 4 * 2**20

_MATCH_FIELDS = {
    "item_id": "string",
    **dict.fromkeys(("item_word", "word", "n_words", "start", "end"), "bigint"),
}
_SEARCH_RESULT_SCHEMA = (
    f"n_words bigint, matches array<{to_struct_type(_MATCH_FIELDS)}>"
)

# The translation table lower-cases A to Z and maps every non-word byte to zero.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(256)
).lower()

_WORDS_COVERED = """
    aggregate(
        sort_array(transform(matches, m -> struct(m.word AS first, m.word + m.n_words AS last))),
        struct(0L AS covered, 0L AS reach),
        (seen, m) -> struct(seen.covered + greatest(m.last - greatest(m.first, seen.reach), 0) AS covered,
                            greatest(seen.reach, m.last) AS reach),
        seen -> seen.covered)
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its exact word-level matches against benchmark items (``item_id, text``).

    A match must span at least ``window`` words, or all of a shorter item. The added columns are:

    - ``matches``: the maximal matches, i.e. those not contained in another match of the same item text.
      Each has the ``item_id`` as a string, its 0-based word offsets in the item and in the document
      (``item_word``, ``word``), its length ``n_words`` and its code point offsets (``start``, ``end``);
    - ``n_words``, and ``n_hit`` for the number of words covered by any match;
    - ``longest_match`` in words, the sorted ``item_ids`` and ``contaminated``.

    Each row is evaluated independently on its full text, so duplicate rows and null ids each get a
    result. Null or empty texts have no words, in both the corpus and the benchmark. Benchmark items are
    deduplicated, different texts with the same id are all searched for, and a null id is treated as "".
    Other columns are preserved unless their names collide with the added ones.

    The corpus is scanned once per ``block_bytes`` of benchmark text. Neither ``block_bytes`` nor
    ``shard_bytes`` affects the result.
    """
    if window < 1:
        raise SettingsError("a window needs at least one word")
    blocks = _broadcast_blocks(benchmark, window, block_bytes)
    annotated = with_struct_fields(docs, _search_block(next(blocks), shard_bytes))
    if extra_matches := [
        _find_matches_by_digest(docs, block, shard_bytes) for block in blocks
    ]:
        annotated = _join_matches(annotated, extra_matches)
    return annotated.withColumns(
        {
            "matches": bind_once(sort_array("matches"), _deduplicate_sorted),
            "n_hit": expr(_WORDS_COVERED),
            "longest_match": expr("coalesce(array_max(matches.n_words), 0)"),
            "item_ids": expr("sort_array(array_distinct(matches.item_id))"),
            "contaminated": size("matches") > 0,
        }
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, with all columns unchanged."""
    packed = docs.select("text", struct("*").alias("document"))
    annotated = find_contamination(packed, benchmark, window, block_bytes=block_bytes)
    return annotated.filter("NOT contaminated").select("document.*")


class _Words(NamedTuple):
    """The tokenised words of a batch of texts, which are concatenated in ``data``."""

    data: np.ndarray
    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "_Words":
        normalized = b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
        data = np.frombuffer(normalized, np.uint8)
        boundaries = np.flatnonzero(np.diff(data != 0)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(normalized.translate(None, b"\0")),
        ]
        values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        text_starts = np.cumsum([1, *[len(text) + 1 for text in texts]])
        return cls(
            data,
            values,
            starts,
            ends,
            text_starts,
            np.searchsorted(starts, text_starts),
        )

    def numbered(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id sequence for ``SuffixArray`` and the word index at each position.

        Out-of-vocabulary words cannot be part of a match, so they become separators, like text boundaries.
        """
        token_ids = pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy() + 1
        sequence = np.insert(token_ids, self.first_words, 0)
        word_indices = np.insert(np.arange(len(token_ids)), self.first_words, 0)
        keep_indices = np.flatnonzero(
            np.concatenate([[1], sequence[1:] | sequence[:-1]])
        )
        return sequence[keep_indices], word_indices[keep_indices]

    def locate(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the text containing each word, and the word's offset within that text."""
        text_idx = np.searchsorted(self.first_words, word_idx, "right") - 1
        return text_idx, word_idx - self.first_words[text_idx]

    def code_points(
        self, text_idx: np.ndarray, *offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Convert byte offsets into ``data`` to code point offsets relative to the start of each text."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        origin, *points = [
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (self.text_starts[text_idx], *offsets)
        ]
        return [point - origin for point in points]


class _BenchmarkBlock:
    """A block of benchmark items encoded as one token id sequence, with the suffixes to search for."""

    def __init__(self, item_ids: pa.Array, texts: list[bytes], window: int):
        words = _Words.of(texts)
        self.vocabulary = pc.unique(words.values)
        self.item_ids = item_ids
        self.sequence, word_indices = words.numbered(self.vocabulary)

        positions = np.flatnonzero(self.sequence)
        text_idx, item_word = words.locate(word_indices[positions])
        item_size = np.diff(words.first_words)[text_idx]
        min_length = np.minimum(item_size, window)
        suffixes = np.array([positions, min_length, item_word, text_idx], np.int32)
        self.starts, self.lengths, self.item_words, self.items = suffixes[
            :, item_word + min_length <= item_size
        ]
        self.depth = item_size.max(initial=1)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count and the matches for each text in a shard."""
        words = _Words.of(texts.to_pylist())
        sequence, word_indices = words.numbered(self.vocabulary)
        suffix_array = SuffixArray(sequence, self.depth)
        shard_pos, block_pos, length = suffix_array.maximal_matches(
            self.sequence, self.starts, self.lengths
        )
        suffix = np.searchsorted(self.starts, block_pos)
        item, item_word, word, length = _keep_maximal_matches(
            self.items[suffix], self.item_words[suffix], word_indices[shard_pos], length
        )

        text_idx, doc_word = words.locate(word)
        start, end = words.code_points(
            text_idx, words.starts[word], words.ends[word + length - 1]
        )
        fields = [self.item_ids.take(item), item_word, doc_word, length, start, end]
        offsets = np.searchsorted(word, words.first_words).astype(np.int32)
        matches = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, list(_MATCH_FIELDS))
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.first_words), matches], ["n_words", "matches"]
        )


def _keep_maximal_matches(*matches: np.ndarray) -> list[np.ndarray]:
    """Drop matches contained in another match of the same item, and sort the rest by shard position.

    The input and output are the parallel arrays ``item, item_word, word, length``.
    """
    item, item_word, word, length = np.array(matches, np.int64)
    order = np.lexsort([item_word, -length, word, item])
    end_keys = (item << 32 | word + length)[order]
    keep_indices = order[np.diff(np.maximum.accumulate(end_keys), prepend=-1) > 0]
    keep_indices = keep_indices[np.argsort(word[keep_indices], kind="stable")]
    return [column[keep_indices] for column in (item, item_word, word, length)]


def iter_item_blocks(
    benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[Row]]:
    """Yield the deduplicated benchmark items in one or more blocks, with their texts as bytes.

    Blocks are split on a running total of item sizes, so a block exceeds ``block_bytes`` by at most
    its last item, no matter how many texts share an id.
    """
    distinct = benchmark.select(
        to_valid_utf8(col("item_id").cast("string")).alias("item_id"),
        null_to_empty("text").cast("binary").alias("text"),
    ).distinct()
    with_size = distinct.selectExpr(
        "*", "bigint(length(text)) + octet_length(item_id) AS size"
    )
    items, _, metrics = materialize_with_metrics(
        with_size, total="coalesce(sum(size), 0)"
    )
    if metrics["total"] <= block_bytes:
        yield items.select("item_id", "text").collect()
    else:
        with_keys = items.selectExpr("*", "0 AS line", "sha2(text, 256) AS digest")
        with_running_total = materialize(
            scan_in_slices(
                with_keys, ["line"], ["digest", "item_id"], running={"reach": "size"}
            )
        )
        for block_idx in range(metrics["total"] // block_bytes + 1):
            block_items = with_running_total.filter(
                f"(reach - size) DIV {block_bytes} = {block_idx}"
            )
            if block := block_items.select("item_id", "text").collect():
                yield block
        release(with_running_total)
    release(items)


def _broadcast_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    for items in iter_item_blocks(benchmark, block_bytes):
        item_ids = pa.array([item.item_id for item in items], pa.string())
        yield benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(item_ids, [item.text for item in items], window)
        )


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(ordered, lambda match, i: ~match.eqNullSafe(get(ordered, i - 1)))


def _search_block(block: Broadcast, shard_bytes: int) -> Column:
    text = null_to_empty("text").cast("binary")
    return apply_per_shard(
        lambda texts: block.value.search(texts),
        _SEARCH_RESULT_SCHEMA,
        text,
        shard_bytes=shard_bytes,
    )


def _find_matches_by_digest(
    docs: DataFrame, block: Broadcast, shard_bytes: int
) -> DataFrame:
    """Search for one block in a separate corpus scan, keying the matches by digest instead of keeping the texts."""
    matched_docs = with_struct_fields(
        docs.select("text"), _search_block(block, shard_bytes)
    ).filter("size(matches) > 0")
    matches = materialize(
        matched_docs.selectExpr(
            "sha2(text, 256) AS digest", "explode(matches) AS match"
        ).distinct()
    )
    block.destroy()
    return matches


def _join_matches(annotated: DataFrame, extra_matches: list[DataFrame]) -> DataFrame:
    digest_col = unique_column_name(annotated, "digest")
    extra_col = unique_column_name(annotated, "more")
    matches_by_digest = (
        reduce(DataFrame.union, extra_matches)
        .groupBy("digest")
        .agg(collect_list("match"))
        .toDF(digest_col, extra_col)
    )
    joined = skew_join(
        annotated.withColumn(digest_col, sha2("text", 256)),
        matches_by_digest,
        digest_col,
        "left",
    )
    return joined.withColumn(
        "matches", expr(f"coalesce(matches || {extra_col}, matches)")
    ).drop(digest_col, extra_col)
