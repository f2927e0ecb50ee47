"""Backtracking byte-level BPE that produces the same token IDs as standard pairwise merging.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
its own text. The encoder therefore picks the longest token compatible with the previous one, and
backtracks when there is none. Each position is abandoned at most once, so the running time is
linear in the length of the text.
"""

import base64
import math
import os
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cardlake.errors import InputError, SettingsError
from cardlake.llm.columns import Text
from cardlake.llm.workers import apply_per_shard, to_valid_utf8

# Pre-tokenization pattern that GPT-2 style vocabularies were trained with. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken treats them as symbols when splitting.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CHAR_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_CODE_POINTS
    )
    + "]"
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Maximum size of a rank file that can be broadcast to the executors.
MAX_RANK_FILE_BYTES = 64 * 2**20

# Cache sizes for pieces and token pairs, per Python worker.
_MAX_CACHED_PIECES = 2**19
_MAX_CACHED_PAIRS = 2**19

# Longer pieces are unlikely to recur, so they are not cached.
_MAX_CACHED_PIECE_CHARS = 32


class _PieceCache(dict):
    """Cache of short piece encodings. It is cleared entirely when full, so a hit is a plain dict lookup."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        packed_ids = self._encode(piece)
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self[piece] = packed_ids
        return packed_ids


class Codec:
    """In-process BPE encoder and decoder. Tokens are stored as Latin-1 strings, one character per byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._arguments = ranks, pattern
        self._pattern = regex.compile(pattern)
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._matcher.add_word(token)
        self._matcher.make_automaton()
        self._max_token_bytes = max(map(len, self._ranks))
        self._last_token_on = _longest_tokens_by_prefix(self._ranks)
        self._shorter = {
            token: self._last_token_on[token[:-1]] for token in self._ranks
        }

        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)
        self._packed_ids = _PieceCache(self._encode_piece).__getitem__

    def __reduce__(self):
        return Codec, self._arguments

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        pieces_per_text = map(
            self._split,
            texts.to_pylist(),
            pc.match_substring_regex(texts, _NEWER_UNICODE_CHAR_CLASS).to_pylist(),
        )
        packed_ids = [
            b"".join(map(self._packed_ids, pieces)) for pieces in pieces_per_text
        ]
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it contains a null or unknown ID."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _split(self, text: str, has_newer_unicode: bool) -> list[str]:
        """Split text into pieces using Unicode 16 rules, even though the regex module supports later versions."""
        if not has_newer_unicode:
            return self._pattern.findall(text, concurrent=False)
        masked_text = regex.sub(
            _NEWER_UNICODE_CHAR_CLASS, "\N{REPLACEMENT CHARACTER}", text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._backtrack(data)
        return array("i", map(self._ranks.get, tokens)).tobytes()

    def _backtrack(self, data: str) -> list[str]:
        is_compatible = self._compatible
        next_shorter = self._shorter
        longest_match = self._longest_match
        tokens = [""]
        dead_ends = set()
        position = 0
        candidate = longest_match(data, 0)
        while True:
            end = position + len(candidate)
            if not candidate:
                dead_ends.add(position)
                position -= len(tokens[-1])
                candidate = next_shorter[tokens.pop()]
            elif end in dead_ends or not is_compatible(tokens[-1], candidate):
                candidate = next_shorter[candidate]
            elif end < len(data):
                tokens.append(candidate)
                position = end
                candidate = longest_match(data, end)
            else:
                return [*tokens[1:], candidate]

    def _longest_match(self, data: str, start: int) -> str:
        """Return the longest token at ``start``, which is the last token on the automaton's matching trie path."""
        lookahead = data[start : start + self._max_token_bytes]
        return self._last_token_on[lookahead[: self._matcher.longest_prefix(lookahead)]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as those same tokens. ``left`` is empty at the start of a piece."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


class Tokenizer:
    """Shuffle-free column functions that encode and decode with a vocabulary that is broadcast once.

    Each row is processed independently, regardless of its length. Null text is treated as empty and
    has no tokens. There are no special tokens: ``<|endoftext|>`` is encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        """``rank_file`` defaults to the multilingual rank file in the ``TOKENIZER_DIR`` directory."""
        self._codec = spark.sparkContext.broadcast(
            Codec(read_ranks(rank_file), pattern)
        )

    def encode(self, text: Text) -> Column:
        """Encode text as token IDs."""
        return apply_per_shard(
            lambda texts: self._codec.value.encode(texts),
            "array<int>",
            to_valid_utf8(text),
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to bytes. A null list is treated as empty; a null or unknown ID yields null."""
        id_lists = coalesce(token_ids, F.array()).cast("array<bigint>")
        return apply_per_shard(
            lambda batch: self._codec.value.decode(batch), "binary", id_lists
        )

    def round_trip(self, text: Text) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` bytes, computed in a single Python UDF call."""
        result_type = "token_ids array<int>, decoded binary"
        return apply_per_shard(
            lambda texts: self._codec.value.round_trip(texts),
            result_type,
            to_valid_utf8(text),
        )


def read_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Read a local rank file in which each line holds a Base64-encoded token followed by its rank."""
    if rank_file is None and "TOKENIZER_DIR" not in os.environ:
        raise SettingsError("name a rank file or set TOKENIZER_DIR")
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    )
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise InputError(f"{path} is too large for a vocabulary")
    entries = [line.rpartition(b" ") for line in path.read_bytes().splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


def _longest_tokens_by_prefix(tokens: Iterable[str]) -> dict[str, str]:
    """Map every token prefix to the longest token that the prefix starts with."""
    longest_by_prefix = {"": "", **{token: token for token in tokens}}
    for token in list(longest_by_prefix):
        for end in range(1, len(token)):
            longest_by_prefix.setdefault(
                token[:end], longest_by_prefix[token[: end - 1]]
            )
    return longest_by_prefix
