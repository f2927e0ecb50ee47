"""Detect credentials in text.

Three fixed patterns match long assigned values, cloud access keys and long hexadecimal strings.
They miss short passwords and those with symbols, but reporting everything that follows
"password:" would mostly flag placeholders and prose. A value in such a context is therefore reported
only if it resists a dictionary attack based on common passwords and the corpus vocabulary.
"""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from cardlake.errors import SettingsError
from cardlake.llm.columns import Text, with_struct_fields
from cardlake.llm.guesses import MAX_SEGMENT_LENGTH, estimate_guess_cost
from cardlake.llm.terms import distinct_terms, compute_document_frequencies
from cardlake.llm.workers import apply_per_row, to_valid_utf8
from cardlake.sources.scratch import materialize, release

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "credential")

# Minimum log10 guess count (one million guesses) for a value to be reported as a credential.
MIN_GUESS_COST = 6.0

# Maximum size of the dictionary broadcast to the executors. ``MIN_GUESS_COST`` never requires more.
MAX_DICTIONARY_WORDS = 10**6

# Common passwords, placeholders and login prompt words, which an attacker is assumed to try first, in this order.
COMMON_WORDS = tuple("""
    password admin secret changeme example test default none null true false your my the here token key api pass
    user username root guest login welcome letmein iloveyou monkey dragon master sunshine princess football
    baseball shadow superman hello love summer winter spring autumn placeholder redacted hidden removed sample
    dummy foo bar todo string value insert enter replace required optional incorrect invalid expired missing empty
    """.split())

_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    _IGNORE_CASE_FLAGS,
)
_MIN_ASSIGNED_CHARS = 12
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "passphrase",
    "pwd",
    "secret",
    "token",
    "apikey",
    "_key",
    "-key",
)
_KEYWORD_PATTERN = "|".join(_SECRET_KEYWORDS)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']*[^\s"'.,;:)\]}]))"""
_CONTEXT = re.compile(
    rf"""(?:(?:{_KEYWORD_PATTERN})["']?(?:[ \t]*(?:=>|:=|[:=])|[ ]is[ :])|--(?:{_KEYWORD_PATTERN})[ ]|\bbearer[ ])[ \t]*{_VALUE_PATTERN}"""
    r"|://[^\s/:@]+:([^\s/@]+)@",
    _IGNORE_CASE_FLAGS,
)

# Every ``_CONTEXT`` match contains one of these, and a substring check is far cheaper than the regex.
_PREFILTER_KEYWORDS = (*_SECRET_KEYWORDS, "bearer", "://")

# References to a secret stored elsewhere: variables, template placeholders, function calls and lookups.
_VARIABLE_REFERENCE = re.compile(
    r"\$[{(].*|\$[A-Z_]+|\{\{.*|<[^<>]*>|%\(?\w+[%)].*|[A-Za-z_]+(?:\.[A-Za-z_]+)+[(\[].*"
)

_SPANS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, guess_cost double>>"
)


def find_secrets(docs: DataFrame, min_guess_cost: float = MIN_GUESS_COST) -> DataFrame:
    """Add or replace the ``spans`` column with ``secret_spans``, using ``rank_words`` over all rows as the dictionary.

    A word whose rank alone reaches the threshold can't bring a value's guess cost below it. Only those
    words are pruned from the dictionary, so the same values are reported as with the full corpus vocabulary.

    Duplicate rows and null ids each get a result. Document text is never shuffled.
    """
    spans = secret_spans("text", rank_words(docs, 10**min_guess_cost), min_guess_cost)
    return with_struct_fields(docs, struct(spans.alias("spans")))


def rank_words(
    docs: DataFrame, max_rank: float = MAX_DICTIONARY_WORDS
) -> dict[str, int]:
    """Rank ``COMMON_WORDS`` first, then corpus words by descending document frequency, up to ``max_rank``.

    Tied words all get the last rank in their group, since an attacker has no reason to try one first.
    Values in a credential context are excluded, or a widely copied password would rank as an ordinary word.
    """
    doc_freqs = materialize(
        compute_document_frequencies(docs, _extract_dictionary_words).filter(
            ~col("term").isin(*COMMON_WORDS)
        )
    )
    rank_by_freq, rank = {}, len(COMMON_WORDS)
    for n_docs, n_words in sorted(
        doc_freqs.groupBy("n_docs").count().collect(), reverse=True
    ):
        if (rank := rank + n_words) <= max_rank:
            rank_by_freq[n_docs] = rank
    if max(rank_by_freq.values(), default=0) > MAX_DICTIONARY_WORDS:
        raise SettingsError(
            "the dictionary would be too large to broadcast; use a lower guess cost"
        )

    in_vocabulary = col("n_docs") >= min(rank_by_freq) if rank_by_freq else lit(False)
    vocabulary = (
        doc_freqs.filter(in_vocabulary).select("term", "n_docs").toArrow().to_pydict()
    )
    release(doc_freqs)
    common_ranks = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
    return common_ranks | dict(
        zip(vocabulary["term"], map(rank_by_freq.get, vocabulary["n_docs"]))
    )


def secret_spans(
    text: Text, ranks: Mapping[str, int], min_guess_cost: float = MIN_GUESS_COST
) -> Column:
    """Return all secrets in a text as ``kind, start, end, guess_cost``, with end-exclusive code point offsets.

    Spans are sorted by start, then by ``KINDS`` order; spans of different kinds may overlap. An ``assign``
    span runs from the name to the end of the value. A ``credential`` span covers only the value and is the
    only kind with a ``guess_cost``, which is at least ``min_guess_cost``. Null or empty text has no spans.
    """
    broadcast_ranks = SparkSession.active().sparkContext.broadcast(ranks)
    return apply_per_row(
        lambda value: scan_text(value, broadcast_ranks.value, min_guess_cost),
        _SPANS_SCHEMA,
        to_valid_utf8(text),
    )


def scan_text(
    text: str, ranks: Mapping[str, int], min_guess_cost: float = MIN_GUESS_COST
) -> list[tuple]:
    spans = [("access", *match.span(), None) for match in _ACCESS.finditer(text)]
    spans += [("hex", *match.span(), None) for match in _HEX.finditer(text)]
    if _passes_prefilter(text):
        assignments = [
            match
            for match in _ASSIGN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_CHARS
        ]
        spans += [("assign", *match.span(), None) for match in assignments]
        candidates = [
            (start, end, estimate_guess_cost(text[start:end], ranks))
            for start, end in _find_context_value_spans(text)
        ]
        spans += [
            ("credential", start, end, cost)
            for start, end, cost in candidates
            if cost >= min_guess_cost
        ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _passes_prefilter(text: str) -> bool:
    lowercased = text.lower()
    return any(keyword in lowercased for keyword in _PREFILTER_KEYWORDS)


def _find_context_value_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CONTEXT.finditer(text):
        if not _VARIABLE_REFERENCE.fullmatch(match[match.lastindex]):
            yield match.span(match.lastindex)


def _extract_dictionary_words(text: str) -> list[str]:
    terms = distinct_terms(_CONTEXT.sub(" ", text) if _passes_prefilter(text) else text)
    return [
        term for term in terms if len(term) <= MAX_SEGMENT_LENGTH and term.isalpha()
    ]
