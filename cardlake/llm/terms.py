"""Term extraction and document frequency counting."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cardlake.functions.sql import named_exprs
from cardlake.llm.workers import cut, to_valid_utf8, ship_library

TERM = re.compile(r"\w+")

# A task flushes its partial counts whenever they reach this many entries.
_MAX_PARTIAL_COUNTS = 2**19

_COUNTS_SCHEMA = pa.schema(
    {"group": pa.int64(), "term": pa.string(), "n_docs": pa.int64()}
)


def distinct_terms(text: str) -> set[str]:
    """Return the distinct lowercased terms in a text. A term is a run of Unicode letters, digits and underscores."""
    return set(map(str.lower, TERM.findall(text)))


def compute_document_frequencies(
    docs: DataFrame,
    extract_terms: Callable[[str], Iterable[str]],
    groups: str = "array(0L)",
    copies: str = "1L",
) -> DataFrame:
    """Return ``group, term, n_docs`` aggregated over all rows. ``extract_terms`` must return a text's distinct terms.

    ``groups`` is a SQL expression for the groups a row belongs to, and ``copies`` is a SQL expression for
    its weight. Counts are pre-aggregated map-side, so a frequent term shuffles only one row per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n_entries = defaultdict(Counter), 0
        for text, row_groups, weight in _iter_rows(batches):
            terms = list(extract_terms(text))
            for group in row_groups:
                n_entries -= len(counts[group])
                counts[group].update(
                    terms if weight == 1 else dict.fromkeys(terms, weight)
                )
                n_entries += len(counts[group])
                if n_entries >= _MAX_PARTIAL_COUNTS:
                    yield _to_record_batch(counts)
                    counts, n_entries = defaultdict(Counter), 0
        yield _to_record_batch(counts)

    ship_library(docs.sparkSession)
    texts = docs.select(
        to_valid_utf8("text").alias("text"), *named_exprs(groups=groups, copies=copies)
    )
    partial_counts = texts.mapInArrow(
        count_partition, "group bigint, term string, n_docs bigint"
    )
    return partial_counts.groupBy("group", "term").agg(
        *named_exprs(n_docs="sum(n_docs)")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in cut(batch.num_rows, batch.nbytes):
            yield from zip(*batch[row_slice].to_pydict().values())


def _to_record_batch(counts: dict[int, Counter]) -> pa.RecordBatch:
    groups = [group for group, counter in counts.items() for _ in counter]
    terms = [term for counter in counts.values() for term in counter]
    n_docs = [count for counter in counts.values() for count in counter.values()]
    return pa.record_batch([groups, terms, n_docs], schema=_COUNTS_SCHEMA)
