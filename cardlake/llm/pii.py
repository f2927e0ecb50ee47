"""Sanitise PII according to each term's disclosure risk (based on Sánchez and Batet, JASIST 2016).

Masking an address is not enough if the name next to it occurs only with that address. The protected
entities are the direct identifiers in the texts plus any terms the caller lists. Using counts over the
corpus's distinct texts, an entity c has information content IC(c) = -log p(c), of which a term t
discloses PMI(c; t) = log p(c | t) / p(c). In each document containing c, a term with PMI >= IC / strictness
is replaced by its nearest generalisation below that threshold, or redacted if there is none.

Every entity is tested, however rare. On counts alone, though, any rare word appears to identify the one
text it occurs in, so low-support entity-term pairs also need evidence from the term's position and spelling.

Documents without a protected entity are never changed.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    log,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from cardlake.errors import SettingsError
from cardlake.functions.sql import named_exprs
from cardlake.llm.identifiers import Identifier, find_identifiers
from cardlake.llm.terms import TERM, distinct_terms, compute_document_frequencies
from cardlake.llm.workers import apply_per_row, apply_per_shard, to_valid_utf8
from cardlake.operators.dedupe import first_per_key
from cardlake.operators.joins import skew_join
from cardlake.sources.scratch import materialize, materialize_with_metrics, release

REDACTION_PLACEHOLDER = "[REDACTED]"

_SPANS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, replacement string>>"
)

# Numbers of up to this many digits are generalised digit by digit; longer ones are redacted.
_MAX_ROUNDED_DIGITS = 12

_SENTENCE_END = re.compile(r"[.!?]\s")

# Words that introduce contact details. They are never treated as names, even when capitalised.
_CONTACT_KEYWORDS = frozenset(
    (
        "ask",
        "call",
        "contact",
        "email",
        "fax",
        "mail",
        "phone",
        "reach",
        "send",
        "tel",
        "write",
    )
)

# Size of the duplicate-text bitmap in 64-bit words. It affects shuffle volume only, never the result.
_BITMAP_WORDS = 2**19


@dataclass(frozen=True)
class PrivacyPolicy:
    """Configures what is protected and how strictly. Terms are single lower-case words.

    At a ``strictness`` of 1, only terms that never occur without an entity are replaced; higher values
    also catch weaker associations. If a term co-occurs with the entity in at least ``min_support``
    distinct texts, the counts alone decide. A rarer pair also needs one of the two ``cues``, or both
    if it occurs in a single text. ``broader`` maps terms to more general ones, such as a village to
    its county. Numbers are generalised by masking their trailing digits.
    """

    strictness: float = 1.05
    min_support: int = 3
    protected_terms: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)
    near_words: int = 8

    def __post_init__(self) -> None:
        if min(self.strictness, self.min_support, self.near_words) < 1:
            raise SettingsError(
                "strictness, minimum support and near words are at least 1"
            )

    def entities(self, text: str) -> list[Identifier]:
        """Return the protected entities in a text, sorted by start offset."""
        entities = find_identifiers(text)
        if self.protected_terms:
            terms = [
                Identifier("protected", *match.span(), match[0].lower())
                for match in TERM.finditer(text)
            ]
            entities += [term for term in terms if term.value in self.protected_terms]
        return sorted(entities, key=lambda entity: entity.start)

    def entity_names(self, text: str) -> list[str]:
        return sorted(
            {f"{entity.kind}:{entity.value}" for entity in self.entities(text)}
        )

    def terms(self, text: str) -> list[str]:
        """Return the distinct terms outside the entity spans, plus all their generalisations."""
        terms = distinct_terms(_mask_entities(text, self.entities(text)))
        generalisable = [*filter(str.isdigit, terms), *(self.broader.keys() & terms)]
        terms.update(*map(self.generalisations, generalisable))
        return list(terms)

    def cues(self, text: str) -> list[tuple[str, int]]:
        """Return ``(term, n_cues)`` for terms with one or both cues that their co-occurrence is not by chance.

        The proximity cue applies to terms within ``near_words`` of an entity. The name cue applies to
        terms that are part of an entity or are not lower case. A sentence-initial capital counts only if
        that sentence contains an entity. Generalisations inherit the cues of their terms.
        """
        entities = self.entities(text)
        masked = _mask_entities(text, entities)
        words = list(TERM.finditer(masked))
        sentence_ends = [end.start() for end in _SENTENCE_END.finditer(masked)]
        entity_positions = {
            bisect_left(words, entity.start, key=re.Match.start) for entity in entities
        }
        nearby_positions = {
            i
            for pos in entity_positions
            for i in range(pos - self.near_words, pos + self.near_words)
        }
        entity_sentences = {
            bisect_left(sentence_ends, entity.start) for entity in entities
        }
        entity_terms = distinct_terms(" ".join(entity.value for entity in entities))

        nearby_terms = set()
        name_terms = set()
        prev_sentence = None
        for i, word in enumerate(words):
            term, sentence = word[0].lower(), bisect_left(sentence_ends, word.start())
            is_sentence_case = (
                sentence != prev_sentence
                and sentence not in entity_sentences
                and word[0].istitle()
            )
            if term not in _CONTACT_KEYWORDS and (
                term in entity_terms or not (word[0].islower() or is_sentence_case)
            ):
                name_terms.update((term, *self.generalisations(term)))
            if i in nearby_positions:
                nearby_terms.update((term, *self.generalisations(term)))
            prev_sentence = sentence
        return [
            (term, (term in nearby_terms) + (term in name_terms))
            for term in nearby_terms | name_terms
        ]

    def generalisations(self, term: str) -> Iterator[str]:
        """Yield the generalisations of a term, from most to least specific."""
        seen, ancestor = {term}, term
        while (ancestor := self.broader.get(ancestor)) and ancestor not in seen:
            seen.add(ancestor)
            yield ancestor
        if term.isdigit() and len(term) <= _MAX_ROUNDED_DIGITS:
            yield from (
                term[:prefix_length].ljust(len(term), "x")
                for prefix_length in range(len(term) - 1, 0, -1)
            )

    def rewrite(
        self, text: str, disclosing_terms: list[str] | None
    ) -> tuple[list[tuple], str]:
        """Return the spans of the entities and disclosing terms, and the text with those spans replaced."""
        entities = self.entities(text)
        risky_terms = set(disclosing_terms or ())
        spans = [
            (entity.kind, entity.start, entity.end, f"[{entity.kind.upper()}]")
            for entity in entities
        ]
        for match in (
            TERM.finditer(_mask_entities(text, entities)) if risky_terms else ()
        ):
            if (term := match[0].lower()) in risky_terms:
                safe_term = next(
                    (
                        candidate
                        for candidate in self.generalisations(term)
                        if candidate not in risky_terms
                    ),
                    None,
                )
                spans.append(
                    ("generalised", *match.span(), safe_term)
                    if safe_term
                    else ("removed", *match.span(), REDACTION_PLACEHOLDER)
                )
        spans.sort(key=lambda span: span[1])
        return spans, _replace_spans(text, spans)


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Add ``spans`` and ``sanitised_text`` for each full text, overwriting any columns with those names.

    A span has a ``kind``, code point offsets (``start``, exclusive ``end``) and a ``replacement``. The
    kinds are those in ``identifiers.KINDS``, then ``protected``, ``generalised`` and ``removed``;
    spans are sorted by start and then in that order. Where spans overlap, all the text they cover is replaced.

    A null or empty text has no spans and is left unchanged. Every row gets a result, including duplicate
    rows and null ids, but duplicate texts are counted once. A term exactly at the threshold is replaced.
    """
    input_docs = docs.drop("spans", "sanitised_text")
    return _sanitise_documents(input_docs, policy).select(
        "document.*", "spans", "sanitised_text"
    )


def sanitise(
    docs: DataFrame,
    policy: PrivacyPolicy = PrivacyPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Return all rows and columns, with ``text`` replaced by the ``sanitised_text`` from ``find_personal_data``.

    Where a text changes, ``length_column`` is set to its new length.
    """
    rewritten = col("document").withField("text", col("sanitised_text"))
    if length_column:
        length = when(size("spans") > 0, F.length("sanitised_text")).otherwise(
            col("document")[length_column]
        )
        rewritten = rewritten.withField(length_column, length)
    return (
        _sanitise_documents(docs, policy)
        .select(rewritten.alias("document"))
        .select("document.*")
    )


def _sanitise_documents(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return each row as a ``document`` struct, with its ``spans`` and ``sanitised_text``."""
    entity_names = apply_per_row(
        policy.entity_names, "array<string>", to_valid_utf8("text")
    )
    scanned = docs.select(
        struct("*").alias("document"), explode(array(entity_names)).alias("entities")
    )
    pii_docs = materialize(
        scanned.filter("size(entities) > 0").withColumn(
            "digest", xxhash64("document.text")
        )
    )

    with_terms = pii_docs.join(
        _find_disclosing_terms(docs, pii_docs, policy), "digest", "left"
    )
    rewritten = apply_per_row(
        policy.rewrite,
        f"spans {_SPANS_SCHEMA}, sanitised_text string",
        to_valid_utf8("document.text"),
        "terms",
    )
    passthrough_cols = named_exprs(
        spans=f"CAST(array() AS {_SPANS_SCHEMA})", sanitised_text="document.text"
    )
    clean_docs = scanned.filter("size(entities) = 0").select(
        "document", *passthrough_cols
    )
    return with_terms.select("document", inline(array(rewritten))).union(clean_docs)


def _find_disclosing_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Return ``digest, terms``: the terms in each text of ``pii_docs`` that disclose one of its entities."""
    cohort_members = materialize(_build_entity_cohorts(pii_docs))
    cohorts_by_digest = cohort_members.groupBy("digest").agg(
        *named_exprs(cohorts="collect_list(cohort)")
    )
    texts = skew_join(
        pii_docs.select("digest", "document.text"), cohorts_by_digest, "digest"
    )
    distinct_texts = materialize(first_per_key(texts, ["digest"], ["text"]))
    digests, n_texts, _ = materialize_with_metrics(
        docs.groupBy(xxhash64("text").alias("digest")).agg(
            *named_exprs(copies="count(*)")
        )
    )

    cooccurrences = compute_document_frequencies(
        distinct_texts, policy.terms, "cohorts"
    ).toDF("cohort", "term", "n_both")
    cues = inline(
        apply_per_row(
            policy.cues, "array<struct<term string, n_cues int>>", to_valid_utf8("text")
        )
    )
    cue_counts = distinct_texts.select("cohorts", cues).select(
        explode("cohorts").alias("cohort"), "term", "n_cues"
    )
    cue_counts = cue_counts.groupBy("cohort", "term").agg(
        *named_exprs(n_cues="max(n_cues)")
    )
    counts = skew_join(
        cooccurrences.join(cue_counts, ["cohort", "term"], "left"),
        _count_texts_per_term(docs, digests, policy),
        "term",
    )
    counts = skew_join(
        counts, cohort_members.select("cohort", "n_entity").distinct(), "cohort"
    )
    information_content = log(n_texts / col("n_entity"))
    pmi = information_content + log(col("n_both") / col("n_term"))
    is_risky = (pmi > 0) & (pmi >= information_content / policy.strictness)
    has_evidence = expr(
        f"n_both >= {policy.min_support} OR n_cues >= IF(n_both = 1, 2, 1)"
    )
    risky_pairs = materialize(
        counts.filter(is_risky & has_evidence).select("cohort", "term")
    )

    terms = explode(apply_per_row(policy.terms, "array<string>", to_valid_utf8("text")))
    affected_members = skew_join(
        cohort_members, risky_pairs.select("cohort").distinct(), "cohort", "semi"
    )
    term_occurrences = distinct_texts.join(affected_members, "digest", "semi").select(
        "digest", terms.alias("term")
    )
    disclosing_terms = term_occurrences.join(risky_pairs, "term").join(
        cohort_members, ["digest", "cohort"], "semi"
    )
    terms_by_digest = materialize(
        disclosing_terms.groupBy("digest").agg(*named_exprs(terms="collect_set(term)"))
    )
    release(cohort_members, distinct_texts, digests, risky_pairs)
    return terms_by_digest


def _count_texts_per_term(
    docs: DataFrame, digests: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Return ``term, n_term``: the number of distinct texts per term. ``digests`` has each text's ``digest, copies``.

    All rows are counted in their existing partitions and duplicates are then subtracted, which avoids
    shuffling the corpus.
    """
    duplicate_digests = digests.filter("copies > 1")
    candidates = docs.select("text", xxhash64("text").alias("digest")).filter(
        _might_contain_digest(duplicate_digests)
    )
    corrections = (
        first_per_key(candidates, ["digest"], ["text"])
        .join(duplicate_digests, "digest")
        .selectExpr("text", "1 - copies")
    )
    weighted = docs.selectExpr("text", "1L AS weight").union(corrections)
    return compute_document_frequencies(
        weighted, policy.terms, copies="weight"
    ).selectExpr("term", "n_docs AS n_term")


def _might_contain_digest(digests: DataFrame) -> Column:
    """Test whether ``digest`` is in ``digests`` using a single-hash Bloom filter, so false positives are possible."""
    words = digests.groupBy(
        pmod(shiftright("digest", 6), lit(_BITMAP_WORDS)).alias("word")
    )
    words = words.agg(
        *named_exprs(bits="bit_or(shiftleft(1L, int(digest & 63)))")
    ).toArrow()
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    bitmap_bc = digests.sparkSession.sparkContext.broadcast(bitmap)

    def is_bit_set(shard: pa.Array) -> pa.Array:
        values = shard.to_numpy()
        return pa.array(
            (bitmap_bc.value[(values >> 6) % len(bitmap_bc.value)] >> (values & 63)) & 1
            == 1
        )

    return apply_per_shard(is_bit_set, "boolean", "digest")


def _build_entity_cohorts(pii_docs: DataFrame) -> DataFrame:
    """Return ``digest, cohort, n_entity`` for each distinct text and each of its entity cohorts.

    Entities that occur in exactly the same texts have identical counts and form one cohort. Term
    co-occurrences for a widely copied list of a thousand addresses are thus counted once, not per address.
    """
    mentions = pii_docs.select("digest", explode("entities").alias("entity")).distinct()
    entities = mentions.groupBy("entity").agg(
        *named_exprs(cohort="bit_xor(digest)", n_entity="count(*)")
    )
    return skew_join(mentions, entities, "entity").drop("entity").distinct()


def _mask_entities(text: str, entities: list[Identifier]) -> str:
    """Replace the entities in a text with spaces, preserving all offsets."""
    parts, position = [], 0
    for _, start, end, _ in entities:
        parts += [text[position:start], " " * (end - max(start, position))]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _replace_spans(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for _, start, end, replacement in spans:
        if end > position:
            parts += [text[position:start], replacement]
            position = end
    return "".join([*parts, text[position:]])
