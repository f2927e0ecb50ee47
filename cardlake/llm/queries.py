"""Query entry points that take ``(spark, data_dir)`` and run the corpus operators with production settings.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` as
``<table>.parquet``. Each query processes its entire table and returns one row per input. Texts and
long lists are replaced with SHA-256 digests so that results are cheap to store and compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    sha2,
    size,
    transform,
)

from cardlake.functions.sql import named_exprs
from cardlake.llm import identifiers, secret_scan
from cardlake.llm.bpe import Tokenizer
from cardlake.llm.chat import PART_CHARS, ChatTemplate, format_conversations
from cardlake.llm.columns import with_struct_fields
from cardlake.llm.corpus import QUALITY, TOXICITY, LabelSplit, read_corpus_table
from cardlake.llm.decontamination import find_contamination
from cardlake.llm.pii import find_personal_data
from cardlake.llm.quality_ranker import QUALITY_THRESHOLD, fit_quality_classifier
from cardlake.llm.quality_rules import apply_quality_rules
from cardlake.llm.simhash import near_duplicate_groups
from cardlake.llm.toxicity import score_toxicity
from cardlake.llm.url_filter import filter_urls

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3

# Crawl policy as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and report the matching items."""
    docs, benchmark = [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    ]
    return find_contamination(docs, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        *named_exprs(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
        ),
        *("contaminated", "longest_match"),
        *named_exprs(
            locations="array_join(transform(matches, m -> concat_ws(':', m.item_id, m.start, m.end)), ',')"
        ),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the multilingual vocabulary and decode it again."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_struct_fields(docs, Tokenizer(spark).round_trip("text")).select(
        "doc_id",
        *named_exprs(
            n_tokens="bigint(size(token_ids))",
            ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ','), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and whether it passes the filter."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_share",
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(docs, QUALITY.training_labels(spark, data_dir))
    return _select_predictions(classifier.scores(), QUALITY, QUALITY_THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        score_toxicity(docs, TOXICITY.training_labels(spark, data_dir)),
        TOXICITY,
        TOXICITY_THRESHOLD,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate keys, tokens and passwords in each document."""
    findings = secret_scan.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _summarise_spans(findings, secret_scan.PATTERN_KINDS)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate direct identifiers, and terms that indirectly reveal them, in each document."""
    return _summarise_spans(
        find_personal_data(read_corpus_table(spark, data_dir, "documents")),
        identifiers.KINDS,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``, and block the aliases and mirrors of blocked pages."""
    rules = spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, URL_RULES))} AS rules(host, path, verdict)"
    )
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), rules, mirrors=True
    ).drop("url")


def chat_round_trip(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format conversations, then summarise the turns and loss-span text parsed back from each one's output.

    Digests of parts can't be combined, so this is the only place a split conversation is reassembled into one row.
    """
    formatted = format_conversations(turns, template, part_chars)
    parts = formatted.select(
        "*", explode(array(template.read_turns("text"))).alias("turns")
    ).select(
        *("conv_id", "part", "is_whole"),
        array_join(template.read_trained("text", "loss_spans"), "").alias("trained"),
        *named_exprs(
            transcript=r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')",
            n_turns="bigint(size(turns))",
            formatted_chars="bigint(length(text))",
        ),
    )
    concat_parts = (
        "array_join(sort_array(collect_list(struct(part, {} AS text))).text, '')".format
    )
    reassembled = (
        parts.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *named_exprs(
                trained=concat_parts("trained"), transcript=concat_parts("transcript")
            ),
            *named_exprs(
                n_turns="sum(n_turns)", formatted_chars="sum(formatted_chars)"
            ),
        )
    )
    return reassembled.union(
        parts.filter("is_whole").select(*reassembled.columns)
    ).select(
        *("conv_id", "n_turns"),
        *named_exprs(turns_sha256="sha2(transcript, 256)"),
        *named_exprs(
            loss_chars="bigint(length(trained))", loss_sha256="sha2(trained, 256)"
        ),
        "formatted_chars",
    )


def _select_predictions(
    scored: DataFrame, split: LabelSplit, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        split.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _summarise_spans(findings: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the fixed-pattern spans, plus all spans formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return findings.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
