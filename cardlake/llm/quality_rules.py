"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

All rules are row-level Spark expressions, so they need no shuffle and run no Python on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardlake.llm.columns import Text, bind_once, null_to_empty, with_struct_fields

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"

_SENTENCE_ENDS = ".!?:;…。！？؟।"
_CLOSING_CHARS = "\"'”’»)] \t\r"
_SENTENCE_BREAK = r"""(?<=[.!?…؟।]["'”’»)\]]?\h|[。！？])"""
_MENU_SEPARATORS = "|>»›•·"
_PUNCTUATION_RUN = rf"[!?#*$%&@^~=+_<{_MENU_SEPARATORS}]+"

_FAILURE_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the quality rules. Lengths are in code points; matching is case-insensitive."""

    # Reject documents below this word count, or above this percentage of words in repeated n-grams.
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    # Punctuation: a line needs a sentence ending and this many characters per punctuation run such as "!!".
    min_chars_per_mark_run: int = 25

    # Navigation: a line is a menu label, or has three or more entries whose average length is below this.
    min_chars_per_entry: int = 30
    menu_labels: tuple[str, ...] = (
        *(
            "home",
            "menu",
            "search",
            "log in",
            "login",
            "sign in",
            "sign up",
            "next",
            "previous",
        ),
        *(
            "back to top",
            "read more",
            "skip to content",
            "share this",
            "contact us",
            "about us",
        ),
    )

    # Boilerplate: a line up to this length contains a stock phrase. For longer lines, see ``max_stock_share``.
    max_boilerplate_chars: int = 160
    stock_phrases: tuple[str, ...] = (
        *(
            "all rights reserved",
            "licensed under",
            "released under the",
            "privacy policy",
            "cookie policy",
        ),
        *(
            "use cookies",
            "uses cookies",
            "terms of use",
            "terms of service",
            "enable javascript",
            "lorem ipsum",
        ),
    )

    # Reject a document if removed lines account for more than this fraction of the characters in its non-blank lines.
    max_lost_share: float = 0.5

    # A line of any length is boilerplate if sentences containing a stock phrase exceed this fraction of it.
    max_stock_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``quality_report`` fields as columns, replacing any existing columns with the same names.

    Each row is evaluated independently on its full text, so duplicate rows and null ids each get a result.
    """
    return with_struct_fields(docs, quality_report("text", rules))


def quality_report(text: Text, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct with the quality metrics, the cleaned text and whether the text passes the filter.

    - ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
      that duplicate an earlier line) and ``n_repeat_words`` (words in an n-gram that occurs at least twice)
      describe the original text. ``base_failed`` is true if it is too short or too repetitive.
    - ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count the removed lines by
      the first rule they fail, and ``lost_share`` is the fraction of text removed. Blank lines are preserved.
    - ``cleaned_text`` is the remaining text, and ``kept`` is true if the document passes.

    Null text is treated as empty: all counts are 0 and it is rejected. A text exactly at a threshold passes.
    """
    text = null_to_empty(text)
    lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), _classify_line(line, rules).alias("verdict")
        ),
    )

    def build_report(stats: Column, classified: Column) -> Column:
        n_words = stats["n_words"]
        n_repeat_words = stats["n_repeat_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        non_blank = _filter_lines_by_verdict(classified, "prose", *_FAILURE_REASONS)
        removed_chars = F.length(
            array_join(_filter_lines_by_verdict(classified, *_FAILURE_REASONS), "")
        )
        removed_ratio = when(
            removed_chars > 0, removed_chars / F.length(array_join(non_blank, ""))
        ).otherwise(0.0)
        counts = {
            "n_words": n_words,
            "word_chars": stats["word_chars"],
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(non_blank) - size(array_distinct(non_blank)),
            "n_repeat_words": n_repeat_words,
            **{
                f"n_{reason}_lines": size(_filter_lines_by_verdict(classified, reason))
                for reason in _FAILURE_REASONS
            },
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
            removed_ratio.alias("lost_share"),
            base_failed.alias("base_failed"),
            (~base_failed & (removed_ratio <= rules.max_lost_share)).alias("kept"),
            array_join(
                _filter_lines_by_verdict(classified, "prose", "blank"), "\n"
            ).alias("cleaned_text"),
        )

    word_stats = bind_once(
        regexp_extract_all(text, lit(_WORD), 0),
        lambda words: _compute_word_stats(words, rules),
    )
    return bind_once(
        word_stats,
        lambda stats: bind_once(
            lines, lambda classified: build_report(stats, classified)
        ),
    )


def _classify_line(line: Column, rules: QualityRules) -> Column:
    """Classify a line as ``blank``, ``prose`` or the name of the first rule it fails."""

    def has_stock_phrase(text: Column) -> Column:
        return lower(text).rlike(_build_phrase_pattern(rules.stock_phrases))

    def classify(length: Column, runs: Column) -> Column:
        n_entries = (
            size(F.filter(runs, lambda run: run.isin(*_MENU_SEPARATORS))).cast("bigint")
            + 1
        )
        n_long_runs = size(F.filter(runs, lambda run: F.length(run) > 1)).cast("bigint")
        is_menu = (n_entries >= 3) & (length < rules.min_chars_per_entry * n_entries)
        is_menu_label = line.rlike(
            rf"(?iU)\A\W*+{_build_phrase_pattern(rules.menu_labels)}\W*+\z"
        )
        boilerplate_sentences = F.filter(split(line, _SENTENCE_BREAK), has_stock_phrase)
        is_mostly_boilerplate = (
            F.length(array_join(boilerplate_sentences, ""))
            > rules.max_stock_share * length
        )
        is_boilerplate = has_stock_phrase(line) & (
            (length <= rules.max_boilerplate_chars) | is_mostly_boilerplate
        )
        ends_sentence = right(rtrim(line, lit(_CLOSING_CHARS)), lit(1)).isin(
            *_SENTENCE_ENDS
        )
        has_sentence = ends_sentence | line.contains(". ")
        return (
            when(~line.rlike(_WORD), "blank")
            .when(is_menu | is_menu_label, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                (length < rules.min_chars_per_mark_run * n_long_runs) | ~has_sentence,
                "punctuation",
            )
            .otherwise("prose")
        )

    punctuation_runs = regexp_extract_all(line, lit(_PUNCTUATION_RUN), 0)
    return bind_once(
        F.length(line),
        lambda length: bind_once(punctuation_runs, lambda runs: classify(length, runs)),
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a regex that matches any of the lowercased phrases. It never matches if ``phrases`` is empty."""
    return (
        "(?:"
        + ("|".join(rf"\Q{phrase.lower()}\E" for phrase in phrases) or "(?!)")
        + ")"
    )


def _filter_lines_by_verdict(classified: Column, *verdicts: str) -> Column:
    return F.filter(classified, lambda entry: entry["verdict"].isin(*verdicts))["line"]


def _compute_word_stats(words: Column, rules: QualityRules) -> Column:
    return struct(
        size(words).cast("bigint").alias("n_words"),
        F.length(array_join(words, "")).alias("word_chars"),
        _count_words_in_repeated_ngrams(words, rules.repeat_window)
        .cast("bigint")
        .alias("n_repeat_words"),
    )


def _count_words_in_repeated_ngrams(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    If all n-gram hashes are distinct, there are no repeats. Otherwise, sort the n-grams so duplicates are adjacent.
    """

    def map_ngrams(func: Callable[[list[Column], Column], Column]) -> Column:
        first_words = F.slice(words, 1, greatest(size(words) - n + 1, lit(0)))
        return transform(
            first_words,
            lambda first, i: func([first, *[words[i + k] for k in range(1, n)]], i),
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        disjoint_lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(n))
        )
        return aggregate(disjoint_lengths, lit(0), lambda total, count: total + count)

    ngram_hashes = map_ngrams(lambda ngram, _: xxhash64(*ngram))
    may_repeat = bind_once(
        ngram_hashes, lambda hashes: size(array_distinct(hashes)) < size(hashes)
    )
    ngrams = map_ngrams(
        lambda ngram, i: struct(
            array_join(array(*ngram), " ").alias("window"), i.alias("start")
        )
    )
    return when(
        may_repeat,
        bind_once(bind_once(sort_array(ngrams), find_repeat_starts), count_covered),
    ).otherwise(0)
