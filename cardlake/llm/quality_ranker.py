"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its text features, and document A is preferred to B with
probability sigmoid(strength A - strength B). Fitting is therefore logistic regression on feature
differences. Strengths are only relative, so the cutoff is a quantile of their distribution.

The features are structural, not lexical, so one model works for all space-delimited languages.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    lit,
    row_number,
    xxhash64,
)

from cardlake.errors import SettingsError
from cardlake.functions.sql import named_exprs
from cardlake.llm.columns import Text
from cardlake.llm.training import bounded_sample, get_consistent_labels, sigmoid
from cardlake.llm.workers import apply_per_row, to_valid_utf8
from cardlake.operators.dedupe import first_per_key
from cardlake.operators.joins import skew_join
from cardlake.sources.scratch import materialize, materialize_with_metrics

# The score of a document whose strength is exactly at the cutoff.
QUALITY_THRESHOLD = 0.3

# Training set limits: labelled documents per class, and preference pairs.
MAX_EXAMPLES = 10_000
MAX_PAIRS = 100_000

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".,;:",
    b"!?",
    b"#*$%&^~\\",
    b"|<>/",
    b"\"'()[]{}=+_@-",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], float
)

# Bin width of the strength histogram. Features are bounded, so the number of bins is too.
_STEP = 1 / 128


def text_features(text: str) -> np.ndarray | None:
    """Return ratios of byte classes and of repeated or short words, their square roots, and two length features.

    Ratios are smoothed towards zero for short texts. Returns None if the text has no words.
    """
    words = text.split()
    data = np.frombuffer(text.encode(), np.uint8)
    if not words:
        return None
    # Collapse consecutive duplicate words, otherwise runs of a repeated short word would look like prose.
    counts = Counter(word for word, _ in groupby(words))
    word_counts = [
        len(words) - counts.total(),
        max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))),
        max(counts.values()) - 1,
        sum(
            count for word, count in counts.items() if len(word) <= 3 and word.isalpha()
        ),
    ]
    byte_counts = _BYTE_CLASS_MATRIX @ np.bincount(data, minlength=256)
    ratios = np.concatenate(
        [byte_counts / (len(data) + 25), np.divide(word_counts, len(words) + 4)]
    )
    return np.concatenate(
        [ratios, np.sqrt(ratios), np.log([len(words), len(text) / len(words)]) / 10]
    )


@dataclass(frozen=True)
class Ranker:
    """A linear model with one weight per feature in ``text_features``."""

    weights: np.ndarray

    def strength(self, text: Text) -> Column:
        """Return the strength of a text, or null if it has no words."""
        return apply_per_row(self._strength, "double", to_valid_utf8(text))

    def _strength(self, text: str) -> float | None:
        features = text_features(text)
        return None if features is None else float(features @ self.weights)


def pairs_from_labels(
    labels: DataFrame, max_examples: int = MAX_EXAMPLES, opponents: int = 10
) -> DataFrame:
    """Build preference pairs ``winner_id, loser_id`` in which documents labelled 1 beat those labelled 0.

    Up to ``max_examples`` per class are sampled and indexed, and each majority-class document is paired
    with the next ``opponents`` minority-class documents. The pair count is thus linear in the label count.
    """
    consistent_labels = get_consistent_labels(labels)
    positives, negatives = [
        bounded_sample(consistent_labels.filter(f"label = {label}"), max_examples)
        for label in (1, 0)
    ]
    row_index = (
        row_number().over(
            Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
        )
        - 1
    )
    indexed, count, metrics = materialize_with_metrics(
        positives.union(negatives).withColumn("seat", row_index),
        n_good="count_if(label = 1)",
    )
    n_good = metrics["n_good"]
    n_bad = count - metrics["n_good"]

    winners = indexed.filter("label = 1").selectExpr("doc_id AS winner_id", "seat")
    losers = indexed.filter("label = 0").selectExpr("doc_id AS loser_id", "seat")
    majority, minority = (winners, losers) if n_good >= n_bad else (losers, winners)
    n_minority = max(min(n_good, n_bad), 1)
    join_keys = expr(
        f"explode(transform(sequence(1, {min(opponents, n_minority)}), step -> (seat + step) % {n_minority}))"
    )
    return (
        majority.withColumn("seat", join_keys)
        .join(broadcast(minority), "seat")
        .select("winner_id", "loser_id")
    )


def fit_ranker(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS, ridge: float = 1e-4
) -> Ranker:
    """Fit a ranker on a sample of at most ``max_pairs`` preference pairs ``winner_id, loser_id``.

    Pairs are skipped if either document is null, missing or has no words. If several texts share an
    id, the one with the lowest hash is used. With no usable pairs, all strengths are 0.
    """
    sample = materialize(
        bounded_sample(pairs.select("winner_id", "loser_id").dropna(), max_pairs)
    )
    ids = sample.selectExpr("explode(array(winner_id, loser_id)) AS doc_id").distinct()
    sampled_docs = docs.select("doc_id", "text").join(broadcast(ids), "doc_id", "semi")
    features = apply_per_row(text_features, "array<double>", to_valid_utf8("text"))
    with_features = sampled_docs.select(
        "doc_id", xxhash64("text").alias("hash"), features.alias("features")
    )
    table = first_per_key(with_features, ["doc_id"], ["hash"]).toArrow().drop_null()

    index_by_id = {doc_id: i for i, doc_id in enumerate(table["doc_id"].to_pylist())}
    id_pairs = sorted(zip(*sample.toArrow().to_pydict().values()))
    index_pairs = [
        (index_by_id[winner], index_by_id[loser])
        for winner, loser in id_pairs
        if winner in index_by_id and loser in index_by_id
    ]
    if not index_pairs:
        return Ranker(np.zeros_like(text_features("any text")))
    feature_matrix, (winners, losers) = np.stack(
        table["features"].to_numpy()
    ), np.transpose(index_pairs)
    return Ranker(
        minimise_pair_loss(feature_matrix[winners] - feature_matrix[losers], ridge)
    )


def minimise_pair_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise mean(log(1 + exp(-difference @ weights))) + ridge / 2 * |weights|² using Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, differences @ -weights).mean()
            + ridge / 2 * weights @ weights
        )

    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(100):
        error_prob = sigmoid(differences @ -weights)
        gradient = ridge * weights - differences.T @ error_prob / n_pairs
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences / n_pairs + ridge * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


@dataclass(frozen=True)
class StrengthCounts:
    """A histogram of strengths, with counts of all documents, those labelled 1 and those labelled 0."""

    strengths: np.ndarray
    n_docs: np.ndarray
    n_good: np.ndarray
    n_bad: np.ndarray

    @classmethod
    def of(cls, doc_strengths: DataFrame, labels: DataFrame) -> "StrengthCounts":
        """Build the histogram from ``doc_id, strength`` rows, ignoring null strengths."""
        labelled = skew_join(
            doc_strengths.filter("strength IS NOT NULL"),
            get_consistent_labels(labels),
            "doc_id",
            "left",
        )
        counts = labelled.groupBy(*named_exprs(step=f"floor(strength / {_STEP}D)")).agg(
            *named_exprs(
                n_docs="count(*)",
                n_good="count_if(label = 1)",
                n_bad="count_if(label = 0)",
            )
        )
        bins, n_docs, n_good, n_bad = (
            np.array(sorted(counts.collect()), np.int64).reshape(-1, 4).T
        )
        return cls((bins + 0.5) * _STEP, n_docs, n_good, n_bad)

    def quantile(self, fraction: float) -> float:
        """Return the highest cutoff with at most this fraction of the documents below it. Ties stay above."""
        upper_idx = np.searchsorted(self._shares_below(), fraction, "right")
        return float(self._fences()[upper_idx - 1 : upper_idx + 1].mean())

    def best_share(self, threshold: float) -> float:
        """Return the drop fraction that minimises misclassification cost, choosing the middle one on ties.

        Keeping a bad document costs ``threshold`` and dropping a good one costs ``1 - threshold``.
        """
        if not (self.n_good.any() and self.n_bad.any()):
            return 0.0
        cost = np.cumsum([0, *((1 - threshold) * self.n_good - threshold * self.n_bad)])
        best_indices = np.flatnonzero(cost < cost.min() + 1e-6)
        bounds = self._fences()
        middle_idx = np.searchsorted(
            self.strengths, (bounds[best_indices[0]] + bounds[best_indices[-1] + 1]) / 2
        )
        return float(
            self._shares_below()[
                best_indices[np.abs(best_indices - middle_idx).argmin()]
            ]
        )

    def _fences(self) -> np.ndarray:
        """Return the strengths with a sentinel at each end. Each candidate cutoff lies between two adjacent values."""
        return np.array(
            [
                self.strengths.min(initial=0) - 2,
                *self.strengths,
                self.strengths.max(initial=0) + 2,
            ]
        )

    def _shares_below(self) -> np.ndarray:
        return np.cumsum([0, *self.n_docs]) / max(self.n_docs.sum(), 1)


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker, the strengths of the corpus it was fitted for, and the strength cutoff."""

    ranker: Ranker
    rated: DataFrame
    drop_share: float
    cut: float

    def scores(self) -> DataFrame:
        """Return ``doc_id, strength, score`` for each row of the fitted corpus."""
        return self.rated.withColumn("score", self._score(col("strength")))

    def score(self, text: Text) -> Column:
        """Return the probability that a text is preferred to a fixed reference document.

        The reference strength is chosen so that the cutoff scores ``QUALITY_THRESHOLD``.
        A null, empty or blank text scores 0.
        """
        return self._score(self.ranker.strength(text))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows scoring at least ``QUALITY_THRESHOLD``, with all columns unchanged. No text is shuffled."""
        return docs.filter(self.score("text") >= QUALITY_THRESHOLD)

    def _score(self, strength: Column) -> Column:
        reference_strength = self.cut - math.log(
            QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD)
        )
        return coalesce(1 / (1 + exp(reference_strength - strength)), lit(0.0))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pairs: DataFrame | None = None,
    drop_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_pairs: int = MAX_PAIRS,
) -> QualityClassifier:
    """Fit a classifier that ranks documents on their full text and rejects the lowest-ranked ``drop_share``.

    ``labels`` has ``doc_id, label``, with 1 for good and 0 for bad. ``pairs`` and ``drop_share`` are each
    derived from the labels unless given. Only the weights are fitted on a sample, bounded by
    ``max_examples`` and ``max_pairs``; the quantile is computed over all documents.

    Identical texts get the same score, and duplicate rows and null ids each get a score. Null or
    conflicting labels are ignored. If no preference pairs remain, all texts with words tie
    and pass. Columns other than ``doc_id`` and ``text`` are not read.
    """
    if drop_share is not None and not 0 <= drop_share <= 1:
        raise SettingsError("the share to drop lies between 0 and 1")
    ranker = fit_ranker(
        docs,
        pairs_from_labels(labels, max_examples) if pairs is None else pairs,
        max_pairs,
    )
    doc_strengths = materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength"))
    )
    histogram = StrengthCounts.of(doc_strengths, labels)
    drop_fraction = (
        histogram.best_share(QUALITY_THRESHOLD) if drop_share is None else drop_share
    )
    return QualityClassifier(
        ranker, doc_strengths, drop_fraction, histogram.quantile(drop_fraction)
    )
