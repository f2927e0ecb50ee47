"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the
dot product of their vectors. This captures interactions that a linear model cannot, such as an insult
and a group mention that are toxic only together. All pairwise interactions are computed in linear time.

A term's feature value is its evidence (a lower bound on its absolute log odds ratio) plus an offset
that decreases with text length. This keeps thousands of neutral words from diluting a few informative
ones, while terms that matter only in interactions can still be learned.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64
from xxhash import xxh32_intdigest

from cardlake.errors import SettingsError
from cardlake.llm.columns import Text
from cardlake.llm.terms import distinct_terms
from cardlake.llm.training import bounded_sample, get_consistent_labels, sigmoid
from cardlake.llm.workers import apply_per_row, apply_per_shard, to_valid_utf8
from cardlake.operators.dedupe import first_per_key

# Maximum size of a model broadcast to the executors.
MAX_MODEL_BYTES = 128 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    ``max_examples`` caps the sample of labelled documents. Training runs ``epochs`` shuffled passes over the
    sample, or more if needed to reach ``steps`` minibatches. ``dropout`` is the fraction of terms dropped
    in each step, which prevents co-adaptation of terms that happen to co-occur. ``doubt`` is the number
    of standard errors subtracted from a term's evidence. Hashes are truncated until they fit ``max_slots``.
    """

    max_examples: int = 20_000
    max_slots: int = 2**21
    n_factors: int = 4
    steps: int = 250
    batch_size: int = 128
    learning_rate: float = 0.2
    dropout: float = 0.2
    doubt: float = 2.0
    weight_penalty: float = 0.1
    factor_penalty: float = 1.0
    seed: int = 0
    epochs: int = 2

    def __post_init__(self) -> None:
        if 4 * (self.n_factors + 3) * self.max_slots > MAX_MODEL_BYTES:
            raise SettingsError(
                "the model would be too large to broadcast; use fewer slots or factors"
            )


class _Bags(NamedTuple):
    """A batch of texts in sparse COO format: parallel arrays of text index, term slot and feature value."""

    size: int
    texts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, values, self.size)

    def thinned(self, dropout_rate: float, rng: Generator) -> "_Bags":
        keep_mask = rng.random(len(self.terms)) >= dropout_rate
        return _Bags(
            self.size,
            self.texts[keep_mask],
            self.terms[keep_mask],
            self.values[keep_mask],
        )


def hashed_terms(text: str) -> np.ndarray:
    """Return the sorted 31-bit hashes of a text's distinct terms."""
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, distinct_terms(text))), np.uint32
    )
    return np.sort(hashes >> 1).astype(np.int32)


class Slots(NamedTuple):
    """Maps each hash seen in training, right-shifted by ``shift`` bits, to a slot. Unseen hashes map to slot 0.

    With a small fixed-size hash table, some word in a long non-toxic text would collide with an insult.
    """

    shift: int
    hashes: np.ndarray

    @classmethod
    def of(cls, examples: list[np.ndarray], max_slots: int) -> "Slots":
        shift = 0
        unique_hashes = np.unique(_concat_examples(examples))
        while len(unique_hashes) > max(max_slots, 1):
            shift = shift + 1
            unique_hashes = np.unique(unique_hashes >> 1)
        return cls(shift, np.insert(unique_hashes, 0, -1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes >> self.shift, "right") - 1
        return np.where(
            self.hashes[indices] == hashes >> self.shift, indices, 0
        ).astype(np.int32)


@dataclass
class FactorizationMachine:
    """A model with a global bias and, per slot, an evidence value, a linear weight and a column of latent factors."""

    slots: Slots
    bias: float
    evidence: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Text) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored by the bias alone."""
        model = SparkSession.active().sparkContext.broadcast(self)
        return apply_per_shard(
            lambda texts: pa.array(model.value.predict(texts.to_pylist())),
            "double",
            to_valid_utf8(text),
        )

    def predict(self, texts: list[str]) -> np.ndarray:
        return sigmoid(
            self._forward(
                self._bags([self.slots.find(hashed_terms(text)) for text in texts])
            )[0]
        )

    @classmethod
    def fit(
        cls, examples: list[np.ndarray], labels: np.ndarray, config: TrainingConfig
    ) -> "FactorizationMachine":
        """Minimise the logistic loss with AdaGrad, using an L1 penalty on weights and an L2 penalty on factors."""
        rng = np.random.default_rng(config.seed)
        slots = Slots.of(examples, config.max_slots)
        examples, n_slots = list(map(slots.find, examples)), len(slots.hashes)
        pos_counts, neg_counts = [
            np.bincount(
                _concat_examples(compress(examples, labels == label)), minlength=n_slots
            )
            for label in (1, 0)
        ]
        n_pos = int(labels.sum())
        n_neg = int(len(labels) - labels.sum())
        model = cls(
            slots,
            bias=math.log((n_pos + 0.1) / (n_neg + 0.9)),
            evidence=_log_odds_lower_bound(
                pos_counts, n_pos, neg_counts, n_neg, config.doubt
            ).astype(np.float32),
            weights=np.zeros(n_slots, np.float32),
            factors=np.zeros((config.n_factors, n_slots), np.float32),
        )
        if n_pos and n_neg:
            model.evidence[0] = 0
            model.factors[:, 1:] = rng.normal(0, 0.01, (config.n_factors, n_slots - 1))
            model._descend(examples, labels, pos_counts + neg_counts, config, rng)
        return model

    def _descend(
        self,
        examples: list[np.ndarray],
        labels: np.ndarray,
        slot_counts: np.ndarray,
        config: TrainingConfig,
        rng: Generator,
    ) -> None:
        """Run minibatch AdaGrad. Updates are sparse, so each slot's penalty is spread over its ``slot_counts`` occurrences."""
        bias_accum = 1.0
        weight_accum = np.ones_like(self.weights)
        factor_accums = np.ones_like(self.factors)
        for batch_indices in _make_minibatches(len(examples), config, rng):
            batch = self._bags([examples[i] for i in batch_indices]).thinned(
                config.dropout, rng
            )
            logits, scaled_factors, factor_sums = self._forward(batch)
            errors = sigmoid(logits) - labels[batch_indices]
            term_grads = errors[batch.texts] * batch.values
            slots, inverse, batch_counts = np.unique(
                batch.terms, return_inverse=True, return_counts=True
            )
            penalty_scale = batch_counts / slot_counts[slots]

            bias_accum += errors.sum() ** 2
            self.bias -= config.learning_rate * errors.sum() / math.sqrt(bias_accum)

            gradient = np.bincount(inverse, term_grads, len(slots))
            weight_accum[slots] += gradient**2
            step_size = config.learning_rate / np.sqrt(weight_accum[slots])
            updated = self.weights[slots] - step_size * gradient
            self.weights[slots] = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * config.weight_penalty * penalty_scale, 0
            )

            for factors, accum, scaled, total in zip(
                self.factors, factor_accums, scaled_factors, factor_sums
            ):
                gradient = np.bincount(
                    inverse, term_grads * (total[batch.texts] - scaled), len(slots)
                )
                gradient = (
                    gradient + config.factor_penalty * penalty_scale * factors[slots]
                )
                accum[slots] += gradient**2
                factors[slots] -= (
                    config.learning_rate * gradient / np.sqrt(accum[slots])
                )

    def _bags(self, examples: list[np.ndarray]) -> _Bags:
        sizes = np.array([len(terms) for terms in examples])
        text_indices = np.repeat(np.arange(len(examples)), sizes)
        terms = np.concatenate(examples)
        return _Bags(
            len(examples),
            text_indices,
            terms,
            self.evidence[terms] + 1 / np.sqrt(sizes[text_indices]),
        )

    def _forward(
        self, batch: _Bags
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Return the logits and, for each factor, the per-term contributions and their per-text sums.

        Pairwise interactions are computed as (square of the sum - sum of the squares) / 2.
        """
        scaled_factors = [
            factors[batch.terms] * batch.values for factors in self.factors
        ]
        factor_sums = list(map(batch.sums, scaled_factors))
        term_logits = (
            self.weights[batch.terms] * batch.values
            - sum(scaled**2 for scaled in scaled_factors) / 2
        )
        return (
            self.bias
            + batch.sums(term_logits)
            + sum(total**2 for total in factor_sums) / 2,
            scaled_factors,
            factor_sums,
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train on the full text of at most ``config.max_examples`` documents in ``labels`` (``doc_id, label``).

    Null and conflicting labels are ignored. Duplicate texts count once, and if an id has several
    texts, the one with the lowest hash is used. Unless both classes are present, every text gets
    the same score: the smoothed fraction of toxic examples, or 0.1 if there are no examples.
    """
    sample = broadcast(
        bounded_sample(get_consistent_labels(labels), config.max_examples)
    )
    terms = apply_per_row(hashed_terms, "array<int>", to_valid_utf8("text"))
    examples = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = examples.select(
        "doc_id", "label", xxhash64("text", "label").alias("hash"), terms.alias("terms")
    )
    table = first_per_key(examples, ["doc_id"], ["hash"]).toArrow()
    table = table.take(np.unique(table["hash"].to_numpy(), return_index=True)[1])
    return FactorizationMachine.fit(
        list(table["terms"].to_numpy()), table["label"].to_numpy(), config
    )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit a model and add a ``score`` column, replacing any existing column of that name.

    Scores depend only on the text, so duplicate rows and rows with null ids are all scored.
    """
    return docs.withColumn("score", fit_toxicity(docs, labels, config).score("text"))


def _make_minibatches(
    n_examples: int, config: TrainingConfig, rng: Generator
) -> list[np.ndarray]:
    """Return the example indices of each minibatch. Only full epochs are run, so all examples are used equally often."""
    n_epochs = max(
        config.epochs, math.ceil(config.steps * config.batch_size / n_examples)
    )
    indices = _concat_examples(rng.permutation(n_examples) for _ in range(n_epochs))
    return [
        indices[start : start + config.batch_size]
        for start in range(0, len(indices), config.batch_size)
    ]


def _concat_examples(examples: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *examples])


def _log_odds_lower_bound(
    pos_counts: np.ndarray,
    n_pos: int,
    neg_counts: np.ndarray,
    n_neg: int,
    z_score: float,
) -> np.ndarray:
    """Return each slot's absolute log odds ratio minus ``z_score`` standard errors, clipped at 0."""
    contingency = (
        np.maximum([pos_counts, n_neg - neg_counts, neg_counts, n_pos - pos_counts], 0)
        + 0.5
    )
    log_ratio = np.log(
        contingency[0] * contingency[1] / (contingency[2] * contingency[3])
    )
    return np.maximum(
        np.abs(log_ratio) - z_score * np.sqrt((1 / contingency).sum(axis=0)), 0
    )
