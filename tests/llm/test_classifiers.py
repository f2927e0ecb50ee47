"""Tests for the quality ranker and toxicity model on held-out documents."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from cardlake.llm import queries
from cardlake.llm.corpus import QUALITY, TOXICITY
from cardlake.llm.quality_ranker import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    minimise_pair_loss,
    pairs_from_labels,
)
from cardlake.llm.toxicity import (
    FactorizationMachine,
    Slots,
    TrainingConfig,
    hashed_terms,
    score_toxicity,
)
from cardlake.llm.training import get_consistent_labels, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    make_df,
    junk,
    make_labels_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def test_conflicting_and_invalid_labels_are_dropped(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert list(
        map(tuple, collect_sorted(get_consistent_labels(make_labels_df(spark, rows))))
    ) == [(1, 1), (5, 0)]


def test_pairwise_loss_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    differences[rng.random(20_000) > sigmoid(differences @ weights)] *= -1
    assert minimise_pair_loss(differences, 1e-6) == pytest.approx(weights, abs=0.08)


def test_pair_count_is_linear_in_sample_size(spark):
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id >= 30)) for doc_id in range(300)]
    )
    pairs = pairs_from_labels(labels, max_examples=100, opponents=4).collect()
    assert len(set(pairs)) == len(pairs) == 400
    assert all(pair.winner_id >= 30 for pair in pairs) and {
        pair.loser_id for pair in pairs
    } == set(range(30))


def test_quality_classifier_scores_unlabelled_and_edge_case_documents(spark):
    rng = random.Random(0)
    is_good = [rng.random() < 0.7 for _ in range(300)]
    rows = [
        (doc_id, (prose if good else junk)(rng, rng.randint(30, 200)))
        for doc_id, good in enumerate(is_good)
    ]
    edge_case_rows = [
        (300, None),
        (301, ""),
        (302, " \n"),
        (303, prose(rng, 50_000)),
        (None, rows[0][1]),
        (None, rows[0][1]),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows + edge_case_rows),
        "strength",
        "score",
        "label",
    )
    classifier = fit_quality_classifier(
        docs, make_labels_df(spark, enumerate(map(int, is_good[:200])))
    )
    scores = [row.score for row in collect_sorted(classifier.scores())]
    assert [score >= QUALITY_THRESHOLD for score in scores[200:300]] == is_good[200:]
    assert (
        scores[300:303] == [0, 0, 0]
        and scores[303] >= QUALITY_THRESHOLD
        and scores[304:] == [scores[0]] * 2
    )

    filtered_df = classifier.keep(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        score >= QUALITY_THRESHOLD for score in scores
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_ranks_by_explicit_pairs_and_applies_drop_share(spark):
    words = prose(random.Random(0), 100).split()
    docs = make_documents_df(
        spark,
        [
            " ".join([word.upper() for word in words[:n]] + words[n:])
            for n in range(100)
        ],
    )
    pairs = make_df(
        spark,
        "winner_id bigint, loser_id bigint",
        [(n, n + 20) for n in range(80)] + [(None, 1), (1, 999)],
    )
    classifier = fit_quality_classifier(
        docs, make_labels_df(spark, []), pairs=pairs, drop_share=0.25
    )
    assert [row.doc_id for row in collect_sorted(classifier.keep(docs))] == list(
        range(75)
    )


@pytest.mark.parametrize("texts", [[], ["One text.", "ANOTHER!!"]])
def test_all_texts_get_same_passing_score_without_preference_pairs(spark, texts):
    classifier = fit_quality_classifier(
        make_documents_df(spark, texts), make_labels_df(spark, [(0, 1)])
    )
    scores = [row.score for row in classifier.scores().collect()]
    assert (
        len(scores) == len(texts)
        and len(set(scores)) <= 1
        and all(score >= QUALITY_THRESHOLD for score in scores)
    )


def generate_toxicity_samples(count, seed):
    """Generate synthetic texts labelled toxic if they insult a group or praise violence; no single word predicts the label."""
    rng, texts, labels = random.Random(seed), [], []
    for _ in range(count):
        is_insult = rng.random() < 0.5
        is_group = rng.random() < 0.5
        opinion = rng.choice(("vile", "awful") if is_insult else ("great", "lovely"))
        subject = rng.choice(
            ("martians", "elves") if is_group else ("arson", "bullying")
        )
        texts.append(f"{prose(rng, 6)} {subject.capitalize()}: {opinion}!")
        labels.append(int(is_insult == is_group))
    return texts, np.array(labels)


@pytest.mark.parametrize("n_factors, lowest, highest", [(4, 0.98, 1), (0, 0, 0.65)])
def test_latent_factors_learn_interactions_that_linear_weights_miss(
    n_factors, lowest, highest
):
    (train_texts, train_labels), (test_texts, test_labels) = generate_toxicity_samples(
        1200, 0
    ), generate_toxicity_samples(400, 1)
    config = TrainingConfig(n_factors=n_factors)
    model = FactorizationMachine.fit(
        list(map(hashed_terms, train_texts)), train_labels, config
    )
    assert (
        lowest <= ((model.predict(test_texts) >= 0.5) == test_labels).mean() <= highest
    )


def test_training_uses_every_example_at_max_sample_size():
    config = TrainingConfig(dropout=0, weight_penalty=0)
    examples = [np.array([i], np.int32) for i in range(config.max_examples)]
    labels = np.arange(config.max_examples) % 2
    model = FactorizationMachine.fit(examples, labels, config)
    assert np.count_nonzero(np.sign(model.weights[1:]) != 2 * labels - 1) == 0


def test_linear_time_prediction_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    text = "Five distinct words, distinct WORDS are here"
    slots = Slots.of([hashed_terms(text)], max_slots=5)
    model = FactorizationMachine(
        slots, -0.5, rng.random(6), rng.normal(size=6), rng.normal(0, 0.3, (3, 6))
    )
    features = [(slot, model.evidence[slot] + 5**-0.5) for slot in range(1, 6)]
    linear_term = sum(model.weights[slot] * value for slot, value in features)
    interaction_term = sum(
        model.factors[:, a] @ model.factors[:, b] * x * y
        for (a, x), (b, y) in combinations(features, 2)
    )
    assert model.predict([text]) == pytest.approx(
        [sigmoid(linear_term + interaction_term - 0.5)]
    )


def test_every_term_maps_to_a_slot_when_vocabulary_exceeds_max_slots():
    hashes = hashed_terms(prose(random.Random(0), 2000))
    slots = Slots.of([hashes], max_slots=100)
    assert len(slots.hashes) <= 101 and slots.find(hashes).all()


def test_toxicity_handles_edge_case_long_and_duplicate_documents(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, prose(rng, 40) + " vile" * (doc_id % 4 == 0)) for doc_id in range(200)
    ]
    long_text = prose(rng, 50_000)
    rows += [
        *enumerate([long_text + " Vile!", long_text, *EDGE_CASE_TEXTS], 200),
        (None, "vile"),
        (None, "vile"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "score", "label", "terms"
    )
    labels = make_labels_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(150)]
        + [(202, 0), (203, None)],
    )
    scored_rows = collect_sorted(score_toxicity(docs, labels))
    assert [row.score >= 0.3 for row in scored_rows] == [
        "vile" in (text or "").lower() for _, text in rows
    ]
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored_rows)


def test_toxicity_without_training_examples(spark):
    scores = [
        row.score
        for row in score_toxicity(
            make_documents_df(spark, ["a", None]), make_labels_df(spark, [])
        ).collect()
    ]
    assert scores == pytest.approx([0.1, 0.1])
    assert (
        score_toxicity(
            make_documents_df(spark, []), make_labels_df(spark, [(0, 1)])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "query, split, accuracy",
    [
        (queries.quality_scores, QUALITY, 0.97),
        (queries.toxicity_scores, TOXICITY, 0.93),
    ],
)
def test_sample_corpus_meets_held_out_accuracy_without_label_leakage(
    spark, sample_dir, query, split, accuracy
):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = query(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    assert (
        held_out_df.agg(
            avg((col("predicted") == col(split.column)).cast("int"))
        ).first()[0]
        >= accuracy
    )
    assert (
        split.training_labels(spark, sample_dir).join(held_out_df, "doc_id").isEmpty()
    )
