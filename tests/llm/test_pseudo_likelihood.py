"""Check the window network's normalization, gradients and use of left and right context."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cellarbook.llm import pseudo_likelihood, queries
from cellarbook.llm.pseudo_likelihood import (
    TrainingConfig,
    score_pseudo_likelihood,
    train_masked_model,
)
from cellarbook.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import to_tuples

TINY_SHAPE = NetworkShape(radius=1, embedding=3, hidden=4, classes=3, class_size=4)


@pytest.fixture
def network():
    size = len(WindowNetwork(TINY_SHAPE).weights)
    return WindowNetwork(TINY_SHAPE, np.random.default_rng(1).normal(size=size))


def reference_log_probability(network, window, word) -> float:
    """Compute a single word's log probability directly from the model definition."""
    hidden = np.tanh(
        np.concatenate(network.embeddings[window]).astype(float) @ network.to_hidden
    )
    hidden[0] = 1
    index_in_class, class_id = divmod(word, network.shape.classes)
    class_scores = np.exp(hidden @ network.to_class)
    word_scores = np.exp(hidden @ network.to_word[class_id])
    return math.log(
        class_scores[class_id]
        / class_scores.sum()
        * word_scores[index_in_class]
        / word_scores.sum()
    )


def test_word_probabilities_sum_to_one(network):
    log_probs = network.log_probabilities(
        np.tile([5, 0], (TINY_SHAPE.ids, 1)), np.arange(TINY_SHAPE.ids)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)
    assert log_probs == pytest.approx(
        [reference_log_probability(network, [5, 0], n) for n in range(TINY_SHAPE.ids)]
    )


def test_gradient_matches_finite_differences(network):
    ids = np.random.default_rng(2).integers(TINY_SHAPE.ids, size=(30, 3))
    batch = ids[:, :2], ids[:, 2]

    def loss(delta):
        return (
            -WindowNetwork(TINY_SHAPE, network.weights + delta)
            .log_probabilities(*batch)
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in np.eye(len(network.weights)) * 1e-6
    ]
    assert network.gradient(*batch) == pytest.approx(numerical_gradient, abs=1e-5)


def test_learns_bidirectional_context_and_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "_COPIES_PER_MERGE", 2)
    rng = random.Random(1)

    def random_pairs(count):
        """Generate pairs where "open" words need right context to predict, and "close" words left."""
        return " ".join(f"open{n} close{n}" for n in rng.choices(range(20), k=count))

    shape = NetworkShape(classes=24, class_size=24)
    config = TrainingConfig(shape, shares=2, batch_size=64, learning_rate=0.2)
    model = train_masked_model(
        make_documents(spark, [(n, random_pairs(500)) for n in range(200)]), config
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (50, random_pairs(3000)),
    ]
    scored = to_tuples(score_pseudo_likelihood(make_documents(spark, rows), model))

    network = WindowNetwork(model.shape, model.weights)
    texts = dict(rows)
    assert len(scored) == len(rows)
    for doc_id, n_words, log_likelihood, perplexity in scored:
        ids = [
            0,
            0,
            *model.examples(pa.array([texts[doc_id] or ""]))[0].values.tolist(),
            0,
            0,
        ]
        windows = [
            (ids[n : n + 2] + ids[n + 3 : n + 5], ids[n + 2]) for n in range(n_words)
        ]
        assert n_words == len((texts[doc_id] or "").encode().split())
        expected = sum(
            reference_log_probability(network, *window) for window in windows
        )
        assert log_likelihood == pytest.approx(expected, rel=1e-3)
        assert (perplexity is None) == (n_words == 0)
        # A model with only one-sided context could not reach a perplexity below sqrt(20).
        assert doc_id != 50 or perplexity < 1.5


def test_out_of_vocabulary_probability_follows_corpus_frequency(spark):
    # The vocabulary holds 63 words. The rare words share one word shape, so the network cannot
    # distinguish them.
    common_text = " ".join(f"word{n}" for n in range(63))
    rare_counts = {"a9z": 9, "a3z": 3, "a1z": 1, "a0z": 0}
    corpus = [common_text] * 10 + [
        word for word, count in rare_counts.items() for _ in range(count)
    ]
    config = TrainingConfig(NetworkShape(classes=24, class_size=24), shares=1)
    model = train_masked_model(make_documents(spark, enumerate(corpus)), config)
    eval_docs = make_documents(
        spark, [(count, f"word1 {word} {word}") for word, count in rare_counts.items()]
    )
    scores = dict(
        to_tuples(
            score_pseudo_likelihood(eval_docs, model).select("doc_id", "log_likelihood")
        )
    )
    ratios = {count: np.exp((score - scores[0]) / 2) for count, score in scores.items()}
    assert ratios == pytest.approx({9: 9, 3: 3, 1: 1, 0: 1}, rel=1e-4)
    assert np.exp(model.spelling.min()) * sum(ratios.values()) == pytest.approx(
        1, rel=1e-4
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_docs = make_documents(spark, [])
    model = train_masked_model(empty_docs)
    assert score_pseudo_likelihood(empty_docs, model).isEmpty()
    assert (
        -50
        < score_pseudo_likelihood(make_documents(spark, [(1, "a b")]), model).first()[2]
        < 0
    )


def test_training_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")

    def mean_log_likelihood(epochs):
        model = train_masked_model(
            docs.filter("doc_id % 4 != 0"), TrainingConfig(epochs=epochs)
        )
        scored = score_pseudo_likelihood(docs.filter("doc_id % 4 = 0"), model)
        return scored.selectExpr("sum(log_likelihood) / sum(n_words)").first()[0]

    assert mean_log_likelihood(epochs=1) > mean_log_likelihood(epochs=0) + 0.1
