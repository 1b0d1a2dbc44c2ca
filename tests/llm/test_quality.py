"""Tests for sharded Kneser-Ney scoring against a reference model, and for the quality filter."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellarbook.llm import queries
from cellarbook.llm.kneser_ney import score_documents, train_model
from cellarbook.llm.quality import QualityConfig, classify_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_same_rows, read_table, to_tuples

START, UNKNOWN = "<s>", "<unk>"


class ReferenceKneserNey:
    """In-memory reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        words = Counter(
            word for text in texts for word in (text or "").encode().split()
        )
        self.order = order
        self.known = {word for word, count in words.items() if count > 1}
        self.unknown_words = len(words) - len(self.known) + 1
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[length] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                scale = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3)]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[length]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        words = [
            word if word in self.known else UNKNOWN
            for word in (text or "").encode().split()
        ]
        padded = [START] * (self.order - 1) + words
        return [tuple(padded[n : n + self.order]) for n in range(len(words))]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.known) + 1)
        )
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not followers:
            return lower_order_prob
        discounted_count = (
            followers[ngram[-1]] - discounts[min(followers[ngram[-1]], 3)]
        )
        backoff_mass = sum(discounts[min(count, 3)] for count in followers.values())
        return (discounted_count + backoff_mass * lower_order_prob) / followers.total()

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        log_probs = [
            count
            * math.log(
                self.probability(ngram) / self.unknown_words ** (ngram[-1] == UNKNOWN)
            )
            for ngram, count in ngram_counts.items()
        ]
        return math.exp(-sum(log_probs) / ngram_counts.total())


def zipf_text(rng, length):
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(length))


@pytest.mark.parametrize(("order", "shards"), [(2, 1), (3, 5), (4, 400)])
def test_perplexities_match_reference_model(spark, order, shards):
    rng = random.Random(order)
    train_texts = EDGE_CASE_TEXTS + [zipf_text(rng, 150) for _ in range(30)]
    texts = dict(
        enumerate([*train_texts[:12], *[zipf_text(rng, n) for n in (1, 2, 50, 30_000)]])
    )
    reference = ReferenceKneserNey(train_texts, order)
    assert reference.discounts[2] != [0, 0.5, 1, 1.5]
    for context in ((START,) * (order - 1), (b"w1",) * (order - 1)):
        probs = [
            reference.probability((*context, word))
            for word in reference.known | {UNKNOWN}
        ]
        assert sum(probs) == pytest.approx(1)

    model = train_model(make_documents(spark, enumerate(train_texts)), order, shards)
    scored_df = score_documents(
        make_documents(spark, texts.items(), partitions=8), model
    )
    expected = {
        n: reference.perplexity(text)
        for n, text in texts.items()
        if reference.grams(text)
    }
    assert dict(to_tuples(scored_df.drop("n_words"))) == pytest.approx(
        expected, rel=1e-8
    )


@pytest.mark.parametrize("order", [3, 4])
def test_large_vocabulary_keeps_separate_counts_per_repeated_word(spark, order):
    words = [f"w{n}" for n in range(70_000)]
    train_texts = [
        " ".join(words[n : n + 1000]) for n in range(0, len(words), 1000)
    ] * 2
    texts = dict(
        enumerate([" ".join(words[:80]), " ".join(words[::-999]), "w1 w2 unseen w4 w5"])
    )
    model = train_model(make_documents(spark, enumerate(train_texts)), order)
    assert len(model.sharding.vocabulary.value) == len(words)

    scored_df = score_documents(make_documents(spark, texts.items()), model)
    reference = ReferenceKneserNey(train_texts, order)
    expected = {n: reference.perplexity(text) for n, text in texts.items()}
    assert dict(to_tuples(scored_df.drop("n_words"))) == pytest.approx(
        expected, rel=1e-8
    )


def test_threshold_is_per_language_and_ties_get_same_result(spark):
    fluent = "a b c " * 5
    mixed = "a b c x y"
    foreign = "p q r s t"
    rows = [(1, fluent, "en"), (2, fluent, "en"), (3, fluent, "en"), (4, mixed, "en")]
    rows += [(5, mixed, None), (6, foreign, None), (7, None, "en"), (8, " ", "de")]
    docs = make_documents(spark, [*rows, rows[3], (None, fluent, "en")])
    classified_df = classify_quality(
        docs, make_documents(spark, rows[:1]), QualityConfig(keep_quantile=0.5)
    )
    expected = [(1, 0.0, True), (2, 0.0, True), (3, 0.0, True), (4, 0.75, False)]
    expected += [(5, 0.0, True), (6, 0.5, False), (7, None, False), (8, None, False)]
    assert_same_rows(classified_df.select("doc_id", "quantile", "keep"), expected)


def test_empty_training_set_keeps_all_and_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [(1, "a b"), (2, "c")])
    empty_df = make_documents(spark, [])
    assert_same_rows(
        classify_quality(docs, empty_df).select("keep"), [(True,), (True,)]
    )
    assert classify_quality(empty_df, docs).isEmpty()


def test_held_out_good_documents_rank_before_bad_ones(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classified_df = classify_quality(
        docs, labels.filter("quality = 1 and doc_id % 2 = 0")
    )
    quantiles = dict(to_tuples(classified_df.select("doc_id", "quantile")))
    held_out = [row for row in read_table(sample_dir, "labels") if row[0] % 2]
    bad, good = (
        np.array([quantiles[row[0]] for row in held_out if row[1] == n]) for n in (0, 1)
    )
    assert (good[:, None] < bad).mean() >= 0.9 and (good < 0.9).mean() >= 0.95
