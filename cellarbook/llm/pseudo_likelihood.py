"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) under a model of the corpus.

Each word is masked in turn and predicted from its left and right context by a ``WindowNetwork``. A
document's score is the sum of the log-probabilities. Both the vocabulary and the network are fitted
on all documents. In each training round, every partition trains its own replica on a subset of its
documents, the replicas are averaged by tree aggregation, and the next round starts from the average.

The network predicts the most frequent words directly, and only the form of out-of-vocabulary words.
The probability of a word given its form comes from the *lexicon*, a table of word counts. It grows
with the corpus, so it stays a DataFrame and is joined to each document's out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    log,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
    zeroifnull,
)

from cellarbook.llm.arrays import RaggedArray, mix64, make_salts
from cellarbook.llm.batches import (
    Batches,
    map_text_features,
    count_words,
    map_batches,
    map_groups,
    collect_top_words,
    text_column,
    split_text_batches,
)
from cellarbook.llm.window_network import NetworkShape, WindowNetwork
from cellarbook.llm.words import hash_spans, utf8_bytes, find_word_spans
from cellarbook.operators.joins import lookup_join
from cellarbook.sources.scratch import materialize

# An out-of-vocabulary word is represented by its *form*, a hash of its first and last byte. This
# preserves capitalization, punctuation and script. The form is the low bits of the word's hash.
NUM_WORD_FORMS = 512

_SCORING_BATCH_SIZE = 2048
_PREDICTION_SCHEMA = "n_words bigint, log_likelihood double, _rare array<bigint>"
_REPLICA_SCHEMA = "copy int, examples bigint, weights array<float>"
_COPIES_PER_MERGE = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Each epoch runs in ``shares`` rounds and masks ``mask_rate`` of every document's words."""

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    shares: int = 3
    mask_rate: float = 0.15
    batch_size: int = 2048
    learning_rate: float = 0.05


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model. Ids cover the text boundary, then the forms, then ``vocabulary``.

    ``spelling`` holds the log-probability of the actual word given its id: 0 for vocabulary words,
    and for a form, that of a word seen at most once in the corpus. ``lexicon`` holds ``(word,
    count)`` for all other words, each ``count`` times as likely. It is not broadcast to executors.
    """

    shape: NetworkShape
    weights: np.ndarray
    vocabulary: pd.Index
    spelling: np.ndarray
    lexicon: DataFrame | None = None

    def examples(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the word ids of each text and the context window around each id."""
        return self.examples_of(_hash_words_with_forms(texts))

    def examples_of(self, words: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        ranks = self.vocabulary.get_indexer(words.values)
        forms = (words.values & (NUM_WORD_FORMS - 1)).view(np.int64)
        ids = words.with_values(
            (1 + np.where(ranks < 0, forms, NUM_WORD_FORMS + ranks)).astype(np.int32)
        )
        return ids, np.stack(ids.neighbours(self.shape.steps), axis=1)


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train on the ``text`` of all rows. A corpus with no words yields a model with only forms."""
    shape = config.shape
    texts = docs.select(text_column())
    counts = materialize(count_words(texts, _hash_words_with_forms))
    words, word_counts = collect_top_words(counts, shape.ids - NUM_WORD_FORMS - 1)
    form = col("word").bitwiseAND(NUM_WORD_FORMS - 1).alias("form")
    per_form = counts.groupBy(form).agg(F.sum("count")).toArrow()
    forms, form_counts = (column.to_numpy() for column in per_form.columns)
    vocab_forms = (words & (NUM_WORD_FORMS - 1)).view(np.int64)

    id_counts = np.zeros(shape.ids)
    spelling = np.zeros(shape.ids)
    oov_counts = np.bincount(forms, form_counts, NUM_WORD_FORMS) - np.bincount(
        vocab_forms, word_counts, NUM_WORD_FORMS
    )
    id_counts[1 : 1 + NUM_WORD_FORMS + len(words)] = np.concatenate(
        [oov_counts, word_counts]
    )
    spelling[1 : 1 + NUM_WORD_FORMS] = -np.log1p(oov_counts)
    weights = WindowNetwork.initial(shape, id_counts).weights
    model = MaskedModel(shape, weights, pd.Index(words), spelling)

    seeded = texts.withColumn("seed", xxhash64("text"))
    for turn in range(config.epochs * config.shares):
        subset = seeded.filter(pmod("seed", config.shares) == turn % config.shares)
        model = _run_training_round(model, subset, config, turn)
    return replace(model, lexicon=counts.filter(col("count") > 1))


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns with ``n_words``, ``log_likelihood`` and ``pseudo_perplexity``.

    Every word is scored. Only the hashes of out-of-vocabulary words are shuffled, and none of them
    is a hot key in the training corpus. A null or blank text has log-likelihood 0 and a null
    perplexity. Duplicate rows are scored separately, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model, lexicon=None)
    )
    predictions = map_text_features(
        docs, partial(_score_texts, broadcast_model), _PREDICTION_SCHEMA, carry
    )
    # Materialize the generated row ids so they stay stable if an executor is lost.
    predictions = materialize(
        predictions.withColumn("_row", monotonically_increasing_id())
    )
    oov_words = predictions.select("_row", explode("_rare").alias("word"))
    lexicon_matches = lookup_join(oov_words, model.lexicon.hint("shuffle_hash"), "word")
    adjustments = lexicon_matches.groupBy("_row").agg(
        F.sum(log("count")).alias("_gain")
    )
    log_likelihood = (col("log_likelihood") + zeroifnull("_gain")).alias(
        "log_likelihood"
    )
    scored = predictions.join(adjustments, "_row", "left").select(
        *carry, "n_words", log_likelihood
    )
    return scored.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_words"))
    )


def _hash_words_with_forms(texts: pa.Array) -> RaggedArray:
    data = utf8_bytes(texts)
    starts, lengths = find_word_spans(data)
    first_byte = data.values[starts.values]
    last_byte = data.values[starts.values + lengths - 1]
    forms = mix64((first_byte.astype(np.uint64) << 8) | last_byte) & (
        NUM_WORD_FORMS - 1
    )
    return starts.with_values(
        hash_spans(data.values, starts.values, lengths) * NUM_WORD_FORMS + forms
    )


def _run_training_round(
    model: MaskedModel, subset: DataFrame, config: TrainingConfig, turn: int
) -> MaskedModel:
    """Train one replica per partition and average the replicas by tree aggregation."""
    broadcast_model = subset.sparkSession.sparkContext.broadcast(model)
    replicas = map_batches(
        subset, partial(_train_replica, broadcast_model, config, turn), _REPLICA_SCHEMA
    )
    replicas = replicas.withColumn("copy", spark_partition_id())
    num_replicas = subset.rdd.getNumPartitions()
    while num_replicas > 1:
        grouped = replicas.withColumn(
            "copy", expr(f"cast(copy div {_COPIES_PER_MERGE} as int)")
        )
        replicas = map_groups(grouped, ["copy"], _average_replicas, _REPLICA_SCHEMA)
        num_replicas = -(-num_replicas // _COPIES_PER_MERGE)
    averaged = replicas.toArrow()["weights"].combine_chunks()
    broadcast_model.destroy()
    return (
        replace(model, weights=averaged.flatten().to_numpy())
        if len(averaged)
        else model
    )


def _train_replica(
    broadcast_model: Broadcast[MaskedModel],
    config: TrainingConfig,
    turn: int,
    batches: Batches,
) -> Batches:
    """Run AdaGrad over a partition's masked words. Masks depend only on the text and the round."""
    model = broadcast_model.value
    network = WindowNetwork(model.shape, model.weights.copy())
    squared_grad_sum = np.ones_like(network.weights)
    num_examples = 0
    learning_rate = np.float32(config.learning_rate / (1 + turn) ** 0.5)
    for batch in split_text_batches(batches):
        ids, windows = model.examples(batch["text"])
        seeds = mix64(batch["seed"].to_numpy().view(np.uint64) + turn)
        draws = mix64(seeds[ids.owners] + make_salts(ids.positions)) >> 32
        masked = np.flatnonzero(draws < config.mask_rate * 2**32)
        masked = masked[np.argsort(draws[masked])]
        for start in range(0, len(masked), config.batch_size):
            rows = masked[start : start + config.batch_size]
            grad = network.gradient(windows[rows], ids.values[rows])
            squared_grad_sum += grad * grad
            network.weights -= learning_rate * grad / np.sqrt(squared_grad_sum)
        num_examples += len(masked)
    if num_examples:
        yield from _build_replica_row(0, num_examples, network.weights).to_batches()


def _average_replicas(copies: pa.Table) -> pa.Table:
    examples = copies["examples"].to_numpy()
    fractions = (examples / examples.sum()).astype(np.float32)
    weights = sum(
        fraction * row.values.to_numpy()
        for fraction, row in zip(fractions, copies["weights"])
    )
    return _build_replica_row(copies["copy"][0].as_py(), examples.sum(), weights)


def _build_replica_row(copy: int, examples: int, weights: np.ndarray) -> pa.Table:
    return pa.table(
        {"copy": np.int32([copy]), "examples": [examples], "weights": [weights]}
    )


def _score_texts(
    broadcast_model: Broadcast[MaskedModel], texts: pa.Array
) -> list[pa.Array]:
    model = broadcast_model.value
    words = _hash_words_with_forms(texts)
    network = WindowNetwork(model.shape, model.weights)
    ids, windows = model.examples_of(words)
    log_probs = model.spelling[ids.values]
    for start in range(0, len(log_probs), _SCORING_BATCH_SIZE):
        rows = slice(start, start + _SCORING_BATCH_SIZE)
        log_probs[rows] += network.log_probabilities(windows[rows], ids.values[rows])
    oov_words = words.where(ids.values <= NUM_WORD_FORMS)
    return [
        pa.array(ids.lengths),
        pa.array(ids.with_values(log_probs).sums()),
        oov_words.to_arrow(),
    ]
