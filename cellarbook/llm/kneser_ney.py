"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998) with sharded counts.

N-grams are stored as the columns of a word id array with one row per position, so the model order
does not limit the vocabulary size. The shard key is the second-to-last word. That word is part of
every backoff context of the n-gram, so a single shard has everything needed to score it, except for
the discounts and the small unigram table.

To score a corpus, each task sorts the n-grams of a document batch by shard and emits one compressed
row per shard, at about four bytes per word. These rows are joined to the counts on the shard and a
salt (the ``lane`` column). Shards with frequent words get more salt buckets, which avoids hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
)

from cellarbook.llm.arrays import RaggedArray, mark_run_starts
from cellarbook.llm.batches import (
    Batches,
    count_words,
    select_texts_with_id,
    map_batches,
    map_groups,
    collect_top_words,
    split_text_batches,
)
from cellarbook.llm.words import word_hashes
from cellarbook.sources.scratch import materialize

# Id 0 is the start-of-document padding and id 1 represents any out-of-vocabulary word.
UNKNOWN_ID = 1
_ID_DTYPE = np.dtype(np.uint32)
_COUNT_DTYPE = np.dtype(np.int64)

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])

# Log-probabilities are summed in fixed point, so the result is independent of summation order.
_FIXED_POINT_UNIT = 2.0**-30

_REQUEST_TEXT_BYTES = 1 << 21
_REQUEST_SCHEMA = "shard int, doc_ids array<bigint>, lengths array<int>, grams binary"
_COUNTS_SCHEMA = (
    "shard int, grams binary, counts binary, n_words bigint, "
    "spectrum array<bigint>, continuations array<bigint>"
)


@dataclass(frozen=True)
class NgramSharder:
    """Extracts n-grams from texts and shards them. ``vocabulary`` holds word hashes by rank."""

    order: int
    shards: int
    vocabulary: Broadcast[pd.Index]

    def requests(self, docs: DataFrame) -> DataFrame:
        """Return ``_REQUEST_SCHEMA`` rows: n-grams by batch and shard, with per-document counts."""
        return map_batches(select_texts_with_id(docs), self._requests, _REQUEST_SCHEMA)

    def _requests(self, batches: Batches) -> Batches:
        for batch in split_text_batches(batches, _REQUEST_TEXT_BYTES):
            words = word_hashes(batch["text"])
            ids = self.vocabulary.value.get_indexer(words.values) + (UNKNOWN_ID + 1)
            offsets = range(1 - self.order, 1)
            grams = np.stack(
                words.with_values(ids.astype(_ID_DTYPE)).neighbours(offsets)
            )
            shard_ids = (grams[-2] % self.shards).astype(
                np.min_scalar_type(self.shards)
            )
            by_shard = RaggedArray.of_lengths(
                np.argsort(shard_ids, kind="stable"), np.bincount(shard_ids)
            )
            for shard_id in np.flatnonzero(by_shard.lengths):
                lengths = np.bincount(
                    words.owners[by_shard[shard_id]], minlength=len(batch)
                )
                yield pa.record_batch(
                    {
                        "shard": pa.array([shard_id], pa.int32()),
                        "doc_ids": [batch["doc_id"].to_numpy()[lengths > 0]],
                        "lengths": [lengths[lengths > 0].astype(np.int32)],
                        "grams": [
                            _compress_array(grams.take(by_shard[shard_id], axis=1))
                        ],
                    }
                )


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram language model.

    ``counts`` has one row per shard, and ``discounts`` one row per order from the highest down to 2.
    The out-of-vocabulary probability is spread uniformly over ``unknown_words`` words, so text does
    not get a low perplexity merely because all of its words are unknown.
    """

    sharding: NgramSharder
    counts: DataFrame
    discounts: np.ndarray
    unigrams: Broadcast[np.ndarray]
    unknown_words: int


def train_model(
    training_docs: DataFrame, order: int = 3, shards: int = 16
) -> NgramModel:
    """Train a model on all of ``training_docs``. Each shard's n-grams must fit in a single task.

    Words are split on ASCII whitespace, preserving case and punctuation. The vocabulary contains
    every word that occurs at least twice. Rows with a null text or id are ignored, duplicate rows
    are counted each time, and empty input produces a model with an empty vocabulary.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    sc = training_docs.sparkSession.sparkContext
    word_counts = materialize(
        count_words(select_texts_with_id(training_docs), word_hashes)
    )
    n_distinct_words = word_counts.count()
    vocabulary, _ = collect_top_words(word_counts, n_distinct_words)
    sharder = NgramSharder(order, shards, sc.broadcast(pd.Index(vocabulary)))
    count_shard = partial(_count_shard, order)
    counts = materialize(
        map_groups(
            sharder.requests(training_docs), ["shard"], count_shard, _COUNTS_SCHEMA
        )
    )

    counts_of_counts = _sum_across_shards(counts, "spectrum", 4 * (order - 1)).reshape(
        -1, 4
    )
    discounts = np.array([estimate_discounts(row) for row in counts_of_counts])
    continuations = _sum_across_shards(
        counts, "continuations", len(vocabulary) + UNKNOWN_ID + 1
    )
    unigrams = sc.broadcast(_unigram_probabilities(continuations))
    n_unknown_words = n_distinct_words - len(vocabulary) + 1
    return NgramModel(sharder, counts, discounts, unigrams, n_unknown_words)


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``(doc_id, n_words, perplexity)`` aggregated by id, omitting ids with no words."""
    requests = model.sharding.requests(docs)
    shard_ids = range(model.sharding.shards)
    n_partitions = requests.rdd.getNumPartitions()
    shard_sizes = dict(model.counts.select("shard", "n_words").collect())
    total_size = sum(shard_sizes.values()) + len(shard_ids)
    # Size the salt buckets so each gets about as many words as one corpus partition.
    salt_counts = [
        math.ceil(n_partitions * (shard_sizes.get(n, 0) + 1) / total_size) or 1
        for n in shard_ids
    ]
    n_salts = get(lit(salt_counts), "shard")

    grouped_requests = requests.withColumn(
        "lane", spark_partition_id() % n_salts
    ).groupBy("shard", "lane")
    salt = explode(sequence(lit(0), n_salts - 1)).alias("lane")
    grouped_counts = model.counts.select("shard", salt, "grams", "counts").groupBy(
        "shard", "lane"
    )
    score_group = partial(
        _score_requests, model.discounts, model.unigrams, model.unknown_words
    )
    partial_scores = grouped_requests.cogroup(grouped_counts).applyInArrow(
        lambda left, right: score_group(left, right),
        "doc_id bigint, n_words int, units bigint",
    )
    return partial_scores.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"),
        exp(-F.sum("units") * _FIXED_POINT_UNIT / F.sum("n_words")).alias("perplexity"),
    )


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    if not count_of_counts.all():
        return _FALLBACK_DISCOUNTS
    counts = np.arange(1, 4)
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = (
        counts - (counts + 1) * scale * count_of_counts[1:] / count_of_counts[:-1]
    )
    return np.append(0.0, discounts) if (discounts > 0).all() else _FALLBACK_DISCOUNTS


class _NgramLevel:
    """One shard's n-grams of a single order, indexed for interpolation with the next lower order.

    Each context gets an integer id and is keyed by its first word and the id of its suffix in the
    next lower order, so a 64-bit key is enough for any order.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
        lower_levels: list[_NgramLevel],
    ) -> None:
        suffix_ids = np.zeros(len(counts), np.int64)
        for level in lower_levels:
            suffix_ids = level.contexts(grams, suffix_ids)
        context_ids, context_keys = pd.factorize(_make_ngram_keys(suffix_ids, grams[0]))
        totals = np.bincount(context_ids, counts)
        gram_discounts = discounts[np.minimum(counts, 3)]
        self._length = len(grams)
        self._grams = pd.Index(_make_ngram_keys(context_ids, grams[-1]))
        self._contexts = pd.Index(context_keys)
        # Trailing sentinels handle lookup misses (-1): discounted probability 0, backoff weight 1.
        self._own = np.append((counts - gram_discounts) / totals[context_ids], 0.0)
        self._passed_on = np.append(
            np.bincount(context_ids, gram_discounts) / totals, 1.0
        )

    def contexts(self, grams: np.ndarray, suffix_ids: np.ndarray) -> np.ndarray:
        """Return each n-gram's context id at this order, or -1 for an unseen context."""
        return self._contexts.get_indexer(
            _make_ngram_keys(suffix_ids, grams[-self._length])
        )

    def interpolate(
        self,
        context_ids: np.ndarray,
        word_ids: np.ndarray,
        lower_order_probs: np.ndarray,
    ) -> np.ndarray:
        discounted_probs = self._own[
            self._grams.get_indexer(_make_ngram_keys(context_ids, word_ids))
        ]
        return discounted_probs + self._passed_on[context_ids] * lower_order_probs


def _make_ngram_keys(context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return (context_ids << 8 * _ID_DTYPE.itemsize) | word_ids


def _count_sorted_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts. The input must be sorted."""
    starts = np.flatnonzero(mark_run_starts(*grams))
    return grams.take(starts, axis=1), np.diff(starts, append=grams.shape[1])


def _iter_adjusted_counts(
    grams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(grams, counts)`` for each order, from the highest down to unigrams.

    The input must be sorted from the last word to the first. Lower orders use continuation counts:
    the number of distinct words seen before the n-gram.
    """
    yield grams, counts
    while len(grams) > 1:
        grams, counts = _count_sorted_ngrams(grams[1:])
        yield grams, counts


def _count_shard(order: int, requests: pa.Table) -> pa.Table:
    grams = _decompress_column(requests["grams"], order, _ID_DTYPE)
    grams, counts = _count_sorted_ngrams(grams.take(np.lexsort(grams), axis=1))
    *higher_orders, ((word_ids,), continuations) = _iter_adjusted_counts(grams, counts)
    return pa.table(
        {
            "shard": requests["shard"][:1],
            "grams": [_compress_array(grams)],
            "counts": [_compress_array(counts[None])],
            "n_words": [counts.sum()],
            "spectrum": [
                np.concatenate(
                    [_count_of_counts(adjusted) for _, adjusted in higher_orders]
                )
            ],
            "continuations": [np.bincount(word_ids, continuations).astype(np.int64)],
        }
    )


def _sum_across_shards(counts: DataFrame, column: str, size: int) -> np.ndarray:
    """Sum an array column of at most ``size`` entries element-wise across all shards."""
    entries = counts.select(posexplode(column)).filter("col > 0")
    sums = entries.groupBy("pos").agg(F.sum("col").alias("total")).toArrow()
    return np.bincount(sums["pos"].to_numpy(), sums["total"].to_numpy(), size).astype(
        np.int64
    )


def _unigram_probabilities(continuations: np.ndarray) -> np.ndarray:
    """Return probabilities by id, interpolated with a uniform distribution over non-start ids."""
    discounts = estimate_discounts(_count_of_counts(continuations))
    discounted_probs = (continuations - discounts[np.minimum(continuations, 3)]) / max(
        continuations.sum(), 1
    )
    return discounted_probs + (1 - discounted_probs.sum()) / (len(continuations) - 1)


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return how many of the counts equal 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _score_requests(
    discounts: np.ndarray,
    unigrams: Broadcast[np.ndarray],
    n_unknown_words: int,
    requests: pa.Table,
    shard: pa.Table,
) -> pa.Table:
    """Score one salt bucket's n-grams against its shard and sum log-probabilities per document."""
    max_order = len(discounts) + 1
    (counts,) = _decompress_column(shard["counts"], 1, _COUNT_DTYPE)
    *adjusted_counts, _ = _iter_adjusted_counts(
        _decompress_column(shard["grams"], max_order, _ID_DTYPE), counts
    )
    levels: list[_NgramLevel] = []
    for level_discounts in reversed(discounts):
        levels.append(_NgramLevel(*adjusted_counts.pop(), level_discounts, levels))
    lengths = RaggedArray.from_arrow(requests["lengths"].combine_chunks())
    sums = [np.empty(0, np.int64)]
    for compressed, run_lengths in zip(requests["grams"], lengths):
        grams = _decompress_array(compressed.as_py(), max_order, _ID_DTYPE)
        word_ids = grams[-1]
        probabilities = unigrams.value[word_ids]
        context_ids = np.zeros(len(word_ids), np.int64)
        for level in levels:
            context_ids = level.contexts(grams, context_ids)
            probabilities = level.interpolate(context_ids, word_ids, probabilities)
        probabilities[word_ids == UNKNOWN_ID] /= n_unknown_words
        scaled_log_probs = np.rint(np.log(probabilities) / _FIXED_POINT_UNIT).astype(
            np.int64
        )
        sums.append(RaggedArray.of_lengths(scaled_log_probs, run_lengths).sums())
    doc_ids = requests["doc_ids"].combine_chunks().flatten()
    return pa.table(
        {"doc_id": doc_ids, "n_words": lengths.values, "units": np.concatenate(sums)}
    )


def _compress_array(array: np.ndarray) -> bytes:
    """Compress a 2-D array, giving each row's byte planes their own zstd block and entropy code."""
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    stream = zstandard.ZstdCompressor(compression_params=params).compressobj(
        array.nbytes
    )
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for row in array
        for plane in np.ascontiguousarray(
            row.view(np.uint8).reshape(-1, row.itemsize).T
        )
    ]
    return b"".join(blocks) + stream.flush()


def _decompress_array(compressed: bytes, n_rows: int, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        n_rows, dtype.itemsize, -1
    )
    return np.stack(list(planes.swapaxes(0, 1)), axis=2).view(dtype).reshape(n_rows, -1)


def _decompress_column(
    column: pa.ChunkedArray, n_rows: int, dtype: np.dtype
) -> np.ndarray:
    arrays = [
        _decompress_array(compressed, n_rows, dtype)
        for compressed in column.to_pylist()
    ]
    return np.concatenate([np.empty((n_rows, 0), dtype), *arrays], axis=1)
