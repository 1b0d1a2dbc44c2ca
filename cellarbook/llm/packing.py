"""Pack documents into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a piece of ``n`` tokens costs a linear term for the
dense layers plus a quadratic term for attention. Pieces are assigned, longest first, to the
lowest-cost sequence with enough free capacity.

The corpus is hash-partitioned by id into pools of a few megabytes, and each pool is encoded and
packed by one task. This takes one shuffle, mixes the sources, and is independent of the input
partitioning.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from cellarbook.llm.arrays import RaggedArray
from cellarbook.llm.batches import id_column, map_groups, text_column
from cellarbook.llm.encoding import ENCODE_BATCH_BYTES, Encoder

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost bigint"
)

# Fixed size added to each row's text, so that a pool of empty documents is also bounded.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """``capacity`` is in tokens and ``model_width`` is the hidden size of the model to train."""

    capacity: int = 4096
    model_width: int = 2048
    pool_bytes: int = ENCODE_BATCH_BYTES

    def cost(self, tokens: int | np.ndarray) -> int | np.ndarray:
        """Return a layer's ``24 n w^2 + 4 n^2 w`` operations as an integer, in units of ``4 w``."""
        return 6 * self.model_width * tokens + tokens * tokens


class Piece(NamedTuple):
    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame, encoder: Encoder, rule: PackingConfig = PackingConfig()
) -> DataFrame:
    """Encode and pack all documents, returning one ``PIECE_SCHEMA`` row per piece.

    A piece holds ``length`` token ids from position ``start`` of its document, as little-endian
    unsigned 32-bit integers, and is placed at ``offset`` in its sequence. A document is split only
    if it exceeds the capacity or fits in no sequence. A pool's padding is less than one sequence.

    A null or empty text encodes to just the end-of-document id. Every row is packed, including rows
    with a null or duplicate id. Length ties are broken by id and cost ties by sequence. Empty input
    returns no rows.
    """
    texts = docs.select(id_column(), text_column())
    total_bytes = texts.agg(
        F.sum(octet_length("text").cast("bigint") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    num_pools = math.ceil((total_bytes or 1) / rule.pool_bytes)
    partition_key = coalesce("doc_id", xxhash64("text"))
    pooled = texts.withColumn("pool", pmod(xxhash64(partition_key), lit(num_pools)))
    return map_groups(
        pooled, ["pool"], partial(_pack_pool, encoder, rule), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, lengths, cost)`` rows.

    ``lengths`` defines the attention mask. A sequence is padded to ``capacity`` unless its length
    is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
        col("pieces.length").alias("lengths"),
        "cost",
    )


def assign_to_sequences(lengths: Sequence[int], rule: PackingConfig) -> list[Piece]:
    """Pack documents of the given lengths into the fewest sequences that hold all their tokens."""
    num_sequences = -(-sum(lengths) // rule.capacity)
    free_space = [rule.capacity] * num_sequences
    costs = [0.0] * num_sequences
    pending = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Pieces come in decreasing length, so a sequence that fits one piece also fits any later one.
    by_free_space = [(-rule.capacity, sequence) for sequence in range(num_sequences)]
    eligible_by_cost: list[tuple[float, int]] = []

    pieces = []
    while pending:
        _, document, start = heapq.heappop(pending)
        remaining = lengths[document] - start
        while by_free_space and -by_free_space[0][0] >= remaining:
            sequence = heapq.heappop(by_free_space)[1]
            heapq.heappush(eligible_by_cost, (costs[sequence], sequence))
        sequence = heapq.heappop(eligible_by_cost or by_free_space)[1]
        length = min(remaining, free_space[sequence])
        pieces.append(
            Piece(
                sequence, rule.capacity - free_space[sequence], document, start, length
            )
        )
        free_space[sequence] -= length
        costs[sequence] += rule.cost(length)
        if free_space[sequence]:
            heapq.heappush(by_free_space, (-free_space[sequence], sequence))
        if length < remaining:
            heapq.heappush(pending, (length - remaining, document, start + length))
    return sorted(pieces)


def _pack_pool(encoder: Encoder, rule: PackingConfig, pool: pa.Table) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = encoder.encode(pool["text"].combine_chunks())
    pieces = assign_to_sequences(ids.lengths.tolist(), rule)
    piece_tokens = [
        ids[piece.document][piece.start : piece.start + piece.length]
        for piece in pieces
    ]
    sequence, offset, document, start, length = np.array(pieces, np.int64).T
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(document),
            "start": start,
            "length": length,
            "ids": RaggedArray.of_lengths(
                np.concatenate(piece_tokens), length
            ).to_binary(),
            "doc_tokens": ids.lengths[document],
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequence,
            "offset": offset,
            "cost": rule.cost(length),
        }
    )
