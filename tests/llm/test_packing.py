"""Check that packing preserves all tokens, needs little padding and balances sequence costs."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellarbook.llm import queries
from cellarbook.llm.encoding import resolve_tokenizer_path
from cellarbook.llm.packing import (
    PackingConfig,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import assert_same_rows, read_table


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40)))
def test_heap_assignment_matches_linear_scan(lengths):
    config = PackingConfig(capacity=16, model_width=1)
    sequences = [[] for _ in range(-(-sum(lengths) // 16))]
    remaining, expected = dict(enumerate(lengths)), []
    while any(remaining.values()):
        document = max(remaining, key=remaining.get)
        used = {n: sum(pieces) for n, pieces in enumerate(sequences)}
        costs = {n: sum(map(config.cost, sequences[n])) for n in used}
        candidates = [n for n in used if used[n] + remaining[document] <= 16]
        target = (
            min(candidates, key=costs.get) if candidates else min(used, key=used.get)
        )
        length = min(remaining[document], 16 - used[target])
        expected.append(
            (
                target,
                used[target],
                document,
                lengths[document] - remaining[document],
                length,
            )
        )
        sequences[target].append(length)
        remaining[document] -= length
    assert assign_to_sequences(lengths, config) == sorted(expected)


def test_long_documents_are_distributed_to_balance_cost():
    config = PackingConfig(capacity=100, model_width=10)
    costs = Counter()
    for piece in assign_to_sequences([50] * 4 + [5] * 40, config):
        costs[piece.sequence] += config.cost(piece.length)
    assert list(costs.values()) == [config.cost(50) + 10 * config.cost(5)] * 4


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, ids_of):
    rng = random.Random(1)
    config = PackingConfig(capacity=64, pool_bytes=30_000)
    texts = EDGE_CASE_TEXTS + [
        random_text(rng, rng.choice([3, 3, 20, 200])) for _ in range(60)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    encoder = queries.load_packing_encoder(spark)
    pieces, repartitioned_pieces = (
        pack_documents(make_documents(spark, rows, n), encoder, config) for n in (1, 4)
    )
    assert_same_rows(pieces, repartitioned_pieces)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 64, pad_id=7).collect()
    }
    tokens = Counter()
    for piece in pieces.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        tokens.update(
            (piece.doc_id, *token) for token in enumerate(ids.tolist(), piece.start)
        )
    assert tokens == Counter(
        (n, *token) for n, text in rows for token in enumerate(ids_of(text))
    )
    for sequence in sequences.values():
        used = sum(sequence.lengths)
        padding = np.frombuffer(sequence.ids, "<u4")[used:].tolist()
        assert padding == ([] if used.bit_count() == 1 else [7] * (64 - used))


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_documents(spark, []), queries.load_packing_encoder(spark)
    ).isEmpty()


def test_sample_corpus_is_packed_without_gaps(spark, sample_dir, ids_of):
    ids = {
        row[0]: np.array(ids_of(row[1]), "<u4")
        for row in read_table(sample_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(sequence_lengths.values()) == 4096 and sum(
        sequence_lengths.values()
    ) > 0.99 * 4096 * len(sequence_lengths)
