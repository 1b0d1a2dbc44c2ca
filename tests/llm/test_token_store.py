"""Tests for token store round trips, lookups by key and handling of missing keys."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellarbook.llm import queries
from cellarbook.llm.encoding import Encoder, resolve_tokenizer_path
from cellarbook.llm.perfect_hash import buckets_of, find_pilots, compute_slots
from cellarbook.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import assert_same_rows, read_table, settings

# Force many shards, and Arrow batches small enough that rows with the same id span batches.
SMALL_BATCHES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
}


def make_encoder(spark, end_id=0):
    return Encoder.from_file(spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id)


def expected_token_layout(texts: dict[int, str | None], end_id=0) -> list[tuple]:
    """Return ``(doc_id, start, n_tokens, ids)`` rows by encoding each full text in id order."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows, start = [], 0
    for doc_id in sorted(texts):
        ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            end_id,
        ]
        rows.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return rows


@pytest.mark.parametrize("size", [*range(12), 100, 100_000])
def test_perfect_hash_fills_every_slot_once(size):
    keys = np.arange(size, dtype=np.uint64) * 3
    slots = compute_slots(keys, find_pilots(keys)[buckets_of(keys, size)], size)
    assert sorted(slots) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([5, 5], np.uint64))


@pytest.mark.parametrize(("end_id", "stored_as"), [(0, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip(spark, tmp_path, end_id, stored_as):
    rng = random.Random(1)
    texts = dict(
        enumerate(EDGE_CASE_TEXTS + [random_text(rng, 30) for _ in range(30)], -5)
    )
    texts |= {2**63 - 1: "last", -(2**63): "first"}
    docs = make_documents(
        spark, [*texts.items(), *[(7, texts[7])] * 5, (8, "~ later"), (None, "no id")]
    )
    with settings(spark, SMALL_BATCHES_CONF):
        write_token_store(docs, str(tmp_path / "tokens"), make_encoder(spark, end_id))
    store = TokenStore.open(str(tmp_path / "tokens"))
    expected = expected_token_layout(texts, end_id)

    assert len(store.shard_starts) > 1
    assert_same_rows(
        store.read(docs.select("doc_id").union(spark.range(100, 400))), expected
    )
    for doc_id, _, _, ids in expected:
        assert store.get(doc_id).astype("<u4").tobytes() == ids
    assert all(store.get(doc_id) is None for doc_id in range(100, 400))
    shards = [
        np.fromfile(path, stored_as) for path in sorted(tmp_path.glob("tokens/ids/*"))
    ]
    assert np.concatenate(shards).astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )


def test_empty_store_returns_no_rows_and_is_not_overwritten(spark, tmp_path):
    root = str(tmp_path / "tokens")
    docs = make_documents(spark, [(1, "a")])
    store = write_token_store(make_documents(spark, []), root, make_encoder(spark))
    assert store.get(1) is None and store.read(docs).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(docs, root, make_encoder(spark))


def test_sample_corpus_round_trips(spark, sample_dir):
    expected = expected_token_layout(
        {row[0]: row[1] for row in read_table(sample_dir, "documents")}
    )
    checksum_rows = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), checksum_rows)
