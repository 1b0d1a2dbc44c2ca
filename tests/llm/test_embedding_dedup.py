"""Check that the pivot index matches an all-pairs comparison and never links below the threshold."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from cellarbook.llm import embedding_dedup, queries
from cellarbook.llm.embedding_dedup import EmbeddingDedupConfig, find_duplicate_vectors
from tests.llm.corpus import (
    brute_force_components,
    spy_on_tiled_row_counts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table, to_tuples

ROW_TYPE = pa.struct(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_struct_array(pa.array(rows, ROW_TYPE))
    return with_clashing_columns(spark.createDataFrame(table))


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random vector with exactly the given cosine similarity to a unit vector."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(rng, count, dim=64):
    vectors = rng.normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(rows) -> list[tuple]:
    """Compare all pairs. Assumes equal dimensions and that each id equals its row index."""
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    components = brute_force_components(range(len(rows)), lambda a, b: adjacency[a, b])
    return [
        (n, int(adjacency[n].sum()) - 1, min_id, n == min_id)
        for n, min_id in components.items()
    ]


def test_handles_dense_cluster_duplicates_chain_and_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    center, duplicate, *others = random_unit_vectors(rng, 300)
    chain = [others.pop()]
    for _ in range(20):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.994))
    cluster = [
        make_vector_at_cosine(rng, center, rng.uniform(0.988, 0.998))
        for _ in range(150)
    ]
    vectors = [*others, *cluster, *chain, *[duplicate, 3 * duplicate, cluster[0]] * 10]
    rows = [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]

    # Invalid vectors and a null label, each twice, plus a vector that differs only in dimension.
    invalid = [
        None,
        [],
        [0.0] * 64,
        [None] + [1.0] * 63,
        [math.nan] * 64,
        [-math.inf] + [1.0] * 63,
    ]
    edge_cases = (
        [(vector, 0) for vector in invalid * 2]
        + [(center.tolist(), None)] * 2
        + [([*center, 0.0], 0)]
    )
    edge_cases = [(n, *row) for n, row in enumerate(edge_cases, len(rows))]
    df = embeddings(
        spark, [*rows, *edge_cases, *rows[::50], (None, center.tolist(), 0)]
    )
    result = find_duplicate_vectors(df, EmbeddingDedupConfig(tile_vectors=40))
    assert_same_rows(
        result,
        brute_force_dedup(rows) + [(row[0], 0, row[0], True) for row in edge_cases],
    )


def test_large_tight_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    center, second_center, *others = random_unit_vectors(rng, 32)
    cluster = [make_vector_at_cosine(rng, center, 0.997) for _ in range(1500)]
    border = [
        make_vector_at_cosine(rng, center, rng.uniform(0.981, 0.996)) for _ in range(20)
    ]
    vectors = [*border[:10], *cluster, *border[10:], *cluster[:5], *others]
    vectors += [make_vector_at_cosine(rng, second_center, 0.999) for _ in range(30)]
    rows = [(n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)]
    config = EmbeddingDedupConfig(tile_vectors=80)
    tiled_counts = spy_on_tiled_row_counts(monkeypatch, embedding_dedup)
    assert_same_rows(
        find_duplicate_vectors(embeddings(spark, rows), config), brute_force_dedup(rows)
    )
    assert sum(tiled_counts) <= 2 * config.listed * len(rows)


@pytest.mark.parametrize("width", [64, 384])
def test_high_recall_and_no_false_positives_near_threshold(spark, width):
    rng = np.random.default_rng(2)
    originals = random_unit_vectors(rng, 3000, width)
    neighbors = [
        make_vector_at_cosine(rng, v, 0.9801 if n % 2 else 0.9799)
        for n, v in enumerate(originals)
    ]
    rows = [
        (n, vector.tolist(), 0) for n, vector in enumerate([*originals, *neighbors])
    ]
    result = find_duplicate_vectors(embeddings(spark, rows)).filter("n_links > 0")
    linked_ids = [row[0] for row in to_tuples(result)]
    assert all(vec_id % 2 for vec_id in linked_ids) and len(linked_ids) >= 0.99 * 3000


def test_finds_all_links_in_dense_region_with_many_pivots(spark):
    rng = np.random.default_rng(4)
    (center,) = random_unit_vectors(rng, 1, 384)
    region = [make_vector_at_cosine(rng, center, math.sqrt(0.9)) for _ in range(5000)]
    neighbors = [make_vector_at_cosine(rng, vector, 0.9801) for vector in region[:1000]]
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate([*region, *neighbors])]
    result = find_duplicate_vectors(
        embeddings(spark, rows), EmbeddingDedupConfig(pivots_per_root=30)
    )
    assert_same_rows(result, brute_force_dedup(rows))


def test_links_across_cells_and_into_large_core_are_counted_once(spark):
    rng = np.random.default_rng(5)
    center, *others = random_unit_vectors(rng, 1500, 4)
    vectors = [
        *others,
        *[make_vector_at_cosine(rng, center, 0.9995) for _ in range(300)],
        *others[:50],
    ]
    rows = [(n, vector.tolist(), int(n % 9 == 0)) for n, vector in enumerate(vectors)]
    result = find_duplicate_vectors(
        embeddings(spark, rows), EmbeddingDedupConfig(listed=1, tile_vectors=50)
    )
    assert_same_rows(result, brute_force_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    expected = brute_force_dedup(sorted(read_table(sample_dir, "embeddings")))
    assert_same_rows(queries.near_duplicate_embeddings(spark, sample_dir), expected)
