"""Cluster near-duplicate vectors using an inverted index keyed by nearest pivot.

Two vectors are *linked* if their cosine similarity reaches the threshold. Each vector's *home* list
is the inverted list of its nearest reference point, or *pivot*. It is also replicated to the list
of each pivot whose boundary with the nearest one is within half the distance threshold. Two linked
vectors on opposite sides of a boundary cannot both be further from it than that, so one is
replicated to the other's home list, where their exact similarity is computed. No link is missed:
where pivots are dense or roughly equidistant, a vector is replicated to more lists, in the worst
case all lists for its label.

Identical vectors are indexed once, with a weight. Long lists are split into tiles, and a pair is
counted only in the lower-numbered home list that contains both vectors, so tasks return link counts
and spanning edges instead of all pairs.

The vectors within half the threshold angle of a pivot form its *core*. By the triangle inequality
they are all linked to each other, so they are counted without pairwise comparison, and the cost of
a large, tight cluster of near-duplicates is linear in its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cellarbook.llm.arrays import RaggedArray, slice_by_size
from cellarbook.llm.batches import Batches, id_column, map_batches, map_groups
from cellarbook.llm.tiles import into_tiles, label_local_components
from cellarbook.operators.graphs import connected_components
from cellarbook.operators.joins import broadcast_if_small, lookup_join
from cellarbook.sources.scratch import materialize

_COSINES_PER_CALL = 1 << 21

# Minimum angle between two pivots, as a multiple of the threshold angle.
_PIVOT_SPACING = 2

# Safety margin on the core's cosine threshold, so rounding errors cannot create a false link.
_CORE_MARGIN = 1e-9
_NO_CORE = -1

_GROUP_KEY = ["label", "width"]
_LIST_KEY = [*_GROUP_KEY, "list"]
_CORE_KEY = [*_GROUP_KEY, "core"]


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Settings for linking same-label vectors with cosine similarity of at least ``min_cosine``.

    The pivot sample size is ``pivots_per_root`` times the square root of the vector count, capped
    at ``max_pivots``. Each vector is indexed under its ``listed`` nearest pivots, plus any others
    needed to find all its links. Only ``min_cosine`` affects the result; the rest tune performance.
    """

    min_cosine: float = 0.98
    listed: int = 4
    pivots_per_root: float = 2.0
    max_pivots: int = 32_768
    tile_vectors: int = 1024


def find_duplicate_vectors(
    embeddings: DataFrame, rule: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for ``(vec_id, embedding, label)`` rows.

    ``n_links`` is the number of directly linked vectors. The lowest id in each connected component
    is kept. A vector has no links if it or its label is null, if it is zero or empty, or if it has
    a null or non-finite element. Vectors of different dimensions are never linked. Rows sharing an
    id are treated as duplicates and produce one row, and rows with a null id are dropped. Empty
    input produces empty output.
    """
    vectors = embeddings.select(id_column("vec_id"), "embedding", "label").dropna(
        subset="vec_id"
    )
    valid_vectors = vectors.filter(
        isnotnull("label")
        & forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        & exists("embedding", lambda x: x != 0)
    )
    hash_cols = ["content_high", "content_low"]
    hashed = valid_vectors.withColumns(
        {name: xxhash64(lit(name), "label", "embedding") for name in hash_cols}
    )
    # A distinct count takes two shuffles, so compute it separately, without the embeddings.
    copy_counts = hashed.groupBy(*hash_cols).agg(
        F.min("vec_id").alias("first_id"), count_distinct("vec_id").alias("copies")
    )
    deduped = materialize(
        hashed.drop("vec_id").dropDuplicates(hash_cols).join(copy_counts, hash_cols)
    )
    links = materialize(_find_links(deduped.drop(*hash_cols), rule))
    degrees = links.groupBy("first_id").agg(F.sum("links").alias("links"))
    edges = (
        links.filter("first_id != root")
        .selectExpr("first_id as a", "root as b")
        .distinct()
    )
    components = connected_components(edges).toDF("first_id", "component")

    hash_groups = lookup_join(
        deduped.select(*hash_cols, "first_id", "copies"), degrees, "first_id", "left"
    )
    hash_groups = lookup_join(hash_groups, components, "first_id", "left")
    linked = lookup_join(
        hashed.select("vec_id", *hash_cols), hash_groups, hash_cols
    ).select(
        "vec_id",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        coalesce("component", "first_id").alias("component_id"),
    )
    return (
        linked.union(vectors.select("vec_id", lit(0), "vec_id"))
        .groupBy("vec_id")
        .agg(
            F.max("n_links").alias("n_links"),
            F.min("component_id").alias("component_id"),
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _find_links(vectors: DataFrame, rule: EmbeddingDedupConfig) -> DataFrame:
    """Return each vector's link count and lowest reachable id within each core and tile."""
    pivots = vectors.sparkSession.sparkContext.broadcast(_choose_pivots(vectors, rule))
    vectors = vectors.withColumn("width", size("embedding"))
    # Pivots share a list, sized to about one tile of home vectors, so one posting covers them all.
    list_counts = vectors.groupBy(*_GROUP_KEY).agg(
        ceil(count("*") / rule.tile_vectors).alias("n_lists")
    )
    vectors = lookup_join(vectors, broadcast_if_small(list_counts), _GROUP_KEY)
    index_fields = StructType.fromDDL("home int, lists array<int>, core int")
    schema = StructType([*vectors.schema, *index_fields])
    indexed = materialize(
        map_batches(vectors, partial(_assign_lists_and_cores, pivots, rule), schema)
    )
    return _find_core_links(indexed).union(
        _find_list_links(indexed.drop("n_lists"), rule)
    )


def _find_core_links(indexed: DataFrame) -> DataFrame:
    members = indexed.filter(col("core") != _NO_CORE)
    cores = members.groupBy(*_CORE_KEY).agg(
        F.sum("copies").alias("size"), F.min("first_id").alias("root")
    )
    return lookup_join(members, cores, _CORE_KEY).selectExpr(
        "first_id", "size - copies as links", "root"
    )


def _find_list_links(indexed: DataFrame, rule: EmbeddingDedupConfig) -> DataFrame:
    """Find links between vectors that do not share a core.

    A list's home vectors normally form the probe side. If they include a core larger than one tile,
    the probe side is instead every vector in the list outside the largest core.
    """
    members = indexed.filter(col("core") != _NO_CORE).withColumnRenamed("home", "list")
    core_sizes = members.groupBy(*_LIST_KEY, "core").count()
    largest_core = F.max(struct("count", "core"))["core"].alias("largest_core")
    skewed_lists = (
        core_sizes.filter(col("count") > rule.tile_vectors)
        .groupBy(*_LIST_KEY)
        .agg(largest_core)
    )

    is_home_list = col("list") == col("home")
    lower_lists = when(
        is_home_list, F.filter("lists", lambda x: x < col("home"))
    ).otherwise(array())
    postings = indexed.withColumn("list", explode("lists")).withColumn(
        "lower_lists", lower_lists
    )
    postings = lookup_join(
        postings.drop("lists"), broadcast_if_small(skewed_lists), _LIST_KEY, "left"
    )
    is_probe = coalesce(col("core") != col("largest_core"), is_home_list)
    postings = postings.withColumn("is_probe", is_probe)
    tiles = into_tiles(
        postings, _LIST_KEY, "first_id", col("is_probe"), lit(1), rule.tile_vectors
    )
    schema = "first_id bigint, links bigint, root bigint"
    return map_groups(
        tiles.drop("largest_core"),
        [*_LIST_KEY, "tile"],
        partial(_link_tile, rule),
        schema,
    )


def _choose_pivots(vectors: DataFrame, rule: EmbeddingDedupConfig) -> np.ndarray:
    """Select pivots from a bounded sample, dropping vectors too close to an earlier one.

    Otherwise a large cluster of near-duplicates would get many pivots, splitting its members across
    cores and forcing pairwise comparisons. Each pivot is then recentered on the mean of the sampled
    vectors linked to it, so its core covers as much of such a cluster as possible.
    """
    sample_size = math.ceil(rule.pivots_per_root * math.sqrt(vectors.count()))
    sample = vectors.orderBy(xxhash64("first_id")).limit(
        min(sample_size, rule.max_pivots)
    )
    candidates = _normalize_embeddings(
        sample.toArrow()["embedding"].combine_chunks()
    ).astype(np.float32)
    max_pivot_cosine = math.cos(_PIVOT_SPACING * math.acos(rule.min_cosine))
    is_separated = np.ones(len(candidates), bool)
    for block in slice_by_size(
        np.full(len(candidates), len(candidates)), _COSINES_PER_CALL
    ):
        is_close = candidates[block] @ candidates[: block.stop].T > max_pivot_cosine
        is_separated[block] = ~np.tril(is_close, block.start - 1).any(axis=1)
    pivots = candidates[is_separated]
    for block in slice_by_size(
        np.full(len(pivots), len(candidates)), _COSINES_PER_CALL
    ):
        pivots[block] += (pivots[block] @ candidates.T >= rule.min_cosine) @ candidates
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """Return a float64 matrix of L2-normalized rows, zero-padding shorter vectors."""
    vectors = RaggedArray.from_arrow(embeddings)
    matrix = np.zeros((len(vectors), vectors.lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_lists_and_cores(
    pivots: Broadcast[np.ndarray], rule: EmbeddingDedupConfig, batches: Batches
) -> Batches:
    """Append columns for each vector's home list, all its assigned lists, and its core."""
    n_nearest = min(rule.listed, len(pivots.value))
    core_cosine = math.cos(math.acos(rule.min_cosine) / 2) + _CORE_MARGIN
    for batch in batches:
        for block in slice_by_size(
            np.full(len(batch), len(pivots.value)), _COSINES_PER_CALL
        ):
            chunk = batch[block]
            unit_vectors = _normalize_embeddings(chunk["embedding"])
            dim = min(unit_vectors.shape[1], pivots.value.shape[1])
            cosines = unit_vectors[:, :dim].astype(np.float32) @ pivots.value[:, :dim].T
            nearest = cosines.argmax(axis=1)
            pivot_mask = _find_boundary_pivots(
                pivots.value, cosines, nearest, rule.min_cosine
            )
            pivot_mask |= (
                cosines
                >= np.partition(cosines, -n_nearest, axis=1)[:, -n_nearest, None]
            )

            n_lists = chunk["n_lists"].to_numpy()
            vector_idx, pivot_idx = np.nonzero(pivot_mask)
            list_mask = np.zeros_like(pivot_mask)
            list_mask[vector_idx, pivot_idx % n_lists[vector_idx]] = True
            list_ids = np.nonzero(list_mask)[1].astype(np.int32)
            lists = RaggedArray.of_lengths(list_ids, list_mask.sum(axis=1))

            centroids = pivots.value[nearest].astype(float)
            dot_products = (unit_vectors[:, :dim] * centroids[:, :dim]).sum(axis=1)
            in_core = dot_products >= core_cosine * np.linalg.norm(centroids, axis=1)
            yield (
                chunk.append_column("home", pa.array(nearest % n_lists, pa.int32()))
                .append_column("lists", lists.to_arrow())
                .append_column(
                    "core", pa.array(np.where(in_core, nearest, _NO_CORE), pa.int32())
                )
            )


def _find_boundary_pivots(
    pivots: np.ndarray, cosines: np.ndarray, nearest: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Flag, per vector, the pivots whose boundary with its nearest pivot is close to the vector.

    Close means within half the distance threshold. The boundary between pivots ``p`` and ``q`` is a
    hyperplane at distance ``(dot(x, p) - dot(x, q)) / |p - q|`` from a vector ``x``. The test allows
    for the worst-case rounding error of the dot products, so borderline pivots are included.
    """
    tolerance = (pivots.shape[1] + 2) * np.finfo(np.float32).eps
    half_threshold = math.sqrt(2 - 2 * min_cosine) / 2
    pivot_distances = np.sqrt(2 - 2 * (pivots[nearest] @ pivots.T) + 4 * tolerance)
    return (
        cosines.max(axis=1, keepdims=True) - cosines
        <= half_threshold * pivot_distances + 2 * tolerance
    )


def _link_tile(rule: EmbeddingDedupConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("first_id")
    ids, copy_counts, home_lists, cores, is_probe = (
        tile[name].to_numpy()
        for name in ("first_id", "copies", "home", "core", "is_probe")
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    unit_vectors = _normalize_embeddings(tile["embedding"].combine_chunks())
    left_matches, right_matches = np.nonzero(
        unit_vectors[left] @ unit_vectors[right].T >= rule.min_cosine
    )
    left = left[left_matches]
    right = right[right_matches]

    list_id = tile["list"][0].as_py()
    lower_lists = RaggedArray.from_arrow(tile["lower_lists"].combine_chunks())
    in_lower_list = np.zeros((len(tile), home_lists.max(initial=list_id) + 1), bool)
    in_lower_list[lower_lists.owners, lower_lists.values] = True
    should_count = (
        ((ids[left] < ids[right]) | ~is_probe[right])
        & ((cores[left] != cores[right]) | (cores[right] == _NO_CORE))
        & ((home_lists[left] == list_id) | (home_lists[right] == list_id))
        & ~(
            in_lower_list[left, home_lists[right]]
            | in_lower_list[right, home_lists[left]]
        )
    )
    left = left[should_count]
    right = right[should_count]

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    roots = label_local_components(len(tile), left, right)
    return pa.table({"first_id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )
