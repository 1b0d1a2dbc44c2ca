"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

As with MinHash, two sketches (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017)
match in a coordinate with probability equal to the Jaccard similarity, but a sketch costs about one
hash per shingle instead of one per shingle and coordinate. Documents that match in a whole band of
coordinates share a bucket.

A bucket may hold a third of the corpus, so its candidate pairs are never enumerated:

1. Documents with identical shingle sets are deduplicated to the one with the lowest id.
2. Each bucket's pivot (lowest id) is compared with the other members. This connects nearly all
   true clusters.
3. If a bucket still spans several components, the members outside the largest one are compared
   with all others, in tiles. If there are many, they are first pruned by counting the shingles
   that no other member has, which rules out documents that cannot match.

Afterwards, any two documents in a bucket are connected, have been compared, or are known to be
below the similarity threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    struct,
    when,
    zeroifnull,
)

from cellarbook.llm.arrays import (
    RaggedArray,
    slice_by_size,
    mix64,
    mark_run_starts,
    make_salts,
)
from cellarbook.llm.batches import map_text_features, select_texts_with_id, map_groups
from cellarbook.llm.tiles import into_tiles
from cellarbook.llm.words import hash_word_ngrams, word_hashes
from cellarbook.operators.graphs import connected_components
from cellarbook.operators.joins import broadcast_if_small, lookup_join
from cellarbook.sources.scratch import materialize

_FINGERPRINT_KEY = ["set_high", "set_low"]
_SKETCH_SCHEMA = (
    "n_shingles bigint, set_high bigint, set_low bigint, buckets array<bigint>"
)
_EMPTY_BIN = np.iinfo(np.uint64).max
_CELLS_PER_CALL = 1 << 15

# Fixed weight added to each document's shingle count, to bound the short documents per tile.
_DOCUMENT_OVERHEAD = 100


@dataclass(frozen=True)
class NearDedupConfig:
    """Match documents at ``percent`` Jaccard similarity over ``shingle_words``-word shingles.

    The default bands miss about 1 in 80,000 pairs at exactly 80 percent similarity and 1 in 100
    million at 85 percent. A lower ``percent`` needs shorter bands or more of them.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_size: int = 7
    tile_shingles: int = 200_000


def find_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)``, keeping each component's lowest id.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle; a null or blank text has none and matches nothing. Every match is verified
    on the full shingle sets. Rows with the same id are treated as copies of one document and
    produce one row. Rows with a null id are dropped, and empty input returns no rows.
    """
    texts = select_texts_with_id(docs)
    sketches = materialize(
        map_text_features(
            texts, partial(_compute_sketch_columns, rule), _SKETCH_SCHEMA, ["doc_id"]
        )
    )
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy(*_FINGERPRINT_KEY)
        .agg(F.min("doc_id").alias("label"))
    )
    unique_sketches = lookup_join(
        sketches, representatives.selectExpr("label as doc_id"), "doc_id", "left_semi"
    )
    members = materialize(_find_shared_buckets(unique_sketches))
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    texts = materialize(texts.join(candidate_ids, "doc_id", "left_semi"))

    pivot_components = _find_components(
        materialize(_build_pivot_candidates(members)), texts, rule
    )
    unresolved = materialize(_build_unresolved_candidates(members, pivot_components))
    residual_components = _find_components(
        _prune_probes(unresolved, texts, rule), texts, rule
    )

    labelled = lookup_join(
        sketches.drop("buckets"), representatives, _FINGERPRINT_KEY, "left"
    )
    return (
        _relabel_by_component(
            _relabel_by_component(labelled, pivot_components), residual_components
        )
        .groupBy("doc_id")
        .agg(F.max("n_shingles"), F.min(coalesce("label", "doc_id")))
        .toDF("doc_id", "n_shingles", "component_id")
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Drop near duplicates and repeated ``(doc_id, text)`` rows. Rows with a null id are kept."""
    dropped_ids = find_near_duplicates(docs, rule).filter("not kept").select("doc_id")
    retained = docs.join(broadcast_if_small(dropped_ids), "doc_id", "left_anti")
    id_counts = docs.select("doc_id").groupBy("doc_id").count()
    repeated_ids = broadcast_if_small(id_counts.filter("count > 1").select("doc_id"))
    if repeated_ids.isEmpty():
        return retained.select(docs.columns)
    deduplicated = retained.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        retained.join(repeated_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select(docs.columns)
    )


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    ngrams, is_complete = hash_word_ngrams(word_hashes(pc.ascii_lower(texts)), width)
    shingles = ngrams.where(is_complete | (ngrams.positions == 0))
    for row in shingles:
        row.sort()
    return shingles.where(mark_run_starts(shingles.values, shingles.owners))


def compute_sketches(sets: RaggedArray, size: int) -> np.ndarray:
    """Return a sketch of ``size`` coordinates per set, all filled unless the set is empty.

    The first ``size`` rounds hash every element into a bin, and the next ``size`` rounds each target
    one fixed bin, so no bin stays empty. A bin keeps its minimum (round, hash). Later rounds cannot
    change a full sketch, so a set is skipped as soon as its sketch is full.
    """
    sketches = np.full((len(sets), size), _EMPTY_BIN, np.uint64)
    elements = sets.values
    set_indices = sets.owners
    rounds_done = 0
    while len(elements):
        rounds = np.arange(
            rounds_done,
            min(rounds_done + 1 + rounds_done // 2, 2 * size),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements + make_salts(rounds))
        bins = np.where(rounds < size, ((hashes >> 32) * size) >> 32, rounds % size)
        values = (rounds << 32) | (hashes & 0xFFFFFFFF)
        np.minimum.at(
            sketches.ravel(),
            (set_indices * size + bins.view(np.int64)).ravel(),
            values.ravel(),
        )
        unfinished = (sketches.max(axis=1) == _EMPTY_BIN)[set_indices]
        elements = elements[unfinished]
        set_indices = set_indices[unfinished]
        rounds_done = rounds_done + len(rounds)
    return sketches


def _compute_sketch_columns(rule: NearDedupConfig, texts: pa.Array) -> list[pa.Array]:
    """Compute the ``_SKETCH_SCHEMA`` columns: set size, 128-bit fingerprint and LSH buckets."""
    sets = build_shingle_sets(texts, rule.shingle_words)
    size = rule.bands * rule.band_size
    buckets = []
    for rows in slice_by_size(np.full(len(sets), size), _CELLS_PER_CALL):
        coordinate_hashes = mix64(
            compute_sketches(sets.rows(rows), size) + make_salts(np.arange(size))
        )
        buckets.append(coordinate_hashes.reshape(-1, rule.band_size).sum(axis=1))
    fingerprint_halves = [sets.sums(), sets.with_values(mix64(sets.values)).sums()]
    return [
        pa.array(sets.lengths),
        *[pa.array(half.view(np.int64)) for half in fingerprint_halves],
        RaggedArray.of_lengths(
            np.concatenate(buckets), np.full(len(sets), rule.bands)
        ).to_arrow(),
    ]


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's size and pivot."""
    postings = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    return lookup_join(
        postings, broadcast_if_small(buckets.filter("size > 1")), "bucket"
    )


def _build_pivot_candidates(members: DataFrame) -> DataFrame:
    """Build one candidate group (``family``) per pivot, with the pivot as its only probe."""
    return members.selectExpr(
        "pivot as family",
        "doc_id",
        "n_shingles",
        "doc_id as label",
        "doc_id = pivot as is_probe",
    ).distinct()


def _build_unresolved_candidates(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Build candidate groups for buckets spanning several components, keyed by the largest one."""
    non_pivots = members.filter("size > 2 and doc_id != pivot").withColumn(
        "label", col("doc_id")
    )
    labelled = materialize(
        _relabel_by_component(non_pivots.drop("pivot", "size"), components)
    )
    largest_component = F.min(struct(-col("count"), "label"))["label"]
    unresolved_buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("family"), count("*").alias("components"))
        .filter("components > 1")
    )
    return (
        lookup_join(labelled, unresolved_buckets, "bucket")
        .selectExpr(
            "family", "doc_id", "n_shingles", "label", "label != family as is_probe"
        )
        .distinct()
    )


def _prune_probes(
    candidates: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Reduce the probes of groups whose probes overflow one tile, without losing any match.

    Pages built from one template share buckets without being near duplicates, and would all be
    probes. But a document's exclusive shingles (``own``) add to every union and to no intersection,
    so a match requires ``(100 - percent) * intersection >= percent * (own_a + own_b)``. A document
    that exceeds this budget by itself matches nothing, and in every matching pair at least one
    document uses at most half of its budget (``is_plain``). Those documents become the probes
    wherever their total weight is lower than that of the current probes.
    """
    probe_weights = candidates.groupBy("family").agg(
        _sum_weight_where("is_probe").alias("weight")
    )
    oversized_groups = probe_weights.filter(col("weight") > rule.tile_shingles).select(
        "family"
    )
    if oversized_groups.isEmpty():
        return candidates
    oversized_members = lookup_join(candidates, oversized_groups, "family", "left_semi")
    doc_ids = broadcast_if_small(oversized_members.select("doc_id").distinct())
    exclusive_counts = _count_exclusive_shingles(
        texts.join(doc_ids, "doc_id", "left_semi"), rule
    )

    used = rule.percent * zeroifnull("own")
    budget = (100 - rule.percent) * (col("n_shingles") - zeroifnull("own"))
    matchable = lookup_join(
        oversized_members, exclusive_counts, "doc_id", "left"
    ).filter(used <= budget)
    matchable = materialize(matchable.withColumn("is_plain", 2 * used <= budget))
    weights = matchable.groupBy("family").agg(
        _sum_weight_where("is_plain").alias("plain"),
        _sum_weight_where("is_probe").alias("probes"),
    )
    pruned = (
        lookup_join(matchable, weights.filter("plain > 0 and probes > 0"), "family")
        .withColumn("is_probe", expr("if(plain < probes, is_plain, is_probe)"))
        .select(candidates.columns)
    )
    return materialize(
        lookup_join(candidates, oversized_groups, "family", "left_anti").unionByName(
            pruned
        )
    )


def _count_exclusive_shingles(texts: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return ``(doc_id, own)``, the count of shingles unique to each document, omitting zeros."""

    def extract_shingles(batch: pa.Array) -> list[pa.Array]:
        return [build_shingle_sets(batch, rule.shingle_words).to_arrow()]

    return (
        map_text_features(texts, extract_shingles, "shingles array<bigint>", ["doc_id"])
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
        .filter("doc_id = last_id")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )


def _document_weight() -> Column:
    return col("n_shingles") + _DOCUMENT_OVERHEAD


def _sum_weight_where(flag_column: str) -> Column:
    return F.sum(when(col(flag_column), _document_weight()).otherwise(0))


def _find_components(
    candidates: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Compare each group's probes with its members and return the labels' connected components."""
    is_probe = col("is_probe")
    tiles = into_tiles(
        candidates,
        ["family"],
        "doc_id",
        is_probe,
        _document_weight(),
        rule.tile_shingles,
    )
    with_texts = lookup_join(tiles, texts, "doc_id")
    edges = map_groups(
        with_texts, ["family", "tile"], partial(_link_tile, rule), "a bigint, b bigint"
    )
    return connected_components(edges.distinct())


def _relabel_by_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _link_tile(rule: NearDedupConfig, tile: pa.Table) -> pa.Table:
    """Merge a tile's labels by exact Jaccard similarity and return edges to each lowest label."""
    sets = build_shingle_sets(tile["text"].combine_chunks(), rule.shingle_words)
    _, codes, doc_frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared = sets.with_values(codes).where(doc_frequencies[codes] > 1)
    doc_id, input_labels, is_probe, is_left, is_right = (
        tile[name].to_numpy()
        for name in ("doc_id", "label", "is_probe", "is_left", "is_right")
    )
    labels = input_labels.copy()
    in_probe = np.zeros(len(doc_frequencies), bool)
    for probe in np.flatnonzero(is_left):
        to_compare = (
            is_right
            & (labels != labels[probe])
            & (~is_probe | (doc_id > doc_id[probe]))
        )
        if not to_compare.any():
            continue
        in_probe[shared[probe]] = True
        intersection = shared.with_values(in_probe[shared.values]).sums(np.int64)
        in_probe[shared[probe]] = False
        union = sets.lengths + sets.lengths[probe] - intersection
        matched_labels = np.append(
            labels[to_compare & (100 * intersection >= rule.percent * union)],
            labels[probe],
        )
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    changed = labels != input_labels
    return pa.table({"a": input_labels[changed], "b": labels[changed]})
