"""Find documents that contain benchmark items, even if the passages were reordered or edited.

A *seed* is a word n-gram of length ``min_match``. A size-bounded Bloom filter of the benchmark's
seeds reduces each document to an *excerpt*: the words covered by a candidate seed. Every tile lies
within the excerpt, so the corpus is read once and its text is never shuffled. Excerpts are joined
to items on shared seeds, and greedy string tiling then measures how much of the item the document
covers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from cellarbook.llm.arrays import RaggedArray
from cellarbook.llm.batches import (
    Batches,
    map_text_features,
    id_column,
    select_texts_with_id,
    map_batches,
    text_column,
)
from cellarbook.llm.string_tiling import find_greedy_tiles
from cellarbook.llm.words import hash_word_ngrams, normalize_texts, word_hashes
from cellarbook.operators.joins import lookup_join
from cellarbook.sources.scratch import materialize

# The Bloom filter is capped at 32 MB. Saturation adds false positives but does not change results.
_FILTER_BITS_PER_SEED = 512
_MAX_FILTER_BITS = 1 << 28

_TILE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)
_TILE_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, coverage double, "
    "tiles array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds: tiles of ``min_match`` or more words must cover ``percent``% of an item."""

    min_match: int = 4
    percent: int = 50


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, tiles)`` for each benchmark item found in a document.

    Words are lowercased runs of letters, marks and digits, and tile positions are zero-based word
    offsets. A document or item that is null or shorter than ``min_match`` words never matches.
    Results are deduplicated, documents with a null id are skipped, and an empty input produces an
    empty result.
    """
    item_texts_df = benchmark_df.select(id_column("item_id"), text_column()).distinct()
    item_texts_df = item_texts_df.withColumn("item", xxhash64("item_id", "text"))
    schema = "item_words array<bigint>, seeds array<bigint>"
    items_df = materialize(
        map_text_features(
            item_texts_df,
            partial(_extract_item_features, rule),
            schema,
            ["item", "item_id"],
        )
    )
    item_seeds_df = items_df.select(
        "item", posexplode("seeds").alias("position", "seed")
    )

    extract_excerpts = partial(
        _extract_candidate_words, rule, _build_bloom_filter(item_seeds_df)
    )
    schema = "words array<bigint>, places array<bigint>, seeds array<bigint>"
    excerpts_df = map_text_features(
        select_texts_with_id(docs_df), extract_excerpts, schema, ["doc_id"]
    )
    excerpts_df = materialize(excerpts_df.filter(size("seeds") > 0))
    doc_seeds_df = excerpts_df.select(
        "doc_id", explode(array_distinct("seeds")).alias("seed")
    )

    selective_seeds_df = _prune_common_seeds(
        item_seeds_df, doc_seeds_df.groupBy("seed").count(), rule
    )
    pairs_df = (
        lookup_join(doc_seeds_df, selective_seeds_df, "seed")
        .select("doc_id", "item")
        .distinct()
    )
    pairs_df = lookup_join(
        lookup_join(pairs_df, items_df.drop("seeds"), "item"),
        excerpts_df.drop("seeds"),
        "doc_id",
    )
    return map_batches(
        pairs_df, partial(_match_candidate_pairs, rule), _TILE_MATCH_SCHEMA
    ).distinct()


def flag_contaminated(docs_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return one ``(doc_id, contaminated, n_items, coverage, item_id)`` row per document id.

    ``coverage`` and ``item_id`` describe the item with the highest coverage, with ties broken by
    the lowest id. For an uncontaminated document they are 0 and null.
    """
    top_item_id = F.min(struct(-col("coverage"), "item_id"))["item_id"]
    match_stats_df = matches_df.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        top_item_id.alias("item_id"),
    )
    doc_ids_df = docs_df.select(id_column()).dropna().distinct()
    return doc_ids_df.join(match_stats_df, "doc_id", "left").select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("coverage").alias("coverage"),
        "item_id",
    )


def _prune_common_seeds(
    item_seeds_df: DataFrame, seed_counts_df: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return ``(item, seed)``, dropping frequent seeds that cannot produce a match on their own.

    A common phrase is a hot join key that pairs every document containing it with every item
    containing it. If the seeds above a given document frequency cover too few of an item's words,
    any match must also share a rarer seed, so the frequent ones can safely be dropped.
    """
    seed_freqs_df = lookup_join(item_seeds_df, seed_counts_df, "seed", "left").fillna(
        0, "count"
    )
    sorted_seeds = array_sort(collect_list(struct("position", "seed", "count")))
    per_item_df = seed_freqs_df.groupBy("item").agg(
        sorted_seeds.alias("seeds"), sorted_seeds["count"].alias("counts")
    )

    def max_doc_freq_at(word_pos: Column) -> Column:
        start = greatest(word_pos - rule.min_match + 1, lit(1))
        return array_max(F.slice("counts", start, word_pos - start + 1))

    num_words = size("counts") + rule.min_match - 1
    sorted_freqs = sort_array(
        transform(sequence(lit(1), num_words), max_doc_freq_at), asc=False
    )
    min_covered_words = greatest(ceil(num_words * rule.percent / 100), lit(1)).cast(
        "int"
    )
    thresholds_df = per_item_df.select(
        "item", "seeds", element_at(sorted_freqs, min_covered_words).alias("most")
    )
    seeds_df = thresholds_df.select("item", "most", inline("seeds"))
    return (
        seeds_df.filter(col("count").between(1, col("most")))
        .select("item", "seed")
        .distinct()
    )


def _build_bloom_filter(seeds_df: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a Bloom filter that sets two bits per seed, one per half of its hash."""
    target_bits = max(seeds_df.count(), 1) * _FILTER_BITS_PER_SEED
    num_bits = min(1 << (target_bits - 1).bit_length(), _MAX_FILTER_BITS)
    hashes_df = seeds_df.selectExpr(
        "explode(array(seed, shiftrightunsigned(seed, 32))) as half"
    )
    cells = (
        hashes_df.selectExpr(f"cast(half & {num_bits - 1} as int) as bit")
        .groupBy(expr("bit div 64").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))").alias("bits"))
        .toArrow()
    )
    table = np.zeros(num_bits // 64, np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return seeds_df.sparkSession.sparkContext.broadcast(table)


def _might_contain(table: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    low, high = (half & (64 * len(table) - 1) for half in (seeds, seeds >> 32))
    return (
        (table[low >> 6] >> (low & 63)) & (table[high >> 6] >> (high & 63)) & 1
    ).astype(bool)


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    return word_hashes(normalize_texts(texts, r"\pL\pM\pN"))


def _extract_item_features(
    rule: ContaminationConfig, texts: pa.Array
) -> list[pa.Array]:
    words = _hash_normalized_words(texts)
    seeds, is_complete = hash_word_ngrams(words, rule.min_match)
    return [words.to_arrow(), seeds.where(is_complete).to_arrow()]


def _extract_candidate_words(
    rule: ContaminationConfig, table: Broadcast[np.ndarray], texts: pa.Array
) -> list[pa.Array]:
    """Return the words covered by seeds passing the Bloom filter, their positions and the seeds."""
    words = _hash_normalized_words(texts)
    seeds, is_complete = hash_word_ngrams(words, rule.min_match)
    is_seed = is_complete & _might_contain(table.value, seeds.values)
    in_seed = np.zeros_like(is_seed)
    in_seed[np.flatnonzero(is_seed)[:, None] + np.arange(rule.min_match)] = True
    positions = words.with_values(words.positions)
    columns = words.where(in_seed), positions.where(in_seed), seeds.where(is_seed)
    return [column.to_arrow() for column in columns]


def _match_candidate_pairs(rule: ContaminationConfig, batches: Batches) -> Batches:
    for batch in batches:
        items, excerpts, positions = (
            RaggedArray.from_arrow(batch[name])
            for name in ("item_words", "words", "places")
        )
        tiles_per_pair = [
            _find_excerpt_tiles(*pair, rule.min_match)
            for pair in zip(items, excerpts, positions)
        ]
        covered_counts = np.array(
            [sum(tile[-1] for tile in tiles) for tiles in tiles_per_pair], np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "item_id": batch["item_id"],
                "coverage": covered_counts / items.lengths,
                "tiles": pa.array(tiles_per_pair, pa.list_(_TILE)),
            }
        ).filter(100 * covered_counts >= rule.percent * items.lengths)


def _find_excerpt_tiles(
    item_words: np.ndarray,
    excerpt_words: np.ndarray,
    positions: np.ndarray,
    min_match: int,
) -> list[tuple[int, int, int]]:
    gap_indices = np.flatnonzero(np.diff(positions) > 1) + 1
    tokens, positions = np.insert(
        excerpt_words.astype(object), gap_indices, None
    ), np.insert(positions, gap_indices, -1)
    tiles = find_greedy_tiles(item_words.tolist(), tokens.tolist(), min_match)
    return [
        (tile.pattern_start, int(positions[tile.text_start]), tile.length)
        for tile in tiles
    ]
