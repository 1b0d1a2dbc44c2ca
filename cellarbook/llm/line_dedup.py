"""Deduplicate lines across documents using line hashes and per-document keep bitmaps.

Each line is reduced to a 128-bit hash of its key, plus its document id and position. These rows are
range-partitioned by hash and document and sorted by hash, document and position, so even a line
that appears in a third of the corpus is spread over many tasks. Each task streams through its
partition, tracking the first occurrence and document count of every key. Only the first few
documents of the keys at each partition boundary are left unresolved (``is_open``), and a small
second pass resolves them.

The result is a run-length encoded keep bitmap per document: ``flips`` lists the line numbers where
the state toggles between keep and drop, starting with keep. Unchanged documents have no bitmap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from cellarbook.llm.arrays import RaggedArray, mark_run_starts
from cellarbook.llm.batches import (
    Batches,
    select_texts_with_id,
    map_batches,
    text_column,
    split_text_batches,
)
from cellarbook.sources.scratch import materialize

_LINE_KEY = ["high", "low"]
_SORT_COLUMNS = [*_LINE_KEY, "doc_id", "position"]
_LINE_SCHEMA = "high bigint, low bigint, doc_id bigint, position int"


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for dropping lines whose key appears in at least ``min_documents`` documents.

    If ``keep_first`` is set, the first occurrence is retained. A line's key is the line with ASCII
    whitespace trimmed and A-Z lowercased. Lines with an empty key are never dropped. The defaults
    keep exactly the first occurrence of every line.
    """

    min_documents: int = 1
    keep_first: bool = True

    def __post_init__(self) -> None:
        if self.min_documents < 1:
            raise ValueError("min_documents must be at least 1")


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``(doc_id, flips)`` for each document with dropped lines, without shuffling text.

    The first occurrence is the one with the lowest ``doc_id``, then the lowest position. Rows
    sharing an id are treated as duplicates of one document and counted once. Rows with a null id
    are not counted and keep all their lines.
    """
    lines = materialize(
        map_batches(select_texts_with_id(docs), _hash_lines, _LINE_SCHEMA)
    )
    partitioned = lines.repartitionByRange(*_LINE_KEY, "doc_id")
    first_pass = materialize(_find_duplicate_lines(partitioned, rule, whole_keys=False))
    unresolved = first_pass.filter("is_open").drop("is_open").repartition(*_LINE_KEY)
    dropped = first_pass.filter("not is_open").union(
        _find_duplicate_lines(unresolved, rule, whole_keys=True)
    )

    positions = collect_set("position")
    next_positions = transform(positions, lambda position: position + 1)
    flips = concat(
        array_except(positions, next_positions), array_except(next_positions, positions)
    )
    return dropped.groupBy("doc_id").agg(sort_array(flips).alias("flips"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from each row's ``text`` and add ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line and is returned as an empty string, as is a text
    whose lines are all dropped. Other columns pass through, except that existing ``n_lines`` and
    ``n_dropped`` columns are replaced.
    """
    retained_cols = [
        name for name in docs.columns if name.lower() not in ("n_lines", "n_dropped")
    ]
    passthrough = struct(*[f"`{name}`" for name in retained_cols if name != "text"])
    rows = docs.select("doc_id", passthrough.alias("row"), text_column())
    # The bitmaps are far smaller than the texts, and a shuffle hash join avoids sorting the texts.
    joined = rows.join(bitmaps.hint("shuffle_hash"), "doc_id", "left").select(
        "row",
        split("text", "\n").alias("lines"),
        coalesce("flips", array().cast("array<int>")).alias("flips"),
    )
    cleaned = joined.select(
        "row",
        size("lines").alias("n_lines"),
        _select_kept_lines(col("lines"), col("flips")).alias("kept"),
    )
    text = array_join("kept", "\n")
    return cleaned.select(
        *[
            (text if name == "text" else col("row")[name]).alias(name)
            for name in retained_cols
        ],
        col("n_lines").cast("bigint"),
        (col("n_lines") - size("kept")).cast("bigint").alias("n_dropped"),
    )


def remove_repeated_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Run ``build_keep_bitmaps`` and ``apply_bitmaps``. Empty input produces empty output."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, rule))


def _select_kept_lines(lines: Column, flips: Column) -> Column:
    def slice_run(run_idx: Column) -> Column:
        start = coalesce(get(flips, run_idx - 1), lit(0))
        return F.slice(
            lines, start + 1, coalesce(get(flips, run_idx), size(lines)) - start
        )

    return flatten(transform(sequence(lit(0), size(flips), lit(2)), slice_run))


def _hash_lines(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        doc_lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        trimmed = pc.ascii_trim_whitespace(doc_lines.flatten()).cast(pa.large_binary())
        keys = RaggedArray(
            trimmed.to_numpy(zero_copy_only=False), doc_lines.offsets.to_numpy()
        )
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, keys.values)), np.int64
        )
        location_cols = [
            batch["doc_id"].take(keys.owners),
            keys.positions.astype(np.int32),
        ]
        lines = pa.record_batch(
            [hash_halves[0::2], hash_halves[1::2], *location_cols], names=_SORT_COLUMNS
        )
        yield lines.filter(pc.greater(pc.binary_length(trimmed), 0))


def _find_duplicate_lines(
    lines: DataFrame, rule: LineDedupConfig, whole_keys: bool
) -> DataFrame:
    scan_partition = partial(_stream_duplicate_lines, rule, whole_keys)
    return map_batches(
        lines.sortWithinPartitions(*_SORT_COLUMNS),
        scan_partition,
        f"{_LINE_SCHEMA}, is_open boolean",
    )


def _stream_duplicate_lines(
    rule: LineDedupConfig, whole_keys: bool, batches: Batches
) -> Batches:
    """Yield a sorted partition's dropped lines, plus those left unresolved for the second pass.

    Between batches, only the last key's lines in its first ``min_documents`` documents are buffered.
    """
    buffered = None
    at_partition_start = not whole_keys
    for batch in filter(len, batches):
        lines = batch if buffered is None else pa.concat_batches([buffered, batch])
        key_idx, in_first_docs, is_dropped = _classify_key_runs(lines, rule)
        is_buffered = in_first_docs & (key_idx == key_idx[-1])
        is_unresolved = in_first_docs & (key_idx == 0) & at_partition_start
        yield _build_result_batch(
            lines, is_unresolved, (is_unresolved | is_dropped) & ~is_buffered
        )
        buffered = lines.filter(is_buffered)
        at_partition_start = at_partition_start and key_idx[-1] == 0
    if buffered is not None:
        is_unresolved = np.full(len(buffered), not whole_keys)
        yield _build_result_batch(
            buffered,
            is_unresolved,
            is_unresolved | _classify_key_runs(buffered, rule)[2],
        )


def _classify_key_runs(
    lines: pa.RecordBatch, rule: LineDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's key index, whether it is in the key's first documents, and its drop flag."""
    high, low, doc_id = (lines[name].to_numpy() for name in (*_LINE_KEY, "doc_id"))
    is_key_start = mark_run_starts(high, low)
    is_doc_start = mark_run_starts(high, low, doc_id)
    key_idx = np.cumsum(is_key_start) - 1
    doc_idx = np.cumsum(is_doc_start)
    in_first_docs = doc_idx - doc_idx[is_key_start][key_idx] < rule.min_documents
    is_dropped = (np.bincount(key_idx[is_doc_start]) >= rule.min_documents)[key_idx]
    if rule.keep_first:
        occurrence_idx = np.cumsum(
            is_doc_start | mark_run_starts(lines["position"].to_numpy())
        )
        is_dropped &= occurrence_idx != occurrence_idx[is_key_start][key_idx]
    return key_idx, in_first_docs, is_dropped


def _build_result_batch(
    lines: pa.RecordBatch, is_unresolved: np.ndarray, mask: np.ndarray
) -> pa.RecordBatch:
    return lines.append_column("is_open", pa.array(is_unresolved)).filter(mask)
