"""Pass text to Python tasks in size-bounded Arrow batches, without truncating or dropping any."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, make_valid_utf8
from pyspark.sql.types import StructType

from cellarbook.llm.arrays import RaggedArray, slice_by_size
from cellarbook.session import distribute_package

# Maximum bytes of text converted to arrays at once. The arrays use a few dozen times more memory.
MAX_BATCH_TEXT_BYTES = 1 << 19

# Number of values that a task buffers before emitting partial counts to Spark.
COUNT_BUFFER_SIZE = 1 << 21

Batches = Iterator[pa.RecordBatch]


def text_column() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def id_column(name: str = "doc_id") -> Column:
    return col(name).cast("bigint").alias(name)


def select_texts_with_id(docs_df: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` from the rows with a non-null ``doc_id``."""
    return docs_df.filter(isnotnull("doc_id")).select(id_column(), text_column())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Distribute this package to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(_with_system_memory_pool(func), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but per group with ``applyInArrow``. Callers must bound group sizes."""
    distribute_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(_with_system_memory_pool(func), schema)


def _with_system_memory_pool(func: Callable) -> Callable:
    """Wrap ``func`` so that Arrow and NumPy share an allocator and reuse each other's freed memory.

    Workers are reused across stages, and Arrow's default pool would retain its peak allocation.
    """

    def wrapper(data):
        pa.set_memory_pool(pa.system_memory_pool())
        return func(data)

    return wrapper


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_TEXT_BYTES
) -> Batches:
    """Split batches so that each has at most ``max_bytes`` of text, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_text_features(
    docs_df: DataFrame,
    extract_features: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return ``passthrough_cols`` plus the columns ``extract_features`` computes from each text."""
    input_df = docs_df.select(
        *[name for name in passthrough_cols if name != "text"], text_column()
    )
    output_schema = StructType(
        [
            *(input_df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(schema),
        ]
    )

    def process_partition(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            columns = [
                *(batch[name] for name in passthrough_cols),
                *extract_features(batch["text"]),
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return map_batches(input_df, process_partition, output_schema)


def count_words(
    docs_df: DataFrame, hash_words: Callable[[pa.Array], RaggedArray]
) -> DataFrame:
    """Count the occurrences of each hashed word across all texts, returning ``(word, count)``."""

    def count_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"word": words.view(np.int64), "count": counts})

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in split_text_batches(batches):
            buffer.append(hash_words(batch["text"]).values)
            if sum(map(len, buffer)) >= COUNT_BUFFER_SIZE:
                yield count_buffer(buffer)
                buffer = []
        if buffer:
            yield count_buffer(buffer)

    partial_counts_df = map_batches(
        docs_df.select(text_column()), count_partition, "word bigint, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def collect_top_words(
    counts_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the top ``limit`` words and their counts, excluding words that occur only once."""
    top_words = (
        counts_df.filter(col("count") > 1)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
    return top_words["word"].to_numpy().view(np.uint64), top_words["count"].to_numpy()
