"""Write a stream to a store with exactly-once semantics for each micro-batch.

State is kept in the job's tables rather than Spark's state store. Cap slots never expire and order
lines may arrive arbitrarily late, so no watermark could bound that state. Handlers also run as
ordinary batch plans, so they get AQE and its skew handling, which stateful streams do not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cellarbook.sources.store import Mark, Snapshot, Store
from cellarbook.sources.tables import Write

BatchHandler = Callable[[Snapshot, DataFrame], Iterable[Write | Mark]]


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with the current snapshot and each micro-batch, and commit its writes.

    The batch ID is committed with the writes, so a micro-batch that Spark replays after a failure
    is detected and skipped. The stream's checkpoint is kept in the store, under ``name``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes the available files and terminates, and can be restarted later.
    """
    last_batch_key = f"{name}_delivery"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        def build_writes(snapshot: Snapshot) -> list[Write | Mark]:
            if snapshot.marks.get(last_batch_key, -1) >= batch_id:
                return []
            return [*handler(snapshot, batch_df), Mark(last_batch_key, batch_id)]

        store.update(build_writes)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", store.folder.path(f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def union_orders_and_lines(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Union both streams, tagged with ``is_order``, so that they share a single checkpoint."""
    return orders_df.withColumn("is_order", lit(True)).unionByName(
        lines_df.withColumn("is_order", lit(False)), allowMissingColumns=True
    )
