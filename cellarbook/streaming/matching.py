"""Detect orders and order lines that have no match in the other stream within a time tolerance.

A report refreshed between an order and its lines is incorrect until the next refresh. Both streams
arrive in ascending ``recorded_at``, so each stream's latest timestamp is a watermark that expires
pending rows from the other. Only pending rows are kept as state.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from cellarbook.operators.joins import lookup_join
from cellarbook.sources.scratch import materialize
from cellarbook.sources.store import Mark, Snapshot, Store
from cellarbook.sources.tables import Table, Write
from cellarbook.streaming.deliveries import union_orders_and_lines, start_stream

_EVENT_SCHEMA = (
    "is_order boolean, order_id bigint, recorded_at timestamp_ntz, row_count bigint"
)
PENDING_ROWS = Table("waiting_rows", f"{_EVENT_SCHEMA}, matched boolean")
UNMATCHED_ROWS = Table("unmatched_rows", _EVENT_SCHEMA)

# Keys in ``Snapshot.marks`` for each stream's watermark: the latest ``recorded_at`` seen.
ORDERS_WATERMARK_KEY = "orders_seen_up_to"
LINES_WATERMARK_KEY = "lines_seen_up_to"


@dataclass(frozen=True)
class MatchTolerance:
    """How long before or after its order a line may be recorded. Both bounds are inclusive."""

    early: timedelta = timedelta(hours=1)
    late: timedelta = timedelta(hours=24)


DEFAULT_TOLERANCE = MatchTolerance()


def _timestamp_literal(value: str | None) -> Column:
    return lit(value).cast("timestamp_ntz")


def _advance_watermarks(
    snapshot: Snapshot, batch_df: DataFrame
) -> dict[str, str | None]:
    """Return the updated watermarks of both streams after a micro-batch."""
    stream_filters = {
        ORDERS_WATERMARK_KEY: col("is_order"),
        LINES_WATERMARK_KEY: ~col("is_order"),
    }
    watermark_exprs = [
        greatest(
            F.max(when(condition, col("recorded_at"))),
            _timestamp_literal(snapshot.marks.get(key)),
        )
        .cast("string")
        .alias(key)
        for key, condition in stream_filters.items()
    ]
    return batch_df.agg(*watermark_exprs).first().asDict()


def _match_lines_to_orders(
    events_df: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Merge matching lines into their order, flag it as ``matched`` and aggregate duplicates."""
    orders_df = (
        events_df.filter("is_order")
        .groupBy("order_id")
        .agg(F.min("recorded_at").alias("ordered"))
    )
    ordered_at = col("ordered")
    is_line = ~col("is_order")
    within_tolerance = col("recorded_at").between(
        ordered_at - tolerance.early, ordered_at + tolerance.late
    )
    is_matched_line = (is_line & within_tolerance).eqNullSafe(True)
    return (
        lookup_join(events_df, orders_df, "order_id", "left")
        .withColumn("folds", is_matched_line)
        .groupBy(
            (col("is_order") | col("folds")).alias("is_order"),
            "order_id",
            when(col("folds"), ordered_at)
            .otherwise(col("recorded_at"))
            .alias("recorded_at"),
        )
        .agg(
            F.sum(when(~col("folds"), col("row_count"))).alias("row_count"),
            F.max(col("matched") | col("folds")).alias("matched"),
        )
    )


def start_line_matching(
    store: Store,
    orders_df: DataFrame,
    lines_df: DataFrame,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
    every: str | None = None,
) -> StreamingQuery:
    """Record orders without a line, and lines without an order, once their match window expires."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Write | Mark]:
        new_events_df = batch_df.withColumns(
            {"row_count": lit(1), "matched": lit(False)}
        )
        events_df = snapshot.read(PENDING_ROWS).unionByName(
            new_events_df.select(*PENDING_ROWS.columns)
        )
        events_df = materialize(_match_lines_to_orders(events_df, tolerance))

        watermarks = _advance_watermarks(snapshot, batch_df)
        recorded_at = col("recorded_at")
        orders_watermark = _timestamp_literal(watermarks[ORDERS_WATERMARK_KEY])
        lines_watermark = _timestamp_literal(watermarks[LINES_WATERMARK_KEY])
        # An order also stays pending while duplicates can arrive, so all get the same match result.
        order_expired = (lines_watermark > recorded_at + tolerance.late) & (
            orders_watermark > recorded_at
        )
        line_expired = orders_watermark > recorded_at + tolerance.early
        is_expired = (
            when(col("is_order"), order_expired)
            .otherwise(line_expired)
            .eqNullSafe(True)
        )
        return [
            PENDING_ROWS.replace(events_df.filter(~is_expired)),
            UNMATCHED_ROWS.append(events_df.filter(is_expired & ~col("matched"))),
            *[Mark(key, value) for key, value in watermarks.items()],
        ]

    return start_stream(
        store,
        "line_matching",
        union_orders_and_lines(orders_df, lines_df),
        process_batch,
        every,
    )


def flush_pending_rows(store: Store) -> Snapshot:
    """Expire all pending rows and record the unmatched ones. Call only once both streams are final."""

    def build_writes(snapshot: Snapshot) -> list[Write]:
        pending_df = snapshot.read(PENDING_ROWS)
        unmatched_df = pending_df.filter(~col("matched"))
        return [
            UNMATCHED_ROWS.append(unmatched_df),
            PENDING_ROWS.replace(pending_df.limit(0)),
        ]

    return store.update(build_writes)


def read_unmatched_by_order(snapshot: Snapshot) -> DataFrame:
    """Return the finalized unmatched rows, aggregated by problem type and ``order_id``."""
    problem_type = when(col("is_order"), "order_without_line").otherwise(
        "line_without_order"
    )
    return (
        snapshot.read(UNMATCHED_ROWS)
        .groupBy(problem_type.alias("problem"), "order_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("recorded_at").alias("first_recorded_at"),
        )
    )
