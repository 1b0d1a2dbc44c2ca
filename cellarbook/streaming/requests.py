"""Streaming jobs for report refresh requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from cellarbook.plans.report.figures import (
    DEFAULT_OPTIONS,
    ReportOptions,
    compute_report_metrics,
    filter_customers,
    build_report_rows,
)
from cellarbook.plans.report.refresh import build_diagnostic_writes
from cellarbook.plans.report.stored import REPORT
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table, Write
from cellarbook.streaming.deliveries import start_stream

REQUEST_BURSTS = Table(
    "request_bursts",
    "customer_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, requests bigint",
    key=("customer_id", "burst_start"),
    bucket_by=("customer_id",),
)
COUNTED_REQUESTS = Table("counted_requests", "request_id bigint")


def start_report_refresh(
    store: Store,
    shop: Shop,
    requests_df: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the report row for each requested customer. Invalid IDs are logged and skipped."""

    def process_batch(_: Snapshot, batch_df: DataFrame) -> list[Write]:
        filtered_shop = filter_customers(shop.reopened(), batch_df)
        metrics_df = materialize(compute_report_metrics(filtered_shop, options))
        return [
            REPORT.upsert(build_report_rows(metrics_df, options)),
            *build_diagnostic_writes(batch_df, metrics_df),
        ]

    return start_stream(store, "report_refresh", requests_df, process_batch, every)


def _bucket_calls_by_time(requests_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate requests into time buckets of length ``gap``; no bucket can span two bursts."""
    seconds = expr("cast(requested_at - timestamp_ntz '0001-01-01' as bigint)")
    time_bucket = floor(seconds / gap.total_seconds()).alias("slot")
    return (
        requests_df.groupBy("customer_id", time_bucket)
        .agg(F.min("requested_at"), F.max("requested_at"), count("*"))
        .drop("slot")
        .toDF(*REQUEST_BURSTS.columns)
    )


def _merge_intervals(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's intervals that overlap or are at most ``gap`` apart.

    Window partitions hold at most two rows per time bucket, regardless of request volume.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn("opens", col("burst_start") > max_previous_end + gap)
        .withColumn("burst", count_if("opens").over(customer_window))
        .groupBy("customer_id", "burst")
        .agg(F.min("burst_start"), F.max("burst_end"), F.sum("requests"))
        .drop("burst")
        .toDF(*REQUEST_BURSTS.columns)
    )


def start_request_bursts(
    store: Store,
    requests_df: DataFrame,
    gap_seconds: int = 600,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each customer's requests into bursts with gaps of at most ``gap_seconds``.

    A late-arriving request can move the start of a burst or merge two bursts.
    """
    gap = timedelta(seconds=gap_seconds)

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Write]:
        new_requests_df = (
            batch_df.select("request_id", "customer_id", "requested_at")
            .dropna()
            .distinct()
        )
        new_requests_df = materialize(
            snapshot.not_logged(new_requests_df, COUNTED_REQUESTS, "request_id")
        )
        existing_df = snapshot.read(
            REQUEST_BURSTS, matching=new_requests_df.select("customer_id").distinct()
        )
        bursts_df = _merge_intervals(
            _bucket_calls_by_time(new_requests_df, gap).unionByName(existing_df), gap
        )
        burst_values = struct("burst_end", "requests")
        previous_values_df = existing_df.select(
            *REQUEST_BURSTS.key, burst_values.alias("before")
        )
        joined_df = bursts_df.join(previous_values_df, list(REQUEST_BURSTS.key), "full")
        changed_df = materialize(
            joined_df.filter(~burst_values.eqNullSafe(col("before")))
        )
        return [
            REQUEST_BURSTS.upsert(changed_df, remove_if=isnull("requests")),
            COUNTED_REQUESTS.append(new_requests_df),
        ]

    return start_stream(store, "request_bursts", requests_df, process_batch, every)
