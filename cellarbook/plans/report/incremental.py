"""Incrementally refresh the report for customers affected by new orders or catalogue changes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from cellarbook.operators.joins import within_key_range, lookup_join
from cellarbook.plans.catalogue.cap import DEFAULT_RULE, CapRule
from cellarbook.plans.catalogue.changes import WINE
from cellarbook.plans.catalogue.writes import apply_batches
from cellarbook.plans.report.figures import DEFAULT_OPTIONS, ReportOptions, build_report
from cellarbook.plans.report.stored import build_merge_writes
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Mark, Snapshot, Store
from cellarbook.sources.tables import Table, Write

# ``Mark`` keys for the latest ``recorded_at`` and the catalogue store version the report reflects.
WATERMARK_KEY = "report_recorded_up_to"
CATALOGUE_VERSION_KEY = "report_catalogue_version"

# Hourly counts of processed orders and lines, used to detect late data behind the watermark.
COVERED_HOURS = Table(
    "report_covered_hours", "is_order boolean, hour bigint, row_count bigint"
)
_HOUR_INDEX_SQL = "cast(recorded_at - timestamp_ntz '0001-01-01' as bigint) div 3600"


def get_buyer_ids(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of every order referenced by ``lines``, without deduplicating."""
    order_ids = lines.select("order_id").distinct()
    return lookup_join(orders, order_ids, "order_id", "left_semi").select("customer_id")


def find_affected_customers(
    shop: Shop, is_new_order: Column, is_new_line: Column
) -> DataFrame:
    """Return the ids of customers with a new order or line, regardless of order date."""
    new_lines = shop.order_line.filter(is_new_line)
    orders = shop.customer_order
    new_line_customers = get_buyer_ids(
        new_lines, orders.filter(within_key_range(new_lines, "order_id"))
    )
    return (
        orders.filter(is_new_order)
        .select("customer_id")
        .union(new_line_customers)
        .distinct()
    )


def refresh_since_last_run(
    store: Store,
    shop: Shop,
    initial_lookback: timedelta | None = None,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> Snapshot:
    """Refresh the customers with new data since the stored watermark, and advance the watermark.

    The watermark is committed atomically with the rows, so an interrupted run loses no data. Each
    table's hourly row counts are committed too: a late-arriving row with a timestamp at or before
    the watermark raises the count for its hour, and that hour is reprocessed. Without a watermark,
    the run covers ``initial_lookback`` before the latest record, or does a full refresh if that is
    ``None``.
    """
    timestamps = (
        shop.customer_order.select(lit(True).alias("is_order"), "recorded_at")
        .union(shop.order_line.select(lit(False), "recorded_at"))
        .withColumn("hour", expr(_HOUR_INDEX_SQL))
    )

    def build_writes(snapshot: Snapshot) -> list[Write | Mark]:
        watermark = snapshot.marks.get(WATERMARK_KEY)
        hourly_counts = materialize(
            timestamps.groupBy("is_order", "hour").agg(
                count("*").alias("row_count"),
                count_if(~_is_recorded_after(watermark)).alias("up_to_mark"),
                F.max("recorded_at").alias("latest"),
            )
        )
        max_recorded_at = hourly_counts.agg(F.max("latest")).first()[0]
        affected_customers = None
        if watermark:
            affected_customers = find_affected_customers(
                shop,
                *_build_unprocessed_filters(
                    hourly_counts, snapshot.read(COVERED_HOURS), watermark
                ),
            )
        elif initial_lookback is not None:
            cutoff = (
                max_recorded_at - initial_lookback if max_recorded_at else datetime.min
            )
            affected_customers = find_affected_customers(
                shop, *[_is_recorded_after(cutoff.isoformat())] * 2
            )
        report_rows = materialize(
            build_report(
                shop, affected_customers and materialize(affected_customers), options
            )
        )
        return [
            *build_merge_writes(snapshot, report_rows),
            COVERED_HOURS.replace(hourly_counts),
            Mark(WATERMARK_KEY, max_recorded_at and max_recorded_at.isoformat()),
        ]

    return store.update(build_writes)


def _timestamp_literal(timestamp: str | None) -> Column:
    return lit(timestamp).cast("timestamp_ntz")


def _is_recorded_after(timestamp: str | None) -> Column:
    return col("recorded_at") > _timestamp_literal(timestamp)


def _build_unprocessed_filters(
    hourly_counts: DataFrame, processed_counts: DataFrame, watermark: str
) -> list[Column]:
    """Build order and line predicates for rows after the watermark or in an hour with late data."""
    counts_to_watermark = hourly_counts.filter("up_to_mark > 0").select(
        "is_order", "hour", "up_to_mark"
    )
    changed_counts = counts_to_watermark.exceptAll(processed_counts).collect()
    conditions = []
    for is_order in (True, False):
        is_new = _is_recorded_after(watermark)
        if late_hours := [
            row.hour for row in changed_counts if row.is_order == is_order
        ]:
            lower_bound = _timestamp_literal(
                (datetime.min + timedelta(hours=min(late_hours))).isoformat()
            )
            is_new |= (col("recorded_at") >= lower_bound) & expr(_HOUR_INDEX_SQL).isin(
                late_hours
            )
        conditions.append(is_new)
    return conditions


def find_changed_wines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ids of wines that were added or removed, or whose name, price or winery changed."""
    tracked_fields = struct("wine_name", "price", "winery_id")
    old_wines = before.select("wine_id", tracked_fields.alias("old"))
    new_wines = after.select("wine_id", tracked_fields.alias("new"))
    is_changed = ~col("old").eqNullSafe(col("new"))
    return (
        old_wines.join(new_wines, "wine_id", "full")
        .filter(is_changed)
        .select("wine_id")
    )


def change_catalogue_and_refresh(
    store: Store,
    shop: Shop,
    changes: DataFrame,
    rule: CapRule = DEFAULT_RULE,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> Snapshot:
    """Apply batches of changes to the stored catalogue, then refresh the affected customers.

    The catalogue version that the report reflects is stored with it. If a run is interrupted
    between the two writes, a rerun finds all batches already applied and refreshes the stale report.
    """

    def init_catalogue_version(snapshot: Snapshot) -> list[Mark]:
        return (
            []
            if CATALOGUE_VERSION_KEY in snapshot.marks
            else [Mark(CATALOGUE_VERSION_KEY, snapshot.version)]
        )

    def build_refresh_writes(snapshot: Snapshot) -> list[Write | Mark]:
        wines = snapshot.read(WINE)
        changed_wines = find_changed_wines(
            store.at(snapshot.marks[CATALOGUE_VERSION_KEY]).read(WINE), wines
        )
        affected_lines = lookup_join(
            shop.order_line, materialize(changed_wines), "wine_id", "left_semi"
        )
        affected_customers = materialize(
            get_buyer_ids(affected_lines, shop.customer_order).distinct()
        )
        report_rows = materialize(
            build_report(shop.replace(wine=wines), affected_customers, options)
        )
        return [
            *build_merge_writes(snapshot, report_rows),
            Mark(CATALOGUE_VERSION_KEY, snapshot.version),
        ]

    store.update(init_catalogue_version)
    apply_batches(store, shop.pdo, changes, rule)
    return store.update(build_refresh_writes)
