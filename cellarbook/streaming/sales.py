"""Streaming sales aggregates over orders and order lines. Late rows are never dropped.

Each purchase is priced once, using the catalogue at the time both its order and line are available.
After a catalogue change, only a batch refresh reprices historical purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, nvl2, when
from pyspark.sql.streaming import StreamingQuery

from cellarbook.functions.money import (
    unrounded_amount,
    round_to_cents,
    line_price_percent,
)
from cellarbook.functions.preference import favorite_wine_key
from cellarbook.operators.joins import within_key_range, lookup_join
from cellarbook.plans.purchases import (
    no_grape_amount,
    filter_orders_by_keys,
    prune_wines,
    get_weighted_purchases,
    enrich_wines,
)
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table, Write
from cellarbook.streaming.deliveries import union_orders_and_lines, start_stream

# Amounts are stored unrounded because later micro-batches add to them. The readers round to cents.
DAILY_SALES = Table(
    "daily_sales",
    "order_date date, purchases bigint, amount decimal(38,6), late_purchases bigint, "
    "late_amount decimal(38,6)",
    key=("order_date",),
)
LIVE_CUSTOMERS = Table(
    "live_customers",
    "customer_id bigint, amount decimal(38,6), no_grape_amount decimal(38,6), orders bigint, "
    "wine_id bigint, wine_name string, purchases bigint, latest_order date",
    key=("customer_id",),
)
LIVE_WINES = Table(
    "live_customer_wines",
    "customer_id bigint, wine_id bigint, purchases bigint, latest_order date",
    key=("customer_id", "wine_id"),
)
SEEN_ORDERS = Table.by_rising_id(
    "seen_orders",
    "order_id bigint, customer_id bigint, order_date date, copies bigint",
    "order_id",
)
# Lines are retained after their order arrives because a duplicate order must join with them again.
SEEN_LINES = Table(
    "seen_lines", "order_id bigint, wine_id bigint, percents decimal(17,2)"
)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def start_daily_sales(
    store: Store, shop: Shop, lines: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate incoming lines by order date. Lines recorded after that date count as *late*."""

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> list[Write]:
        current_shop = shop.reopened()
        orders = current_shop.customer_order.filter(within_key_range(batch, "order_id"))
        batch_shop = current_shop.replace(customer_order=orders, order_line=batch)
        batch_shop = filter_orders_by_keys(batch_shop, batch.select("order_id"))
        is_late = col("recorded_at").cast("date") > col("order_date")
        deltas = materialize(
            get_weighted_purchases(batch_shop)
            .groupBy("order_date")
            .agg(
                *_sum_columns("copies", "amount"),
                F.sum(when(is_late, col("copies")).otherwise(0)),
                F.sum(when(is_late, col("amount"))),
            )
            .toDF(*DAILY_SALES.columns)
        )
        combined = deltas.unionByName(
            snapshot.read(DAILY_SALES, matching=deltas.select("order_date"))
        )
        return [
            DAILY_SALES.upsert(
                combined.groupBy("order_date").agg(*_sum_columns(*deltas.columns[1:]))
            )
        ]

    return start_stream(store, "daily_sales", lines, process_batch, trigger_interval)


def read_daily_sales(snapshot: Snapshot) -> DataFrame:
    """Return purchases and revenue per order date. Undated orders are grouped under a null date."""
    return snapshot.read(DAILY_SALES).select(
        "order_date",
        "purchases",
        round_to_cents("amount").alias("revenue"),
        "late_purchases",
        round_to_cents("late_amount").alias("late_revenue"),
    )


def _get_affected_orders(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Return the known orders a batch references, with total ``copies`` and ``new_copies``."""
    seen_orders = snapshot.read_named(SEEN_ORDERS, batch, "order_id")
    order_columns = ["order_id", "customer_id", "order_date"]
    return (
        batch.filter("is_order")
        .select(*order_columns, lit(1).alias("copies"), lit(1).alias("new_copies"))
        .unionByName(seen_orders.withColumn("new_copies", lit(0)))
        .groupBy(*order_columns)
        .agg(*_sum_columns("copies", "new_copies"))
    )


def _compute_wine_updates(
    snapshot: Snapshot, orders: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Return updated stats and added ``percents`` per (customer, wine) with new purchases.

    New lines join with all copies of their order; previously seen lines join only with new copies.
    """
    seen_lines = snapshot.read_named(
        SEEN_LINES, orders.filter(col("new_copies") > 0), "order_id"
    )
    flagged_lines = new_lines.withColumn("is_new", lit(True))
    lines = flagged_lines.unionByName(seen_lines, allowMissingColumns=True)
    match_count = nvl2("is_new", "copies", "new_copies")
    deltas = lookup_join(lines, orders, "order_id").select(
        *LIVE_WINES.key,
        match_count.alias("purchases"),
        (col("percents") * match_count).alias("percents"),
        col("order_date").alias("latest_order"),
    )
    existing = snapshot.read(
        LIVE_WINES, matching=deltas.select(*LIVE_WINES.key).distinct()
    )
    return (
        deltas.unionByName(existing, allowMissingColumns=True)
        .groupBy(*LIVE_WINES.key)
        .agg(
            *_sum_columns("purchases", "percents"),
            F.max("latest_order").alias("latest_order"),
        )
    )


def _compute_customer_updates(
    snapshot: Snapshot, shop: Shop, orders: DataFrame, wine_updates: DataFrame
) -> DataFrame:
    """Return updated totals and the favourite wine of each customer with a new order or purchase.

    A purchase can only improve a wine's rank, so the new favourite is either the previous one or a
    wine purchased in this batch. The customer's other wines are not read.
    """
    purchased_wines = (
        lookup_join(
            wine_updates, enrich_wines(prune_wines(shop, wine_updates)), "wine_id"
        )
        .withColumn("amount", unrounded_amount())
        .withColumn("no_grape_amount", no_grape_amount())
    )
    new_orders = orders.filter(col("copies") == col("new_copies"))
    deltas = purchased_wines.unionByName(
        new_orders.select("customer_id", lit(1).alias("orders")),
        allowMissingColumns=True,
    )
    customer_ids = orders.select("customer_id").distinct()
    existing = snapshot.read(LIVE_CUSTOMERS, matching=customer_ids)
    favorite = favorite_wine_key("purchases", "latest_order").alias("best")
    return (
        existing.withColumn("has_winery", isnotnull("wine_id"))
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(*_sum_columns("amount", "no_grape_amount", "orders"), favorite)
        .join(shop.part("shop_customer", customer_ids), "customer_id", "left_semi")
        .select("customer_id", "amount", "no_grape_amount", "orders", "best.*")
    )


def start_live_report(
    store: Store,
    shop: Shop,
    orders: DataFrame,
    lines: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update each customer's spend, order count and favourite wine.

    A line may arrive before its order.
    """

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> list[Write]:
        new_lines = (
            batch.filter(~col("is_order"))
            .dropna(subset=["order_id", "wine_id"])
            .select("order_id", "wine_id", line_price_percent().alias("percents"))
        )
        affected_orders = materialize(_get_affected_orders(snapshot, batch))
        wine_updates = materialize(
            _compute_wine_updates(snapshot, affected_orders, new_lines)
        )
        customer_updates = materialize(
            _compute_customer_updates(
                snapshot, shop.reopened(), affected_orders, wine_updates
            )
        )
        return [
            SEEN_ORDERS.upsert(affected_orders.filter(col("new_copies") > 0)),
            SEEN_LINES.append(new_lines),
            LIVE_WINES.upsert(wine_updates),
            LIVE_CUSTOMERS.upsert(customer_updates),
        ]

    return start_stream(
        store,
        "live_report",
        union_orders_and_lines(orders, lines),
        process_batch,
        trigger_interval,
    )


def read_live_report(snapshot: Snapshot) -> DataFrame:
    """Return the current metrics for every known customer with at least one order."""
    return snapshot.read(LIVE_CUSTOMERS).select(
        "customer_id",
        round_to_cents("amount").alias("total_spent"),
        round_to_cents("no_grape_amount").alias("total_spent_no_grape"),
        col("orders").alias("total_orders"),
        col("wine_id").alias("favorite_wine_id"),
    )
