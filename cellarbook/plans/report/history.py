"""Audit trail of the point-in-time result of each refresh call, which the stored report overwrites.

Joining each call to all earlier purchases would be quadratic for a high-volume customer. Instead,
orders, purchases and calls are unioned into one timeline per customer, and each call reads the
running totals at its position. A purchase can only improve its wine's sort key, so the favourite at
any point in time is the running minimum of that key across all wines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, max_by, struct, when

from cellarbook.functions.money import unrounded_amount, line_price_percent
from cellarbook.functions.preference import preference_sort_key
from cellarbook.operators.joins import lookup_join
from cellarbook.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    slice_large_groups,
    with_preceding_aggregates,
)
from cellarbook.plans.purchases import no_grape_amount, enrich_wines, join_orders
from cellarbook.plans.report.calls import UNKNOWN_CUSTOMER, with_customer
from cellarbook.plans.report.figures import (
    DEFAULT_OPTIONS,
    ReportOptions,
    prune_to_customers,
    finalize_metrics,
    cast_report_values,
    is_error,
)
from cellarbook.plans.report.stored import REPORT, VALUE_COLUMNS
from cellarbook.sources.schemas import parse_column_types
from cellarbook.sources.scratch import materialize, scratch_scope
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table

_VALUE_SCHEMA = ", ".join(
    f"{name} {parse_column_types(REPORT.schema)[name]}" for name in VALUE_COLUMNS
)
CALL_HISTORY = Table.by_rising_id(
    "call_history",
    f"request_id bigint, customer_id bigint, outcome string, {_VALUE_SCHEMA}, still_stored boolean",
    "request_id",
)


def replay_calls(
    store: Store,
    shop: Shop,
    requests: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> Snapshot:
    """Store each call's result, and upsert each customer's latest written row into the report.

    A call covers the orders and lines recorded up to its ``requested_at``, at current prices. Its
    ``outcome`` is ``written``, ``unfit`` or ``unknown_customer``; only ``written`` rows have values.
    """
    with scratch_scope(store.spark):
        calls = materialize(
            requests.select("request_id", "customer_id", "requested_at").distinct()
        )
        shop = prune_to_customers(shop, calls.select("customer_id").distinct())
        totals = with_customer(_compute_totals_as_of_calls(shop, calls, options), shop)
        outcome = (
            when(~col("customer_exists"), UNKNOWN_CUSTOMER)
            .when(is_error(), "unfit")
            .otherwise("written")
        )
        call_results = materialize(
            finalize_metrics(
                totals, options, "request_id", "known_at", "customer_exists"
            ).select(
                "request_id",
                "customer_id",
                "known_at",
                outcome.alias("outcome"),
                when(outcome == "written", struct(*cast_report_values(options))).alias(
                    "values"
                ),
            )
        )
        latest_request_id = max_by(
            "request_id", struct("known_at", "request_id")
        ).alias("last")
        latest_written = (
            call_results.filter("outcome = 'written'")
            .groupBy("customer_id")
            .agg(latest_request_id)
        )
        history = lookup_join(
            call_results, latest_written, "customer_id", "left"
        ).select(
            "*",
            "values.*",
            col("request_id").eqNullSafe(col("last")).alias("still_stored"),
        )
        current_rows = history.filter("still_stored")
        return store.write(CALL_HISTORY.upsert(history), REPORT.upsert(current_rows))


def _compute_totals_as_of_calls(
    shop: Shop, calls: DataFrame, options: ReportOptions
) -> DataFrame:
    """Compute the order counts, spend and favourite wine as of each call's timestamp."""
    call_ranges = calls.groupBy("customer_id").agg(
        F.min("requested_at").alias("first_call"),
        F.max("requested_at").alias("last_call"),
    )
    # Clamp earlier timestamps to the customer's first call, so those rows aggregate together.
    known_at = greatest("recorded_at", "first_call").alias("known_at")
    orders = materialize(
        lookup_join(shop.customer_order, call_ranges, "customer_id")
        .filter("recorded_at <= last_call")
        .groupBy("order_id", "customer_id", "order_date", "last_call", known_at)
        .agg(count("*").alias("copies"))
    )
    order_increments = orders.groupBy("customer_id", "known_at").agg(
        count("*").alias("new_orders"), F.sum("copies").alias("new_rows")
    )
    timeline = (
        _compute_purchase_increments(shop, orders, options)
        .unionByName(order_increments, allowMissingColumns=True)
        .unionByName(
            calls.withColumnRenamed("requested_at", "known_at"),
            allowMissingColumns=True,
        )
    )
    # A null request_id sorts first, so a call follows all orders and purchases with its timestamp.
    partition_cols = ["customer_id"]
    sort_cols = ["known_at", "request_id", "wine_id"]
    running_totals = with_preceding_aggregates(
        slice_large_groups(timeline, partition_cols, sort_cols),
        partition_cols,
        sort_cols,
        total_orders=running_sum(col("new_orders")),
        order_rows=running_sum(col("new_rows")),
        spent=running_sum(col("amount")),
        spent_no_grape=running_sum(col("no_grape_amount")),
        favorite=running_min(col("standing")),
    )
    call_totals = running_totals.filter(isnotnull("request_id"))
    return call_totals.select("*", "favorite.wine_name", "favorite.winery_name")


def _compute_purchase_increments(
    shop: Shop, orders: DataFrame, options: ReportOptions
) -> DataFrame:
    """Compute added spend and the updated ``standing`` sort key per customer, wine and timestamp."""
    partition_cols = ["customer_id", "wine_id"]
    sort_cols = ["known_at"]
    increments = (
        join_orders(shop.order_line, orders)
        .filter("recorded_at <= last_call")
        .groupBy(*partition_cols, greatest("known_at", "recorded_at").alias("known_at"))
        .agg(
            F.sum("copies").alias("copies"),
            F.sum(line_price_percent() * col("copies")).alias("percents"),
            F.max("order_date").alias("order_date"),
        )
    )
    running_totals = with_preceding_aggregates(
        slice_large_groups(increments, partition_cols, sort_cols),
        partition_cols,
        sort_cols,
        earlier_copies=running_sum(col("copies")),
        earlier_date=running_max(col("order_date")),
    )
    priced_increments = lookup_join(
        running_totals, enrich_wines(shop), "wine_id"
    ).withColumns(
        {
            "amount": unrounded_amount(),
            "purchases": col("earlier_copies") + col("copies"),
            "latest_order": greatest("earlier_date", "order_date"),
        }
    )
    rank_key = when(
        col("has_winery"),
        preference_sort_key("winery_name", collation=options.collation),
    )
    amount_cols = "amount", no_grape_amount().alias("no_grape_amount")
    return priced_increments.select(
        *partition_cols, *sort_cols, *amount_cols, rank_key.alias("standing")
    )
