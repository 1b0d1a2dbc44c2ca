"""Per-customer order and spend metrics: totals, time series and rankings.

Totals use the maximum decimal precision, so no customer is omitted because of overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from cellarbook.functions.money import round_to_cents
from cellarbook.functions.preference import favorite_wine_key
from cellarbook.operators.ordered import with_descending_rank
from cellarbook.plans.purchases import (
    filter_attributed_orders,
    filter_dated_orders,
    deduplicate_orders,
    no_grape_amount,
    count_orders,
    order_month,
    order_year,
    aggregate_priced_totals,
    get_weighted_purchases,
    enrich_wines,
    with_no_grape_weight,
)
from cellarbook.sources.shop import Shop


def count_orders_per_customer(shop: Shop) -> DataFrame:
    """Return ``count_orders`` for every customer, with zero counts for those without orders."""
    customers = shop.shop_customer.select("customer_id")
    return customers.join(
        count_orders(shop, "customer_id"), "customer_id", "left"
    ).fillna(0)


def summarize_orders(shop: Shop) -> DataFrame:
    """Return each customer's distinct order, order row and empty order counts, and latest date."""
    orders_with_lines = shop.order_line.select(
        "order_id", lit(True).alias("has_lines")
    ).distinct()
    order_stats = (
        deduplicate_orders(shop)
        .join(orders_with_lines, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("copies").alias("order_rows"),
            count_if(isnull("has_lines")).alias("empty_orders"),
            F.max("order_date").alias("latest_order"),
        )
    )
    return (
        shop.shop_customer.select("customer_id")
        .join(order_stats, "customer_id", "left")
        .fillna(0)
    )


def _aggregate_orders_and_spend(
    shop: Shop, purchases: DataFrame, spend: Column, output_col: str
) -> DataFrame:
    spend_totals = purchases.groupBy("customer_id").agg(F.sum(spend).alias(output_col))
    return (
        count_orders(shop, "customer_id")
        .join(shop.shop_customer, "customer_id", "left_semi")
        .join(spend_totals, "customer_id", "left")
        .withColumn(output_col, round_to_cents(output_col))
    )


def compute_customer_spend(shop: Shop) -> DataFrame:
    """Return ``total_spent`` and the ``count_orders`` columns for every customer with an order."""
    return _aggregate_orders_and_spend(
        shop, get_weighted_purchases(shop), col("amount"), "total_spent"
    )


def compute_no_grape_spend(shop: Shop) -> DataFrame:
    """Like ``compute_customer_spend``, with ``total_spent_no_grape`` instead of ``total_spent``."""
    wines = with_no_grape_weight(shop.wine, shop).filter(col("no_grape_weight") > 0)
    purchases = get_weighted_purchases(shop, wines)
    return _aggregate_orders_and_spend(
        shop, purchases, no_grape_amount(), "total_spent_no_grape"
    )


def rank_customers_by_spend(shop: Shop) -> DataFrame:
    """Rank customers by descending spend, with the cumulative spend at each rank."""
    totals = compute_customer_spend(shop).select("customer_id", "total_spent")
    return with_descending_rank(totals, "total_spent", "customer_id").select(
        "customer_id",
        "total_spent",
        col("rank").alias("spend_rank"),
        round_to_cents("cumulative").alias("cumulative_spent"),
    )


def build_annual_statements(shop: Shop) -> DataFrame:
    """Compute the report metrics for each customer and calendar year with an order."""
    shop = filter_attributed_orders(filter_dated_orders(shop))
    group_keys = ["customer_id", "order_year"]
    yearly_metrics = (
        aggregate_priced_totals(
            shop, "customer_id", order_year(), wines=enrich_wines(shop)
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("amount").alias("spent"),
            F.sum(no_grape_amount()).alias("spent_no_grape"),
            favorite_wine_key()["wine_id"].alias("favorite_wine_id"),
        )
    )
    yearly_orders = count_orders(shop, "customer_id", order_year())
    return yearly_orders.join(yearly_metrics, group_keys, "left").select(
        *group_keys,
        round_to_cents("spent").alias("total_spent"),
        round_to_cents("spent_no_grape").alias("total_spent_no_grape"),
        "total_orders",
        "favorite_wine_id",
    )


def build_monthly_history(shop: Shop) -> DataFrame:
    """Compute orders, spend and their running totals for each customer and month with an order."""
    shop = filter_attributed_orders(filter_dated_orders(shop))
    join_keys = ["customer_id", "order_month"]
    monthly_spend = (
        get_weighted_purchases(shop)
        .groupBy("customer_id", order_month())
        .agg(F.sum("amount").alias("spent"))
    )
    monthly_orders = count_orders(shop, "customer_id", order_month())
    # Each window partition has at most one row per calendar month, regardless of purchase volume.
    running_window = Window.partitionBy("customer_id").orderBy("order_month")
    return monthly_orders.join(monthly_spend, join_keys, "left").select(
        *join_keys,
        col("total_orders").alias("month_orders"),
        F.sum("total_orders").over(running_window).alias("running_orders"),
        round_to_cents("spent").alias("month_spent"),
        round_to_cents(F.sum("spent").over(running_window)).alias("running_spent"),
    )
