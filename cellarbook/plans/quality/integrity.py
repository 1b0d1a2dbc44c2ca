"""Integrity checks for rows the report silently drops and duplicates it counts separately."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from cellarbook.functions.money import (
    unrounded_amount,
    line_price_percent,
    coalesce_zero,
)
from cellarbook.functions.text import normalize_name
from cellarbook.operators.joins import lookup_join
from cellarbook.plans.purchases import deduplicate_orders, with_line_count, join_orders
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop

# (child table, key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("customer_order", "customer_id", "shop_customer"),
    ("order_line", "order_id", "customer_order"),
    ("order_line", "wine_id", "wine"),
    ("wine_grape", "wine_id", "wine"),
    ("wine", "winery_id", "winery"),
    ("wine", "pdo_id", "pdo"),
)


def find_foreign_key_violations(shop: Shop) -> DataFrame:
    """Return every null or unmatched foreign key value with its row count."""
    violations = [
        shop.table(child_table)
        .groupBy(column)
        .agg(count("*").alias("row_count"))
        .join(shop.table(parent_table).select(column).distinct(), column, "left_anti")
        .select(
            lit(child_table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
            "row_count",
        )
        for child_table, column, parent_table in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, violations)


def reconcile_spend(shop: Shop) -> DataFrame:
    """Aggregate all order lines by outcome: counted, or the first applicable exclusion reason.

    ``repeat_amount`` is the spend that duplicate order headers add on top of ``amount``.
    """
    customers = shop.shop_customer.select(
        "customer_id", lit(True).alias("known_customer")
    )
    orders = lookup_join(deduplicate_orders(shop), customers, "customer_id", "left")
    exclusion_reason = when(isnull("copies"), "unknown_order").when(
        isnull("known_customer"), "unknown_customer"
    )
    totals = (
        join_orders(shop.order_line, orders, "left")
        .groupBy(
            "wine_id",
            exclusion_reason.alias("lost"),
            isnull("quantity").alias("no_quantity"),
        )
        .agg(
            count("*").alias("line_count"),
            F.sum(line_price_percent()).alias("percents"),
            F.sum(line_price_percent() * (col("copies") - 1)).alias("repeat_percents"),
        )
    )
    wines = shop.wine.select("wine_id", "price", lit(True).alias("known_wine"))
    outcome = coalesce(
        "lost",
        when(isnull("known_wine"), "unknown_wine")
        .when(col("no_quantity") | isnull("price"), "no_amount")
        .otherwise("counted"),
    )
    return (
        lookup_join(totals, wines, "wine_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("line_count").alias("line_count"),
            coalesce_zero(F.sum(unrounded_amount())).alias("amount"),
            coalesce_zero(F.sum(unrounded_amount("repeat_percents"))).alias(
                "repeat_amount"
            ),
        )
    )


def find_duplicate_listings(shop: Shop) -> DataFrame:
    """Find wines that share winery, vintage, PDO and normalized name; the lowest id is canonical."""
    dedup_keys = ["winery_id", "vintage", "pdo_id", "wine_name"]
    complete_wines = shop.wine.select("wine_id", *dedup_keys).dropna()
    normalized_wines = materialize(
        complete_wines.withColumn("wine_name", normalize_name("wine_name"))
    )
    duplicate_groups = (
        normalized_wines.filter(col("wine_name") != "")
        .groupBy(*dedup_keys)
        .agg(F.min("wine_id").alias("keep_wine_id"), count("*").alias("listings"))
        .filter(col("listings") > 1)
    )
    duplicates = lookup_join(normalized_wines, duplicate_groups, dedup_keys).select(
        "wine_id", "keep_wine_id", "listings"
    )
    return with_line_count(duplicates, shop)
