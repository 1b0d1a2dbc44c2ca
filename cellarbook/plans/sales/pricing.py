"""Price and discount analyses. Order lines store no price, so the report uses current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, nvl2, struct, when

from cellarbook.functions.money import (
    unrounded_amount,
    round_to_cents,
    coalesce_zero,
    total,
)
from cellarbook.operators.joins import lookup_join
from cellarbook.plans.catalogue.changes import filter_in_place_updates
from cellarbook.plans.purchases import order_month, get_weighted_purchases
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop


def compute_repricing_impact(shop: Shop, changes: DataFrame) -> DataFrame:
    """Return the customers whose spend would change if each wine's latest price update applied."""
    latest_price = max_by(struct("price"), "seq").alias("issued")
    proposed_prices = (
        filter_in_place_updates(changes).groupBy("wine_id").agg(latest_price)
    )
    wines = shop.wine.join(proposed_prices, "wine_id", "left").select(
        "wine_id",
        "price",
        nvl2("issued", "issued.price", "price").alias("proposed_price"),
    )
    return (
        get_weighted_purchases(shop, wines)
        .groupBy("customer_id")
        .agg(
            total("amount").alias("current_spent"),
            total(unrounded_amount(price="proposed_price")).alias("proposed_spent"),
        )
        .withColumn("difference", col("proposed_spent") - col("current_spent"))
        .filter(col("difference") != 0)
        .join(shop.shop_customer, "customer_id", "left_semi")
    )


def _get_price_updates(changes: DataFrame) -> DataFrame:
    """Return ``(wine_id, day, issued)`` rows; the maximum ``issued`` holds the latest price."""
    return filter_in_place_updates(changes).select(
        "wine_id",
        col("changed_at").cast("date").alias("day"),
        struct("changed_at", "seq", "price").alias("issued"),
    )


def _join_price_as_of(df: DataFrame, price_updates: DataFrame) -> DataFrame:
    """As-of join the latest price update (``issued``) for each ``wine_id`` at the end of ``day``.

    Both inputs are first reduced to one row per wine and day, so each window partition is bounded
    by the number of calendar days, even for a best-selling wine.
    """
    join_keys = ["wine_id", "day"]
    effective_prices = (
        price_updates.unionByName(
            df.select(*join_keys).dropna().distinct(), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(F.max("issued").alias("issued"))
        .withColumn(
            "issued", F.max("issued").over(Window.partitionBy("wine_id").orderBy("day"))
        )
    )
    return lookup_join(df, effective_prices, join_keys, "left")


def compute_spend_at_historical_prices(shop: Shop, changes: DataFrame) -> DataFrame:
    """Compute each buyer's spend at stored prices and at the prices effective on the order dates.

    Purchases that predate their wine's first price update are pre-aggregated per customer. Only the
    remaining purchases keep their wine and day as join keys for the price lookup.
    """
    price_updates = _get_price_updates(changes)
    first_update_days = price_updates.groupBy("wine_id").agg(
        F.min("day").alias("first_day")
    )
    is_repriced = col("order_date") >= col("first_day")
    purchase_totals = materialize(
        get_weighted_purchases(
            shop, shop.wine.join(first_update_days, "wine_id", "left")
        )
        .groupBy(
            "customer_id",
            when(is_repriced, col("wine_id")).alias("wine_id"),
            when(is_repriced, col("order_date")).alias("day"),
        )
        .agg(*[F.sum(name).alias(name) for name in ("copies", "percents", "amount")])
    )
    historical_amount = nvl2("issued", unrounded_amount(price="issued.price"), "amount")
    return (
        _join_price_as_of(purchase_totals, price_updates)
        .groupBy("customer_id")
        .agg(
            total("amount").alias("spent_at_stored_price"),
            total(historical_amount).alias("spent_at_order_price"),
            F.sum(nvl2("issued", "copies", lit(0))).alias("repriced_purchases"),
        )
        .join(shop.shop_customer, "customer_id", "left_semi")
    )


def compute_discount_costs(shop: Shop) -> DataFrame:
    """Compute gross, discount cost and net per month and rate, flagging rates outside 0 to 100."""
    monthly_totals = (
        get_weighted_purchases(shop)
        .groupBy(order_month(), coalesce_zero("discount").alias("discount"))
        .agg(
            F.sum("copies").alias("purchases"),
            F.sum(col("quantity") * col("price") * col("copies")).alias("list_value"),
        )
    )
    discount_cost = unrounded_amount("discount", price="list_value")
    return monthly_totals.select(
        "order_month",
        "discount",
        "purchases",
        round_to_cents("list_value").alias("gross"),
        round_to_cents(discount_cost).alias("discount_cost"),
        round_to_cents(col("list_value") - discount_cost).alias("net"),
        (~col("discount").between(0, 100)).alias("out_of_range"),
    )
