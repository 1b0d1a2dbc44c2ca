"""Product sales metrics by wine, winery, designation of origin and grape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    isnotnull,
    lit,
    row_number,
    when,
    zeroifnull,
)

from cellarbook.functions.money import round_to_cents, total
from cellarbook.functions.preference import preference_sort_key
from cellarbook.operators.joins import lookup_join
from cellarbook.operators.ordered import with_descending_rank
from cellarbook.plans.purchases import (
    filter_attributed_orders,
    filter_dated_orders,
    no_grape_amount,
    order_month,
    aggregate_priced_totals,
    get_weighted_purchases,
    get_wines_with_winery,
    with_no_grape_weight,
    with_sales,
)
from cellarbook.plans.sales.favorites import get_candidate_wines
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop


def get_wine_grape_pairs(shop: Shop) -> DataFrame:
    """Return the distinct, non-null ``(wine_id, grape_id)`` pairs."""
    return shop.wine_grape.dropna().distinct()


def _with_grape_count(wines: DataFrame, shop: Shop) -> DataFrame:
    grape_counts = (
        get_wine_grape_pairs(shop)
        .groupBy("wine_id")
        .agg(count("*").alias("known_grapes"))
    )
    return wines.join(grape_counts, "wine_id", "left").fillna({"known_grapes": 0})


def rank_no_grape_sales(shop: Shop) -> DataFrame:
    """Rank wines with missing grape data by revenue, to prioritize which to backfill."""
    wines = with_no_grape_weight(shop.wine, shop).filter(col("no_grape_weight") > 0)
    sales = with_sales(_with_grape_count(wines, shop), shop).select(
        "wine_id",
        "no_grape_weight",
        "known_grapes",
        "purchases",
        round_to_cents("amount").alias("revenue"),
        round_to_cents(no_grape_amount()).alias("counted_revenue"),
    )
    ranked = with_descending_rank(sales, "revenue", "wine_id")
    return ranked.select(*sales.columns, col("rank").alias("revenue_rank"))


def compute_revenue_by_grape(shop: Shop) -> DataFrame:
    """Compute wine count and revenue per grape, splitting the revenue of blends evenly.

    Wines without a grape are grouped under a null ``grape_id``.
    """
    wines = with_sales(_with_grape_count(shop.wine, shop), shop)
    wines = wines.select("wine_id", "known_grapes", "amount")
    # Add a null-grape row for every wine; the filter keeps it only for wines with no known grape.
    wine_grapes = get_wine_grape_pairs(shop).unionByName(
        shop.wine.select("wine_id"), allowMissingColumns=True
    )
    totals_by_blend_size = (
        lookup_join(wine_grapes, wines, "wine_id")
        .filter(isnotnull("grape_id") | (col("known_grapes") == 0))
        .groupBy("grape_id", greatest("known_grapes", lit(1)).alias("shares"))
        .agg(count("*").alias("wines"), F.sum("amount").cast("double").alias("amount"))
    )
    return totals_by_blend_size.groupBy("grape_id").agg(
        F.sum("wines").alias("wines"),
        zeroifnull(F.sum(col("amount") / col("shares"))).alias("revenue"),
    )


def compute_winery_metrics(shop: Shop) -> DataFrame:
    """Compute revenue, orders, buyers, best-selling wine and ``fans`` per winery.

    ``fans`` is the number of customers whose favourite wine is from that winery.
    """
    columns = [
        "customer_id",
        "winery_id",
        "wine_id",
        "wine_name",
        "purchases",
        "latest_order",
    ]
    customer_wines = materialize(get_candidate_wines(shop).select(*columns, "amount"))
    sales = (
        customer_wines.groupBy("winery_id", "wine_id", "wine_name")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.max("latest_order").alias("latest_order"),
            F.sum("amount").alias("amount"),
        )
        .groupBy("winery_id")
        .agg(
            F.sum("amount").alias("amount"),
            F.min(preference_sort_key())["wine_id"].alias("top_wine_id"),
        )
    )
    buyer_counts = customer_wines.groupBy("winery_id").agg(
        count_distinct("customer_id").alias("buyers")
    )
    favorite_counts = (
        customer_wines.groupBy("customer_id")
        .agg(F.min(preference_sort_key("winery_id"))["winery_id"].alias("winery_id"))
        .groupBy("winery_id")
        .agg(count("*").alias("fans"))
    )
    order_counts = (
        get_weighted_purchases(filter_attributed_orders(shop))
        .groupBy("winery_id")
        .agg(count_distinct("order_id").alias("total_orders"))
    )

    metrics = shop.winery
    for aggregate_df in (sales, order_counts, buyer_counts, favorite_counts):
        metrics = metrics.join(aggregate_df, "winery_id", "left")
    revenue = round_to_cents("amount").alias("revenue")
    return metrics.fillna(0, ["total_orders", "buyers", "fans"]).select(
        "winery_id", revenue, "total_orders", "buyers", "top_wine_id", "fans"
    )


def rollup_sales_by_origin(shop: Shop) -> DataFrame:
    """Roll up purchases, buyers and revenue by PDO and vintage, by PDO, and overall.

    ``grain`` distinguishes subtotal rows from groups whose PDO or vintage is null.
    """
    grain = (
        when(grouping("pdo_id") == 1, "total")
        .when(grouping("vintage") == 1, "pdo")
        .otherwise("group")
    )
    return (
        get_weighted_purchases(shop)
        .rollup("pdo_id", "vintage")
        .agg(
            grain.alias("grain"),
            F.sum("copies").alias("purchases"),
            count_distinct("customer_id").alias("buyers"),
            total("amount").alias("revenue"),
        )
        .select("grain", "pdo_id", "vintage", "purchases", "buyers", "revenue")
    )


def rank_wines_by_month(shop: Shop, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` wines in preference order, with their previous month's rank.

    A rank is one plus the number of wines that sort earlier, so previous ranks are computed with a
    count for the top wines only. This avoids fully ranking any month.
    """
    totals = aggregate_priced_totals(
        filter_dated_orders(shop), order_month(), wines=get_wines_with_winery(shop)
    )
    columns = ["order_month", "wine_id", "wine_name", "purchases", "latest_order"]
    monthly_stats = materialize(totals.select(*columns)).withColumn(
        "key", preference_sort_key()
    )
    rank_window = Window.partitionBy("order_month").orderBy("key")
    ranked = monthly_stats.withColumn("wine_rank", row_number().over(rank_window))
    top_wines = materialize(ranked.filter(col("wine_rank") <= top_n))

    join_keys = ["order_month", "wine_id"]
    previous_stats = monthly_stats.withColumn(
        "order_month", add_months("order_month", 1)
    )
    previous_sort_keys = previous_stats.join(top_wines, join_keys, "left_semi").select(
        *join_keys, "key"
    )
    # Safe to broadcast: at most ``top_n`` rows per calendar month.
    previous_sort_keys = broadcast(
        previous_sort_keys.withColumnRenamed("key", "former_key")
    )
    previous_ranks = (
        lookup_join(
            previous_stats.select("order_month", "key"),
            previous_sort_keys,
            "order_month",
        )
        .groupBy(*join_keys)
        .agg(
            count_if(col("key") <= col("former_key")).cast("int").alias("previous_rank")
        )
    )
    return top_wines.join(previous_ranks, join_keys, "left").select(
        "order_month", "wine_rank", "wine_id", "wine_name", "purchases", "previous_rank"
    )
