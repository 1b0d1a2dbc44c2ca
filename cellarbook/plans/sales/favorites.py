"""Favourite wine analyses: full rankings, tie-breakers and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, min_by, row_number, struct, when

from cellarbook.functions.money import total
from cellarbook.functions.preference import preference_sort_key
from cellarbook.operators.ordered import with_row_number
from cellarbook.plans.purchases import (
    filter_attributed_orders,
    filter_dated_orders,
    aggregate_priced_totals,
    get_wines_with_winery,
)
from cellarbook.sources.shop import Shop


def get_candidate_wines(shop: Shop, *group_keys: str) -> DataFrame:
    """Aggregate priced totals by known customer, ``group_keys`` and wine eligible as a favourite."""
    return aggregate_priced_totals(
        filter_attributed_orders(shop),
        "customer_id",
        *group_keys,
        wines=get_wines_with_winery(shop),
    )


def compute_wine_stats(shop: Shop) -> DataFrame:
    """Return purchase count and latest order date per customer and wine ID (not wine name)."""
    return get_candidate_wines(shop).select(
        "customer_id",
        "wine_id",
        "wine_name",
        "winery_name",
        col("purchases").alias("order_count"),
        "latest_order",
    )


def rank_customer_wines(shop: Shop) -> DataFrame:
    """Return ``compute_wine_stats`` with ``wine_rank``, where 1 is the customer's favourite."""
    stats = compute_wine_stats(shop).withColumnRenamed("order_count", "purchases")
    ranked = with_row_number(
        stats, ["customer_id"], [preference_sort_key()], "wine_rank"
    )
    return ranked.withColumnRenamed("purchases", "order_count").withColumn(
        "wine_rank", col("wine_rank").cast("int")
    )


def get_favorite_and_runner_up(shop: Shop) -> DataFrame:
    """Return each customer's favourite, the runner-up, and the first sort rule they differ on."""
    rank_window = Window.partitionBy("customer_id").orderBy("key")
    # The rank filter lets Spark keep only two wines per customer in each task before the shuffle.
    top_two = (
        get_candidate_wines(shop)
        .select("customer_id", preference_sort_key("winery_name").alias("key"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 2)
        .withColumn("rival", lead("key").over(rank_window))
    )
    favorite_key = col("key")
    runner_up_key = col("rival")
    decided_by = when(runner_up_key.isNull(), "only")
    for field, rule in (
        ("by_count", "count"),
        ("by_date", "date"),
        ("wine_name", "name"),
    ):
        decided_by = decided_by.when(
            ~favorite_key[field].eqNullSafe(runner_up_key[field]), rule
        )
    return top_two.filter(col("place") == 1).select(
        "customer_id",
        "key.wine_id",
        "key.wine_name",
        "key.winery_name",
        (-favorite_key["by_count"]).alias("order_count"),
        runner_up_key["wine_id"].alias("runner_up_id"),
        decided_by.otherwise("id").alias("decided_by"),
    )


def find_collation_differences(shop: Shop, collation: str) -> DataFrame:
    """Return customers whose favourite differs between ``collation`` and code point name order."""
    favorites = (
        get_candidate_wines(shop)
        .groupBy("customer_id")
        .agg(
            F.min(preference_sort_key())["wine_id"].alias("binary_wine_id"),
            F.min(preference_sort_key(collation=collation))["wine_id"].alias(
                "collated_wine_id"
            ),
        )
    )
    return favorites.filter(col("binary_wine_id") != col("collated_wine_id"))


def compare_favorite_and_top_winery(shop: Shop) -> DataFrame:
    """Compare the winery of each customer's favourite wine with their top winery by spend."""
    winery_totals = (
        get_candidate_wines(shop)
        .groupBy("customer_id", "winery_id")
        .agg(
            F.min(preference_sort_key()).alias("best_wine"),
            total("amount").alias("spent"),
        )
    )
    winery_struct = struct("winery_id", "spent")
    top_wineries = winery_totals.groupBy("customer_id").agg(
        min_by(winery_struct, "best_wine").alias("favorite"),
        min_by(winery_struct, struct(-col("spent"), "winery_id")).alias("top"),
    )
    return top_wineries.selectExpr(
        "customer_id",
        "favorite.winery_id as favorite_winery_id",
        "favorite.spent as favorite_winery_spent",
        "top.winery_id as top_winery_id",
        "top.spent as top_winery_spent",
        "favorite.winery_id = top.winery_id as same_winery",
    )


def compute_favorite_periods(shop: Shop) -> DataFrame:
    """Compute the validity periods of each customer's favourite wines from dated orders.

    A purchase can only decrease (improve) its wine's sort key. The favourite on a given day is
    therefore the running minimum over all wines, which avoids re-ranking them for each day. Every
    window partition has at most one row per calendar day.
    """
    wine_window = Window.partitionBy("customer_id", "wine_id").orderBy("order_date")
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    daily_favorites = (
        get_candidate_wines(filter_dated_orders(shop), "order_date")
        .withColumn("purchases", F.sum("purchases").over(wine_window))
        .groupBy("customer_id", col("order_date").alias("valid_from"))
        .agg(F.min(preference_sort_key()).alias("best_of_day"))
        .withColumn("wine_id", F.min("best_of_day").over(customer_window)["wine_id"])
        .withColumn("previous", lag("wine_id").over(customer_window))
    )
    return daily_favorites.filter(~col("wine_id").eqNullSafe(col("previous"))).select(
        "customer_id",
        "valid_from",
        lead("valid_from").over(customer_window).alias("valid_to"),
        "wine_id",
    )
