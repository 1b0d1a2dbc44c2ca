"""Purchases: the join of orders, order lines and wines that underlies every sales metric.

A *purchase* is one joined row of an order, an order line and the line's wine. A duplicated order
header makes each of its lines count twice. Headers are deduplicated to one row with a ``copies``
count, which is then used as a weight, so duplicates never cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    rand,
    trunc,
    year,
    zeroifnull,
)

from cellarbook.functions.money import unrounded_amount, line_price_percent
from cellarbook.operators.joins import (
    broadcast_if_small,
    mask_partitioning,
    lookup_join,
)
from cellarbook.sources.shop import Shop

# Approximate line count at which a customer is a hot key, or 0.1% of all lines if that is larger.
HOT_ACCOUNT_LINES = 5_000_000
_MIN_SAMPLES_PER_HOT_KEY = 100
_MOST_SAMPLED = 1000 * _MIN_SAMPLES_PER_HOT_KEY


def filter_dated_orders(shop: Shop) -> Shop:
    """Return the shop without orders that have a null ``order_date``."""
    return shop.replace(
        customer_order=shop.customer_order.filter(isnotnull("order_date"))
    )


def order_year() -> Column:
    return year("order_date").alias("order_year")


def order_month() -> Column:
    return trunc("order_date", "month").alias("order_month")


def filter_known_customers(df: DataFrame, shop: Shop) -> DataFrame:
    """Keep the rows whose ``customer_id`` exists in the customer table."""
    return lookup_join(
        df, shop.shop_customer.select("customer_id"), "customer_id", "left_semi"
    )


def filter_attributed_orders(shop: Shop) -> Shop:
    """Return the shop without orders whose ``customer_id`` is null or unknown."""
    return shop.replace(
        customer_order=filter_known_customers(shop.customer_order, shop)
    )


def deduplicate_orders(shop: Shop) -> DataFrame:
    """One row per order: ``(order_id, customer_id, order_date, copies)``."""
    return shop.customer_order.groupBy("order_id", "customer_id", "order_date").agg(
        count("*").alias("copies")
    )


def count_orders(shop: Shop, *keys: Column | str) -> DataFrame:
    """Aggregate distinct ``total_orders``, raw ``order_rows`` and ``latest_order`` by ``keys``."""
    # Use the same filter and columns as the join to the order lines, so Spark reuses the shuffle.
    return (
        deduplicate_orders(shop)
        .filter(isnotnull("order_id") & isnotnull(mask_partitioning("order_id")))
        .groupBy(*keys)
        .agg(
            count_if(col("copies") > 0).alias("total_orders"),
            F.sum("copies").alias("order_rows"),
            F.max("order_date").alias("latest_order"),
        )
    )


def join_orders(lines: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join order lines to orders, unless the orders have a broadcast hint.

    Without a hint, Spark estimates both tables by compressed size and may broadcast the lines.
    """
    return lookup_join(lines.hint("merge"), orders, "order_id", how)


def filter_orders_by_keys(shop: Shop, keys: DataFrame) -> Shop:
    """Filter the orders to those that match a value in the single column of ``keys``.

    If few orders remain they are broadcast, so the lines are scanned but never shuffled.
    """
    matched_orders = lookup_join(
        shop.customer_order, keys.distinct(), keys.columns, "left_semi"
    )
    return shop.replace(
        customer_order=broadcast_if_small(matched_orders.drop("recorded_at"))
    )


def prune_wines(shop: Shop, df: DataFrame) -> Shop:
    """Prune the catalogue to the data needed for the wine ids in ``df``, where that is cheap."""
    wine_ids = df.select("wine_id").distinct()
    wines = shop.part("wine", wine_ids)
    wineries = shop.part("winery", wines.select("winery_id").distinct())
    return shop.replace(
        wine=wines, wine_grape=shop.part("wine_grape", wine_ids), winery=wineries
    )


def find_skewed_customers(shop: Shop) -> list[int]:
    """Return the ids of customers with too many order lines for one task, estimated by sampling.

    The sample is capped at the 100,000 rows with the lowest random values. The sampling rate thus
    falls as the table grows, without needing a row count, and the sample stays small enough to
    broadcast and yields few customers.
    """
    min_samples = min(_MIN_SAMPLES_PER_HOT_KEY, HOT_ACCOUNT_LINES)
    lines = shop.order_line.select("order_id", rand(seed=0).alias("draw"))
    sampled_lines = lines.filter(col("draw") * HOT_ACCOUNT_LINES < min_samples)
    sample = (
        sampled_lines.orderBy("draw").limit(_MOST_SAMPLED).select("order_id").toArrow()
    )
    if len(sample) < min_samples:
        return []
    samples_per_order = (
        lines.sparkSession.createDataFrame(sample).groupBy("order_id").count()
    )
    orders = shop.customer_order.select("order_id", "customer_id").dropna()
    sampled_orders = orders.join(broadcast(samples_per_order), "order_id").distinct()
    line_counts = sampled_orders.groupBy("customer_id").agg(
        F.sum("count").alias("lines")
    )
    return [
        row.customer_id
        for row in line_counts.filter(col("lines") >= min_samples).collect()
    ]


def get_lines_with_orders(shop: Shop) -> DataFrame:
    """Inner join the order lines to the output of ``deduplicate_orders``."""
    return join_orders(shop.order_line, deduplicate_orders(shop))


def get_weighted_purchases(shop: Shop, wines: DataFrame | None = None) -> DataFrame:
    """Return one row per order line with a known order and wine, weighted by ``copies``.

    ``percents`` and the unrounded ``amount`` cover all copies. ``wines`` defaults to the catalogue.
    """
    lines = lookup_join(
        get_lines_with_orders(shop), shop.wine if wines is None else wines, "wine_id"
    )
    weighted_lines = lines.withColumn("percents", line_price_percent() * col("copies"))
    return weighted_lines.withColumn("amount", unrounded_amount())


def aggregate_wine_totals(shop: Shop, *keys: Column | str) -> DataFrame:
    """Aggregate ``purchases``, price ``percents`` and ``latest_order`` by ``keys`` and ``wine_id``.

    Does not read the catalogue. Inner join to it to price the totals and drop unknown wines.
    """
    return (
        get_lines_with_orders(shop)
        .groupBy(*keys, "wine_id")
        .agg(
            F.sum("copies").alias("purchases"),
            F.sum(line_price_percent() * col("copies")).alias("percents"),
            F.max("order_date").alias("latest_order"),
        )
    )


def aggregate_priced_totals(
    shop: Shop, *keys: Column | str, wines: DataFrame | None = None
) -> DataFrame:
    """Join ``aggregate_wine_totals`` to ``wines`` and add the unrounded ``amount``.

    ``wines`` defaults to the catalogue. Totals for wines not in it are dropped.
    """
    priced_totals = lookup_join(
        aggregate_wine_totals(shop, *keys),
        shop.wine if wines is None else wines,
        "wine_id",
    )
    return priced_totals.withColumn("amount", unrounded_amount())


def with_sales(wines: DataFrame, shop: Shop) -> DataFrame:
    """Add ``purchases`` and the unrounded ``amount`` to catalogue rows; 0 and null if unsold."""
    wine_sales = wines.join(aggregate_wine_totals(shop), "wine_id", "left")
    return wine_sales.withColumns(
        {"purchases": zeroifnull("purchases"), "amount": unrounded_amount()}
    )


def with_line_count(wines: DataFrame, shop: Shop) -> DataFrame:
    """Add ``line_count``: the number of order lines per ``wine_id``, including orphaned lines."""
    line_counts = shop.order_line.groupBy("wine_id").agg(count("*").alias("line_count"))
    return wines.join(line_counts, "wine_id", "left").fillna({"line_count": 0})


def get_wines_with_winery(shop: Shop) -> DataFrame:
    """Return wines that have a known winery, with ``winery_name``. Only these can be favourites."""
    return lookup_join(shop.wine, shop.winery, "winery_id")


def with_no_grape_weight(wines: DataFrame, shop: Shop) -> DataFrame:
    """Add ``no_grape_weight``: how many times a purchase counts towards no-grape spend.

    The weight is 1 for a wine with no ``wine_grape`` rows, and otherwise the number of its rows
    with a null ``grape_id``. Using a weight avoids a join in which blends would fan out the lines.
    """
    null_grape_counts = shop.wine_grape.groupBy("wine_id").agg(
        count_if(isnull("grape_id")).alias("no_grape_weight")
    )
    return wines.join(null_grape_counts, "wine_id", "left").fillna(
        {"no_grape_weight": 1}
    )


def enrich_wines(shop: Shop) -> DataFrame:
    """Return the catalogue with ``no_grape_weight``, ``has_winery`` and ``winery_name``."""
    wineries = shop.winery.withColumn("has_winery", lit(True))
    wines = with_no_grape_weight(shop.wine, shop)
    return lookup_join(wines, wineries, "winery_id", "left").fillna(
        {"has_winery": False}
    )


def no_grape_amount() -> Column:
    """Return the spend on wine without a grape: ``amount`` weighted by ``no_grape_weight``."""
    return col("amount") * col("no_grape_weight")
