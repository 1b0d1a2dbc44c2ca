"""Sales analysis queries, run on a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.plans.sales import customers, favorites, pricing, products, sketches
from cellarbook.sources.shop import Shop


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's distinct orders, stored order rows and orders without lines."""
    return customers.summarize_orders(Shop.from_folder(spark, data_dir))


def order_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's distinct orders, with or without lines."""
    shop = Shop.from_folder(spark, data_dir)
    return customers.count_orders_per_customer(shop).select(
        "customer_id", "total_orders"
    )


def order_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's stored order rows, including duplicates."""
    shop = Shop.from_folder(spark, data_dir)
    return customers.count_orders_per_customer(shop).select("customer_id", "order_rows")


def total_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend after discounts for each customer with an order."""
    shop = Shop.from_folder(spark, data_dir)
    return customers.compute_customer_spend(shop).select("customer_id", "total_spent")


def total_spent_no_grape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend on wines without a grape for each customer with an order."""
    shop = Shop.from_folder(spark, data_dir)
    return customers.compute_no_grape_spend(shop).select(
        "customer_id", "total_spent_no_grape"
    )


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by spend, with the cumulative spend at each rank."""
    return customers.rank_customers_by_spend(Shop.from_folder(spark, data_dir))


def customer_report_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report metrics per customer and calendar year."""
    return customers.build_annual_statements(Shop.from_folder(spark, data_dir))


def customer_spend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and spend per customer and month, with running totals."""
    return customers.build_monthly_history(Shop.from_folder(spark, data_dir))


def customer_wine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and latest order date per customer and wine."""
    return favorites.compute_wine_stats(Shop.from_folder(spark, data_dir))


def customer_wine_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's purchased wines by the sort order that determines the favourite."""
    return favorites.rank_customer_wines(Shop.from_folder(spark, data_dir))


def favorite_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's favourite wine, the runner-up and the deciding sort rule."""
    return favorites.get_favorite_and_runner_up(Shop.from_folder(spark, data_dir))


def favorite_wine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each customer's favourite wines."""
    return favorites.compute_favorite_periods(Shop.from_folder(spark, data_dir))


def favorite_wine_collation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose favourite differs when names are sorted with Spanish collation."""
    differences = favorites.find_collation_differences(
        Shop.from_folder(spark, data_dir), "es"
    )
    return differences.withColumnRenamed("collated_wine_id", "spanish_wine_id")


def favorite_vs_top_winery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the winery of each customer's favourite wine with their top winery by spend."""
    return favorites.compare_favorite_and_top_winery(Shop.from_folder(spark, data_dir))


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose reported spend would be affected by the pending price changes."""
    shop = Shop.from_folder(spark, data_dir)
    return pricing.compute_repricing_impact(shop, shop.wine_change)


def spend_at_order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's spend at stored prices and at the prices effective on the order dates."""
    shop = Shop.from_folder(spark, data_dir)
    return pricing.compute_spend_at_historical_prices(shop, shop.wine_change)


def discount_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount cost per month and discount rate."""
    return pricing.compute_discount_costs(Shop.from_folder(spark, data_dir))


def no_grape_wine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wines with missing grape data by revenue."""
    return products.rank_no_grape_sales(Shop.from_folder(spark, data_dir))


def grape_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per grape variety, with blends split evenly."""
    return products.compute_revenue_by_grape(Shop.from_folder(spark, data_dir))


def winery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each winery's revenue, orders, buyers, best seller and favourite count (``fans``)."""
    return products.compute_winery_metrics(Shop.from_folder(spark, data_dir))


def pdo_vintage_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by designation of origin and vintage, with subtotals and a grand total."""
    return products.rollup_sales_by_origin(Shop.from_folder(spark, data_dir))


def monthly_top_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten wines, with their previous month's rank."""
    return products.rank_wines_by_month(Shop.from_folder(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of yearly customer spend."""
    return sketches.estimate_spend_quantiles(Shop.from_folder(spark, data_dir))


def approx_top_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 50 wines by order line count, with estimated counts."""
    return sketches.find_most_ordered_wines(Shop.from_folder(spark, data_dir))
