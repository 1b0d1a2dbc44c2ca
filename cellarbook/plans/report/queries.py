"""Report jobs and their intermediate queries, run on a directory of shop tables.

Jobs that write use a copy of ``report_customer`` in a temporary store.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellarbook.plans.catalogue.changes import WINE
from cellarbook.plans.catalogue.writes import apply_batches
from cellarbook.plans.report import (
    calls,
    figures,
    history,
    incremental,
    lines,
    refresh,
    stored,
)
from cellarbook.plans.report.listings import query_favorite_listings
from cellarbook.plans.report.stored import REPORT
from cellarbook.sources.shop import Shop
from cellarbook.sources.stored_shop import STORED_TABLES


def customer_report_by_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict report variant, which counts order rows and allows 100-character names."""
    options = figures.ReportOptions(count_order_rows=True, customer_name_limit=100)
    return figures.build_report(Shop.from_folder(spark, data_dir), options=options)


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report rows that are stale, missing or orphaned."""
    shop = Shop.from_folder(spark, data_dir)
    return stored.find_drift(shop, shop.report_customer)


def report_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-field record for each successful refresh call."""
    shop = Shop.from_folder(spark, data_dir)
    return calls.build_call_records(shop, shop.report_request)


def report_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error or notice raised by each refresh call."""
    shop = Shop.from_folder(spark, data_dir)
    metrics = figures.compute_report_metrics(
        figures.filter_customers(shop, shop.report_request)
    )
    return calls.diagnose_calls(calls.deduplicate_calls(shop.report_request), metrics)


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls, existence flag, name and has-orders flag for each requested customer ID."""
    shop = Shop.from_folder(spark, data_dir)
    return calls.resolve_customers(shop, shop.report_request)


def customer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the customer of each refresh call exists."""
    shop = Shop.from_folder(spark, data_dir)
    unique_calls = calls.deduplicate_calls(shop.report_request)
    return calls.with_customer(unique_calls, shop).select(
        "request_id", "customer_id", "customer_exists"
    )


def customer_has_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer has at least one order."""
    shop = Shop.from_folder(spark, data_dir)
    return calls.with_has_orders(shop.shop_customer.select("customer_id"), shop)


def no_order_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build report rows for customers without orders, which requires no scan of the order lines."""
    shop = Shop.from_folder(spark, data_dir)
    no_order_customers = calls.with_has_orders(shop.shop_customer, shop).filter(
        ~col("has_orders")
    )
    return figures.build_report(
        shop.replace(
            shop_customer=no_order_customers,
            customer_order=shop.customer_order.limit(0),
        )
    )


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded discounted amount of each line of a known wine, regardless of its order."""
    return lines.compute_line_amounts(Shop.from_folder(spark, data_dir))


def winery_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases of wines that have a winery and therefore count towards a favourite."""
    purchases = lines.build_priced_lines(Shop.from_folder(spark, data_dir)).filter(
        "has_winery"
    )
    return purchases.select(
        "order_id", "customer_id", "order_date", "wine_id", "winery_name"
    )


def no_grape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases that count towards no-grape spend, with the weight of each."""
    purchases = lines.build_priced_lines(Shop.from_folder(spark, data_dir))
    return purchases.filter(col("no_grape_weight") > 0).select(
        "order_id", "customer_id", "wine_id", "amount", "no_grape_weight"
    )
