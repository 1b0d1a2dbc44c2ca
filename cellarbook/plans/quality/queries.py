"""Data quality jobs that run on a directory of the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.plans.quality import integrity, loading
from cellarbook.sources.shop import Shop
from cellarbook.sources.stored_shop import StoredShop


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and an order-independent checksum of each of the seven base tables."""
    return loading.fingerprint_tables(Shop.from_folder(spark, data_dir))


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and orphaned values of the six foreign keys."""
    return integrity.find_foreign_key_violations(Shop.from_folder(spark, data_dir))


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line counts and amounts included in and excluded from customer totals."""
    return integrity.reconcile_spend(Shop.from_folder(spark, data_dir))


def duplicate_wine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wines that are listed more than once after name normalization."""
    return integrity.find_duplicate_listings(Shop.from_folder(spark, data_dir))
