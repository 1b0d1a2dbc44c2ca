"""Entry points that run the models on a directory of shop tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cellarbook.plans.models import grapes, prices, reorders, segments
from cellarbook.sources.shop import Shop

logger = logging.getLogger(__name__)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by spend, order count and days since the last order."""
    return segments.segment_customers(Shop.from_folder(spark, data_dir))


def missing_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wine's price without using its own price."""
    return prices.estimate_prices(Shop.from_folder(spark, data_dir).wine)


def missing_grape_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a grape for each wine without using its own grapes."""
    return grapes.suggest_grapes(Shop.from_folder(spark, data_dir))


def repeat_order_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of reordering within 90 days and the actual outcome."""
    return reorders.predict_reorders(Shop.from_folder(spark, data_dir))
