"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from cellarbook.plans.sales.customers import compute_customer_spend
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop


def compute_customer_metrics(shop: Shop) -> DataFrame:
    """Return order count, spend and ``idle_days`` as of the shop's latest order.

    Customers without a dated order are excluded.
    """
    as_of_date = shop.customer_order.agg(F.max("order_date")).scalar()
    return (
        compute_customer_spend(shop)
        .filter(isnotnull("latest_order"))
        .withColumn("idle_days", datediff(as_of_date, "latest_order"))
        .select("customer_id", "total_orders", "total_spent", "idle_days")
    )


def _with_features(metrics: DataFrame) -> DataFrame:
    """Add the standardised ``features``. Log scaling keeps the largest accounts from dominating."""
    raw_features = [
        log1p("total_orders"),
        log1p(greatest(col("total_spent").cast("double"), lit(0.0))),
        col("idle_days").cast("double"),
    ]
    stats = metrics.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in raw_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(raw_features, stats)
    ]
    return metrics.withColumn("features", array_to_vector(array(*scaled_features)))


def segment_customers(shop: Shop, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return the output of ``compute_customer_metrics`` with a zero-based k-means ``segment``."""
    metrics = materialize(compute_customer_metrics(shop))
    if metrics.isEmpty():
        return metrics.withColumn("segment", lit(0))
    features = _with_features(metrics)
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=5e-3, maxIter=200, predictionCol="segment"
    )
    return kmeans.fit(features).transform(features).drop("features")
