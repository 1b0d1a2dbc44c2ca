"""Estimate each wine's price from the prices of the other wines.

The catalogue's mean log price is the prior. It is blended with the mean of the wine's PDO and then
of its winery, weighted by group size, and adjusted for vintage. All means are leave-one-out, so
comparing the estimate with the actual price is free of target leakage and reveals outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    isnotnull,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cellarbook.functions.money import coalesce_zero
from cellarbook.operators.joins import lookup_join

# Pseudo-counts: the group size at which the group mean and the prior have equal weight.
PRIOR_WEIGHTS = {"pdo_id": 2.0, "winery_id": 1.0, "vintage": 20.0}


def _aggregate_log_prices() -> Column:
    return struct(
        F.sum("log_price").alias("total"), F.count("log_price").alias("wines")
    )


def _leave_one_out_stats(group_stats: Column) -> tuple[Column, Column]:
    """Return the sum and count of a group's log prices, excluding the current row."""
    total = coalesce_zero(group_stats["total"] - coalesce_zero("log_price")).cast(
        "double"
    )
    return total, zeroifnull(group_stats["wines"] - isnotnull("log_price").cast("int"))


def _shrink_towards_prior(group_column: str, prior: Column) -> Column:
    total, count = _leave_one_out_stats(col(f"by_{group_column}"))
    return (total + PRIOR_WEIGHTS[group_column] * prior) / (
        count + PRIOR_WEIGHTS[group_column]
    )


def estimate_prices(wine: DataFrame) -> DataFrame:
    """Return ``(wine_id, price, estimated_price)``; the estimate is 1 if no other wine has a price."""
    # Decimal sums are exact, so subtracting a wine's own price leaves no rounding error to leak it.
    log_price = when(col("price") > 0, log("price")).cast("decimal(12,8)")
    log_prices = wine.withColumn("log_price", log_price)

    enriched = log_prices.withColumn(
        "overall", log_prices.agg(_aggregate_log_prices()).scalar()
    )
    for group_column in PRIOR_WEIGHTS:
        group_stats = log_prices.groupBy(group_column).agg(
            _aggregate_log_prices().alias(f"by_{group_column}")
        )
        enriched = lookup_join(enriched, group_stats, group_column, "left")

    global_mean = zeroifnull(try_divide(*_leave_one_out_stats(col("overall"))))
    winery_estimate = _shrink_towards_prior(
        "winery_id", _shrink_towards_prior("pdo_id", global_mean)
    )
    vintage_effect = _shrink_towards_prior("vintage", global_mean) - global_mean
    estimate = exp(winery_estimate + vintage_effect)
    return enriched.select("wine_id", "price", estimate.alias("estimated_price"))
