"""Predict which customers will reorder soon, and therefore whose stored report goes stale first.

A logistic regression is trained on an earlier window of the same length as the holdout. Features
are computed as of the window's start, and the label is whether the customer ordered during it. The
model then scores the features as of the cutoff. If the training data has only one class, no model
is fitted and every customer gets the Laplace-smoothed base rate.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    log1p,
    when,
)

from cellarbook.plans.models.holdout import HOLDOUT_DAYS, orders_with_age
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop

# Lookback windows, in days, for the recent order count features.
LOOKBACK_DAYS = (90, 180, 365)


def _aggregate_features(days_before_cutoff: int) -> Column:
    """Aggregate a customer's orders up to the given day into features; null if there are none."""
    age = when(col("age") >= days_before_cutoff, col("age") - days_before_cutoff)
    metrics = [F.min(age), F.max(age), count(age)]
    metrics += [count_if(age < days) for days in LOOKBACK_DAYS]
    features = [F.min(age).cast("double"), *[log1p(metric) for metric in metrics]]
    return when(count(age) > 0, array(*features))


def _fit_reorder_model(training_data: DataFrame) -> Column:
    """Fit ``label`` on ``earlier_standing`` and return a probability column that scores ``standing``."""
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    model = regression.fit(
        training_data.withColumn("features", array_to_vector("earlier_standing"))
    )
    # Round for reproducibility: a weight's last digits depend on the order partitions are summed in.
    intercept, *weights = (
        float(f"{w:.6g}") for w in [model.intercept, *model.coefficients]
    )
    logit = sum((w * col("standing")[i] for i, w in enumerate(weights)), lit(intercept))
    return 1 / (1 + exp(-logit))


def predict_reorders(shop: Shop, horizon_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return each customer's ``probability`` of ordering in the holdout period and the actual outcome."""
    customers = materialize(
        orders_with_age(shop, horizon_days)
        .select("order_id", "customer_id", "age")
        .distinct()
        .groupBy("customer_id")
        .agg(
            count_if(col("age") >= 0).alias("past_orders"),
            (F.min("age") < 0).alias("ordered_again"),
            _aggregate_features(0).alias("standing"),
            _aggregate_features(horizon_days).alias("earlier_standing"),
            F.max(col("age").between(0, horizon_days - 1))
            .cast("double")
            .alias("label"),
        )
        .filter(col("past_orders") > 0)
    )
    training_data = customers.filter(isnotnull("earlier_standing"))
    num_examples, num_positives = training_data.agg(
        count("*"), count_if(col("label") == 1)
    ).first()

    if 0 < num_positives < num_examples:
        probability = _fit_reorder_model(training_data)
    else:
        probability = lit((num_positives + 1) / (num_examples + 2))
    return customers.select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )
