"""Tests that the models beat simple baselines on held-out data and have no target leakage."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cellarbook.plain_sql import load_plain_sql
from cellarbook.plans.models import grapes, prices, reorders, segments
from cellarbook.queries import QUERIES
from cellarbook.sources.shop import Shop
from tests.support import (
    assert_same_rows,
    make_df,
    make_shop,
    read_table,
    run_sql,
    to_tuples,
)

RECORDED_AT = "2025-01-01 00:00:00"


@pytest.fixture
def shop(spark, sample_dir):
    return Shop.from_folder(spark, sample_dir)


@pytest.fixture(scope="module")
def cutoff(sample_dir):
    dates = [order[2] for order in read_table(sample_dir, "customer_order") if order[2]]
    return max(dates) - timedelta(days=90)


def reassign_holdout_orders(shop, cutoff):
    """Return the shop with every held-out order reassigned to a different customer."""
    new_customer_id = col("customer_id") + when(
        col("order_date") > cutoff, 1
    ).otherwise(0)
    return shop.replace(
        customer_order=shop.customer_order.withColumn("customer_id", new_customer_id)
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_converged(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = QUERIES["customer_segments"](spark, data_dir).toArrow()
    statement = f"""
        SELECT customer_id, total_orders, total_spent,
               (SELECT max(order_date) FROM customer_order) - latest_order
        FROM ({load_plain_sql("customer_order_counts")}) JOIN ({load_plain_sql("total_spent")})
        USING (customer_id) WHERE latest_order IS NOT NULL"""
    assert_same_rows(result.drop_columns("segment"), run_sql(data_dir, statement))

    _, order_count, total_spent, recency_days, segment = np.array(
        to_tuples(result), dtype=float
    ).T
    features = np.column_stack(
        [np.log1p(order_count), np.log1p(total_spent.clip(0)), recency_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() >= 0.98
    assert ((features - centroids[segment.astype(int)]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_segment_count_matches_distinct_points(spark, tmp_path, distinct_points):
    days = [1] * 200 + list(range(1, distinct_points + 1))
    shop = make_shop(
        spark,
        tmp_path,
        shop_customer=[(n, None) for n in range(len(days))],
        customer_order=[
            (n, n, f"2025-01-0{day}", RECORDED_AT) for n, day in enumerate(days)
        ],
    )
    segments_df = segments.segment_customers(shop).select("segment").distinct()
    assert_same_rows(segments_df, [(n,) for n in range(distinct_points)])


def test_price_estimates_beat_median_baseline(spark, sample_dir):
    rows = to_tuples(QUERIES["missing_price_estimate"](spark, sample_dir))
    stored_prices = [(wine[0], wine[2]) for wine in read_table(sample_dir, "wine")]
    assert_same_rows([row[:2] for row in rows], stored_prices)
    assert all(0 < row[2] < float("inf") for row in rows)
    price, estimate = np.array([row[1:] for row in rows if row[1]], dtype=float).T
    error = np.abs(np.log(estimate / price)).mean()
    assert error <= 0.8 * np.abs(np.log(np.median(price) / price)).mean()


def test_price_estimate_excludes_own_price(spark):
    other_wines = [(2, "b", "7.77", 1, 2020, 1), (3, None, "31.10", None, None, None)]

    def estimate_price(own_price, other_wines):
        wine_df = make_df(
            spark, "wine", [(1, "a", own_price, 1, 2020, 1), *other_wines]
        )
        return (
            prices.estimate_prices(wine_df)
            .filter("wine_id = 1")
            .first()
            .estimated_price
        )

    assert (
        len(
            {
                estimate_price(price, other_wines)
                for price in ["5.00", "99999.99", "-1", None]
            }
        )
        == 1
    )
    assert estimate_price("5.00", []) == 1


def test_grape_suggestions_beat_most_frequent_baseline(spark, sample_dir):
    rows = to_tuples(QUERIES["missing_grape_prediction"](spark, sample_dir))
    wine_ids = {wine[0] for wine in read_table(sample_dir, "wine")}
    labels = {
        (wine_id, grape)
        for wine_id, grape in read_table(sample_dir, "wine_grape")
        if wine_id in wine_ids and grape is not None
    }
    labelled = dict(labels)
    wines_per_grape = Counter(grape for _, grape in labels)
    assert_same_rows([row[:2] for row in rows], [(n, n in labelled) for n in wine_ids])
    assert {row[2] for row in rows} <= wines_per_grape.keys()
    assert sum((row[0], row[2]) in labels for row in rows) >= 2 * max(
        wines_per_grape.values()
    )


@pytest.mark.parametrize("folds", [1, grapes.FOLDS])
def test_grape_suggestion_excludes_own_labels(spark, tmp_path, monkeypatch, folds):
    monkeypatch.setattr(grapes, "FOLDS", folds)
    wines = [(1, "a", None, 1, 1, 1), (2, "b", None, None, None, None)]
    invalid_labels = [(1, None), (None, 5), (99, 5)]
    one_labelled = make_shop(
        spark,
        tmp_path / "lone",
        wine=wines,
        wine_grape=[(1, 7), (1, 7), *invalid_labels],
    )
    assert_same_rows(
        grapes.suggest_grapes(one_labelled), [(1, True, None), (2, False, 7)]
    )
    both_labelled = make_shop(
        spark,
        tmp_path / "both",
        wine=wines,
        wine_grape=[(1, 7), (2, 8), *invalid_labels],
    )
    assert_same_rows(grapes.suggest_grapes(both_labelled), [(1, True, 8), (2, True, 7)])


def test_wine_without_neighbours_falls_back_to_leave_one_out_mode(spark, tmp_path):
    labels = [(1, 5), (2, 6), (3, 9), (4, 9), (4, 8), (5, 8), (6, 9)]
    wines = [(n, None, None, None, None, None) for n in range(1, 8)]
    suggestions_df = grapes.suggest_grapes(
        make_shop(spark, tmp_path, wine=wines, wine_grape=labels)
    )
    assert_same_rows(
        suggestions_df.drop("labelled"), enumerate([9, 9, 8, 9, 9, 8, 9], 1)
    )


def test_reorder_probabilities_separate_returning_customers(
    spark, shop, sample_dir, cutoff
):
    result = QUERIES["repeat_order_prediction"](spark, sample_dir).toArrow()
    statement = f"""
        SELECT customer_id, count(DISTINCT order_id) FILTER (order_date <= '{cutoff}') AS past,
               max(order_date) > '{cutoff}'
        FROM customer_order JOIN shop_customer USING (customer_id) GROUP BY 1 HAVING past > 0"""
    assert_same_rows(result.drop_columns("probability"), run_sql(sample_dir, statement))

    probs = result["probability"].to_numpy()
    reordered = result["ordered_again"].to_numpy()
    assert 0 <= probs.min() and probs.max() <= 1
    concordance = np.sign(probs[reordered][:, None] - probs[~reordered])
    assert (concordance.mean() + 1) / 2 >= 0.8

    perturbed_df = reorders.predict_reorders(reassign_holdout_orders(shop, cutoff))
    columns = ["customer_id", "probability"]
    assert dict(to_tuples(perturbed_df.select(*columns))) == pytest.approx(
        dict(to_tuples(result.select(columns))), abs=1e-7
    )


def test_reorder_probabilities_use_smoothed_base_rate_without_enough_history(
    spark, tmp_path
):
    order_dates = ["2024-01-01", "2024-09-01", "2025-01-01", None]
    shop = make_shop(
        spark,
        tmp_path,
        shop_customer=[(n, None) for n in range(4)],
        customer_order=[
            (n, n, order_date, RECORDED_AT) for n, order_date in enumerate(order_dates)
        ]
        * 2,
    )
    inactive_row, recent_row = sorted(to_tuples(reorders.predict_reorders(shop)))
    assert (inactive_row[:3], recent_row[:3]) == ((0, 1, False), (1, 1, False))
    assert inactive_row[3] == recent_row[3] == pytest.approx((0 + 1) / (1 + 2))


def test_reorder_model_fits_with_one_example_per_class(spark, tmp_path):
    orders = [
        (0, "2023-01-01"),
        (1, "2024-06-20"),
        (1, "2024-09-20"),
        (2, "2025-01-01"),
    ]
    shop = make_shop(
        spark,
        tmp_path,
        shop_customer=[(n, None) for n in range(3)],
        customer_order=[
            (order_id, *order, RECORDED_AT) for order_id, order in enumerate(orders)
        ],
    )
    inactive_row, repeat_row = sorted(to_tuples(reorders.predict_reorders(shop)))
    assert 0 <= inactive_row[3] < 0.5 < repeat_row[3] <= 1
