"""Sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cellarbook.plain_sql import load_plain_sql
from cellarbook.plans.sales import sketches
from cellarbook.queries import QUERIES
from cellarbook.sources.shop import Shop
from tests.support import assert_same_rows, make_shop, read_table, run_sql, to_tuples

PURCHASES_SQL = f"({load_plain_sql('purchases')})"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_spend_quantiles(spark, folder):
    query = f"""
        SELECT order_year, list(spend ORDER BY spend) FROM (
            SELECT year(order_date) AS order_year, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS spend
            FROM {PURCHASES_SQL} JOIN shop_customer USING (customer_id)
            WHERE order_date IS NOT NULL GROUP BY customer_id, order_year)
        GROUP BY order_year"""
    spend_by_year = dict(to_tuples(run_sql(folder, query)))
    result = sorted(to_tuples(QUERIES["approx_spend_quantiles"](spark, folder)))
    expected_keys = [
        (year, pct)
        for year in sorted(spend_by_year)
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert [row[:2] for row in result] == expected_keys
    for year, percentile, customer_count, spend in result:
        min_rank = bisect_left(spend_by_year[year], spend) + 1
        max_rank = bisect_right(spend_by_year[year], spend)
        tolerance = 0.001 * customer_count + 1
        assert customer_count == len(spend_by_year[year]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= customer_count * percentile / 100
            <= max_rank + tolerance
        )


def test_quantiles_preserve_decimal_precision(spark, tmp_path):
    recorded_at = "2025-01-01 00:00:00"
    shop = make_shop(
        spark,
        tmp_path,
        shop_customer=[(1, "a")],
        customer_order=[(1, 1, "2025-01-01", recorded_at)],
        order_line=[(1, 1, 2**31 - 1, None, recorded_at)],
        wine=[(1, "w", "99999999.99", 1, 1, 1)],
    )
    assert (
        str(sketches.estimate_spend_quantiles(shop, [50]).first().spend)
        == "214748364678525163.53"
    )


def check_top_wines(result, exact_counts: Counter):
    rows = sorted(to_tuples(result))
    line_count = exact_counts.total()
    top_ids = {wine_id for _, wine_id, _, _ in rows}
    assert [row[0] for row in rows] == list(range(1, min(50, len(exact_counts)) + 1))
    assert len(top_ids) == len(rows)
    assert [row[2] for row in rows] == sorted((row[2] for row in rows), reverse=True)
    for _, wine_id, estimate, total in rows:
        assert (
            total == line_count
            and abs(estimate - exact_counts[wine_id]) <= 0.0001 * line_count
        )
    max_omitted_count = max(
        (exact_counts[wine_id] for wine_id in exact_counts.keys() - top_ids), default=0
    )
    assert (
        max_omitted_count - min(exact_counts[wine_id] for wine_id in top_ids)
        <= 0.0002 * line_count
    )


def test_top_wines(spark, folder):
    exact_counts = Counter(
        line[1] for line in read_table(folder, "order_line") if line[1] is not None
    )
    check_top_wines(QUERIES["approx_top_wines"](spark, folder), exact_counts)


def test_top_wines_with_more_wines_than_counters_and_few_heavy_hitters(spark):
    lines_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1 - id % 2, id) as wine_id"
    )
    exact_counts = Counter(-1 - n % 2 if n % 3 == 0 else n for n in range(600_000))
    check_top_wines(
        sketches.find_most_ordered_wines(Shop(lambda _: lines_df)), exact_counts
    )


def test_top_wines_counts_are_exact_for_uniform_distribution(spark):
    lines_df = spark.range(1_500_000).selectExpr("id % 300000 as wine_id")
    result = sketches.find_most_ordered_wines(Shop(lambda _: lines_df))
    assert_same_rows(
        result.drop("wine_id"), [(rank, 5, 1_500_000) for rank in range(1, 51)]
    )


def test_multi_level_sketch_merge_preserves_top_wines(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    lines_df = spark.range(0, 40_000, 1, 7).selectExpr(
        "cast(sqrt(id) as bigint) as wine_id"
    )
    exact_counts = Counter({wine_id: 2 * wine_id + 1 for wine_id in range(200)})
    check_top_wines(
        sketches.find_most_ordered_wines(Shop(lambda _: lines_df)), exact_counts
    )
