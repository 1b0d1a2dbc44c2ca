"""Refreshing the stored report avoids redundant scans and recomputation."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import udf

from cellarbook.plans import purchases
from tests.support import make_shop


def with_read_counter(df):
    """Return the DataFrame with its rows unchanged, and an accumulator counting the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    return df.filter(udf(count_row, "boolean").asNondeterministic()()), rows_read


@pytest.mark.parametrize("most_sampled", [100_000, 200])
def test_skewed_customers_are_found_in_one_scan_of_order_lines(
    spark, tmp_path, monkeypatch, most_sampled
):
    monkeypatch.setattr(purchases, "HOT_ACCOUNT_LINES", 20)
    monkeypatch.setattr(purchases, "_MOST_SAMPLED", most_sampled)
    orders = [(1, 7, None, None), (2, None, None, None), *[(3, 8, None, None)] * 2]
    lines = [(order_id, 1, 1, None, None) for order_id in [1, 2, None] * 100 + [3] * 15]
    shop = make_shop(spark, tmp_path, customer_order=orders, order_line=lines)
    instrumented_df, rows_read = with_read_counter(shop.order_line)
    assert purchases.find_skewed_customers(
        shop.replace(order_line=instrumented_df)
    ) == [7]
    assert rows_read.value == len(lines)


def test_no_skewed_customers_without_order_lines(spark, tmp_path):
    assert purchases.find_skewed_customers(make_shop(spark, tmp_path)) == []
