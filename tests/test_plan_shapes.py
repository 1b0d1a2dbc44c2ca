"""Properties of the executed plans that decide how the jobs behave on very large tables."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellarbook import Shop, build_report, load_tables
from cellarbook.operators import joins, ordered
from cellarbook.queries import QUERIES
from cellarbook.sources.tables import Table
from cellarbook.streaming.catalogue import start_capped_inserts
from cellarbook.streaming.requests import start_report_refresh
from tests.support import settings

# At production scale, no table is small enough to be broadcast automatically.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Thresholds scaled down so that test data can count as skewed.
TINY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def execute_and_get_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


def get_scanned_columns(plan: str, column: str) -> list[str]:
    """Return the column list of each file scan that reads ``column``."""
    scans = [
        re.sub(r"#\w+", "", match)
        for match in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    return [columns for columns in scans if column in columns]


@pytest.fixture
def shop(spark, sample_dir):
    return Shop.from_folder(spark, sample_dir)


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Record the physical plan of every table written during the test, including intermediates."""
    recorded_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        recorded_plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_plans


def test_lookup_join_splits_skewed_key_unlike_plain_join(spark):
    facts_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) as key", "xxhash64(id) as value"
    )
    counts_df = spark.range(10_000).groupBy((col("id") % 5000).alias("key")).count()
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        plain_plan, lookup_plan = (
            execute_and_get_plan(joined_df.groupBy("key").agg(F.max("value")))
            for joined_df in (
                facts_df.join(counts_df, "key"),
                joins.lookup_join(facts_df, counts_df, "key"),
            )
        )
    assert "skew=true" not in plain_plan
    assert "skew=true" in lookup_plan


def test_slice_subtotals_use_broadcast_join(spark):
    with settings(spark, NO_BROADCAST_CONF | {ordered.SLICE_ROWS_SETTING: 5}):
        plan = get_physical_plan(
            ordered.with_row_number(spark.range(50), [], ["id"], "number")
        )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_report_scans_lines_and_orders_once_with_column_pruning(spark, shop):
    with settings(spark, NO_BROADCAST_CONF):
        plan = execute_and_get_plan(build_report(shop))
    assert get_scanned_columns(plan, "quantity") == [
        "order_id,wine_id,quantity,discount"
    ]
    assert get_scanned_columns(plan, "order_date") == [
        "order_id,customer_id,order_date"
    ]
    assert not re.search("Broadcast|Python|SinglePartition", plan)


def test_report_shuffles_lines_three_times_without_string_columns(spark, shop):
    def get_line_shuffle_schemas(node) -> list:
        """Return the schema of each exchange between the line scan and the row-reducing window."""
        children = [node.children().apply(n) for n in range(node.children().size())]
        child_schemas = [
            schema for child in children for schema in get_line_shuffle_schemas(child)
        ]
        subtree = node.toString()
        is_line_shuffle = (
            node.nodeName() == "Exchange"
            and "quantity" in subtree
            and "Window" not in subtree
        )
        return child_schemas + [node.schema().simpleString()] * is_line_shuffle

    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": False}):
        plan = build_report(shop)._jdf.queryExecution().executedPlan()
    shuffle_schemas = get_line_shuffle_schemas(plan)
    assert len(shuffle_schemas) == 3 and not any(
        "string" in schema for schema in shuffle_schemas
    )
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(wine_id)]" in plan.toString()


@pytest.fixture
def opened(monkeypatch) -> dict[str, set[str]]:
    """Record which buckets of each stored table are read by writes during the test."""
    buckets = defaultdict(set)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        input_files = " ".join(writer._df.inputFiles())
        for table, bucket in re.findall(r"(\w+)/\w+/_bucket=(\d+)", input_files):
            buckets[table].add(bucket)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return buckets


def test_orders_are_broadcast_only_within_row_threshold(spark, shop, monkeypatch):
    with settings(spark, NO_BROADCAST_CONF):
        assert "BroadcastHashJoin [order_id" in get_physical_plan(
            build_report(shop, shop.report_request)
        )
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
        assert "Broadcast" not in get_physical_plan(
            build_report(shop, shop.report_request)
        )


def test_customer_filter_is_pushed_down_to_file_scans(shop, plans):
    plans.append(get_physical_plan(build_report(shop, [3, 5])))
    assert all(
        re.search(r"PushedFilters: \[.*In\(customer_id, \[3,5\]\)", plan)
        for plan in plans
    )
    assert len(plans) == 2


@pytest.mark.parametrize("name", ["favorite_wine", "monthly_top_wines"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plans, name):
    with settings(spark, NO_BROADCAST_CONF):
        plans.append(get_physical_plan(QUERIES[name](spark, sample_dir)))
    (ranking_plan,) = [plan for plan in plans if "row_number()" in plan]
    assert re.search(r"WindowGroupLimit .* Partial", ranking_plan)
