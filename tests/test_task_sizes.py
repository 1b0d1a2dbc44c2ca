"""The partition count scales with input size so that task sizes stay bounded."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from cellarbook.plans.purchases import get_lines_with_orders
from cellarbook.sources.shop import Shop
from cellarbook.sources.task_sizes import TASK_BYTES_SETTING
from tests.support import make_shop

RECORDED_AT = "2025-01-01 00:00:00"


@pytest.fixture
def session(spark):
    """Return an isolated session so that config changes do not leak into other tests."""
    return spark.newSession()


def test_partition_size_stays_bounded_as_table_grows(session, tmp_path):
    def get_max_partition_rows(num_rows):
        shop = make_shop(
            session,
            tmp_path / str(num_rows),
            customer_order=[(n, 1, None, RECORDED_AT) for n in range(num_rows)],
            order_line=[(n, 1, 1, None, RECORDED_AT) for n in range(num_rows)],
        )
        partition_counts_df = (
            get_lines_with_orders(shop).groupBy(spark_partition_id()).count()
        )
        return partition_counts_df.agg(F.max("count")).first()[0]

    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(TASK_BYTES_SETTING, 16_000)
    assert get_max_partition_rows(40_000) < 2 * get_max_partition_rows(10_000)


@pytest.mark.parametrize("task_bytes", [0, 2**24], ids=["switched off", "small table"])
def test_conf_is_unchanged_when_sizing_is_disabled_or_table_is_small(
    session, sample_dir, task_bytes
):
    session.conf.set(TASK_BYTES_SETTING, task_bytes)
    original_conf = session.conf.getAll
    Shop.from_folder(session, sample_dir).table("order_line")
    assert session.conf.getAll == original_conf
