"""End-to-end CLI tests on a small shop dataset."""

from __future__ import annotations

import json

import pytest
from cellarbook.cli import main
from cellarbook.jobs import JOBS
from cellarbook.queries import QUERIES
from cellarbook.sources.tables import Table
from tests.support import assert_same_rows, run_reference_query, write_tables

RECORDED_AT = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        shop_customer=[(1, "Ana")],
        customer_order=[(1, 1, "2025-01-01", RECORDED_AT)],
        order_line=[(1, 1, 2, None, RECORDED_AT)],
        wine=[(1, "Alba", "10.00", 1, 2020, 1)],
        winery=[(1, "Norte")],
        report_customer=[(7, "gone", None, None, 0, None, None)],
        report_request=[(1, 1, 1, RECORDED_AT), (2, 2, 9, RECORDED_AT)],
        wine_change=[
            (1, 1, "INSERT", None, 2, "Brisa", "5.00", 1, 2020, 1, RECORDED_AT)
        ]
        * 2,
        writer_change=[
            (1, 4, 1, "INSERT", None, 2, "Brisa", "5.00", 1, 2020, 1, RECORDED_AT)
        ],
        pdo=[(1, "Toro")],
    )


def test_list_describes_every_query_and_job(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    for name, function in (QUERIES | JOBS).items():
        assert name in stdout and function.__doc__ in stdout


def test_query_writes_result_to_new_directory(spark, data, tmp_path):
    output_dir = str(tmp_path / "out")
    assert main(["query", "total_spent", "--data", data, "--output", output_dir]) == 0
    assert_same_rows(
        spark.read.parquet(output_dir), run_reference_query(data, "total_spent")
    )
