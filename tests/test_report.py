"""Tests for the report's business rules and the jobs that refresh the stored report."""

from __future__ import annotations

import logging

import pytest

from cellarbook import (
    ReportOptions,
    build_report,
    change_catalogue_and_refresh,
    publish_report,
    refresh_in_batches,
    refresh_requested,
    refresh_since_last_run,
    upsert_report,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_shop,
    read_table,
    to_tuples,
)

# Synthetic shop data in which each customer exercises one rule; see REPORT_ROWS.
RECORDED_AT = "2024-09-01 00:00:00"
CUSTOMER_NAMES = [
    "Ana",
    "Bruno",
    "Carla",
    "Dani",
    "Eva",
    "Fran",
    "Gael",
    "Hugo",
    "Iris",
]
ORDERS = {
    (100, 1, "2024-01-10"): [(10, 2, None), (10, 1, 50)],
    (101, 1, "2024-02-10"): [(11, 9, 10)],
    (102, 3, "2024-01-15"): [],
    (103, 4, "2024-01-01"): [(10, 1, 0)],
    (104, 4, "2024-03-01"): [(11, 1, None)],
    (105, 5, "2024-04-01"): [(12, 1, 100), (10, 1, None)],
    (106, 6, None): [(11, 1, None)],
    (107, 6, "2024-05-01"): [(10, 1, None)],
    (108, 7, "2024-06-01"): [(13, 1, 50), (13, 1, 50), (13, 3, 50)],
    (109, 8, "2024-07-01"): [(14, 1, None), (99, 1, None), (15, 1, "12.5")],
    (110, 9, "2024-08-01"): [(16, 1, None), (10, 1, None)],
}
TABLES = {
    "shop_customer": list(enumerate(CUSTOMER_NAMES, 1)),
    "customer_order": [(*order, RECORDED_AT) for order in ORDERS],
    "order_line": [
        (order[0], *line, RECORDED_AT)
        for order, lines in ORDERS.items()
        for line in lines
    ],
    "winery": [(1, "Norte"), (2, "Sur")],
    "wine": [
        (10, "Alba", "10.00", 1, 2020, 2),
        (11, "Brisa", "20.00", 2, 2020, 2),
        (12, "Aire", "5.00", 1, 2020, 2),
        (13, "Duna", "0.25", None, 2021, 2),
        (14, "Eco", None, 2, 2021, 2),
        (15, "Faro", "8.00", 2, 2022, 2),
        (16, "Alba", "30.00", 2, 2022, 2),
    ],
    "wine_grape": [(10, 1), (10, 2), (12, 1), (15, None), (15, None), (15, 3), (16, 1)],
}
REPORT_ROWS = {
    "two lines beat nine bottles": (1, "Ana", "187.00", "162.00", 2, "Alba", "Norte"),
    "no orders give null totals": (2, "Bruno", None, None, 0, None, None),
    "an empty order gives zero totals": (3, "Carla", "0.00", "0.00", 1, None, None),
    "the later date breaks a tie": (4, "Dani", "30.00", "20.00", 2, "Brisa", "Sur"),
    "then the name breaks it": (5, "Eva", "10.00", "0.00", 1, "Aire", "Norte"),
    "no date beats any date": (6, "Fran", "30.00", "20.00", 2, "Brisa", "Sur"),
    "0.625 is rounded once, upwards": (7, "Gael", "0.63", "0.63", 1, None, None),
    "two null grapes count twice": (8, "Hugo", "7.00", "14.00", 1, "Eco", "Sur"),
    "the lower id breaks a full tie": (9, "Iris", "40.00", "0.00", 1, "Alba", "Norte"),
}
FRESH_ROWS_BY_ID = {row[0]: row for row in REPORT_ROWS.values()}


def make_report(*rows):
    return make_arrow_table("report_customer", rows)


def make_stale_row(customer_id):
    return customer_id, "stale", "1.00", "1.00", 1, "stale", "stale"


def make_requests(spark, *batches):
    requests = [
        (batch, customer_id) for batch, ids in enumerate(batches) for customer_id in ids
    ]
    return make_df(
        spark,
        "report_request",
        [(n, *request, RECORDED_AT) for n, request in enumerate(requests)] * 2,
    )


@pytest.fixture
def shop_with(spark, tmp_path_factory):
    def build_shop(**extra_rows):
        tables = {
            name: rows + extra_rows.get(name, []) for name, rows in TABLES.items()
        }
        return make_shop(spark, tmp_path_factory.mktemp("shop"), **tables)

    return build_shop


@pytest.fixture
def shop(shop_with):
    return shop_with()


def test_full_report_matches_expected_rows(shop):
    assert_same_rows(build_report(shop), make_report(*FRESH_ROWS_BY_ID.values()))


def test_report_filters_to_requested_customers(spark, shop):
    assert_same_rows(build_report(shop, 8), make_report(FRESH_ROWS_BY_ID[8]))
    assert_same_rows(
        build_report(shop, [2, 7, 999]),
        make_report(FRESH_ROWS_BY_ID[2], FRESH_ROWS_BY_ID[7]),
    )
    assert_same_rows(
        build_report(shop, make_requests(spark, [1, 1, None])),
        make_report(FRESH_ROWS_BY_ID[1]),
    )
    assert_same_rows(build_report(shop, []), [])


def test_duplicate_order_doubles_spend_and_optionally_order_count(shop_with):
    shop = shop_with(customer_order=[(110, 9, "2024-08-01", RECORDED_AT)])
    expected_prefix = (9, "Iris", "80.00", "0.00")
    assert_same_rows(
        build_report(shop, 9), make_report((*expected_prefix, 1, "Alba", "Norte"))
    )
    row_count_report = build_report(shop, 9, ReportOptions(count_order_rows=True))
    assert_same_rows(
        row_count_report, make_report((*expected_prefix, 2, "Alba", "Norte"))
    )


def test_wine_name_tiebreak_uses_collation(shop_with):
    shop = shop_with(
        wine=[(17, "ábaco", "0", 1, 2020, 2)],
        order_line=[(110, 17, 1, None, RECORDED_AT)],
    )
    assert build_report(shop, 9).first().favorite_wine_name == "Alba"
    spanish_report = build_report(shop, 9, ReportOptions(collation="es"))
    assert spanish_report.first().favorite_wine_name == "ábaco"
    assert dict(spanish_report.dtypes)["favorite_wine_name"] == "string"
