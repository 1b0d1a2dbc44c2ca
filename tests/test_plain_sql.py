"""Tests that each query matches its reference SQL, where one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cellarbook.operators.ordered import SLICE_ROWS_SETTING
from cellarbook.plain_sql import has_plain_sql
from cellarbook.queries import QUERIES
from cellarbook.sources.schemas import BASE_TABLES
from tests.support import assert_same_rows, run_reference_query

QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_plain_sql(name)]

# Run the edge-case dataset with every group sliced, in a time zone that must not affect results.
EDGE_CASE_CONF = {
    SLICE_ROWS_SETTING: "3",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, as one query on small tables leaves most cores idle."""
    edge_case_session = spark.newSession()
    for key, value in EDGE_CASE_CONF.items():
        edge_case_session.conf.set(key, value)

    def submit_query(pool, data, name):
        session = edge_case_session if data == "awkward_dir" else spark
        data_dir = request.getfixturevalue(data)
        return pool.submit(lambda: QUERIES[name](session, data_dir).toArrow())

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["data"], case["name"]): submit_query(pool, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, data, name):
    actual = results[data, name].result()
    expected = run_reference_query(request.getfixturevalue(data), name)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_handle_empty_tables(results, data, name):
    assert len(results[data, name].result()) == (
        len(BASE_TABLES) if name == "table_scan" else 0
    )
