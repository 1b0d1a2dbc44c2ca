"""Check queries that have a plain SQL equivalent against that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from cellarbook.llm import queries
from cellarbook.plain_sql import load_plain_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", ["repeated_lines_removed", "near_duplicate_documents"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(load_plain_sql(name)).to_arrow_table()
    result = getattr(queries, name)(spark, sample_dir).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)
