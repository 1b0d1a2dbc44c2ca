"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cellarbook.plain_sql import load_plain_sql
from cellarbook.sources.schemas import SCHEMAS, parse_column_types
from cellarbook.sources.shop import Shop, table_path

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. Decimals, dates and timestamps may be given as strings."""
    columns = {}
    for index, (name, data_type) in enumerate(
        parse_column_types(SCHEMAS.get(schema, schema)).items()
    ):
        string_values = [
            None if row[index] is None else str(row[index]) for row in rows
        ]
        columns[name] = pa.array(string_values, pa.string()).cast(
            ARROW_TYPES[data_type]
        )
    return pa.table(columns)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples. ``schema`` is a DDL string or the name of a shop table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir, **tables) -> str:
    """Write every shop table as Parquet. Tables not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def make_shop(spark, data_dir, **tables) -> Shop:
    return Shop.from_folder(spark, write_tables(data_dir, **tables))


def read_table(data_dir, name: str) -> list[tuple]:
    return to_tuples(pq.read_table(table_path(data_dir, name)))


def write_stream_file(data_dir, name: str, rows) -> None:
    """Add a file to a streaming source, with a later modification time than the existing files."""
    table_dir = Path(table_path(data_dir, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"{file_index:04d}.parquet"
    pq.write_table(make_arrow_table(name, rows), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or any iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns]))
    return [tuple(row) for row in rows]


def _to_multiset(rows) -> Counter:
    return Counter(
        tuple(
            f"{value + 0.0:.9g}" if isinstance(value, float) else value for value in row
        )
        for row in to_tuples(rows)
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, comparing doubles to nine significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert unexpected == missing == []


def run_sql(data_dir, statement: str, **overrides) -> pa.Table:
    """Run DuckDB SQL on the tables in ``data_dir``, optionally overriding some with tuple lists."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if name in overrides:
                conn.register(name, make_arrow_table(name, overrides[name]))
            else:
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
                )
        return conn.sql(statement).to_arrow_table()


def run_reference_query(data_dir, query_name: str, **overrides) -> pa.Table:
    """Return a query's expected result by running its reference SQL."""
    return run_sql(data_dir, load_plain_sql(query_name), **overrides)


@contextmanager
def settings(spark, overrides: dict):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
