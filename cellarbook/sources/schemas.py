"""Explicit schemas for the shop tables. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame

WINE_SCHEMA = (
    "wine_id bigint, wine_name string, price decimal(10,2), winery_id bigint, vintage int, "
    "pdo_id bigint"
)

SCHEMAS = {
    "shop_customer": "customer_id bigint, customer_name string",
    "customer_order": (
        "order_id bigint, customer_id bigint, order_date date, recorded_at timestamp_ntz"
    ),
    "order_line": (
        "order_id bigint, wine_id bigint, quantity int, discount decimal(5,2), "
        "recorded_at timestamp_ntz"
    ),
    "wine": WINE_SCHEMA,
    "winery": "winery_id bigint, winery_name string",
    "wine_grape": "wine_id bigint, grape_id bigint",
    "pdo": "pdo_id bigint, pdo_name string",
    "report_customer": (
        "customer_id bigint, customer_name string, total_spent decimal(10,2), "
        "total_spent_no_grape decimal(10,2), total_orders int, favorite_wine_name string, "
        "favorite_winery_name string"
    ),
    "report_request": (
        "request_id bigint, batch_id bigint, customer_id bigint, requested_at timestamp_ntz"
    ),
    "wine_change": (
        f"seq bigint, batch_id bigint, op string, old_wine_id bigint, {WINE_SCHEMA}, "
        "changed_at timestamp_ntz"
    ),
    "writer_change": (
        "seq bigint, writer_id bigint, batch_id bigint, op string, old_wine_id bigint, "
        f"{WINE_SCHEMA}, changed_at timestamp_ntz"
    ),
}

# Master data and order tables; excludes the stored report and the event feeds.
BASE_TABLES = (
    "shop_customer",
    "customer_order",
    "order_line",
    "wine",
    "winery",
    "wine_grape",
    "pdo",
)

# Maximum name lengths, in code points, supported by the report and cap violation messages.
NAME_LIMITS = {
    "customer_name": 255,
    "wine_name": 100,
    "winery_name": 100,
    "pdo_name": 100,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL string, formatted as in ``SCHEMAS``, into an ordered column-to-type map."""
    return dict(column.split(" ") for column in schema.split(", "))


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Select a table's declared columns, ignoring extras. Raise ``SchemaError`` on a mismatch."""
    expected_types = parse_column_types(SCHEMAS[name])
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
    return df.select(*expected_types)
