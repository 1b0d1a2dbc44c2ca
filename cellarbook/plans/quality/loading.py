"""Load the shop's base tables with their declared schemas and profile the loaded data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from cellarbook.functions.text import exceeds_varchar_limit
from cellarbook.plans.purchases import join_orders
from cellarbook.sources.schemas import BASE_TABLES, NAME_LIMITS
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.stored_shop import STORED_TABLES


def load_tables(source: Shop, store: Store, database: str | None = None) -> Snapshot:
    """Atomically overwrite the seven base tables in the store with all rows of ``source``.

    Orders and lines are bucketed by customer and the other tables by their id, so refreshing a few
    customers from a ``StoredShop`` reads only a few buckets. If ``database`` is given, the store's
    tables are also registered as views in that catalog database.
    """
    min_customer_id = F.min("customer_id").alias("customer_id")
    order_customers = source.customer_order.groupBy("order_id").agg(min_customer_id)
    source = source.replace(
        order_line=join_orders(source.order_line, order_customers, "left")
    )
    snapshot = store.write(
        *[table.replace(source.table(name)) for name, table in STORED_TABLES.items()]
    )
    return store.offer_to_sql(database) if database else snapshot


def profile_tables(shop: Shop, table_names: Iterable[str] = BASE_TABLES) -> DataFrame:
    """Count rows, nulls and over-length names per table and column, in one scan per table."""
    return reduce(
        DataFrame.union,
        [_profile_table(name, shop.table(name)) for name in table_names],
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = []
    for name in df.columns:
        is_too_long = (
            exceeds_varchar_limit(name, NAME_LIMITS[name])
            if name in NAME_LIMITS
            else lit(False)
        )
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(name)).alias("null_count"),
                count_if(is_too_long).alias("too_long"),
            )
        )
    profile = df.agg(array(*column_stats).alias("columns"))
    return profile.select(lit(table_name).alias("table_name"), inline("columns"))


def fingerprint_tables(
    shop: Shop, table_names: Iterable[str] = BASE_TABLES
) -> DataFrame:
    """Return each table's row count and an order-independent checksum of all its values.

    Two copies of a table can be compared by their fingerprints without joining them.
    """
    return reduce(
        DataFrame.union,
        [_fingerprint_table(name, shop.table(name)) for name in table_names],
    )


def _fingerprint_table(table_name: str, df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*df.columns, *[isnull(name) for name in df.columns])
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        zeroifnull(F.sum(row_hash.cast("decimal(28,0)"))).alias("checksum"),
    )
