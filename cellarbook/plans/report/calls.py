"""Refresh calls: resolve the requested customers and build each call's record, error or notice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from cellarbook.functions.text import message
from cellarbook.operators.joins import lookup_join
from cellarbook.plans.report.figures import NO_ORDERS, build_report, is_error
from cellarbook.sources.schemas import SCHEMAS, parse_column_types
from cellarbook.sources.shop import Shop

UNKNOWN_CUSTOMER = "unknown_customer"

# Message templates by diagnostic code; %s is the customer id. Callers match on this text.
MESSAGES = {
    UNKNOWN_CUSTOMER: "No existe ningún cliente con el identificador [%s]",
    NO_ORDERS: "El cliente %s no tiene pedidos.",
}

# The ids that a caller bound to a 16-bit record field can receive.
SMALLINT_IDS = range(-32768, 32768)


def deduplicate_calls(requests: DataFrame) -> DataFrame:
    """Return one ``(request_id, batch_id, customer_id)`` row per call, dropping redeliveries."""
    return requests.select("request_id", "batch_id", "customer_id").distinct()


def with_customer(df: DataFrame, shop: Shop) -> DataFrame:
    """Add ``customer_exists`` and the untruncated ``customer_name``."""
    customers = shop.shop_customer.select(
        "customer_id", lit(True).alias("customer_exists"), "customer_name"
    )
    return lookup_join(df, customers, "customer_id", "left").fillna(
        {"customer_exists": False}
    )


def with_has_orders(df: DataFrame, shop: Shop) -> DataFrame:
    """Add ``has_orders``. An order counts even without lines, a date or a known customer."""
    buyers = shop.customer_order.select(
        "customer_id", lit(True).alias("has_orders")
    ).distinct()
    return lookup_join(df, buyers, "customer_id", "left").fillna({"has_orders": False})


def resolve_customers(shop: Shop, requests: DataFrame) -> DataFrame:
    """Return each requested id with its call count, name, and whether it exists and has orders."""
    request_counts = requests.groupBy("customer_id").agg(
        count_distinct("request_id").alias("requests")
    )
    return with_has_orders(with_customer(request_counts, shop), shop)


def with_diagnostic_code(calls: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add the customer's ``code`` from ``metrics``, or ``unknown_customer`` if unmatched."""
    customer_codes = metrics.select("customer_id", "code", lit(True).alias("known"))
    code = when(col("known"), col("code")).otherwise(UNKNOWN_CUSTOMER)
    return (
        lookup_join(calls, customer_codes, "customer_id", "left")
        .withColumn("code", code)
        .drop("known")
    )


def diagnose_calls(calls: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the calls that raise an error or a notice, with a message if the code has one."""
    message_exprs = [
        when(col("code") == code, message(template, col("customer_id")))
        for code, template in MESSAGES.items()
    ]
    return (
        with_diagnostic_code(calls, metrics)
        .filter(isnotnull("code"))
        .select(
            "request_id",
            "customer_id",
            when(is_error(), "error").otherwise("notice").alias("severity"),
            "code",
            coalesce(*message_exprs).alias("message"),
        )
    )


def build_record_struct() -> Column:
    """Build the struct that a call returns: the report columns, prefixed with ``t_``."""
    column_types = parse_column_types(SCHEMAS["report_customer"])
    return struct(*[col(name).alias(f"t_{name}") for name in column_types])


def build_call_records(shop: Shop, requests: DataFrame) -> DataFrame:
    """Return the record of each successful call, flagging customer ids that fit in a smallint."""
    successful_calls = lookup_join(
        deduplicate_calls(requests), build_report(shop, requests), "customer_id"
    )
    fits_smallint = col("customer_id").between(SMALLINT_IDS[0], SMALLINT_IDS[-1])
    return successful_calls.withColumn("record", build_record_struct()).select(
        "request_id", "record.*", fits_smallint.alias("fits_smallint")
    )
