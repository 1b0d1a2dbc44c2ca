"""Compute the report metrics for any number of customers in one pass over the order lines.

A report row holds a customer's total spend at current prices after discounts, the spend on wine
without a recorded grape, the order count, the favourite wine and that wine's winery. Totals are
null for a customer without orders and 0.00 for one whose orders contribute no spend.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    substring,
    unix_date,
    when,
    zeroifnull,
)

from cellarbook.functions.money import (
    unrounded_amount,
    round_to_cents,
    line_price_percent,
)
from cellarbook.functions.preference import favorite_wine_key
from cellarbook.functions.text import exceeds_varchar_limit
from cellarbook.operators.joins import broadcast_if_small, lookup_join
from cellarbook.plans.purchases import (
    find_skewed_customers,
    no_grape_amount,
    filter_orders_by_keys,
    prune_wines,
    count_orders,
    get_lines_with_orders,
    enrich_wines,
)
from cellarbook.sources.schemas import NAME_LIMITS
from cellarbook.sources.shop import Shop

# The report's money type, and the smallest value that overflows it.
REPORT_MONEY_TYPE = "decimal(10,2)"
MONEY_LIMIT = 100_000_000

# The only diagnostic code that does not exclude a customer from the report.
NO_ORDERS = "no_orders"

_WINE_ATTRIBUTE_COLUMNS = ["price", "no_grape_weight", "has_winery"]
_RANKING_COLUMNS = ["wine_id", "has_winery", "purchases", "latest_order"]

CustomerSelector = int | Iterable[int] | DataFrame | None


@dataclass(frozen=True)
class ReportOptions:
    """Report settings that vary between deployments."""

    count_order_rows: bool = False
    """Count all order header rows, including duplicates, instead of distinct orders."""

    collation: str | None = None
    """Spark collation, such as ``"es"``, for tie-breaking by wine name. Default: code point order."""

    customer_name_limit: int = NAME_LIMITS["customer_name"]
    """Maximum length of a customer name."""


DEFAULT_OPTIONS = ReportOptions()


def prune_to_customers(shop: Shop, customer_ids: DataFrame) -> Shop:
    """Prune the shop to the data needed for distinct ``customer_ids``, using bucket pruning."""
    customer_tables = "shop_customer", "customer_order", "order_line"
    pruned_tables = {name: shop.part(name, customer_ids) for name in customer_tables}
    return prune_wines(shop, pruned_tables["order_line"]).replace(**pruned_tables)


def filter_customers(shop: Shop, customers: CustomerSelector) -> Shop:
    """Filter the shop to one id, a list of ids or the ``customer_id`` column of a DataFrame.

    Customers and orders are filtered before any join, and literal ids are pushed down to the
    Parquet scans. ``None`` selects all customers.
    """
    if customers is None:
        return shop
    if isinstance(customers, DataFrame):
        ids_df = customers.select("customer_id").distinct()
        shop = prune_to_customers(shop, ids_df)
        selected_customers = shop.shop_customer.join(ids_df, "customer_id", "left_semi")
        return filter_orders_by_keys(shop, ids_df).replace(
            shop_customer=selected_customers
        )
    id_list = [customers] if isinstance(customers, int) else [*customers]
    ids_df = shop.shop_customer.sparkSession.tvf.explode(
        lit(id_list).cast("array<bigint>")
    )
    shop = prune_to_customers(shop, ids_df.toDF("customer_id"))
    is_selected = col("customer_id").isin(id_list)
    return shop.replace(
        shop_customer=shop.shop_customer.filter(is_selected),
        customer_order=broadcast_if_small(shop.customer_order.filter(is_selected)),
    )


def compute_report_metrics(
    shop: Shop, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the seven report columns for every customer, before casting to the report schema.

    ``code`` is the first diagnostic code that applies, if any, of ``name_too_long``,
    ``no_orders``, ``total_overflow`` and ``favorite_too_long``.
    """
    wine_names = shop.wine.select("wine_id", "wine_name", "winery_id")
    favorite = favorite_wine_key("winery_id", collation=options.collation).alias(
        "favorite"
    )
    purchase_summary = (
        lookup_join(_get_favorite_candidates(shop), wine_names, "wine_id")
        .groupBy("customer_id")
        .agg(*_sum_spend_columns(), favorite)
        .select("*", "favorite.wine_name", "favorite.winery_id")
    )
    customers = shop.shop_customer.join(
        count_orders(shop, "customer_id"), "customer_id", "left"
    )
    totals = lookup_join(
        customers.join(purchase_summary, "customer_id", "left"),
        shop.winery,
        "winery_id",
        "left",
    )
    return finalize_metrics(totals, options)


def finalize_metrics(
    totals: DataFrame, options: ReportOptions, *passthrough_cols: str
) -> DataFrame:
    """Select the report columns, round the spend and add the diagnostic ``code``.

    ``totals`` holds the customer, order counts, unrounded spend and favourite wine and winery names.
    """
    order_count = col("order_rows" if options.count_order_rows else "total_orders")
    metrics = totals.select(
        *passthrough_cols,
        "customer_id",
        "customer_name",
        when(order_count > 0, round_to_cents("spent")).alias("total_spent"),
        when(order_count > 0, round_to_cents("spent_no_grape")).alias(
            "total_spent_no_grape"
        ),
        zeroifnull(order_count).alias("total_orders"),
        collate("wine_name", "UTF8_BINARY").alias("favorite_wine_name"),
        col("winery_name").alias("favorite_winery_name"),
    )
    return metrics.withColumn("code", _first_diagnostic_code(options))


def _sum_spend_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("spent", "spent_no_grape")]


def _get_favorite_candidates(shop: Shop) -> DataFrame:
    """Return each customer's candidate favourite wines, with ``_RANKING_COLUMNS`` and spend.

    A customer's rows always include their favourite and sum to their total spend. The lines are
    shuffled three times, without any string columns: by order, by wine and by customer. Only the
    wines that rank first by purchase count and date are kept for the tie-break by name. Skewed
    customers are not repartitioned into a single task; their lines are pre-aggregated per wine
    before the shuffle, and all their wines are kept as candidates.
    """
    wine_attributes = enrich_wines(shop).select("wine_id", *_WINE_ATTRIBUTE_COLUMNS)
    lines = lookup_join(get_lines_with_orders(shop), wine_attributes, "wine_id")
    skewed_ids = find_skewed_customers(shop)
    # Reference a line column so the filter is not pushed down to the orders, which would prevent
    # reuse of their shuffle.
    customer_id = when(isnotnull("wine_id"), col("customer_id"))
    non_skewed_lines = lines.filter(
        customer_id.isNotNull() & ~customer_id.isin(skewed_ids)
    ).repartition("customer_id")

    rank_key = struct(~col("has_winery"), -col("purchases"), -unix_date("latest_order"))
    top_wine = min_by(struct(rank_key.alias("lead"), *_RANKING_COLUMNS), rank_key)
    tied_wine_id = when(rank_key == col("leader.lead"), col("wine_id"))
    candidates = (
        _aggregate_per_wine(non_skewed_lines)
        .withColumn("leader", top_wine.over(Window.partitionBy("customer_id")))
        .withColumn("wine_id", coalesce(tied_wine_id, "leader.wine_id"))
        .groupBy(
            "customer_id",
            "wine_id",
            *[f"leader.{name}" for name in _RANKING_COLUMNS[1:]],
        )
        .agg(*_sum_spend_columns())
    )
    return (
        candidates.unionByName(
            _aggregate_per_wine(lines.filter(customer_id.isin(skewed_ids)))
        )
        if skewed_ids
        else candidates
    )


def _aggregate_per_wine(lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("customer_id", "wine_id", *_WINE_ATTRIBUTE_COLUMNS).agg(
        F.sum("copies").alias("purchases"),
        F.max("order_date").alias("latest_order"),
        unrounded_amount(F.sum(line_price_percent() * col("copies"))).alias("amount"),
    )
    spend_cols = col("amount").alias("spent"), no_grape_amount().alias("spent_no_grape")
    return totals.select("customer_id", *_RANKING_COLUMNS, *spend_cols)


def _first_diagnostic_code(options: ReportOptions) -> Column:
    largest_total = greatest(F.abs("total_spent"), F.abs("total_spent_no_grape"))
    has_overflow = (largest_total >= MONEY_LIMIT) | isnull(
        col("total_orders").try_cast("int")
    )
    wine_name_too_long = exceeds_varchar_limit(
        "favorite_wine_name", NAME_LIMITS["wine_name"]
    )
    winery_name_too_long = exceeds_varchar_limit(
        "favorite_winery_name", NAME_LIMITS["winery_name"]
    )
    return (
        when(
            exceeds_varchar_limit("customer_name", options.customer_name_limit),
            "name_too_long",
        )
        .when(col("total_orders") == 0, NO_ORDERS)
        .when(has_overflow, "total_overflow")
        .when(wine_name_too_long | winery_name_too_long, "favorite_too_long")
    )


def is_error() -> Column:
    """Return whether ``code`` excludes a customer from the report. Never null."""
    return isnotnull("code") & (col("code") != NO_ORDERS)


def build_report_rows(
    metrics: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Drop rows with an error code and cast the rest to the report schema."""
    return metrics.filter(~is_error()).select(
        "customer_id", *cast_report_values(options)
    )


def cast_report_values(options: ReportOptions) -> list[Column]:
    """Cast the six value columns of valid rows, truncating spaces beyond a name's length limit."""
    return [
        _truncate_name("customer_name", options.customer_name_limit),
        col("total_spent").cast(REPORT_MONEY_TYPE).alias("total_spent"),
        col("total_spent_no_grape")
        .cast(REPORT_MONEY_TYPE)
        .alias("total_spent_no_grape"),
        col("total_orders").cast("int").alias("total_orders"),
        _truncate_name("favorite_wine_name", NAME_LIMITS["wine_name"]),
        _truncate_name("favorite_winery_name", NAME_LIMITS["winery_name"]),
    ]


def _truncate_name(column_name: str, max_length: int) -> Column:
    return substring(column_name, 1, max_length).alias(column_name)


def build_report(
    shop: Shop,
    customers: CustomerSelector = None,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the report for one, some or all customers, excluding rows that overflow the schema."""
    return build_report_rows(
        compute_report_metrics(filter_customers(shop, customers), options), options
    )
