"""Line-level detail table for drilling down into the report's metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellarbook.functions.money import unrounded_amount, line_price_percent
from cellarbook.operators.joins import lookup_join
from cellarbook.plans.purchases import enrich_wines, join_orders
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table

PRICED_LINES = Table(
    "priced_order_lines",
    "order_id bigint, customer_id bigint, order_date date, wine_id bigint, quantity int, "
    "price decimal(10,2), discount decimal(5,2), amount decimal(38,6), has_winery boolean, "
    "winery_name string, no_grape_weight bigint",
)


def compute_line_amounts(shop: Shop) -> DataFrame:
    """Compute the unrounded ``amount`` per line of a known wine; null if quantity or price is null."""
    lines = lookup_join(shop.order_line, shop.wine, "wine_id")
    amount = unrounded_amount(line_price_percent()).alias("amount")
    return lines.select("order_id", "wine_id", "quantity", "price", "discount", amount)


def build_priced_lines(shop: Shop) -> DataFrame:
    """Return one row per purchase with its customer, winery, unrounded amount and no-grape weight."""
    lines = join_orders(shop.order_line, shop.customer_order.drop("recorded_at"))
    purchases = lookup_join(lines, enrich_wines(shop), "wine_id")
    return purchases.withColumn(
        "amount", unrounded_amount(line_price_percent())
    ).select(*PRICED_LINES.columns)


def publish_priced_lines(store: Store, shop: Shop) -> Snapshot:
    """Overwrite the stored line-level table."""
    return store.write(PRICED_LINES.replace(build_priced_lines(shop)))
