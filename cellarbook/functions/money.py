"""Exact money arithmetic.

An order line's amount is ``quantity * price * (1 - discount / 100)``. The price is the same on
every line of a wine, so it is factored out: each line is expressed as a percentage of the unit
price (two bottles at 10% off are 180), which can be summed per wine before multiplying by the
price. Every step uses decimal arithmetic, so no precision is lost.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

UNROUNDED_MONEY_TYPE = "decimal(38,6)"
MONEY_TYPE = "decimal(38,2)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero in a decimal column, preserving its precision and scale."""
    return coalesce(value, lit(Decimal(0)))


def line_price_percent() -> Column:
    """Return the line amount as a percentage of the unit price. Discounts are not range-checked."""
    return col("quantity") * (lit(Decimal(100)) - coalesce_zero("discount"))


def unrounded_amount(
    price_percent: Column | str = "percents", price: str = "price"
) -> Column:
    """Convert a percentage of the unit price to an unrounded amount; null if either is null."""
    percent_col = (
        col(price_percent) if isinstance(price_percent, str) else price_percent
    )
    return (percent_col * col(price) * lit(Decimal("0.01"))).cast(UNROUNDED_MONEY_TYPE)


def round_to_cents(value: Column | str) -> Column:
    """Round to cents, half away from zero. Null becomes 0.00."""
    return coalesce_zero(value).cast(MONEY_TYPE)


def total(value: Column | str) -> Column:
    """Sum the values exactly, then round to cents. Return 0.00 if there are no non-null values."""
    return round_to_cents(F.sum(value))
