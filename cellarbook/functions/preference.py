"""Ranking expressions for selecting the favourite wine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, isnull, struct, unix_date, when


def preference_sort_key(*extra_cols: str, collation: str | None = None) -> Column:
    """Build a struct sort key whose minimum identifies the favourite wine.

    Wines are ordered by ``purchases`` descending, ``latest_order`` descending (nulls first, so a
    wine with only undated orders wins the tie), ``wine_name`` with nulls last, then ``wine_id``.
    Names compare by code point unless a Spark ``collation`` such as ``"es"`` is given.

    A single struct lets ``min`` select the favourite with map-side aggregation, whereas a window
    would shuffle all wines of a large account to one task. ``extra_cols`` are appended to the key.
    """
    name_col = collate("wine_name", collation) if collation else col("wine_name")
    return struct(
        (-col("purchases")).alias("by_count"),
        (-unix_date("latest_order")).alias("by_date"),
        isnull("wine_name").alias("unnamed"),
        name_col.alias("wine_name"),
        "wine_id",
        *extra_cols,
    )


def favorite_wine_key(*extra_cols: str, collation: str | None = None) -> Column:
    """Aggregate to the sort key of the top-ranked wine with ``has_winery``, or null if none."""
    return F.min(
        when(col("has_winery"), preference_sort_key(*extra_cols, collation=collation))
    )
