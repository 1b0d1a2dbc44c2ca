"""Audit the existing catalogue against the cap.

A group can exceed the cap because its wines predate the rule, were written without validation, or
lost their exemption when a PDO was renamed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    when,
)

from cellarbook.functions.money import round_to_cents
from cellarbook.operators.joins import lookup_join
from cellarbook.operators.ordered import with_row_number
from cellarbook.plans.catalogue.cap import (
    DEFAULT_RULE,
    GROUP_KEY,
    CapRule,
    count_wines_by_group,
    with_pdo_name,
)
from cellarbook.plans.catalogue.changes import is_insert
from cellarbook.plans.purchases import with_sales
from cellarbook.sources.shop import Shop


def find_over_cap_groups(shop: Shop, rule: CapRule = DEFAULT_RULE) -> DataFrame:
    """Return the non-exempt groups whose wine count exceeds the cap."""
    over_cap_df = count_wines_by_group(shop.wine).filter(col("wine_count") > rule.limit)
    with_pdo_df = with_pdo_name(over_cap_df, shop.pdo)
    return with_pdo_df.filter(~rule.exempt()).select(
        *GROUP_KEY, "pdo_name", "wine_count"
    )


def compute_group_occupancy(
    shop: Shop, changes_df: DataFrame, rule: CapRule = DEFAULT_RULE
) -> DataFrame:
    """Return each group's wine count, free slots (null if exempt) and pending insert count."""
    pending_inserts_df = (
        changes_df.filter(is_insert())
        .dropna(subset=GROUP_KEY)
        .groupBy(*GROUP_KEY)
        .agg(count_distinct("seq").alias("pending_inserts"))
    )
    groups_df = (
        count_wines_by_group(shop.wine)
        .join(pending_inserts_df, GROUP_KEY, "full")
        .fillna(0)
    )
    free_slots = greatest(rule.limit - col("wine_count"), lit(0)).cast("int")
    return with_pdo_name(groups_df, shop.pdo).select(
        *GROUP_KEY,
        "pdo_name",
        rule.exempt().alias("exempt"),
        "wine_count",
        when(~rule.exempt(), free_slots).alias("free_slots"),
        "pending_inserts",
    )


def compute_limit_sensitivity(
    shop: Shop, limits: Iterable[int] = range(1, 11), rule: CapRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the impact of each candidate limit on the catalogue, with and without the exemption.

    ``frozen_wines`` counts all wines in over-cap groups, since none of them can be updated in place.
    """
    histogram_df = (
        with_pdo_name(count_wines_by_group(shop.wine), shop.pdo)
        .groupBy("wine_count", rule.exempt().alias("exempt"))
        .agg(count("*").alias("groups"))
    )
    # A zero-count placeholder row keeps every scenario in the result, even for an empty catalogue.
    placeholder_df = shop.wine.sparkSession.range(1).select(lit(0), lit(False), lit(0))
    scenarios_df = (
        histogram_df.union(placeholder_df)
        .withColumn("cap_limit", explode(lit(list(limits))))
        .withColumn("with_exemption", explode(lit([True, False])))
        .filter(~(col("with_exemption") & col("exempt")))
    )
    wine_count = col("wine_count")
    limit = col("cap_limit")
    group_count = col("groups")
    over_cap_count = when(wine_count > limit, group_count).otherwise(0)
    return scenarios_df.groupBy("cap_limit", "with_exemption").agg(
        F.sum(when(wine_count == limit, group_count).otherwise(0)).alias("full_groups"),
        F.sum(over_cap_count).alias("over_groups"),
        F.sum(over_cap_count * (wine_count - limit)).alias("excess_wines"),
        F.sum(over_cap_count * wine_count).alias("frozen_wines"),
    )


def find_excess_wines(shop: Shop, rule: CapRule = DEFAULT_RULE) -> DataFrame:
    """Return the wines to withdraw so that each over-cap group keeps its top wines by revenue."""
    over_cap_wines_df = lookup_join(
        shop.wine, find_over_cap_groups(shop, rule), GROUP_KEY, "left_semi"
    )
    sales_df = with_sales(over_cap_wines_df, shop).select(
        "wine_id", *GROUP_KEY, round_to_cents("amount").alias("revenue")
    )
    ranked_df = with_row_number(
        sales_df, GROUP_KEY, [desc("revenue"), "wine_id"], "group_rank"
    )
    excess_df = ranked_df.filter(col("group_rank") > rule.limit)
    return excess_df.select(*sales_df.columns, col("group_rank").cast("int"))
