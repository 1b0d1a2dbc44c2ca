"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from cellarbook.functions.money import total
from cellarbook.operators.joins import lookup_join
from cellarbook.plans.purchases import (
    filter_dated_orders,
    filter_known_customers,
    order_year,
    get_weighted_purchases,
    get_wines_with_winery,
)
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table

BUYER_SKETCHES = Table(
    "buyer_sketches", "winery_id bigint, order_year int, sketch binary"
)

# 2^13 HyperLogLog registers give a standard error of about 1.2% in at most 8 KB.
BUYER_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Tracking this many wines gives 2^17 counters and an error under 0.003% of all order lines.
MAX_TRACKED_WINES = 98_000

# Fan-in of the tree aggregation: the number of sketches one task merges at each level.
SKETCHES_PER_MERGE = 64


def publish_buyer_sketches(store: Store, shop: Shop) -> Snapshot:
    """Store a HyperLogLog sketch of the buyers per winery and year."""
    sketches = (
        get_weighted_purchases(filter_dated_orders(shop), get_wines_with_winery(shop))
        .filter(isnotnull("customer_id"))
        .groupBy("winery_id", order_year())
        .agg(hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("sketch"))
    )
    return store.write(BUYER_SKETCHES.replace(sketches))


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per winery and year. Rows with a null year cover all years."""
    buyer_estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers")
    grouping_sets = [["winery_id", "order_year"], ["winery_id"]]
    return sketches.groupingSets(grouping_sets, "winery_id", "order_year").agg(
        buyer_estimate
    )


def estimate_spend_quantiles(
    shop: Shop, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of yearly spend among the customers with a purchase in that year."""
    yearly_spend = (
        get_weighted_purchases(filter_dated_orders(shop))
        .groupBy("customer_id", order_year())
        .agg(total("amount").alias("spend"))
    )
    spend_values = materialize(
        filter_known_customers(yearly_spend, shop).drop("customer_id")
    )

    # The sketch operates on doubles, so join its results back to recover the exact decimal amounts.
    spend_as_double = col("spend").cast("double")
    probabilities = [percentile / 100 for percentile in percentiles]
    approx_quantiles = (
        spend_values.groupBy("order_year")
        .agg(
            count("*").alias("customers"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx(spend_as_double, probabilities, QUANTILE_ACCURACY).alias(
                "rough"
            ),
        )
        .select("order_year", "customers", inline(arrays_zip("percentile", "rough")))
    )
    return (
        lookup_join(
            spend_values.withColumn("rough", spend_as_double),
            approx_quantiles,
            ["order_year", "rough"],
        )
        .groupBy("order_year", "percentile", "customers")
        .agg(F.min("spend").alias("spend"))
    )


def find_most_ordered_wines(shop: Shop, top_n: int = 50) -> DataFrame:
    """Return the top wines by order line count, counting candidates from a frequent-items sketch.

    The sketch only returns wines whose frequency exceeds its error bound. The rest are too rare to
    distinguish, so a hash-based sample of them is also counted to fill the remaining ranks.
    """
    ids = shop.order_line.select("wine_id").dropna()
    fallback_ids = ids.groupBy(pmod(F.hash("wine_id"), lit(4 * top_n))).agg(
        F.min("wine_id")
    )
    candidates = (
        _find_frequent_wines(ids, top_n)
        .union(fallback_ids.select("min(wine_id)"))
        .distinct()
    )
    candidates = broadcast(
        materialize(candidates).withColumn("candidate", col("wine_id"))
    )

    line_counts = ids.join(candidates, "wine_id", "left").groupBy("candidate").count()
    sort_key = when(isnotnull("candidate"), struct(-col("count"), "candidate", "count"))
    summary = line_counts.agg(
        F.slice(array_sort(collect_list(sort_key)), 1, top_n).alias("top"),
        F.sum("count").alias("total_lines"),
    )
    return summary.select(posexplode("top"), "total_lines").selectExpr(
        "pos + 1 as wine_rank",
        "col.candidate as wine_id",
        "col.count as estimated_lines",
        "total_lines",
    )


def _find_frequent_wines(ids: DataFrame, top_n: int) -> DataFrame:
    """Return up to ``top_n`` frequent wines, merging at most ``SKETCHES_PER_MERGE`` sketches per task."""
    parent_branch = expr(f"branch div {SKETCHES_PER_MERGE}").alias("branch")
    sketches = (
        ids.withColumn("branch", spark_partition_id())
        .groupBy(parent_branch)
        .agg(expr(f"approx_top_k_accumulate(wine_id, {MAX_TRACKED_WINES}) as sketch"))
    )
    num_partitions = ids.rdd.getNumPartitions()
    partitions_per_sketch = SKETCHES_PER_MERGE
    while partitions_per_sketch < num_partitions:
        combined_sketch = expr(
            f"approx_top_k_combine(sketch, {MAX_TRACKED_WINES}) as sketch"
        )
        sketches = sketches.groupBy(parent_branch).agg(combined_sketch)
        partitions_per_sketch = partitions_per_sketch * SKETCHES_PER_MERGE
    return sketches.selectExpr(
        f"explode(approx_top_k_estimate(sketch, {top_n}).item) as wine_id"
    )
