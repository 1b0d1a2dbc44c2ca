"""Chain traversal and connected components, in a number of iterations logarithmic in path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from cellarbook.operators.joins import lookup_join
from cellarbook.sources.scratch import make_rolling_materializer

# Joins between materializations of the chain table. Three joins quadruple the distance per iteration.
JUMPS_PER_STEP = 3


def follow_chains(links_df: DataFrame) -> DataFrame:
    """Follow acyclic ``(node, next)`` links to the terminal node, where ``next`` is null.

    Returns ``(node, last, length)``: the terminal node and the number of nodes on the path, both ends
    included. Uses pointer jumping: each node repeatedly appends its successor's resolved path.
    """
    checkpoint = make_rolling_materializer()
    paths_df = checkpoint(
        links_df.select(
            "node", "next", col("node").alias("last"), lit(1).alias("length")
        )
    )
    while not (unresolved_df := paths_df.filter(isnotnull("next"))).isEmpty():
        successors_df = paths_df.select(
            col("node").alias("next"), struct("next", "last", "length").alias("onward")
        )
        for _ in range(JUMPS_PER_STEP):
            unresolved_df = lookup_join(
                unresolved_df, successors_df, "next", "left"
            ).selectExpr(
                "node",
                "onward.next",
                "coalesce(onward.last, last) as last",
                "length + coalesce(onward.length, 0) as length",
            )
        paths_df = checkpoint(
            paths_df.filter(isnull("next")).unionByName(unresolved_df)
        )
    return paths_df.drop("next")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the nodes of undirected edges ``(a, b)``, where ``a != b``.

    Each component is labelled with its minimum node. Large-star and small-star steps alternate until
    each component is a star centred on that node (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The number of edges never grows.
    """
    checkpoint = make_rolling_materializer()
    directed_df = checkpoint(
        edges_df.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("neighbor")
        )
    )
    while not _is_star_forest(directed_df):
        directed_df = checkpoint(_small_star(_large_star(directed_df)))
    roots_df = directed_df.select("neighbor").distinct().select("neighbor", "neighbor")
    return directed_df.union(roots_df).toDF("node", "component")


def _large_star(directed_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbor_df = (
        directed_df.groupBy("node").agg(F.min("neighbor")).toDF("neighbor", "lowest")
    )
    joined_df = lookup_join(directed_df, min_neighbor_df, "neighbor", "left")
    return joined_df.select("node", coalesce("lowest", "neighbor").alias("neighbor"))


def _small_star(directed_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum among them."""
    min_neighbor_df = directed_df.groupBy("node").agg(F.min("neighbor").alias("lowest"))
    endpoint = when(col("neighbor") == col("lowest"), col("node")).otherwise(
        col("neighbor")
    )
    rewired_df = lookup_join(directed_df, min_neighbor_df, "node").select(
        endpoint, "lowest"
    )
    return rewired_df.toDF("node", "neighbor").distinct()


def _is_star_forest(directed_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = directed_df.selectExpr(
        "stack(2, node, true, neighbor, false) as (node, is_upper)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.max("is_upper") & (count("*") > 1)).alias("inner")
    )
    return nodes_df.filter(col("inner")).isEmpty()
