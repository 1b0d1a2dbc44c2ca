"""Ranks and running aggregates over groups that are too large for one task.

A window function sends each group, or the whole table if unpartitioned, to a single task. These
operators split the sorted rows of each large group into *slices* of bounded size. The window runs
within each slice, and the aggregate of the group's preceding slices is joined in from a table with
one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cellarbook.operators.joins import join_null_safe, lookup_join
from cellarbook.sources.scratch import materialize

SLICE_COLUMN = "slice"

# Session config key for the maximum rows of one sequence that a task processes as a single slice.
SLICE_ROWS_SETTING = "spark.cellarbook.sliceRows"
DEFAULT_SLICE_ROWS = 200_000

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """A decomposable aggregate and the function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that is 0 over an empty frame."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum. Over a struct that starts with the sort key, it acts as ``lag``."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def get_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def assign_slices(
    df: DataFrame, order_by: SortOrder, n_partitions: int | None = None
) -> DataFrame:
    """Add a ``slice`` id that is non-decreasing along ``order_by``, which must have no ties.

    Rows are range-partitioned into ``n_partitions`` (by default, per the shuffle settings), and each
    partition is split into slices by row count. Range boundaries are sampled, so the result is
    materialized to give all consumers the same slices.
    """
    partitioned_df = (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions
        else df.repartitionByRange(*order_by)
    )
    # monotonically_increasing_id is the partition id followed by 33 bits for the row's position in it.
    base_id = shiftleft(spark_partition_id().cast("bigint"), 33)
    position = monotonically_increasing_id() - base_id
    slice_id = base_id + floor(position / get_slice_rows(df.sparkSession))
    return materialize(
        partitioned_df.sortWithinPartitions(*order_by).withColumn(
            SLICE_COLUMN, slice_id
        )
    )


def slice_large_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Split groups that exceed the slice size. Other rows are not shuffled and get a null ``slice``."""
    if not group_cols:
        return assign_slices(df, order_by)
    keyed_df = materialize(df).withColumn("_group", struct(*group_cols))
    large_groups_df = (
        keyed_df.groupBy("_group")
        .count()
        .filter(col("count") > get_slice_rows(df.sparkSession))
    )
    # Few groups can be this large. Without the broadcast hint, Spark shuffles all rows for both joins.
    large_groups_df = broadcast(materialize(large_groups_df))
    if large_groups_df.isEmpty():
        return keyed_df.drop("_group").withColumn(
            SLICE_COLUMN, lit(None).cast("bigint")
        )
    unsliced_df, to_slice_df = (
        lookup_join(keyed_df, large_groups_df, "_group", how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return unsliced_df.unionByName(
        assign_slices(to_slice_df, [*group_cols, *order_by]), allowMissingColumns=True
    )


def with_preceding_aggregates(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the strictly preceding rows of each row's group.

    ``sliced_df`` must come from ``slice_large_groups``, and may have been filtered since.
    """
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    slice_window = preceding_frame.partitionBy(SLICE_COLUMN, *group_cols).orderBy(
        *order_by
    )
    # This window sees at most one row per slice.
    cross_slice_window = preceding_frame.partitionBy(
        *(group_cols or [isnull(SLICE_COLUMN)])
    ).orderBy(SLICE_COLUMN)

    carry_cols = {name: f"_carried_{name}" for name in aggregates}
    slice_rows_df = sliced_df.filter(isnotnull(SLICE_COLUMN))
    subtotals_df = slice_rows_df.groupBy(SLICE_COLUMN, *group_cols).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    carry_df = subtotals_df.select(
        SLICE_COLUMN,
        *group_cols,
        *[
            agg.aggregate(col(name)).over(cross_slice_window).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ],
    )

    running_values = {
        name: agg.merge(
            col(carry_cols[name]), agg.aggregate(agg.value).over(slice_window)
        )
        for name, agg in aggregates.items()
    }
    joined_df = join_null_safe(
        sliced_df, broadcast(carry_df), [SLICE_COLUMN, *group_cols], "left"
    )
    return joined_df.withColumns(running_values).drop(*carry_cols.values())


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties."""
    sliced_df = slice_large_groups(df, group_cols, order_by)
    numbered_df = with_preceding_aggregates(
        sliced_df, group_cols, order_by, **{output_col: running_sum(lit(1))}
    )
    return numbered_df.withColumn(output_col, col(output_col) + 1).drop(SLICE_COLUMN)


def with_descending_rank(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Rank all rows by the non-null ``value_col``, descending. ``key_col`` must be unique.

    Adds ``rank``, which ties share, and ``cumulative``, the sum of all greater or equal values.
    """
    sliced_df = slice_large_groups(df, [], [desc(value_col), key_col])
    value_totals_df = sliced_df.groupBy(value_col).agg(
        F.min(SLICE_COLUMN).alias(SLICE_COLUMN),
        count("*").alias("ties"),
        F.sum(value_col).alias("level_sum"),
    )
    ranked_df = with_preceding_aggregates(
        value_totals_df,
        [],
        [desc(value_col)],
        rows_above=running_sum(col("ties")),
        sum_above=running_sum(col("level_sum")),
    ).select(
        value_col,
        (col("rows_above") + 1).alias("rank"),
        (col("sum_above") + col("level_sum")).alias("cumulative"),
    )
    return lookup_join(sliced_df.drop(SLICE_COLUMN), ranked_df, value_col)
