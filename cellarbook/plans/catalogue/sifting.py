"""Prefilter that shrinks a large feed by resolving transactions whose verdicts are already certain.

Most verdicts do not depend on the outcome of earlier slices. A wine keeps its stored state until a
change references it. A group's size has a lower bound (all referenced wines leave it) and an upper
bound (all changes targeting it succeed). A *pass* runs all slices in parallel within these bounds
and resolves each transaction whose outcome is the same either way. The rest stay *unresolved*.

Each pass reads only the previous pass's output: the unresolved changes, the wines they may
reference, and the group size deltas of resolved changes. Its bounds are tighter, and adjacent slices
are merged, becoming the *parts* of one slice. The first slice has exact state, so a pass over a
single slice is always the last.

An unresolved change's ``cap`` is reduced by the number of wines known to be in its group when it
runs. The unresolved changes therefore form a standalone feed in which every group starts at zero.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    stack,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cellarbook.operators.ordered import SLICE_COLUMN
from cellarbook.plans.catalogue.cap import GROUP_KEY
from cellarbook.plans.catalogue.changes import is_update
from cellarbook.plans.catalogue.slice_task import (
    UNRESOLVED_CHANGE_SCHEMA,
    PREFILTER_SCHEMA,
    prefilter_slice,
)
from cellarbook.session import distribute_package
from cellarbook.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Stop prefiltering when a pass leaves more than this fraction unresolved, as a long dependency chain
# does. This bounds the total work of all passes to four times the feed size.
MAX_UNRESOLVED_RATIO = 0.75

_WINE_COLUMNS = ["wine_id", *GROUP_KEY]
_PART_KEY = [SLICE_COLUMN, "part"]


@dataclass(frozen=True)
class UnresolvedFeed:
    """``size`` unresolved changes in ``slices`` slices, with the ``wines`` that exist beforehand.

    ``gains`` holds each ``part``'s group size deltas, which the caps do not yet account for.
    """

    changes: DataFrame
    wines: DataFrame
    gains: DataFrame
    size: int
    slices: int

    @classmethod
    def of(
        cls,
        changes: DataFrame,
        wines: DataFrame,
        group_sizes: DataFrame,
        size: int,
        slices: int,
    ) -> UnresolvedFeed:
        """Wrap a full feed, treating the stored ``group_sizes`` as deltas before the first slice."""
        sequenced = changes.filter(isnotnull("seq")).withColumn(
            "part", col(SLICE_COLUMN)
        )
        return cls(
            sequenced,
            wines,
            group_sizes.withColumns(dict.fromkeys(_PART_KEY, lit(-1))),
            size,
            slices,
        )

    def standalone_changes(self) -> DataFrame:
        """Return the changes with their caps adjusted for ``gains``."""
        group_state = _build_group_state(self, _build_wine_state(self)).select(
            "part", *GROUP_KEY, "size"
        )
        with_size = self.changes.join(group_state, ["part", *GROUP_KEY], "left")
        return with_size.withColumn("cap", col("cap") - col("size")).drop(
            "part", "size"
        )


def prefilter_changes(
    feed: UnresolvedFeed, changes_per_slice: int
) -> tuple[DataFrame, DataFrame, UnresolvedFeed]:
    """Return the resolved verdicts, their group size deltas, and the remaining unresolved feed."""
    passes = []
    while True:
        logger.info("replay: sifting %d changes in %d slices", feed.size, feed.slices)
        passes.append(materialize(_run_prefilter_pass(feed)))
        previous_feed = feed
        feed = _build_unresolved_feed(passes[-1], feed.slices, changes_per_slice)
        if not 0 < feed.size <= MAX_UNRESOLVED_RATIO * previous_feed.size:
            break
    combined = reduce(DataFrame.union, passes)
    verdicts = combined.filter(isnotnull("verdict")).select(
        "entry", "verdict", "written"
    )
    return verdicts, combined.filter(isnotnull("gain")).select(*GROUP_KEY, "gain"), feed


def _run_prefilter_pass(feed: UnresolvedFeed) -> DataFrame:
    """Run all slices, assigned round-robin to at most the number of shuffle partitions."""
    spark = feed.changes.sparkSession
    wines = _build_wine_state(feed)
    task_input = feed.changes.select(*_PART_KEY, *UNRESOLVED_CHANGE_SCHEMA.names)
    for state in (wines, _build_group_state(feed, wines)):
        task_input = task_input.unionByName(state, allowMissingColumns=True)

    # The ``typing.Iterator`` type hints tell Spark to pass each slice as a stream of record batches.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from prefilter_slice(batches)

    distribute_package(spark)
    num_partitions = min(
        feed.slices, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    by_slice = task_input.repartitionById(num_partitions, SLICE_COLUMN).groupBy(
        SLICE_COLUMN
    )
    return by_slice.applyInArrow(run, from_arrow_schema(PREFILTER_SCHEMA))


def _build_wine_state(feed: UnresolvedFeed) -> DataFrame:
    """Return each referenced wine with its group, assigned to the first slice that references it.

    Later slices cannot be certain of its state. A wine is ``steady`` if it has only one change and
    stays in its group regardless of that change's verdict.
    """
    changes_wine_id = is_update() & ~col("old_wine_id").eqNullSafe(col("wine_id"))
    vacated = when(changes_wine_id, col("old_wine_id")), lit(None), lit(None)
    id_events = stack(lit(2), *_WINE_COLUMNS, *vacated).alias(*_WINE_COLUMNS)
    wine_refs = (
        feed.changes.filter(isnull("foregone"))
        .select(SLICE_COLUMN, id_events)
        .dropna(subset="wine_id")
    )
    stored = feed.wines.withColumn("stored", lit(True))
    wines = (
        wine_refs.unionByName(stored, allowMissingColumns=True)
        .groupBy("wine_id")
        .agg(
            F.min(SLICE_COLUMN).alias(SLICE_COLUMN),
            *[max_by(name, "stored").alias(name) for name in GROUP_KEY],
            *[max_by(name, SLICE_COLUMN).alias(f"new_{name}") for name in GROUP_KEY],
            isnotnull(F.max("stored")).alias("present"),
            (count(SLICE_COLUMN) > 1).alias("named_again"),
        )
    )
    stays_in_group = "new_vintage <=> vintage and new_pdo_id <=> pdo_id and present and not named_again"
    return wines.filter(isnotnull(SLICE_COLUMN)).select(
        SLICE_COLUMN,
        *_WINE_COLUMNS,
        "present",
        "named_again",
        expr(stays_in_group).alias("steady"),
    )


def _build_group_state(feed: UnresolvedFeed, wines: DataFrame) -> DataFrame:
    """Compute size bounds for each part and cap-checked group: the ``size`` resolved by earlier
    parts, and how many wines the group ``may_lose`` or ``may_gain`` in earlier slices.

    Window partitions hold at most two rows per part, even for hot groups.
    """
    target_groups = feed.changes.filter(isnull("foregone")).selectExpr(
        *_PART_KEY, *GROUP_KEY, "cap is not null as checked", "1 as arrivals"
    )
    # A ``steady`` wine's change adds nothing to its group, so subtract it from ``arrivals``.
    current_groups = wines.selectExpr(
        SLICE_COLUMN, *GROUP_KEY, "-int(steady) as arrivals", "int(not steady) as exits"
    )
    combined = target_groups
    for source in (current_groups, feed.gains):
        combined = combined.unionByName(source, allowMissingColumns=True)
    totals = [F.sum(name).alias(name) for name in ("gain", "arrivals", "exits")]
    grouped = combined.dropna(subset=GROUP_KEY).groupBy(*_PART_KEY, *GROUP_KEY)

    group_window = Window.partitionBy(*GROUP_KEY)
    preceding_parts = group_window.orderBy(*_PART_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_slices = group_window.orderBy(SLICE_COLUMN).rangeBetween(
        Window.unboundedPreceding, -1
    )
    group_state = grouped.agg(bool_or("checked").alias("checked"), *totals).select(
        *_PART_KEY,
        *GROUP_KEY,
        "checked",
        zeroifnull(F.sum("gain").over(preceding_parts)).alias("size"),
        zeroifnull(F.sum("exits").over(preceding_slices)).alias("may_lose"),
        zeroifnull(F.sum("arrivals").over(preceding_slices)).alias("may_gain"),
    )
    return group_state.filter("checked").drop("checked")


def _build_unresolved_feed(
    pass_output: DataFrame, num_parts: int, changes_per_slice: int
) -> UnresolvedFeed:
    """Build the feed a pass left unresolved, merging adjacent slices up to ``changes_per_slice``."""
    is_unresolved = isnotnull("seq")
    counts_by_part = dict(
        pass_output.filter(is_unresolved).groupBy("part").count().collect()
    )
    slice_ids, slice_id, slice_size = [], 0, 0
    for part_size in (counts_by_part.get(part, 0) for part in range(num_parts)):
        if slice_size and part_size and slice_size + part_size > changes_per_slice:
            slice_id, slice_size = slice_id + 1, 0
        slice_ids.append(str(slice_id))
        slice_size += part_size

    resliced = pass_output.withColumn(
        SLICE_COLUMN, expr(f"array({', '.join(slice_ids)})[part]")
    )
    return UnresolvedFeed(
        changes=resliced.filter(is_unresolved).select(
            *_PART_KEY, *UNRESOLVED_CHANGE_SCHEMA.names
        ),
        wines=resliced.filter(~is_unresolved & isnotnull("wine_id")).select(
            _WINE_COLUMNS
        ),
        gains=resliced.filter(isnotnull("gain")).select(*_PART_KEY, *GROUP_KEY, "gain"),
        size=sum(counts_by_part.values()),
        slices=slice_id + 1,
    )
