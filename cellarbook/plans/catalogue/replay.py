"""Parallel replay of an ordered feed of inserts and updates, equivalent to serial execution.

Each verdict depends on all earlier ones: a rejected move frees no slot, and a rolled-back insert
leaves later updates with no matching wine. Window functions cannot express this, and batches link
so many groups that the feed cannot be split into independent partitions either. The replay
therefore uses speculative execution:

1. The feed is split at transaction boundaries into slices of bounded size. This spreads a hot wine
   or group across all slices. A transaction larger than a slice is split into several *pieces*.
2. All slices run in parallel. Each emits a *state row* for every wine and group it references,
   recording its effect on that key and the start states for which its verdicts are valid.
3. A window over the state rows derives each slice's start state from the preceding slices. Slices
   whose verdicts are invalid for that state are stale and are rerun, until none remain.

The first slice is correct immediately, and any other is correct once it has run after all its
predecessors became correct. The result is therefore exact after at most one iteration per slice.
In practice it converges quickly, and a single chain of corrections reruns one slice at a time.

However, one wrong start state reruns an entire slice, and more slices take more iterations to
converge. A large feed is therefore first reduced by the prefilter in ``sifting``, at linear cost.
Only the changes it leaves unresolved, such as a long dependency chain, are replayed iteratively.

Iterations process only the ids and flags that determine a verdict. Names, whose length is
unbounded, and all other values stay in the feed and are joined to the verdicts once they are final.

Capped changes awaiting a retry are not linked by batches, so they can be partitioned into
independent *dependency groups* (the ``circle`` column). A single task runs all retry passes of a
dependency group. Only a dependency group larger than a slice is replayed iteratively, pass by pass.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial, reduce
from itertools import count
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cellarbook.operators.graphs import connected_components
from cellarbook.operators.joins import lookup_join
from cellarbook.operators.ordered import SLICE_COLUMN, get_slice_rows
from cellarbook.plans.catalogue.cap import (
    DEFAULT_RULE,
    GROUP_KEY,
    CapRule,
    is_pdo_name_too_long,
    with_pdo_name,
)
from cellarbook.plans.catalogue.changes import (
    BAD_ID,
    BAD_OP,
    CAPPED,
    FAILURE_VERDICTS,
    NAME_TOO_LONG,
    NO_MATCH,
    WINE,
    is_insert,
    is_id_change,
    is_update,
)
from cellarbook.plans.catalogue.shelves import Catalogue, StoredCatalogue
from cellarbook.plans.catalogue.sifting import UnresolvedFeed, prefilter_changes
from cellarbook.plans.catalogue.slice_task import CHUNK_ROWS, run_retries, run_slice
from cellarbook.session import distribute_package
from cellarbook.sources.scratch import materialize, make_rolling_materializer

logger = logging.getLogger(__name__)

# Even a small feed is split into this many slices. More would only cause extra reruns.
MIN_SLICES = 3

# Each change adds about two state rows, which a task holds as Python objects, so these slices are
# kept smaller than those used for window functions.
MAX_SLICE_CHANGES = 100_000

# Feeds up to this size skip the prefilter: they have few slices and so need few iterations.
MAX_UNSIFTED_CHANGES = MAX_SLICE_CHANGES

_STATE_KEY = ["wine_id", *GROUP_KEY]
_PLACEMENT_TYPE = "struct<present: boolean, vintage: int, pdo_id: bigint>"
_ABSENT_PLACEMENT = f"cast(struct(false, null, null) as {_PLACEMENT_TYPE})"
_PRESENT_PLACEMENT = f"cast(struct(true, vintage, pdo_id) as {_PLACEMENT_TYPE})"

# Change columns read by the task, in addition to ``op``.
_TASK_INPUT_COLUMNS = [
    "seq",
    "transaction",
    "old_wine_id",
    *_STATE_KEY,
    "cap",
    "long_name",
    "foregone",
]

# Columns populated by the task; see ``slice_task``.
_TASK_OUTPUT_TYPES = {
    "verdict": "string",
    "written": "boolean",
    "new_place": _PLACEMENT_TYPE,
    "gain": "bigint",
    "min_size": "bigint",
    "max_size": "bigint",
}


class TransactionMode(Enum):
    """How changes are grouped into transactions, and when those commit or roll back."""

    STATEMENTS = auto()
    """Each change is its own transaction."""

    RETRIED_STATEMENTS = auto()
    """Like ``STATEMENTS``, but capped changes are retried until a pass applies nothing."""

    BATCHES = auto()
    """Each batch is atomic: one failing change rolls back the whole batch."""

    DRY_RUN = auto()
    """Each batch runs cap and id checks in isolation on the stored catalogue, then rolls back."""


@dataclass(frozen=True)
class ReplayResult:
    """The per-change outcomes and group size deltas of a replay.

    ``outcomes`` holds the changes with their ``pdo_name``, latest ``verdict``, the ``attempt`` that
    produced it, and a ``written`` flag (applied and not rolled back). Verdicts after a transaction's
    first failure are undefined. ``gains`` holds deltas that sum to each group's net size change.
    """

    outcomes: DataFrame
    gains: DataFrame

    def net_effect(self) -> DataFrame:
        """Return the latest row written per wine id; ``present`` is false if the id was vacated."""
        value_columns = [name for name in WINE.columns if name != "wine_id"]
        id_events = stack(lit(2), _vacated_wine_id(), lit(False), "wine_id", lit(True))
        latest_row = F.max(
            struct("attempt", "transaction", "seq", "present", *value_columns)
        )
        return (
            self.outcomes.filter("written")
            .select("*", id_events.alias("id", "present"))
            .dropna(subset=["id"])
            .groupBy(col("id").alias("wine_id"))
            .agg(latest_row.alias("last"))
            .select(
                "wine_id", *[f"last.{name}" for name in value_columns], "last.present"
            )
        )


def replay(
    catalogue: Catalogue | StoredCatalogue,
    pdo: DataFrame,
    changes: DataFrame,
    mode: TransactionMode,
    rule: CapRule = DEFAULT_RULE,
) -> ReplayResult:
    """Replay deduplicated changes against a catalogue, ordered by transaction and then ``seq``."""
    size = changes.count()
    feed, layout = _slice_feed(_prepare_changes(changes, pdo, mode, rule), size)
    wine_ids = feed.select(
        explode(array(_vacated_wine_id(), "wine_id")).alias("wine_id")
    ).dropna()
    wines = catalogue.wines(wine_ids.distinct()).selectExpr(
        "wine_id", f"{_PRESENT_PLACEMENT} as new_place"
    )
    group_sizes = catalogue.sizes(feed.filter(isnotnull("cap"))).toDF(
        *GROUP_KEY, "gain"
    )
    start = wines.unionByName(group_sizes, allowMissingColumns=True)

    keep = mode is not TransactionMode.DRY_RUN
    start = materialize(start) if keep or layout.has_pieces else start
    # The prefilter needs each transaction in one task, and keeps no state for retries to start from.
    can_prefilter = (
        mode in (TransactionMode.STATEMENTS, TransactionMode.BATCHES)
        and not layout.has_pieces
    )
    if can_prefilter and size > MAX_UNSIFTED_CHANGES:
        return _replay_with_prefilter(feed, start, size, layout)
    evaluated, state = _replay_until_converged(
        feed, _build_speculative_state(feed, renumbered=keep), start, layout, keep
    )
    evaluated = evaluated.withColumn("attempt", lit(1))
    passes = [(evaluated, state)]
    if (
        mode is TransactionMode.RETRIED_STATEMENTS
        and not evaluated.filter("written").isEmpty()
    ):
        capped = evaluated.filter(col("verdict") == CAPPED).select(feed.columns)
        retries = _run_retry_passes(capped, _build_next_state(state, start), layout)
        passes = [(evaluated.filter(col("verdict") != CAPPED), state), *retries]
    outcomes = [
        rows.select(*feed.columns, "verdict", "written", "attempt")
        for rows, _ in passes
    ]
    size_deltas = [
        state.filter("gain != 0").select(*GROUP_KEY, "gain") for _, state in passes
    ]
    return ReplayResult(
        reduce(DataFrame.union, outcomes), reduce(DataFrame.union, size_deltas)
    )


def _replay_with_prefilter(
    feed: DataFrame, start: DataFrame, size: int, layout: _SliceLayout
) -> ReplayResult:
    """Prefilter a large feed, then iteratively replay the changes that remain unresolved."""
    wines = (
        start.filter(isnotnull("wine_id"))
        .select("wine_id", "new_place.*")
        .select(_STATE_KEY)
    )
    group_sizes = start.filter(isnull("wine_id")).select(*GROUP_KEY, "gain")
    full_feed = UnresolvedFeed.of(
        _select_task_columns(feed), wines, group_sizes, size, layout.limit
    )
    verdicts, size_deltas, unresolved = prefilter_changes(
        full_feed, _get_changes_per_slice(feed)
    )
    if unresolved.size:
        remaining = materialize(unresolved.standalone_changes()).selectExpr(
            "*", "bigint(null) as split"
        )
        start = unresolved.wines.selectExpr(
            "wine_id", f"{_PRESENT_PLACEMENT} as new_place", "bigint(null) as gain"
        )
        speculative_state = _build_speculative_state(remaining, renumbered=True)
        evaluated, state = _replay_until_converged(
            remaining,
            speculative_state,
            start,
            _SliceLayout(unresolved.slices, False),
            keep=True,
        )
        verdicts = verdicts.union(evaluated.select(verdicts.columns))
        size_deltas = size_deltas.union(
            state.filter("gain != 0").select(size_deltas.columns)
        )
    return ReplayResult(
        _join_verdicts(feed, verdicts).withColumn("attempt", lit(1)), size_deltas
    )


def _run_retry_passes(
    capped: DataFrame, start: DataFrame, layout: _SliceLayout
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Retry capped changes, yielding subsets of the final outcomes with the state they modify."""
    size = capped.count()
    changes_per_slice = _get_changes_per_slice(capped)
    materialize_next = make_rolling_materializer()
    if not size:
        return
    referenced_nodes = _build_speculative_state(capped, renumbered=False).select(
        _state_node_id()
    )
    start = materialize(
        lookup_join(
            start.select("*", _state_node_id()), referenced_nodes, "node", "left_semi"
        ).drop("node")
    )
    labelled = materialize(_with_dependency_group(capped, start))
    dependency_group_sizes = labelled.groupBy("circle").count()
    oversized_ids = [
        row.circle
        for row in dependency_group_sizes.filter(
            col("count") > changes_per_slice
        ).collect()
    ]

    retry_layout = _SliceLayout(
        max(MIN_SLICES, math.ceil(size / changes_per_slice)), has_pieces=False
    )
    slice_id = pmod(F.hash("circle"), lit(retry_layout.limit))
    feed = labelled.filter(~col("circle").isin(oversized_ids))
    feed = feed.withColumn(SLICE_COLUMN, slice_id)
    state = _with_start_state(
        _build_speculative_state(feed, renumbered=False),
        start,
        retry_layout,
        lit(False),
    )
    pending = _select_task_columns(feed, "circle").withColumn("attempt", lit(1))
    task_output = materialize(
        _run_due_slices(pending, state, set(range(retry_layout.limit)), run_retries)
    )
    yield _join_verdicts(feed, task_output, "attempt"), task_output.filter(
        "seq is null"
    )

    feed = labelled.filter(col("circle").isin(oversized_ids)).drop("circle")
    for attempt in count(2) if oversized_ids else ():
        evaluated, state = _replay_until_converged(
            feed, _build_speculative_state(feed, renumbered=False), start, layout, True
        )
        evaluated = evaluated.withColumn("attempt", lit(attempt))
        if evaluated.filter("written").isEmpty():
            yield evaluated, state
            return
        yield evaluated.filter(col("verdict") != CAPPED), state
        feed = evaluated.filter(col("verdict") == CAPPED).select(feed.columns)
        start = materialize_next(_build_next_state(state, start))


def _state_node_id() -> Column:
    """Hash the state key to a node id. A collision is harmless: it merges two dependency groups."""
    return xxhash64(*_STATE_KEY).alias("node")


def _with_dependency_group(capped: DataFrame, start: DataFrame) -> DataFrame:
    """Add a dependency group id (``circle``) shared by changes that can affect each other's verdict.

    Dependency groups are connected components. A change links the wines it references to its target
    group, and a wine is linked to its current group if any change is waiting for a slot there.
    """
    with_target = capped.withColumn("node", xxhash64(*GROUP_KEY))
    wine_refs = with_target.select(
        "node", explode(array(_vacated_wine_id(), "wine_id")).alias("wine_id")
    )
    current_group = xxhash64(*[f"new_place.{name}" for name in GROUP_KEY]).alias("node")
    memberships = start.filter("new_place.present").select(current_group, "wine_id")
    wine_groups = wine_refs.unionByName(
        lookup_join(
            memberships, with_target.select("node").distinct(), "node", "left_semi"
        )
    )
    anchors = wine_groups.groupBy("wine_id").agg(F.min("node").alias("anchor"))
    edges = (
        lookup_join(wine_groups, anchors, "wine_id")
        .filter("node != anchor")
        .select("node", "anchor")
    )
    labelled = lookup_join(
        with_target,
        connected_components(edges.toDF("a", "b").distinct()),
        "node",
        "left",
    )
    return labelled.select(
        *capped.columns, coalesce("component", "node").alias("circle")
    )


def _vacated_wine_id() -> Column:
    return when(is_update(), col("old_wine_id"))


def _prepare_changes(
    changes: DataFrame, pdo: DataFrame, mode: TransactionMode, rule: CapRule
) -> DataFrame:
    """Add the columns that need no catalogue state, including precomputed verdicts (``foregone``)."""
    cap_applies = rule.applies()
    is_name_too_long = lit(False)
    if mode is not TransactionMode.DRY_RUN:
        cap_applies = cap_applies & ~(is_update() & isnull("wine_id"))
        is_name_too_long = is_pdo_name_too_long()
    precomputed_verdict = (
        when(is_update(), when(isnull("old_wine_id"), NO_MATCH))
        .when(~is_insert().eqNullSafe(True), BAD_OP)
        .when(is_name_too_long, NAME_TOO_LONG)
        .when(isnull("wine_id") & ~cap_applies, BAD_ID)
    )
    return with_pdo_name(changes, pdo).withColumns(
        {
            "transaction": col(
                "batch_id"
                if mode in (TransactionMode.BATCHES, TransactionMode.DRY_RUN)
                else "seq"
            ),
            "cap": when(cap_applies, rule.limit),
            "long_name": is_name_too_long,
            "foregone": precomputed_verdict,
        }
    )


@dataclass(frozen=True)
class _SliceLayout:
    """Slice ids are less than ``limit``. ``has_pieces`` is true if any transaction is split."""

    limit: int
    has_pieces: bool


def _get_changes_per_slice(feed: DataFrame) -> int:
    return min(get_slice_rows(feed.sparkSession), MAX_SLICE_CHANGES)


def _slice_feed(feed: DataFrame, size: int) -> tuple[DataFrame, _SliceLayout]:
    """Range-partition the feed into slices and add a unique row id, ``entry``. Each piece of an
    oversized transaction gets its own slice, with the transaction id in ``split``.
    """
    changes_per_slice = _get_changes_per_slice(feed)
    split = []
    if size > changes_per_slice:
        oversized = (
            feed.groupBy("transaction").count().filter(col("count") > changes_per_slice)
        )
        split = sorted(row.transaction for row in oversized.collect())
    num_partitions = max(MIN_SLICES, math.ceil(size / changes_per_slice))
    is_split = col("transaction").isin(split)
    partitioned = feed.repartitionByRange(
        num_partitions, "transaction", when(is_split, col("seq"))
    )
    sliced = partitioned.withColumns(
        {
            SLICE_COLUMN: spark_partition_id() + _segment_index(split, 0, len(split)),
            "split": when(is_split, col("transaction")),
            "entry": monotonically_increasing_id(),
        }
    )
    return materialize(sliced), _SliceLayout(
        num_partitions + 2 * len(split), bool(split)
    )


def _segment_index(split: list[int], low: int, high: int) -> Column:
    """Binary-search ``split``: return 2n + 1 in the n-th split transaction, 2n in the gap before."""
    if low == high:
        return lit(2 * low)
    middle = (low + high) // 2
    transaction = col("transaction")
    return (
        when(transaction < split[middle], _segment_index(split, low, middle))
        .when(transaction > split[middle], _segment_index(split, middle + 1, high))
        .otherwise(2 * middle + 1)
    )


def _build_speculative_state(feed: DataFrame, renumbered: bool) -> DataFrame:
    """Build each slice's state rows before its first run.

    If ``renumbered`` is true, id changes are assumed to succeed, so later slices find each wine
    under the id it has by then and a long chain of id changes needs no reruns.
    """
    candidates = feed.filter(isnull("foregone")).withColumns(
        {"vacated": _vacated_wine_id(), "presumed": is_id_change() & lit(renumbered)}
    )
    referenced_keys = candidates.selectExpr(
        SLICE_COLUMN,
        "split",
        "if(presumed, struct(transaction, seq), null) as turn",
        f"""stack(3, vacated, null, null, {_ABSENT_PLACEMENT},
                     wine_id, null, null, {_PRESENT_PLACEMENT},
                     null, nvl2(cap, vintage, null), pdo_id, null
            ) as (wine_id, vintage, pdo_id, new_place)""",
    )
    return (
        referenced_keys.dropna(how="all", subset=["wine_id", "vintage"])
        .groupBy(SLICE_COLUMN, "split", *_STATE_KEY)
        .agg(max_by("new_place", "turn").alias("new_place"))
        .selectExpr("*", "null as place", "null as min_size", "null as max_size")
    )


def _replay_until_converged(
    feed: DataFrame,
    state: DataFrame,
    start: DataFrame,
    layout: _SliceLayout,
    keep: bool,
) -> tuple[DataFrame, DataFrame]:
    """Rerun slices until none is stale. Return the evaluated changes and the committed state rows."""
    pending_slices, iterations, is_rolled_back = (
        set(range(layout.limit)),
        [],
        lit(False),
    )
    input_state = _with_start_state(state, start, layout, is_rolled_back)
    while pending_slices:
        logger.info(
            "replay: running %d of %d slices", len(pending_slices), layout.limit
        )
        task_output = materialize(
            _run_due_slices(
                _select_task_columns(feed),
                input_state,
                pending_slices,
                partial(run_slice, keep=keep),
            )
        )
        iterations = [
            (rows, slices - pending_slices)
            for rows, slices in iterations
            if slices - pending_slices
        ] + [(task_output, pending_slices)]
        latest = reduce(
            DataFrame.union,
            [rows.filter(_slice_predicate(slices)) for rows, slices in iterations],
        )
        evaluated = latest.filter("seq is not null")
        state = latest.filter("seq is null")
        if layout.has_pieces:
            is_rolled_back = _is_rolled_back_piece(evaluated, keep)
        if min(pending_slices) == layout.limit - 1 or not (keep or layout.has_pieces):
            break
        input_state = _with_start_state(state, start, layout, is_rolled_back)
        input_state = materialize(
            input_state.filter(col(SLICE_COLUMN) > min(pending_slices))
        )
        pending_slices = {
            row[0]
            for row in input_state.filter("is_stale")
            .select(SLICE_COLUMN)
            .distinct()
            .collect()
        }
    evaluated = evaluated.withColumn("written", col("written") & ~is_rolled_back)
    return _join_verdicts(feed, evaluated), state.filter(~is_rolled_back)


def _select_task_columns(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select only the columns a task needs, keeping the row width bounded."""
    known_op = when(isnull("foregone"), col("op")).alias("op")
    return feed.select(
        SLICE_COLUMN, "split", "entry", known_op, *_TASK_INPUT_COLUMNS, *extra_columns
    )


def _join_verdicts(
    feed: DataFrame, task_output: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join the task's ``verdict``, ``written`` and ``extra_columns`` back to the full change rows."""
    verdicts = task_output.select(
        "entry", struct("verdict", "written", *extra_columns).alias("ruling")
    )
    return materialize(feed.join(verdicts, "entry")).select(*feed.columns, "ruling.*")


def _slice_predicate(slices: set[int]) -> str:
    return f"{SLICE_COLUMN} in ({', '.join(map(str, slices))})"


def _run_due_slices(
    feed: DataFrame, state: DataFrame, pending_slices: set[int], task: Callable
) -> DataFrame:
    """Run the pending slices, assigned round-robin to at most the number of shuffle partitions.

    Every iteration is materialized, so change rows are returned without the ids the feed already has.
    """
    spark = feed.sparkSession
    num_partitions = min(
        max(pending_slices) - min(pending_slices) + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    task_input = feed.unionByName(
        state.drop("is_stale"), allowMissingColumns=True
    ).filter(_slice_predicate(pending_slices))
    output_placeholders = [
        f"cast(null as {data_type}) as {name}"
        for name, data_type in _TASK_OUTPUT_TYPES.items()
    ]
    task_input = task_input.selectExpr("*", *output_placeholders)

    # The ``typing.Iterator`` type hints tell Spark to pass each slice as a stream of record batches.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = task(batches)
        for batch in result.drop_columns([SLICE_COLUMN, "split"]).to_batches(
            CHUNK_ROWS
        ):
            for name in (SLICE_COLUMN, "split"):
                batch = batch.append_column(
                    name, pa.repeat(result[name][0], len(batch))
                )
            yield batch

    distribute_package(spark)
    by_slice = task_input.repartitionById(num_partitions, SLICE_COLUMN).groupBy(
        SLICE_COLUMN
    )
    task_output = by_slice.applyInArrow(run, task_input.schema.toNullable())
    state_only_keys = {name: when(isnull("seq"), col(name)) for name in _STATE_KEY}
    return task_output.withColumns(state_only_keys).drop(
        "transaction", "op", "old_wine_id"
    )


def _with_start_state(
    state: DataFrame, start: DataFrame, layout: _SliceLayout, is_rolled_back: Column
) -> DataFrame:
    """Derive each state row's starting ``place`` or ``size`` from the preceding slices, and set
    ``is_stale`` if the verdicts of the slice's last run are invalid for that start state.

    A piece of a rolled-back transaction is visible only to later pieces of the same transaction.
    Window partitions hold at most one row per slice, even for hot keys.
    """
    combined = state.unionByName(
        start.withColumn(SLICE_COLUMN, lit(-1)), allowMissingColumns=True
    )
    preceding_slices = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    visibility_windows = [(~is_rolled_back, preceding_slices.partitionBy(*_STATE_KEY))]
    if layout.has_pieces:
        visibility_windows.append(
            (is_rolled_back, preceding_slices.partitionBy(*_STATE_KEY, "split"))
        )
    placement = expr(_ABSENT_PLACEMENT)
    size = lit(0)
    for is_visible, window in visibility_windows:
        placement = coalesce(
            last(when(is_visible, col("new_place")), True).over(window), placement
        )
        size += zeroifnull(F.sum(when(is_visible, col("gain"))).over(window))
    return combined.withColumns(
        {"start_place": placement, "start_size": size}
    ).selectExpr(
        SLICE_COLUMN,
        "split",
        *_STATE_KEY,
        "start_place as place",
        "start_size as size",
        "start_place != place or start_size < min_size or start_size > max_size as is_stale",
    )


def _is_rolled_back_piece(evaluated: DataFrame, keep: bool) -> Column:
    """Return whether a row belongs to a split transaction that is rolled back. Never null."""
    if not keep:
        return isnotnull("split")
    failed_transactions = (
        evaluated.filter(col("verdict").isin(*FAILURE_VERDICTS))
        .select("split")
        .dropna()
        .distinct()
    )
    return (
        col("split")
        .isin([row[0] for row in failed_transactions.collect()])
        .eqNullSafe(True)
    )


def _build_next_state(state: DataFrame, start: DataFrame) -> DataFrame:
    """Apply this pass's net effect to build the next start state, for referenced keys only."""
    combined = state.unionByName(
        start.withColumn(SLICE_COLUMN, lit(-1)), allowMissingColumns=True
    )
    latest_placement = max_by(
        "new_place", when(isnotnull("new_place"), col(SLICE_COLUMN))
    )
    return combined.groupBy(*_STATE_KEY).agg(
        latest_placement.alias("new_place"), F.sum("gain").alias("gain")
    )
