"""The only row-by-row step of a replay: processing a bounded slice of changes in order.

A slice's input and output are each one table with two row types. Change rows have a ``seq``. *State
rows* have a null ``seq`` and describe a wine (``wine_id``) or a group (``vintage``, ``pdo_id``) that
the slice reads or modifies. Both types leave most columns null, so they are stored separately while
the slice runs.
"""

from __future__ import annotations

from collections import Counter, defaultdict, namedtuple
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from cellarbook.operators.ordered import SLICE_COLUMN
from cellarbook.plans.catalogue.changes import (
    APPLIED,
    BAD_ID,
    CAPPED,
    FAILURE_VERDICTS,
    NAME_TOO_LONG,
    NO_MATCH,
    UPDATE,
)

PLACEMENT_TYPE = pa.struct(
    {"present": pa.bool_(), "vintage": pa.int32(), "pdo_id": pa.int64()}
)

# A wine's initial placement, and its final placement if the slice wrote to it.
WINE_STATE_SCHEMA = pa.schema(
    {"wine_id": pa.int64(), "place": PLACEMENT_TYPE, "new_place": PLACEMENT_TYPE}
)

# A group's size delta, and the range of initial sizes for which the slice's verdicts are valid.
GROUP_STATE_SCHEMA = pa.schema(
    {
        "vintage": pa.int32(),
        "pdo_id": pa.int64(),
        "gain": pa.int64(),
        "min_size": pa.int64(),
        "max_size": pa.int64(),
    }
)

# The prefilter returns four row types, each with its slice number in ``part``.
_GROUP_FIELDS = {"vintage": pa.int32(), "pdo_id": pa.int64()}
_VERDICT_SCHEMA = pa.schema(
    {"entry": pa.int64(), "verdict": pa.string(), "written": pa.bool_()}
)
_WINE_SCHEMA = pa.schema({"wine_id": pa.int64(), **_GROUP_FIELDS})
_GROUP_DELTA_SCHEMA = pa.schema({**_GROUP_FIELDS, "gain": pa.int64()})
UNRESOLVED_CHANGE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["entry", "seq", "transaction", "old_wine_id", "wine_id", "cap"], pa.int64()
    )
    | {
        **_GROUP_FIELDS,
        "op": pa.string(),
        "long_name": pa.bool_(),
        "foregone": pa.string(),
    }
)
PREFILTER_SCHEMA = pa.unify_schemas(
    [
        pa.schema({"part": pa.int32()}),
        UNRESOLVED_CHANGE_SCHEMA,
        _VERDICT_SCHEMA,
        _WINE_SCHEMA,
        _GROUP_DELTA_SCHEMA,
    ]
)

# Number of rows per chunk when converting between Arrow and Python objects.
CHUNK_ROWS = 8192

GroupKey = tuple[int | None, int | None]
Rows = pa.Table | Iterable[pa.RecordBatch]


class _Change(NamedTuple):
    transaction: int
    op: str
    old_wine_id: int | None
    wine_id: int | None
    vintage: int | None
    pdo_id: int | None
    cap: int | None
    long_name: bool


_OpenChange = namedtuple(
    "_OpenChange", [*_Change._fields, "entry", "seq", "foregone", "part"]
)


def _iter_rows(table: pa.Table, columns: Iterable[str]) -> Iterator[tuple]:
    """Yield rows as Python tuples. Converting via pandas is several times faster than ``to_pylist``."""
    for chunk in table.select(list(columns)).to_batches(CHUNK_ROWS):
        yield from zip(
            *(c.to_pandas(integer_object_nulls=True).tolist() for c in chunk.columns)
        )


def _rows_to_tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.Table]:
    while chunk := list(islice(rows, CHUNK_ROWS)):
        yield pa.Table.from_struct_array(pa.array(chunk, pa.struct(schema)))


def _to_placement(group: GroupKey | None) -> tuple:
    return (True, *group) if group else (False, None, None)


class _CatalogueState:
    """Tracks the group of each wine and the size of each group referenced by the slice's changes."""

    def __init__(self) -> None:
        self._found: dict[int, GroupKey | None] = {}
        self._found_sizes: dict[GroupKey, int] = {}
        self._groups: dict[int | None, GroupKey | None] = {}
        self._written: set[int | None] = set()
        self._gains: dict[GroupKey, int] = defaultdict(int)
        self._min_sizes: dict[GroupKey, int] = {}
        self._max_sizes: dict[GroupKey, int] = {}

    def stock(self, state_rows: pa.Table) -> None:
        """Load initial wine placements and group sizes from a batch of state rows."""
        is_wine = state_rows["wine_id"].is_valid()
        placement_columns = [f"place.{name}" for name in PLACEMENT_TYPE.names]
        for row in _iter_rows(
            state_rows.filter(is_wine).flatten(), ["wine_id", *placement_columns]
        ):
            self._found[row[0]] = self._groups[row[0]] = row[2:] if row[1] else None
        for row in _iter_rows(
            state_rows.filter(pc.invert(is_wine)), ["vintage", "pdo_id", "size"]
        ):
            self._found_sizes[row[:2]] = row[2]

    def run(
        self, transaction: list[_Change], can_commit: bool, is_split: bool
    ) -> list[str]:
        """Apply the changes and return their verdicts, rolling back unless the transaction commits.

        A fragment of a split transaction is never rolled back and applies even its failing changes.
        The failure may be due to stale initial state, in which case the next fragment needs all of
        this fragment's writes.
        """
        verdicts, undo_log = [], []
        for change in transaction:
            verdicts.append(verdict := self._verdict(change))
            if verdict == NO_MATCH:
                continue
            can_commit = can_commit and verdict == APPLIED
            self._carry_out(change, undo_log)
        if can_commit or is_split:
            self._written.update(wine_id for wine_id, _ in undo_log)
        else:
            self._undo(undo_log)
        return verdicts

    def cells(self) -> list[pa.Table]:
        wine_rows = (
            (
                wine_id,
                _to_placement(initial_group),
                (
                    _to_placement(self._groups[wine_id])
                    if wine_id in self._written
                    else None
                ),
            )
            for wine_id, initial_group in self._found.items()
        )
        resized_groups = {
            group for group, delta in self._gains.items() if delta and None not in group
        }
        group_rows = (
            (
                *group,
                self._gains[group],
                self._min_sizes.get(group),
                self._max_sizes.get(group),
            )
            for group in resized_groups.union(self._found_sizes)
        )
        return [
            *_rows_to_tables(wine_rows, WINE_STATE_SCHEMA),
            *_rows_to_tables(group_rows, GROUP_STATE_SCHEMA),
        ]

    def _carry_out(self, change: _Change, undo_log: list[tuple]) -> None:
        if change.op == UPDATE and change.old_wine_id != change.wine_id:
            undo_log.append((change.old_wine_id, self._put(change.old_wine_id, None)))
        previous_group = self._put(change.wine_id, (change.vintage, change.pdo_id))
        undo_log.append((change.wine_id, previous_group))

    def _undo(self, undo_log: list[tuple]) -> None:
        for wine_id, group in reversed(undo_log):
            self._put(wine_id, group)

    def _put(self, wine_id: int | None, group: GroupKey | None) -> GroupKey | None:
        """Move a wine to ``group``, or remove it if ``group`` is None. Return its previous group."""
        previous_group, self._groups[wine_id] = self._groups.get(wine_id), group
        if previous_group:
            self._gains[previous_group] -= 1
        if group:
            self._gains[group] += 1
        return previous_group

    def _verdict(self, change: _Change) -> str:
        is_update = change.op == UPDATE
        group = (change.vintage, change.pdo_id)
        if is_update and not self._groups[change.old_wine_id]:
            return NO_MATCH
        if change.long_name:
            return NAME_TOO_LONG
        existing_group = self._groups.get(change.wine_id)
        already_in_group = is_update and existing_group == group
        if change.cap is not None and self._is_full(
            group, change.cap + already_in_group
        ):
            return CAPPED
        keeps_id = is_update and change.wine_id == change.old_wine_id
        return (
            BAD_ID
            if change.wine_id is None or (existing_group and not keeps_id)
            else APPLIED
        )

    def _is_full(self, group: GroupKey, limit: int) -> bool:
        """Check if a group has reached ``limit``, recording the initial sizes with the same result."""
        threshold = limit - self._gains[group]
        if self._found_sizes[group] >= threshold:
            self._min_sizes[group] = max(
                threshold, self._min_sizes.get(group, threshold)
            )
            return True
        self._max_sizes[group] = min(
            threshold - 1, self._max_sizes.get(group, threshold)
        )
        return False


class _UnresolvedDependency(Exception):
    """Raised when a verdict depends on an unresolved change."""


class _PartialCatalogueState(_CatalogueState):
    """Catalogue state that is incomplete because earlier changes are unresolved; see ``sifting``."""

    def __init__(self) -> None:
        super().__init__()
        self._sizes_by_part: dict[int, dict[GroupKey, int]] = defaultdict(dict)
        self._may_lose: Counter[GroupKey | None] = Counter()
        self._may_gain: Counter[GroupKey] = Counter()
        self._steady: set[int] = set()
        self._named_again: set[int] = set()
        self._open: set[int] = set()

    def stock(self, state_rows: pa.Table) -> None:
        is_wine = state_rows["wine_id"].is_valid()
        wine_rows = _iter_rows(
            state_rows.filter(is_wine),
            [*_WINE_SCHEMA.names, "present", "steady", "named_again"],
        )
        for wine_id, vintage, pdo_id, present, steady, named_again in wine_rows:
            self._groups[wine_id] = (vintage, pdo_id) if present else None
            if steady:
                self._steady.add(wine_id)
            if named_again:
                self._named_again.add(wine_id)
        bound_columns = [*_GROUP_FIELDS, "part", "size", "may_lose", "may_gain"]
        for row in _iter_rows(state_rows.filter(pc.invert(is_wine)), bound_columns):
            group, (slice_id, size, may_lose, may_gain) = row[:2], row[2:]
            self._sizes_by_part[slice_id][group] = size
            self._may_lose[group], self._may_gain[group] = may_lose, may_gain

    def settle(self, transaction: list[_OpenChange]) -> list[tuple]:
        """Run a transaction and return its verdict rows, or roll back and raise ``_UnresolvedDependency``.

        Changes after a definite failure inherit its verdict without being evaluated, so they cannot
        leave a batch unresolved.
        """
        self._found_sizes = self._sizes_by_part[transaction[0].part]
        verdicts, undo_log, failed_change = [], [], None
        try:
            for change in transaction:
                if failed_change and change.seq > failed_change.seq:
                    verdicts.append(verdicts[-1])
                    continue
                verdicts.append(verdict := change.foregone or self._verdict(change))
                if verdict in FAILURE_VERDICTS:
                    failed_change = change
                if not change.foregone and verdict != NO_MATCH:
                    self._carry_out(change, undo_log)
        except _UnresolvedDependency:
            self._undo(undo_log)
            raise
        if failed_change:
            self._undo(undo_log)
        return [
            (change.entry, verdict, not failed_change and verdict == APPLIED)
            for change, verdict in zip(transaction, verdicts)
        ]

    def leave_open(self, change: _OpenChange) -> _OpenChange:
        """Mark a change as unresolved so that later checks allow for either outcome.

        Return the change with its ``cap`` reduced by the group's current size.
        """
        group = change.vintage, change.pdo_id
        if change.foregone:
            return change
        for wine_id in (
            change.wine_id,
            change.old_wine_id if change.op == UPDATE else None,
        ):
            if self._is_known(wine_id):
                self._open.add(wine_id)
                self._may_lose[self._groups[wine_id]] += wine_id not in self._steady
        self._may_gain[group] += change.wine_id not in self._steady
        return (
            change
            if change.cap is None
            else change._replace(cap=change.cap - self._size(group))
        )

    def cells(self) -> list[pa.Table]:
        """Return the wines unresolved changes may reference and the size deltas of resolved changes."""
        wine_rows = (
            (wine_id, *self._groups[wine_id])
            for wine_id in self._open | self._named_again
            if self._groups[wine_id]
        )
        delta_rows = (
            (*group, delta)
            for group, delta in self._gains.items()
            if delta and None not in group
        )
        return [
            *_rows_to_tables(wine_rows, _WINE_SCHEMA),
            *_rows_to_tables(delta_rows, _GROUP_DELTA_SCHEMA),
        ]

    def _is_known(self, wine_id: int | None) -> bool:
        return wine_id in self._groups and wine_id not in self._open

    def _size(self, group: GroupKey) -> int:
        return self._found_sizes[group] + self._gains.get(group, 0)

    def _verdict(self, change: _Change) -> str:
        if change.op == UPDATE and not self._is_known(change.old_wine_id):
            raise _UnresolvedDependency
        if change.wine_id is not None and not self._is_known(change.wine_id):
            raise _UnresolvedDependency
        return super()._verdict(change)

    def _is_full(self, group: GroupKey, limit: int) -> bool:
        remaining_capacity = limit - self._size(group)
        if -self._may_lose[group] < remaining_capacity <= self._may_gain[group]:
            raise _UnresolvedDependency
        return remaining_capacity <= 0


def _split_changes_and_state(
    rows: Rows, group_column: str
) -> tuple[pa.Table, _CatalogueState]:
    """Return the changes sorted by ``group_column`` and ``seq``, and the initial catalogue state."""
    changes, state = [], _CatalogueState()
    for batch in rows.to_batches(CHUNK_ROWS) if isinstance(rows, pa.Table) else rows:
        changes.append(batch.filter(batch["seq"].is_valid()))
        state_batch = batch.select(["wine_id", "place", "vintage", "pdo_id", "size"])
        state.stock(pa.Table.from_batches([state_batch.filter(batch["seq"].is_null())]))
    sort_keys = [(group_column, "ascending"), ("seq", "ascending")]
    return pa.Table.from_batches(changes).sort_by(sort_keys), state


def _concat_changes_and_state(changes: pa.Table, state: _CatalogueState) -> pa.Table:
    """Append the state rows to the changes, reusing the same null arrays to pad every state chunk."""
    schema = pa.unify_schemas([changes.schema, WINE_STATE_SCHEMA, GROUP_STATE_SCHEMA])
    nulls = pa.table(
        [pa.nulls(CHUNK_ROWS, field.type) for field in schema], schema.names
    )
    state_tables = []
    for chunk in state.cells():
        sources = {
            name: chunk if name in chunk.column_names else nulls
            for name in schema.names
        }
        state_tables.append(
            pa.table(
                {name: table[name][: len(chunk)] for name, table in sources.items()}
            )
        )
    return pa.concat_tables([changes, *state_tables], promote_options="default")


def run_slice(rows: Rows, keep: bool) -> pa.Table:
    """Return the changes with ``verdict`` and ``written`` populated, followed by the final state rows.

    Changes with a precomputed (``foregone``) verdict are not converted to Python objects. If
    ``keep`` is false, all changes are rolled back.
    """
    changes, state = _split_changes_and_state(rows, "transaction")
    is_split = changes["split"].null_count == 0
    precomputed = changes["foregone"].combine_chunks()
    failed_transactions = set(
        _find_failed_transactions(changes, precomputed).to_pylist()
    )

    new_verdicts = []
    pending_changes = map(
        _Change._make,
        _iter_rows(changes.filter(precomputed.is_null()), _Change._fields),
    )
    for transaction_id, transaction in groupby(
        pending_changes, attrgetter("transaction")
    ):
        new_verdicts += state.run(
            list(transaction),
            keep and transaction_id not in failed_transactions,
            is_split,
        )

    verdicts = pc.replace_with_mask(
        precomputed, precomputed.is_null(), pa.array(new_verdicts, precomputed.type)
    )
    is_rolled_back = pc.is_in(
        changes["transaction"], _find_failed_transactions(changes, verdicts)
    )
    written = pc.and_(pc.and_not(pc.equal(verdicts, APPLIED), is_rolled_back), keep)
    outcomes = changes.drop_columns(["verdict", "written"]).append_column(
        "verdict", verdicts
    )
    return _concat_changes_and_state(outcomes.append_column("written", written), state)


def run_retries(rows: Rows) -> pa.Table:
    """Retry the capped changes in each retry group (``circle``) until a pass applies none of them.

    Populates the same columns as ``run_slice``, plus the ``attempt`` that produced each verdict.
    """
    changes, state = _split_changes_and_state(rows, "circle")
    verdicts = [CAPPED] * len(changes)
    attempts = [1] * len(changes)
    indexed_rows = enumerate(_iter_rows(changes, ["circle", *_Change._fields]))
    for _, retry_group in groupby(indexed_rows, lambda item: item[1][0]):
        pending = {i: _Change._make(row[1:]) for i, row in retry_group}
        for attempt in count(2):
            for i, change in pending.items():
                (verdicts[i],), attempts[i] = state.run([change], True, False), attempt
            if all(verdicts[i] != APPLIED for i in pending):
                break
            pending = {
                i: change for i, change in pending.items() if verdicts[i] == CAPPED
            }

    final_verdicts = pa.array(verdicts, pa.string())
    outcomes = (
        changes.drop_columns(["verdict", "written", "attempt"])
        .append_column("verdict", final_verdicts)
        .append_column("written", pc.equal(final_verdicts, APPLIED))
        .append_column("attempt", pa.array(attempts, pa.int32()))
    )
    return _concat_changes_and_state(outcomes, state)


def prefilter_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve the transactions whose verdicts are certain, yielding ``PREFILTER_SCHEMA`` batches."""
    changes, state = [], _PartialCatalogueState()
    for batch in batches:
        is_change = batch["seq"].is_valid()
        slice_id = batch[SLICE_COLUMN][0]
        changes.append(batch.select(_OpenChange._fields).filter(is_change))
        state.stock(pa.Table.from_batches([batch.filter(pc.invert(is_change))]))
    sort_keys = [("transaction", "ascending"), ("seq", "ascending")]
    changes = pa.Table.from_batches(changes).sort_by(sort_keys)

    for rows in _iter_prefilter_results(changes, state):
        rows = rows.append_column("part", pa.repeat(slice_id, len(rows)))
        padded = pa.concat_tables(
            [PREFILTER_SCHEMA.empty_table(), rows], promote_options="default"
        )
        yield from padded.to_batches()


def _iter_prefilter_results(
    changes: pa.Table, state: _PartialCatalogueState
) -> Iterator[pa.Table]:
    """Yield verdicts and unresolved changes for each chunk of transactions, then the state rows."""
    sorted_changes = map(_OpenChange._make, _iter_rows(changes, _OpenChange._fields))
    verdict_rows = []
    unresolved_rows = []
    to_row = attrgetter(*UNRESOLVED_CHANGE_SCHEMA.names)
    for _, transaction_changes in groupby(sorted_changes, attrgetter("transaction")):
        transaction = list(transaction_changes)
        try:
            verdict_rows += state.settle(transaction)
        except _UnresolvedDependency:
            unresolved_rows += [
                to_row(state.leave_open(change)) for change in transaction
            ]
        if len(verdict_rows) + len(unresolved_rows) >= CHUNK_ROWS:
            yield from chain(
                _rows_to_tables(iter(verdict_rows), _VERDICT_SCHEMA),
                _rows_to_tables(iter(unresolved_rows), UNRESOLVED_CHANGE_SCHEMA),
            )
            verdict_rows, unresolved_rows = [], []
    yield from chain(
        _rows_to_tables(iter(verdict_rows), _VERDICT_SCHEMA),
        _rows_to_tables(iter(unresolved_rows), UNRESOLVED_CHANGE_SCHEMA),
    )
    yield from state.cells()


def _find_failed_transactions(changes: pa.Table, verdicts: pa.Array) -> pa.Array:
    """Return the distinct ids of transactions with at least one failure verdict."""
    return (
        changes["transaction"]
        .filter(pc.is_in(verdicts, pa.array(FAILURE_VERDICTS)))
        .unique()
    )
