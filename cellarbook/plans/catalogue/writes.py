"""Apply mixed inserts and updates to the stored catalogue while enforcing the cap.

Each job commits the catalogue together with a log of its outcomes and skips anything already
logged, so restarts are idempotent. Any number of jobs may write concurrently, each with its own
``writer_id``. The store uses optimistic concurrency: if two jobs validate against the same version,
one commits and the other must revalidate, so they cannot jointly exceed the cap.

The cap is enforced only for writes made through these jobs; ``audit.find_over_cap_groups`` detects
violations introduced by other means.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from cellarbook.functions.text import message
from cellarbook.operators.joins import lookup_join
from cellarbook.plans.catalogue.cap import DEFAULT_RULE, CapRule
from cellarbook.plans.catalogue.changes import (
    BAD_ID,
    BAD_OP,
    CAPPED,
    CHANGE_SCHEMA,
    FAILURE_VERDICTS,
    NAME_TOO_LONG,
    NO_MATCH,
    IDEMPOTENCY_SCHEMA,
    DEFAULT_WRITER_ID,
    WINE,
    deduplicate_changes,
    filter_unprocessed_changes,
)
from cellarbook.plans.catalogue.replay import TransactionMode, ReplayResult, replay
from cellarbook.plans.catalogue.shelves import Catalogue, StoredCatalogue
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table, Write

_REJECTED_CHANGE_SCHEMA = f"writer_id bigint, {CHANGE_SCHEMA}, pdo_name string, verdict string, message string"

BATCH_LOG = Table(
    "batch_log",
    "writer_id bigint, batch_id bigint, changes bigint, committed boolean, failed_seq bigint, "
    "rows_written bigint",
)
UNDONE_BATCHES = Table("undone_batches", _REJECTED_CHANGE_SCHEMA)

# All changes received in a batch, and those that arrived after their batch was already processed.
BATCHED_CHANGES = Table("batched_changes", IDEMPOTENCY_SCHEMA)
LATE_CHANGES = Table("late_changes", f"writer_id bigint, {CHANGE_SCHEMA}")

CHANGE_LOG = Table(
    "change_log",
    f"{IDEMPOTENCY_SCHEMA}, wine_id bigint, verdict string, applied_in_pass int",
)
UNAPPLIED_CHANGES = Table("unapplied_changes", _REJECTED_CHANGE_SCHEMA)

# Every commit conflict makes a writer replay its feed, so feeds with more writers are rejected.
MAX_WRITERS = 32


class WriteRejected(Exception):
    """A transaction failed and wrote nothing. ``seq`` and ``verdict`` identify the failing change."""

    def __init__(self, seq: int, verdict: str, explanation: str) -> None:
        super().__init__(explanation)
        self.seq = seq
        self.verdict = verdict


def _rejection_message(rule: CapRule) -> Column:
    verdict = col("verdict")
    return (
        when(verdict == CAPPED, rule.message())
        .when(
            verdict == BAD_OP,
            message("operation %s is neither INSERT nor UPDATE", col("op")),
        )
        .when(verdict == BAD_ID, message("wine_id %s is null or taken", col("wine_id")))
        .when(
            verdict == NO_MATCH,
            message("there is no wine %s to update", col("old_wine_id")),
        )
        .when(
            verdict == NAME_TOO_LONG,
            message("the name of PDO %s is too long", col("pdo_id")),
        )
    )


def _build_catalogue_writes(
    catalogue: StoredCatalogue, result: ReplayResult
) -> list[Write]:
    wine_upsert = WINE.upsert(result.net_effect(), remove_if=~col("present"))
    return [wine_upsert, catalogue.sizes_write(result.gains)]


def get_first_failures(outcomes: DataFrame) -> DataFrame:
    """Return the first failing row of each aborted batch in a replay's outcomes."""
    return (
        outcomes.filter(col("verdict").isin(*FAILURE_VERDICTS))
        .groupBy("batch_id")
        .agg(min_by(struct("*"), "seq").alias("first"))
        .select("first.*")
    )


def dry_run_batches(
    wine: DataFrame, pdo: DataFrame, changes: DataFrame, rule: CapRule = DEFAULT_RULE
) -> DataFrame:
    """Dry-run each batch independently against a catalogue and return where and why it would abort."""
    result = replay(
        Catalogue(wine),
        pdo,
        deduplicate_changes(changes),
        TransactionMode.DRY_RUN,
        rule,
    )
    return get_first_failures(result.outcomes).select(
        "batch_id",
        "seq",
        "wine_id",
        "vintage",
        "pdo_name",
        col("verdict").alias("reason"),
    )


def build_batch_writes(
    snapshot: Snapshot,
    pdo: DataFrame,
    changes: DataFrame,
    rule: CapRule = DEFAULT_RULE,
    writer_id: int = DEFAULT_WRITER_ID,
) -> list[Write]:
    """Build the writes that apply a writer's unprocessed batches in ``batch_id`` order.

    A late-arriving change cannot be added to an already logged batch or applied on its own, so it
    is quarantined in ``LATE_CHANGES``.
    """
    new_changes = filter_unprocessed_changes(
        snapshot, changes, BATCHED_CHANGES, writer_id, ["batch_id", "seq"]
    )
    logged_batches = snapshot.read_named(BATCH_LOG, new_changes, "batch_id")
    processed_batch_ids = logged_batches.filter(col("writer_id") == writer_id).select(
        "batch_id"
    )
    pending = lookup_join(new_changes, processed_batch_ids, "batch_id", "left_anti")

    catalogue = StoredCatalogue(snapshot)
    result = replay(catalogue, pdo, pending, TransactionMode.BATCHES, rule)
    batch_log = result.outcomes.groupBy("writer_id", "batch_id").agg(
        count("*").alias("changes"),
        F.min(when(col("verdict").isin(*FAILURE_VERDICTS), col("seq"))).alias(
            "failed_seq"
        ),
        count_if("written").alias("rows_written"),
    )
    failures = get_first_failures(result.outcomes).withColumn(
        "message", _rejection_message(rule)
    )
    return [
        *_build_catalogue_writes(catalogue, result),
        BATCH_LOG.append(batch_log.withColumn("committed", isnull("failed_seq"))),
        UNDONE_BATCHES.append(failures),
        BATCHED_CHANGES.append(new_changes),
        LATE_CHANGES.append(
            lookup_join(new_changes, processed_batch_ids, "batch_id", "left_semi")
        ),
    ]


def apply_batches(
    store: Store,
    pdo: DataFrame,
    changes: DataFrame,
    rule: CapRule = DEFAULT_RULE,
    writer_id: int = DEFAULT_WRITER_ID,
) -> Snapshot:
    """Apply each batch atomically: a failing row rolls back its batch, and later batches continue."""
    return store.update(
        lambda snapshot: build_batch_writes(snapshot, pdo, changes, rule, writer_id)
    )


def apply_concurrently(
    store: Store, pdo: DataFrame, changes: DataFrame, rule: CapRule = DEFAULT_RULE
) -> Snapshot:
    """Run ``apply_batches`` concurrently for each ``writer_id`` in a shared feed.

    The result is equivalent to running the writers serially in commit order.
    """
    writers = changes.select("writer_id").distinct().limit(MAX_WRITERS + 1).collect()
    if len(writers) > MAX_WRITERS:
        raise ValueError(f"a shared feed can have at most {MAX_WRITERS} writers")

    def run_writer(writer_id: int) -> None:
        apply_batches(
            store, pdo, changes.filter(col("writer_id") == writer_id), rule, writer_id
        )

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(store.spark)(run_writer), *row)
            for row in writers
        ]
    for future in futures:
        future.result()
    return store.latest()


def apply_transaction(
    store: Store, pdo: DataFrame, changes: DataFrame, rule: CapRule = DEFAULT_RULE
) -> Snapshot:
    """Apply all changes atomically, or raise ``WriteRejected`` for the first failure and apply none.

    Intended for synchronous callers. It requires no ``batch_id`` and writes no log.
    """

    def build_writes(snapshot: Snapshot) -> list[Write]:
        batch = deduplicate_changes(changes.withColumn("batch_id", lit(0)))
        catalogue = StoredCatalogue(snapshot)
        result = replay(catalogue, pdo, batch, TransactionMode.BATCHES, rule)
        failures = get_first_failures(result.outcomes).select(
            "seq", "verdict", _rejection_message(rule)
        )
        if failure := failures.first():
            raise WriteRejected(*failure)
        return _build_catalogue_writes(catalogue, result)

    return store.update(build_writes)


def apply_statements(
    store: Store,
    pdo: DataFrame,
    changes: DataFrame,
    rule: CapRule = DEFAULT_RULE,
    retry: bool = False,
    writer_id: int = DEFAULT_WRITER_ID,
) -> Snapshot:
    """Apply each change as its own statement, in ``seq`` order.

    With ``retry``, capped changes are retried for as long as other changes free up capacity.
    """
    mode = TransactionMode.RETRIED_STATEMENTS if retry else TransactionMode.STATEMENTS

    def build_writes(snapshot: Snapshot) -> list[Write]:
        catalogue = StoredCatalogue(snapshot)
        pending = filter_unprocessed_changes(
            snapshot, changes, CHANGE_LOG, writer_id, ["seq"]
        )
        result = replay(catalogue, pdo, pending, mode, rule)
        is_written = col("written")
        change_log = result.outcomes.withColumn(
            "applied_in_pass", when(is_written, col("attempt"))
        )
        rejected = result.outcomes.filter(~is_written).withColumn(
            "message", _rejection_message(rule)
        )
        return [
            *_build_catalogue_writes(catalogue, result),
            CHANGE_LOG.append(change_log),
            UNAPPLIED_CHANGES.append(rejected),
        ]

    return store.update(build_writes)
