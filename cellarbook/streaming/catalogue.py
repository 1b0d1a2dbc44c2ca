"""Streaming jobs for the catalogue change feed.

Each micro-batch is evaluated against the PDO names current at processing time. These come from the
store's ``pdo`` table if it exists, and otherwise from the shop, with a refreshed file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    stack,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cellarbook.plans.catalogue.cap import (
    DEFAULT_RULE,
    GROUP_KEY,
    CapRule,
    count_wines_by_group,
    with_pdo_name,
)
from cellarbook.plans.catalogue.changes import (
    DEFAULT_WRITER_ID,
    is_insert,
    is_id_change,
    is_update,
    with_stored_catalogue,
)
from cellarbook.plans.catalogue.inserts import build_insert_writes
from cellarbook.plans.catalogue.writes import build_batch_writes
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table, Write
from cellarbook.streaming.deliveries import start_stream

# Latest change per wine_id. Deleted IDs stay as tombstones (null group) to supersede older, late changes.
WINE_MIRROR = Table(
    "wine_mirror",
    "wine_id bigint, seq bigint, vintage int, pdo_id bigint",
    key=("wine_id",),
)
GROUP_COUNTS = Table(
    "group_counts",
    "vintage int, pdo_id bigint, wine_count bigint, stored_count bigint",
    key=GROUP_KEY,
)
GROUPS_OVER_CAP = Table(
    "groups_over_cap",
    "vintage int, pdo_id bigint, pdo_name string, wine_count bigint, stored_count bigint",
    key=GROUP_KEY,
)


def _read_current_pdos(snapshot: Snapshot, shop: Shop, df: DataFrame) -> DataFrame:
    """Return a superset of the current PDO rows referenced by ``df``."""
    current_shop = with_stored_catalogue(shop.reopened(), snapshot)
    return current_shop.part("pdo", df.select("pdo_id").distinct())


def start_capped_inserts(
    store: Store,
    shop: Shop,
    changes_df: DataFrame,
    rule: CapRule = DEFAULT_RULE,
    every: str | None = None,
    writer_id: int = DEFAULT_WRITER_ID,
) -> StreamingQuery:
    """Stream inserts into the stored catalogue. Micro-batches must arrive in ascending ``seq``."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Write]:
        return build_insert_writes(
            snapshot,
            _read_current_pdos(snapshot, shop, batch_df),
            batch_df,
            rule,
            writer_id,
        )

    return start_stream(
        store, f"capped_inserts_{writer_id}", changes_df, process_batch, every
    )


def start_transactional_writes(
    store: Store,
    shop: Shop,
    changes_df: DataFrame,
    rule: CapRule = DEFAULT_RULE,
    every: str | None = None,
    writer_id: int = DEFAULT_WRITER_ID,
) -> StreamingQuery:
    """Apply each change batch atomically. Batches must arrive in order and not span micro-batches."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Write]:
        return build_batch_writes(
            snapshot,
            _read_current_pdos(snapshot, shop, batch_df),
            batch_df,
            rule,
            writer_id,
        )

    return start_stream(
        store, f"guarded_writes_{writer_id}", changes_df, process_batch, every
    )


def _get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest upsert or tombstone for each ``wine_id``, in the ``WINE_MIRROR`` schema."""
    upserts_df = changes_df.filter((is_insert() | is_update()) & isnotnull("wine_id"))
    deleted_id = when(is_id_change(), col("old_wine_id"))
    null_group = [lit(None)] * 2
    upsert_and_tombstone = stack(
        lit(2), "wine_id", *GROUP_KEY, deleted_id, *null_group
    ).alias("wine_id", *GROUP_KEY)
    return (
        upserts_df.select("seq", upsert_and_tombstone)
        .dropna(subset=["wine_id"])
        .groupBy("wine_id")
        .agg(
            F.max("seq").alias("seq"),
            *[max_by(name, "seq").alias(name) for name in GROUP_KEY],
        )
    )


def start_cap_monitor(
    store: Store,
    shop: Shop,
    changes_df: DataFrame,
    rule: CapRule = DEFAULT_RULE,
    every: str | None = None,
) -> StreamingQuery:
    """Replicate changes that bypass the cap, in any order, and track the groups that exceed it.

    ``shop.wine`` is the catalogue before the first change. It is read only on the first run.
    """

    def build_count_writes(snapshot: Snapshot, counts_df: DataFrame) -> list[Write]:
        pdo_df = _read_current_pdos(snapshot, shop, counts_df)
        within_cap = (col("wine_count") <= rule.limit) | rule.exempt()
        over_cap_write = GROUPS_OVER_CAP.upsert(
            with_pdo_name(counts_df, pdo_df), remove_if=within_cap
        )
        return [GROUP_COUNTS.upsert(counts_df), over_cap_write]

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Write]:
        latest_df = _get_latest_changes(batch_df)
        existing_df = snapshot.read(WINE_MIRROR, matching=latest_df.select("wine_id"))
        existing_df = existing_df.select(
            "wine_id", struct("seq", *GROUP_KEY).alias("former")
        )
        is_newer = isnull("former.seq") | (col("seq") > col("former.seq"))
        updates_df = materialize(
            latest_df.join(existing_df, "wine_id", "left").filter(is_newer)
        )

        deltas_df = updates_df.selectExpr(
            "stack(2, vintage, pdo_id, 1L, former.vintage, former.pdo_id, -1L)"
            " as (vintage, pdo_id, wine_count)"
        ).dropna()
        counts_df = (
            snapshot.read(
                GROUP_COUNTS, matching=deltas_df.select(*GROUP_KEY).distinct()
            )
            .unionByName(deltas_df.withColumn("stored_count", lit(0)))
            .groupBy(*GROUP_KEY)
            .agg(*[F.sum(name).alias(name) for name in ("wine_count", "stored_count")])
        )
        return [
            WINE_MIRROR.upsert(updates_df),
            *build_count_writes(snapshot, materialize(counts_df)),
        ]

    def build_initial_writes(snapshot: Snapshot) -> list[Write]:
        counts_df = count_wines_by_group(shop.wine).withColumn(
            "stored_count", col("wine_count")
        )
        mirror_df = shop.wine.withColumn("seq", lit(None))
        return [
            WINE_MIRROR.replace(mirror_df),
            *build_count_writes(snapshot, counts_df),
        ]

    store.update(
        lambda snapshot: (
            []
            if WINE_MIRROR.name in snapshot.tables
            else build_initial_writes(snapshot)
        )
    )
    return start_stream(store, "cap_monitor", changes_df, process_batch, every)
