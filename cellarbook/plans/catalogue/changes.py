"""The catalogue change feed and the stored catalogue tables it is applied to.

Each change carries a full wine row. An ``INSERT`` adds the row; an ``UPDATE`` replaces the wine
identified by ``old_wine_id`` and may therefore change its id. ``seq`` orders the changes and
``batch_id`` groups them into transactions; each writer assigns both independently. Duplicate
deliveries of a change are processed only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from cellarbook.sources.schemas import WINE_SCHEMA, parse_column_types
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.stored_shop import STORED_TABLES, StoredShop
from cellarbook.sources.tables import Table

WINE = STORED_TABLES["wine"]
PDO = STORED_TABLES["pdo"]

INSERT = "INSERT"
UPDATE = "UPDATE"

# Possible verdicts for a change.
ACCEPTED = "accepted"
APPLIED = "applied"
BAD_ID = "bad_id"
BAD_OP = "bad_op"
CAPPED = "capped"
NAME_TOO_LONG = "pdo_name_too_long"
NO_MATCH = "no_match"

# Verdicts that roll back a transaction. An update that matches no wine is just a no-op.
FAILURE_VERDICTS = (BAD_OP, NAME_TOO_LONG, CAPPED, BAD_ID)

CHANGE_SCHEMA = (
    f"seq bigint, batch_id bigint, op string, old_wine_id bigint, {WINE_SCHEMA}"
)

# Columns that a log stores for each change to detect redelivery.
IDEMPOTENCY_SCHEMA = "writer_id bigint, batch_id bigint, seq bigint, checksum bigint"

# Writer id for single-writer catalogues.
DEFAULT_WRITER_ID = 0


class ConflictingChange(ValueError):
    """A writer sent two different changes with the same idempotency key. Nothing was written."""


def with_stored_catalogue(shop: Shop, snapshot: Snapshot) -> Shop:
    """Return the shop with its wine and PDO tables overridden by the snapshot's, where present."""
    return StoredShop(snapshot, shop, (WINE.name, PDO.name))


def edit_pdos(store: Store, pdos: DataFrame) -> Snapshot:
    """Upsert PDOs. Later writes use the new names; stored wines are not revalidated."""
    return store.write(PDO.upsert(pdos))


def is_insert() -> Column:
    return col("op") == INSERT


def is_update() -> Column:
    return col("op") == UPDATE


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Select the ``CHANGE_SCHEMA`` columns and drop duplicate rows."""
    return changes.select(*parse_column_types(CHANGE_SCHEMA)).distinct()


def filter_unprocessed_changes(
    snapshot: Snapshot,
    changes: DataFrame,
    log_table: Table,
    writer_id: int,
    key_columns: Sequence[str],
) -> DataFrame:
    """Return a writer's distinct, not yet logged changes with the ``IDEMPOTENCY_SCHEMA`` columns.

    ``writer_id`` and ``key_columns`` form the idempotency key. A key reused with different content
    is not a redelivery and must not be skipped, so it raises ``ConflictingChange``.
    """
    idempotency_key = ["writer_id", *key_columns]
    checksum = xxhash64(to_json(struct(*parse_column_types(CHANGE_SCHEMA))))
    idempotency_columns = {
        "writer_id": lit(writer_id).cast("bigint"),
        "checksum": checksum,
    }
    incoming = deduplicate_changes(changes).withColumns(idempotency_columns)
    logged = snapshot.read_named(log_table, changes, "seq")
    unprocessed = materialize(
        incoming.join(logged, [*idempotency_key, "checksum"], "left_anti")
    )
    key_counts = (
        unprocessed.select(idempotency_key)
        .union(logged.select(idempotency_key))
        .groupBy(idempotency_key)
        .count()
    )
    if conflict := key_counts.filter(col("count") > 1).select(idempotency_key).first():
        raise ConflictingChange(f"different changes were sent as {conflict.asDict()}")
    return unprocessed


def filter_in_place_updates(changes: DataFrame) -> DataFrame:
    """Return the updates that leave the wine id unchanged. Each sets a price, possibly null."""
    return changes.filter(is_update() & (col("old_wine_id") == col("wine_id")))


def is_id_change() -> Column:
    """Return whether a change is an update between two different, non-null ids."""
    return is_update() & (col("old_wine_id") != col("wine_id"))
