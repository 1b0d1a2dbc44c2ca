"""Bulk loading of new wines, subject to the cap.

Inserts never free a slot, so no replay is needed: a group's free slots go to its earliest valid
inserts, and all later ones are capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from cellarbook.plans.catalogue.cap import (
    DEFAULT_RULE,
    GROUP_KEY,
    CapRule,
    with_pdo_name,
)
from cellarbook.plans.catalogue.changes import (
    ACCEPTED,
    BAD_ID,
    CAPPED,
    CHANGE_SCHEMA,
    IDEMPOTENCY_SCHEMA,
    DEFAULT_WRITER_ID,
    WINE,
    is_insert,
    filter_unprocessed_changes,
)
from cellarbook.plans.catalogue.shelves import StoredCatalogue
from cellarbook.sources.scratch import materialize
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table, Write

INSERT_LOG = Table(
    "insert_log",
    f"{IDEMPOTENCY_SCHEMA}, wine_id bigint, verdict string, message string",
)
REJECTED_INSERTS = Table(
    "rejected_inserts", f"{CHANGE_SCHEMA}, verdict string, message string"
)

# Every wine id submitted in an insert, whether accepted or rejected.
OFFERED_IDS = Table("offered_wine_ids", "wine_id bigint", key=("wine_id",))


def validate_inserts(
    group_sizes: DataFrame,
    pdo: DataFrame,
    inserts: DataFrame,
    used_ids: DataFrame,
    rule: CapRule = DEFAULT_RULE,
) -> DataFrame:
    """Add a ``verdict`` and the cap's ``message`` to deduplicated inserts, given the group sizes.

    An id is invalid if it is null, in ``used_ids`` or used by an earlier insert, even a rejected one.
    """
    valid_inserts = (
        inserts.filter(isnotnull("wine_id"))
        .groupBy("wine_id")
        .agg(
            F.min("seq").alias("seq"),
            *[min_by(name, "seq").alias(name) for name in GROUP_KEY],
        )
        .join(used_ids, "wine_id", "left_anti")
    )
    # The first filter lets Spark keep only the top N rows per group before the shuffle.
    within_cap = (
        valid_inserts.withColumn(
            "place", row_number().over(Window.partitionBy(*GROUP_KEY).orderBy("seq"))
        )
        .filter(col("place") <= rule.limit)
        .join(group_sizes, GROUP_KEY, "left")
        .filter(col("place") + zeroifnull("wine_count") <= rule.limit)
    )
    verdict = (
        when(isnull("valid_id"), BAD_ID)
        .when(rule.applies() & isnull("has_slot"), CAPPED)
        .otherwise(ACCEPTED)
    )
    return (
        with_pdo_name(inserts, pdo)
        .join(valid_inserts.select("seq", lit(True).alias("valid_id")), "seq", "left")
        .join(within_cap.select("seq", lit(True).alias("has_slot")), "seq", "left")
        .select(
            *inserts.columns,
            verdict.alias("verdict"),
            when(verdict == CAPPED, rule.message()).alias("message"),
        )
    )


def build_insert_writes(
    snapshot: Snapshot,
    pdo: DataFrame,
    changes: DataFrame,
    rule: CapRule = DEFAULT_RULE,
    writer_id: int = DEFAULT_WRITER_ID,
) -> list[Write]:
    """Build the table writes that load the unprocessed inserts in ``changes``."""
    inserts = filter_unprocessed_changes(
        snapshot, changes.filter(is_insert()), INSERT_LOG, writer_id, ["seq"]
    )
    catalogue = StoredCatalogue(snapshot)
    wine_ids = inserts.select("wine_id").dropna().distinct()
    used_ids = (
        catalogue.wines(wine_ids)
        .select("wine_id")
        .union(snapshot.read(OFFERED_IDS, matching=wine_ids))
    )

    validated = materialize(
        validate_inserts(catalogue.sizes(inserts), pdo, inserts, used_ids, rule)
    )
    is_accepted = col("verdict") == ACCEPTED
    accepted = validated.filter(is_accepted)
    return [
        WINE.upsert(accepted),
        catalogue.sizes_write(accepted.select(*GROUP_KEY, lit(1)).dropna()),
        OFFERED_IDS.upsert(wine_ids),
        REJECTED_INSERTS.append(validated.filter(~is_accepted)),
        INSERT_LOG.append(validated),
    ]


def load_inserts(
    store: Store,
    pdo: DataFrame,
    changes: DataFrame,
    rule: CapRule = DEFAULT_RULE,
    writer_id: int = DEFAULT_WRITER_ID,
) -> Snapshot:
    """Write accepted inserts to the stored catalogue and the rest to ``REJECTED_INSERTS``."""
    return store.update(
        lambda snapshot: build_insert_writes(snapshot, pdo, changes, rule, writer_id)
    )


def read_catalogue_with_origin(snapshot: Snapshot) -> DataFrame:
    """Read the stored catalogue with the ``seq`` of the insert that loaded each wine, if any."""
    accepted = snapshot.read(INSERT_LOG).filter(col("verdict") == ACCEPTED)
    return snapshot.read(WINE).join(
        accepted.select("wine_id", "seq"), "wine_id", "left"
    )
