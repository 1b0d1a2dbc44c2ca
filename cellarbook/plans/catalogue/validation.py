"""Validation of the change feed without applying any changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from cellarbook.functions.text import exceeds_varchar_limit
from cellarbook.operators.joins import lookup_join
from cellarbook.plans.catalogue.cap import (
    DEFAULT_RULE,
    GROUP_KEY,
    CapRule,
    count_wines_by_group,
    is_pdo_name_too_long,
    with_pdo_name,
)
from cellarbook.plans.catalogue.changes import (
    ACCEPTED,
    CAPPED,
    CHANGE_SCHEMA,
    NAME_TOO_LONG,
    NO_MATCH,
    is_insert,
    is_id_change,
    is_update,
)
from cellarbook.sources.schemas import NAME_LIMITS, parse_column_types
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table

SUSPECT_CHANGES = Table("suspect_changes", f"{CHANGE_SCHEMA}, problems array<string>")


def validate_updates(
    wine: DataFrame, pdo: DataFrame, changes: DataFrame, rule: CapRule = DEFAULT_RULE
) -> DataFrame:
    """Validate each update independently against the catalogue.

    Returns ``(seq, wine_id, peers, verdict, message)``. Even price-only updates are checked, so a
    wine in an over-cap group cannot be updated in place. ``peers`` excludes the wine with the
    update's *new* id, so an update that changes the id counts its own old row. If the new id is
    null, ``peers`` is 0.
    """
    updates = (
        changes.filter(is_update())
        .select("seq", "old_wine_id", "wine_id", *GROUP_KEY)
        .distinct()
    )
    existing_ids = wine.select(
        col("wine_id").alias("old_wine_id"), lit(True).alias("found")
    )
    stored_groups = wine.select("wine_id", struct(*GROUP_KEY).alias("stored_group"))

    enriched = lookup_join(
        with_pdo_name(updates, pdo), existing_ids, "old_wine_id", "left"
    )
    enriched = lookup_join(enriched, stored_groups, "wine_id", "left")
    enriched = lookup_join(enriched, count_wines_by_group(wine), GROUP_KEY, "left")

    already_in_group = col("stored_group").eqNullSafe(struct(*GROUP_KEY)).cast("int")
    peer_count = zeroifnull(
        when(isnotnull("wine_id"), col("wine_count") - already_in_group)
    )
    verdict = (
        when(isnull("found"), NO_MATCH)
        .when(is_pdo_name_too_long(), NAME_TOO_LONG)
        .when(rule.applies() & (peer_count >= rule.limit), CAPPED)
        .otherwise(ACCEPTED)
    )
    return enriched.select(
        "seq",
        "wine_id",
        peer_count.alias("peers"),
        verdict.alias("verdict"),
        when(verdict == CAPPED, rule.message()).alias("message"),
    )


def find_invalid_changes(
    wine: DataFrame, pdo: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return one row per malformed, duplicated or conflicting change, listing its ``problems``."""
    enriched = changes.groupBy(*parse_column_types(CHANGE_SCHEMA)).agg(
        count("*").alias("copies")
    )
    enriched = with_pdo_name(enriched, pdo)

    id_origins = (
        changes.select("wine_id", "seq")
        .unionByName(
            wine.select("wine_id", lit(True).alias("stored")), allowMissingColumns=True
        )
        .groupBy("wine_id")
        .agg(F.max("stored"), F.min("seq"))
    )
    first_seq_in_batch = (
        changes.select(
            "batch_id", explode(array("wine_id", "old_wine_id")).alias("id"), "seq"
        )
        .groupBy("batch_id", "id")
        .agg(F.min("seq"))
    )
    is_known, seen_in_batch = {}, {}
    for id_col in ("wine_id", "old_wine_id"):
        stored_col = f"{id_col}_stored"
        first_seq_col = f"{id_col}_issued"
        batch_seq_col = f"{id_col}_mentioned"
        enriched = lookup_join(
            enriched, id_origins.toDF(id_col, stored_col, first_seq_col), id_col, "left"
        )
        enriched = lookup_join(
            enriched,
            first_seq_in_batch.toDF("batch_id", id_col, batch_seq_col),
            ["batch_id", id_col],
            "left",
        )
        is_known[id_col] = col(stored_col) | (col(first_seq_col) < col("seq"))
        seen_in_batch[id_col] = col(batch_seq_col) < col("seq")

    problems = _matching_condition_names(
        repeated=col("copies") > 1,
        bad_op=~(is_insert() | is_update()),
        null_id=isnull("wine_id") | (is_update() & isnull("old_wine_id")),
        unknown_wine=(
            is_update()
            & isnotnull("old_wine_id")
            & ~is_known["old_wine_id"].eqNullSafe(True)
        ),
        id_reused=(is_insert() | is_id_change()) & is_known["wine_id"],
        touched_twice=seen_in_batch["wine_id"] | seen_in_batch["old_wine_id"],
        name_too_long=exceeds_varchar_limit("wine_name", NAME_LIMITS["wine_name"])
        | is_pdo_name_too_long(),
    )
    invalid_changes = enriched.withColumn("problems", problems).filter(
        size("problems") > 0
    )
    return invalid_changes.select(*SUSPECT_CHANGES.columns)


def _matching_condition_names(**conditions: Column) -> Column:
    """Return an array column with the names of the conditions that are true."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def publish_invalid_changes(
    store: Store, wine: DataFrame, pdo: DataFrame, changes: DataFrame
) -> Snapshot:
    """Overwrite the table of changes that need manual review before they are applied."""
    return store.write(
        SUSPECT_CHANGES.replace(find_invalid_changes(wine, pdo, changes))
    )
