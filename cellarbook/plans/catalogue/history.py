"""Price history and wine id lineage, derived from the change feed.

The catalogue holds only current values. Both histories reflect the changes as submitted, without
enforcing the cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, max_by, struct

from cellarbook.operators.graphs import follow_chains
from cellarbook.operators.joins import lookup_join
from cellarbook.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    slice_large_groups,
    with_preceding_aggregates,
)
from cellarbook.plans.catalogue.changes import filter_in_place_updates, is_id_change
from cellarbook.plans.purchases import with_line_count
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table

PRICE_HISTORY = Table(
    "wine_price_history",
    "wine_id bigint, version int, price decimal(10,2), valid_from timestamp_ntz, "
    "valid_to timestamp_ntz",
)


def build_price_history(wine: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per wine and price period.

    Version 1 is the stored price and has a null ``valid_from``. Among updates with the same
    timestamp, the highest ``seq`` wins. Null is treated as a regular price, and an update that
    repeats the current price does not create a version.
    """
    price_updates = (
        lookup_join(
            filter_in_place_updates(changes),
            wine.select("wine_id"),
            "wine_id",
            "left_semi",
        )
        .groupBy("wine_id", col("changed_at").alias("since"))
        .agg(max_by("price", "seq").alias("price"))
    )
    timeline = price_updates.unionByName(
        wine.select("wine_id", "price"), allowMissingColumns=True
    )
    sliced = slice_large_groups(timeline, ["wine_id"], ["since"])

    with_previous = with_preceding_aggregates(
        sliced, ["wine_id"], ["since"], previous=running_max(struct("since", "price"))
    )
    price_changed = ~col("price").eqNullSafe(col("previous.price"))
    period_starts = with_previous.filter(isnull("previous") | price_changed)
    numbered = with_preceding_aggregates(
        period_starts, ["wine_id"], ["since"], earlier=running_sum(lit(1))
    )

    # Each period start opens a new version and closes the previous one.
    boundaries = numbered.selectExpr(
        "wine_id",
        "stack(2, earlier + 1, price, since, null, earlier, null, null, since)"
        " as (version, price, valid_from, valid_to)",
    )
    return (
        boundaries.filter(col("version") > 0)
        .groupBy("wine_id", "version")
        .agg(*[F.max(name).alias(name) for name in ("price", "valid_from", "valid_to")])
    )


def publish_price_history(
    store: Store, wine: DataFrame, changes: DataFrame
) -> Snapshot:
    """Rebuild and overwrite the stored price history."""
    return store.update(
        lambda _: [PRICE_HISTORY.replace(build_price_history(wine, changes))]
    )


def build_id_lineage(shop: Shop, changes: DataFrame) -> DataFrame:
    """Return each renumbered wine's final id and the number of order lines using its original id.

    Each id change links to the next change whose ``old_wine_id`` is its new id. Chains advance in
    ``seq`` order, so they terminate even if they revisit an earlier id.
    """
    id_changes = (
        changes.filter(is_id_change())
        .select("seq", "old_wine_id", "wine_id")
        .distinct()
    )
    id_events = id_changes.selectExpr(
        "seq", "stack(2, old_wine_id, seq, wine_id, null) as (id, departure)"
    )
    seq_desc = [desc("seq")]
    links = with_preceding_aggregates(
        slice_large_groups(id_events, ["id"], seq_desc),
        ["id"],
        seq_desc,
        next=running_min(col("departure")),
    ).filter(isnull("departure"))
    chains = follow_chains(links.select(col("seq").alias("node"), "next"))

    first_changes = (
        id_changes.groupBy(col("old_wine_id").alias("wine_id"))
        .agg(F.min("seq").alias("node"))
        .join(shop.wine, "wine_id", "left_semi")
    )
    new_ids = id_changes.select(
        col("seq").alias("last"), col("wine_id").alias("final_wine_id")
    )
    lineage = lookup_join(first_changes.join(chains, "node"), new_ids, "last").select(
        "wine_id",
        "final_wine_id",
        col("length").alias("hops"),
        col("last").alias("last_seq"),
    )
    return with_line_count(lineage, shop)
