"""Catalogue lookups for the wines and group sizes that a write references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellarbook.operators.joins import lookup_join
from cellarbook.plans.catalogue.cap import GROUP_KEY, count_wines_by_group
from cellarbook.plans.catalogue.changes import WINE
from cellarbook.sources.store import Snapshot
from cellarbook.sources.tables import Table, Write

GROUP_SIZES = Table(
    "wine_group_sizes", "vintage int, pdo_id bigint, wine_count bigint", key=GROUP_KEY
)


class Catalogue:
    """A catalogue backed by a DataFrame. Lookups require a full scan."""

    def __init__(self, wine: DataFrame) -> None:
        self._wine = wine

    def wines(self, wine_ids: DataFrame) -> DataFrame:
        """Return the wines matching the given distinct ids."""
        return lookup_join(self._wine, wine_ids, "wine_id", "left_semi")

    def sizes(self, group_keys: DataFrame) -> DataFrame:
        """Return ``(vintage, pdo_id, wine_count)`` for the non-empty groups in ``group_keys``."""
        return count_wines_by_group(self._wine, group_keys)


class StoredCatalogue:
    """A catalogue backed by a store snapshot. Lookups read only the matching buckets.

    Group sizes live in a separate table that every cap-enforcing write updates along with the wines.
    If the wines were written without updating it, the next such write recounts all groups.
    """

    def __init__(self, snapshot: Snapshot) -> None:
        self._base = snapshot
        self._is_counted = (
            snapshot.layout(GROUP_SIZES).version >= snapshot.layout(WINE).version
        )

    def wines(self, wine_ids: DataFrame) -> DataFrame:
        return self._base.read(WINE, matching=wine_ids)

    def sizes(self, group_keys: DataFrame) -> DataFrame:
        if not self._is_counted:
            return count_wines_by_group(self._base.read(WINE), group_keys)
        return self._base.read(
            GROUP_SIZES, matching=group_keys.select(*GROUP_KEY).dropna().distinct()
        )

    def sizes_write(self, size_deltas: DataFrame) -> Write:
        """Build the group size write to accompany a wine write, from ``(vintage, pdo_id, gain)`` rows."""
        current_sizes = (
            self.sizes(size_deltas)
            if self._is_counted
            else count_wines_by_group(self._base.read(WINE))
        )
        updated_sizes = (
            current_sizes.union(size_deltas)
            .groupBy(*GROUP_KEY)
            .agg(F.sum("wine_count").alias("wine_count"))
        )
        is_empty = col("wine_count") == 0
        if self._is_counted:
            return GROUP_SIZES.upsert(updated_sizes, remove_if=is_empty)
        return GROUP_SIZES.replace(updated_sizes.filter(~is_empty))
