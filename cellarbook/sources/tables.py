"""Tables stored as plain Parquet, with one directory per hash bucket of the key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cellarbook.operators.joins import join_null_safe
from cellarbook.sources.files import HadoopFolder
from cellarbook.sources.schemas import SCHEMAS, parse_column_types

# Config key for the bucket count used when a table is created or replaced. Defaults to one bucket
# per cluster core.
BUCKETS_SETTING = "spark.cellarbook.buckets"

_BUCKET_COLUMN = "_bucket"
_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Upserts require a ``key``.

    Rows are bucketed by the SQL expressions in ``bucket_by``, which default to the key.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    bucket_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "key", tuple(self.key))
        object.__setattr__(self, "bucket_by", tuple(self.bucket_by or self.key))

    @classmethod
    def of_shop(cls, name: str, *key: str) -> Table:
        """Define a stored table with the schema of the shop table ``name``."""
        return cls(name, SCHEMAS[name], key)

    @classmethod
    def by_rising_id(cls, name: str, schema: str, key: str) -> Table:
        """Define a table with an increasing key, bucketed by range so inserts touch few buckets."""
        return cls(name, schema, [key], [f"{key} div 4096"])

    @property
    def columns(self) -> list[str]:
        return list(parse_column_types(self.schema))

    def replace(self, df: DataFrame) -> Write:
        """Build a write that overwrites the whole table with ``df``."""
        return Write(self, "replace", df.selectExpr(*self._casts(self.columns)))

    def append(self, df: DataFrame) -> Write:
        """Build a write that appends ``df`` to an unbucketed table, such as a log."""
        if self.bucket_by:
            raise ValueError(f"{self.name} is bucketed, so rows must be upserted")
        return Write(self, "append", df.selectExpr(*self._casts(self.columns)))

    def upsert(self, df: DataFrame, remove_if: Column | None = None) -> Write:
        """Build an upsert of ``df`` (one row per key). Rows matching ``remove_if`` are deleted."""
        if not self.key:
            raise ValueError(f"{self.name} has no key to upsert by")
        is_deleted = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        flagged_df = df.withColumn(_TOMBSTONE_COLUMN, is_deleted)
        return Write(
            self,
            "upsert",
            flagged_df.selectExpr(*self._casts(self.columns), _TOMBSTONE_COLUMN),
        )

    def bucket(self, num_buckets: int) -> Column:
        return expr(f"pmod(xxhash64({', '.join(self.bucket_by)}), {num_buckets})")

    def buckets_of(self, df: DataFrame, num_buckets: int) -> set[int]:
        """Return the IDs of the buckets that the rows or keys in ``df`` hash to."""
        typed_df = df.selectExpr(
            *self._casts([c for c in df.columns if c in self.columns])
        )
        return {
            row[0]
            for row in typed_df.select(self.bucket(num_buckets)).distinct().collect()
        }

    def _casts(self, columns: Sequence[str]) -> list[str]:
        column_types = parse_column_types(self.schema)
        return [f"cast({name} as {column_types[name]}) {name}" for name in columns]


@dataclass(frozen=True)
class TableLayout:
    """A table's data directories and the store version that last wrote to it."""

    table: Table
    buckets: int = 0
    folders: tuple[str, ...] = ()
    version: int = 0

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> TableLayout:
        return cls(
            **entry
            | {"table": Table(**entry["table"]), "folders": tuple(entry["folders"])}
        )

    def published_in(self, version: int) -> TableLayout:
        return replace(self, version=version)

    def only(self, bucket_ids: set[int]) -> TableLayout:
        return replace(
            self,
            folders=tuple(f for f in self.folders if _parse_bucket_id(f) in bucket_ids),
        )

    def narrowed(self, keys_df: DataFrame) -> TableLayout:
        """Prune the layout to the buckets that can contain the given keys."""
        return (
            self.only(self.table.buckets_of(keys_df, self.buckets))
            if self.buckets
            else self
        )

    def read(self, root: HadoopFolder) -> DataFrame:
        if not self.folders:
            return root.spark.createDataFrame([], self.table.schema).limit(0)
        return root.spark.read.schema(self.table.schema).parquet(
            *map(root.path, self.folders)
        )


@dataclass(frozen=True, eq=False)
class Write:
    """A pending write, created by ``Table.replace``, ``Table.append`` or ``Table.upsert``."""

    table: Table
    mode: Literal["replace", "append", "upsert"]
    rows: DataFrame

    def save(
        self, base_layout: TableLayout, root: HadoopFolder, folder_name: str
    ) -> TableLayout:
        """Write to the new directory ``folder_name`` and return the updated table layout."""
        if self.mode == "replace":
            base_layout = TableLayout(self.table)
        if not self.table.bucket_by:
            self.rows.write.parquet(root.path(folder_name))
            return TableLayout(self.table, 0, (*base_layout.folders, folder_name))

        if base_layout.folders and base_layout.table.bucket_by == self.table.bucket_by:
            num_buckets = base_layout.buckets
            affected_buckets = self.table.buckets_of(self.rows, base_layout.buckets)
            if not affected_buckets:
                return base_layout
            affected_layout = base_layout.only(affected_buckets)
        else:
            num_buckets = _get_default_bucket_count(root.spark)
            affected_layout = base_layout
        df = (
            self._merged(affected_layout.read(root))
            if self.mode == "upsert"
            else self.rows
        )
        # Rebalancing coalesces small buckets into one task and splits a skewed one across several.
        rebalanced_df = df.withColumn(
            _BUCKET_COLUMN, self.table.bucket(num_buckets)
        ).hint("rebalance", _BUCKET_COLUMN)
        sort_cols = map(expr, self.table.key or self.table.bucket_by)
        sorted_df = rebalanced_df.sortWithinPartitions(_BUCKET_COLUMN, *sort_cols)
        sorted_df.write.partitionBy(_BUCKET_COLUMN).parquet(root.path(folder_name))

        unchanged_folders = set(base_layout.folders) - set(affected_layout.folders)
        folders = [
            *unchanged_folders,
            *root.matches(folder_name, f"{_BUCKET_COLUMN}=*"),
        ]
        if len(set(map(_parse_bucket_id, folders))) < len(folders):
            raise RuntimeError(
                f"the rows for {self.table.name} changed while they were written"
            )
        return TableLayout(
            self.table, num_buckets, tuple(sorted(folders, key=_parse_bucket_id))
        )

    def _merged(self, existing_df: DataFrame) -> DataFrame:
        unchanged_df = join_null_safe(
            existing_df, self.rows, self.table.key, "left_anti"
        )
        return unchanged_df.unionByName(
            self.rows.filter(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        )


def _get_default_bucket_count(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BUCKETS_SETTING, None) or spark.sparkContext.defaultParallelism
    )


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
