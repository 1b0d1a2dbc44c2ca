"""Load the shop's input tables from a Parquet directory, a catalog database or DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from cellarbook.sources.schemas import SCHEMAS, check_schema
from cellarbook.sources.task_sizes import size_tasks_for_table


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's ``<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


class Shop:
    """Expose the tables in ``SCHEMAS`` as attributes, such as ``shop.order_line``.

    Tables are loaded lazily, so a job requires only the tables it reads. The file listing is fixed
    on first access, so every step of a job sees the same rows. Loading a large table also tunes
    the session's task sizes; see ``task_sizes``.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], **overrides: DataFrame
    ) -> None:
        self._open_table = load_table
        self._given = overrides
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, strict: bool = False
    ) -> Shop:
        """Read Parquet tables from a directory using their declared schemas.

        Spark reads missing columns as null. ``strict`` validates the file schemas first and raises
        ``SchemaError`` instead, at the cost of one small job per table.
        """

        def load_table(name: str) -> DataFrame:
            path = table_path(data_dir, name)
            if strict:
                check_schema(name, spark.read.parquet(path, mergeSchema=True))
            return spark.read.schema(SCHEMAS[name]).parquet(path)

        return cls(load_table)

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> Shop:
        """Read tables or views from a catalog database and validate their schemas."""

        def load_table(name: str) -> DataFrame:
            spark.catalog.refreshTable(f"{database}.{name}")
            return check_schema(name, spark.table(f"{database}.{name}"))

        return cls(load_table)

    def table(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
            size_tasks_for_table(self._opened[name])
        return self._opened[name]

    def part(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows for the given distinct keys. Plain files are not pruned."""
        return self.table(name)

    def reopened(self) -> Shop:
        """Return a copy with fresh file listings, for jobs that run while new files arrive."""
        return Shop(self._open_table, **self._given)

    def replace(self, **overrides: DataFrame) -> Shop:
        """Return a copy with the given tables overridden, for example by a newer catalogue."""
        unknown_tables = sorted(overrides.keys() - SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"not tables of the shop: {', '.join(unknown_tables)}")
        new_shop = copy(self)
        new_shop._given = self._given | overrides
        return new_shop

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"the shop has no table {name!r}")
        return self.table(name)
