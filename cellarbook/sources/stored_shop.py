"""Store-backed shop tables, bucketed so that per-customer metrics read only a few buckets."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from cellarbook.sources.schemas import BASE_TABLES, SCHEMAS, parse_column_types
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot
from cellarbook.sources.tables import Table

# Denormalize the order's customer_id onto each line so that lines can be bucketed by customer.
_LINE_WITH_CUSTOMER_SCHEMA = f"{SCHEMAS['order_line']}, customer_id bigint"

STORED_TABLES = {
    table.name: table
    for table in (
        Table.of_shop("shop_customer", "customer_id"),
        Table("customer_order", SCHEMAS["customer_order"], bucket_by=["customer_id"]),
        Table("order_line", _LINE_WITH_CUSTOMER_SCHEMA, bucket_by=["customer_id"]),
        Table.of_shop("wine", "wine_id"),
        Table.of_shop("winery", "winery_id"),
        Table("wine_grape", SCHEMAS["wine_grape"], bucket_by=["wine_id"]),
        Table.of_shop("pdo", "pdo_id"),
    )
}


class StoredShop(Shop):
    """Read the tables in ``names`` from a snapshot, and other or missing ones from ``fallback``."""

    def __init__(
        self,
        snapshot: Snapshot,
        fallback: Shop | None = None,
        names: Collection[str] = BASE_TABLES,
    ) -> None:
        super().__init__(self._open)
        self._snapshot = snapshot
        self._rest = fallback
        self._names = names

    def part(self, name: str, keys_df: DataFrame) -> DataFrame:
        # Lines are bucketed by the stored orders' customers, so pruning is unsafe if orders are overridden.
        if (
            name in self._given
            or name == "order_line"
            and "customer_order" in self._given
        ):
            return self.table(name)
        return self._open(name, keys_df)

    def reopened(self) -> Shop:
        fallback = self._rest and self._rest.reopened()
        return StoredShop(self._snapshot.store.latest(), fallback, self._names).replace(
            **self._given
        )

    def _open(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        if name in self._names and name in self._snapshot.tables:
            df = self._snapshot.read(self._snapshot.table(name), matching=keys_df)
            return df.select(*parse_column_types(SCHEMAS[name]))
        if self._rest is None:
            root = self._snapshot.store.folder.root
            raise FileNotFoundError(f"no table {name} was loaded into {root}")
        return (
            self._rest.table(name)
            if keys_df is None
            else self._rest.part(name, keys_df)
        )
