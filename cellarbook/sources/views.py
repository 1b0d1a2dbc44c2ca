"""Expose stored tables as catalog views that any Spark SQL session can read without this library."""

from __future__ import annotations

from cellarbook.sources.files import HadoopFolder
from cellarbook.sources.schemas import parse_column_types
from cellarbook.sources.tables import TableLayout


def create_or_update_view(
    database: str, layout: TableLayout, root: HadoopFolder
) -> None:
    """Point a table's view at the directories in ``layout`` in a single catalog operation."""
    spark = root.spark
    view_name = f"{database}.{layout.table.name}"
    location = root.path("_database").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    ddl_command = (
        "ALTER VIEW"
        if spark.catalog.tableExists(view_name)
        else "CREATE OR REPLACE VIEW"
    )
    spark.sql(f"{ddl_command} {view_name} AS {_build_select_sql(layout, root)}")


def _build_select_sql(layout: TableLayout, root: HadoopFolder) -> str:
    column_types = parse_column_types(layout.table.schema)
    if not layout.folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
        )
        return f"SELECT {null_columns} WHERE false"
    path_glob = root.path("{" + ",".join(layout.folders) + "}").replace("`", "``")
    return f"SELECT {', '.join(column_types)} FROM parquet.`{path_glob}`"
