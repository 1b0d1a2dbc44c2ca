"""Read the shop tables as Structured Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.sources.files import HadoopFolder
from cellarbook.sources.schemas import SCHEMAS
from cellarbook.sources.shop import table_path


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a table's files, oldest first, using its declared schema.

    Each micro-batch reads all new files, or at most ``max_files_per_trigger`` if set.
    """
    if not HadoopFolder(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(
            f"there is no table to stream at {table_path(data_dir, name)}"
        )
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Use a glob so that a single file also works; a plain path must be a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
