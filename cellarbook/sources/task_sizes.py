"""Tune partition sizes so that the data per task stays constant as tables grow.

Spark sizes tasks by compressed bytes and uses a fixed number of shuffle partitions. The shop's
narrow rows expand more than tenfold in a sort or hash table, so with those defaults a task that
joins and aggregates order lines grows to gigabytes. The limits here are applied as AQE settings:
unlike ``repartition``, they affect every stage, add no shuffle and still allow skewed keys to be
split. Plans are evaluated lazily, after they are returned, so the settings stay on the session.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Config key for the target compressed bytes per task. Set to 0 to disable tuning.
TASK_BYTES_SETTING = "spark.cellarbook.taskBytes"
DEFAULT_TASK_BYTES = 16 * 2**20

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark size settings, as multiples of the target bytes per task.
_SIZE_SETTING_FACTORS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2,
}

# Ratio of shuffle size, including joined columns, to Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 5
_MAX_SAMPLED_FILES = 32

# Approximate size during a sort of a row with a few ID columns.
_SORTED_ROW_BYTES = 64


def size_tasks_for_table(df: DataFrame) -> None:
    """Configure more, smaller tasks if the table's size requires it. Never makes tasks larger."""
    spark = df.sparkSession
    if _get_task_bytes(spark):
        size_tasks_for_shuffle(
            spark, _SHUFFLE_EXPANSION_FACTOR * _estimate_stored_bytes(df)
        )


def size_tasks_for_shuffle(spark: SparkSession, shuffle_bytes: float) -> int:
    """Tune task sizes for a shuffle. Return the required task count, or 0 if tuning is disabled."""
    task_bytes = _get_task_bytes(spark)
    required_partitions = math.ceil(shuffle_bytes / task_bytes) if task_bytes else 0
    current_partitions = spark.conf.get(
        INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    if required_partitions <= min(
        int(current_partitions), spark.sparkContext.defaultParallelism
    ):
        return required_partitions
    spark.conf.set(
        INITIAL_PARTITIONS_SETTING, max(required_partitions, int(current_partitions))
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for conf_key, factor in _SIZE_SETTING_FACTORS.items():
        spark.conf.set(
            conf_key, min(factor * task_bytes, parse_bytes(spark.conf.get(conf_key)))
        )
    return required_partitions


def get_hot_key_threshold(spark: SparkSession) -> float:
    """Return the maximum rows per key to shuffle to one task, or infinity if tuning is disabled."""
    return _get_task_bytes(spark) / _SORTED_ROW_BYTES or math.inf


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def _estimate_stored_bytes(df: DataFrame) -> float:
    """Estimate the total input file size, using an evenly spaced sample if there are many files."""
    spark, files = df.sparkSession, df.inputFiles()
    if not files:
        return 0
    path_type = spark._jvm.org.apache.hadoop.fs.Path
    uri_type = spark._jvm.java.net.URI
    sampled_paths = [
        path_type(uri_type(f))
        for f in files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    ]
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_sizes = [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        for path in sampled_paths
    ]
    return sum(file_sizes) * len(files) / len(sampled_paths)
