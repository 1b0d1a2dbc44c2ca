"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that are read several times or feed the next iteration are written as Parquet. Unlike a
cache, this survives executor loss. Unlike an RDD checkpoint, it gives downstream plans column
pruning and accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cellarbook.sources.files import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_root_lock = threading.Lock()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local mode falls back to a temp directory removed at exit."""
    with _root_lock:
        sc = spark.sparkContext
        root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if root:
            return root.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="cellarbook-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def _generate_folder_name() -> str:
    return f"cellarbook-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return f"{get_scratch_root(spark)}/{_generate_folder_name()}"


def _materialize_to_parquet(df: DataFrame, folder_name: str) -> DataFrame:
    tracked_folders = _scope.get()
    if tracked_folders is not None:
        tracked_folders.append(folder_name)
    path = f"{get_scratch_root(df.sparkSession)}/{folder_name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    return _materialize_to_parquet(df, _generate_folder_name())


def make_rolling_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` variant for loops that deletes the previous table after each write."""
    folder_names: list[str] = []

    def materialize_next(df: DataFrame) -> DataFrame:
        folder_names.append(_generate_folder_name())
        materialized_df = _materialize_to_parquet(df, folder_names[-1])
        if len(folder_names) > 1:
            HadoopFolder(df.sparkSession, get_scratch_root(df.sparkSession)).remove(
                folder_names.pop(0)
            )
        return materialized_df

    return materialize_next


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` wrote inside the block."""
    tracked_folders: list[str] = []
    token = _scope.set(tracked_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        if tracked_folders:
            scratch_root = HadoopFolder(spark, get_scratch_root(spark))
            for folder_name in tracked_folders:
                scratch_root.remove(folder_name)
