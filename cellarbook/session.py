"""SparkSession setup with the default configuration the jobs are tuned for."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

# Adaptive query execution (AQE) sizes shuffle partitions, picks broadcast joins from runtime
# statistics and splits skewed join keys. ANSI mode raises on arithmetic overflow instead of silently
# returning null. A job generates more classes than the default codegen cache holds, and streams
# rerun it for every micro-batch, so the cache is enlarged and shared across identical stages.
SPARK_DEFAULTS = {
    "spark.app.name": "cellarbook",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ARCHIVE_NAME = "cellarbook-code.zip"
_distribution_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.config(map={**SPARK_DEFAULTS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that tasks can import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _distribution_lock:
        # If the package is not a directory, it was loaded from an archive Spark already distributes.
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", _ARCHIVE_NAME)
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        sc.addPyFile(str(archive_path))
