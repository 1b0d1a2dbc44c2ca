"""Customer reports and catalogue rules for a wine shop, on Apache Spark.

This module exports the API for the two core jobs: refreshing the customer report, and writing to
the wine catalogue while enforcing its cap. Batch analyses are in the ``plans`` package and
streaming jobs are in ``streaming``.
"""

from cellarbook.plans.catalogue.cap import CapRule
from cellarbook.plans.catalogue.changes import PDO, WINE, ConflictingChange, edit_pdos
from cellarbook.plans.catalogue.inserts import load_inserts
from cellarbook.plans.catalogue.writes import (
    WriteRejected,
    apply_batches,
    apply_concurrently,
    apply_statements,
    apply_transaction,
)
from cellarbook.plans.quality.loading import load_tables
from cellarbook.plans.report.figures import ReportOptions, build_report
from cellarbook.plans.report.history import replay_calls
from cellarbook.plans.report.incremental import (
    change_catalogue_and_refresh,
    refresh_since_last_run,
)
from cellarbook.plans.report.refresh import (
    RefreshError,
    refresh_customer,
    refresh_in_batches,
    refresh_requested,
)
from cellarbook.plans.report.stored import REPORT, publish_report, upsert_report
from cellarbook.session import create_session
from cellarbook.sources.shop import Shop
from cellarbook.sources.stored_shop import StoredShop

__all__ = [
    "PDO",
    "REPORT",
    "WINE",
    "CapRule",
    "ConflictingChange",
    "RefreshError",
    "ReportOptions",
    "Shop",
    "StoredShop",
    "WriteRejected",
    "apply_batches",
    "apply_concurrently",
    "apply_statements",
    "apply_transaction",
    "build_report",
    "change_catalogue_and_refresh",
    "create_session",
    "edit_pdos",
    "load_inserts",
    "load_tables",
    "publish_report",
    "refresh_customer",
    "refresh_in_batches",
    "refresh_requested",
    "refresh_since_last_run",
    "replay_calls",
    "upsert_report",
]
