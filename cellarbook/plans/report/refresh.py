"""On-demand refresh of the stored report for one customer, multiple calls, or batches of calls."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from cellarbook.functions.text import NULL_TEXT
from cellarbook.operators.joins import join_null_safe, lookup_join
from cellarbook.plans.report.calls import (
    MESSAGES,
    SMALLINT_IDS,
    UNKNOWN_CUSTOMER,
    diagnose_calls,
    deduplicate_calls,
    build_record_struct,
    with_diagnostic_code,
)
from cellarbook.plans.report.figures import (
    DEFAULT_OPTIONS,
    NO_ORDERS,
    ReportOptions,
    compute_report_metrics,
    is_error,
    filter_customers,
    build_report_rows,
)
from cellarbook.plans.report.stored import REPORT, build_merge_writes
from cellarbook.sources.scratch import materialize, scratch_scope
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table, Write

logger = logging.getLogger(__name__)

_DIAGNOSTIC_SCHEMA = (
    "request_id bigint, customer_id bigint, code string, message string"
)
FAILED_CALLS = Table.by_rising_id("failed_calls", _DIAGNOSTIC_SCHEMA, "request_id")
CALL_NOTICES = Table.by_rising_id("call_notices", _DIAGNOSTIC_SCHEMA, "request_id")

CALL_BATCHES = Table.by_rising_id(
    "call_batches",
    "batch_id bigint, requests bigint, committed boolean, failed_request_id bigint, "
    "inserted bigint, updated bigint",
    "batch_id",
)


class RefreshError(Exception):
    """Raised when a single refresh call fails. Nothing is written; ``code`` gives the reason."""

    def __init__(self, code: str, customer_id: int | None) -> None:
        template = MESSAGES.get(code, f"customer %s does not fit the report: {code}")
        super().__init__(template % (NULL_TEXT if customer_id is None else customer_id))
        self.code = code
        self.customer_id = customer_id


def refresh_customer(
    store: Store,
    shop: Shop,
    customer_id: int | None,
    options: ReportOptions = DEFAULT_OPTIONS,
    smallint_id: bool = False,
) -> Row:
    """Refresh one customer's stored row and return it as a seven-field record.

    Raises ``RefreshError`` for an unknown customer or a value that overflows its column, including
    an ID outside the 16-bit range if ``smallint_id`` is set. Logs a notice if the customer has no
    orders. A ``StoredShop`` is read by bucket; with plain files, each call scans all order lines.
    """
    with scratch_scope(store.spark):
        metrics = materialize(
            compute_report_metrics(filter_customers(shop, [customer_id]), options)
        )
        status = metrics.select("code", is_error().alias("failed")).first()
        if status is None:
            raise RefreshError(UNKNOWN_CUSTOMER, customer_id)
        if status.failed:
            raise RefreshError(status.code, customer_id)
        if smallint_id and customer_id not in SMALLINT_IDS:
            raise RefreshError("id_overflow", customer_id)

        report_df = build_report_rows(metrics, options)
        store.write(REPORT.upsert(report_df))
        if status.code == NO_ORDERS:
            logger.info(MESSAGES[NO_ORDERS], customer_id)
        return report_df.select(build_record_struct()).first()[0]


def build_diagnostic_writes(requests: DataFrame, metrics: DataFrame) -> list[Write]:
    """Build the upserts that log failed calls and notices. Keyed by request, so idempotent."""
    diagnostics = materialize(diagnose_calls(deduplicate_calls(requests), metrics))
    return [
        FAILED_CALLS.upsert(diagnostics.filter(is_error())),
        CALL_NOTICES.upsert(diagnostics.filter(~is_error())),
    ]


def refresh_requested(
    store: Store,
    shop: Shop,
    requests: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> Snapshot:
    """Run refresh calls independently. A failed call is logged and writes no report row."""

    def build_writes(base: Snapshot) -> list[Write]:
        metrics = materialize(
            compute_report_metrics(filter_customers(shop, requests), options)
        )
        return build_merge_writes(
            base, build_report_rows(metrics, options)
        ) + build_diagnostic_writes(requests, metrics)

    return store.update(build_writes)


def refresh_in_batches(
    store: Store,
    shop: Shop,
    requests: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> Snapshot:
    """Run each batch of refresh calls as a transaction: one failed call aborts the whole batch.

    A customer's row does not depend on the requesting batch, so all batches are validated together.
    Order matters only for the log, where a new customer's insert is attributed to the first
    committed batch that contains them. A batch whose outcome is unchanged keeps its log row.
    """

    def build_writes(base: Snapshot) -> list[Write]:
        metrics = materialize(
            compute_report_metrics(filter_customers(shop, requests), options)
        )
        batches = materialize(
            with_diagnostic_code(deduplicate_calls(requests), metrics)
            .groupBy("batch_id")
            .agg(
                count("*").alias("requests"),
                count_distinct("customer_id").alias("customers"),
                F.min(when(is_error(), col("request_id"))).alias("failed_request_id"),
            )
            .withColumn("committed", isnull("failed_request_id"))
        )
        first_commits = (
            lookup_join(requests, batches.filter("committed"), "batch_id", "left_semi")
            .groupBy("customer_id")
            .agg(F.min("batch_id").alias("batch_id"))
        )
        insert_counts = (
            first_commits.join(base.read(REPORT), "customer_id", "left_anti")
            .groupBy("batch_id")
            .agg(count("*").alias("inserted"))
        )
        update_count = when(
            col("committed"), col("customers") - col("inserted")
        ).otherwise(0)
        batch_log = batches.join(insert_counts, "batch_id", "left").fillna(
            {"inserted": 0}
        )
        existing_log = base.read_named(CALL_BATCHES, batches, "batch_id")
        outcome_columns = ["batch_id", "requests", "failed_request_id"]
        batch_log = join_null_safe(
            batch_log, existing_log, outcome_columns, "left_anti"
        )
        report_df = build_report_rows(metrics, options).join(
            first_commits, "customer_id", "left_semi"
        )
        return [
            REPORT.upsert(report_df),
            CALL_BATCHES.upsert(batch_log.withColumn("updated", update_count)),
        ]

    return store.update(build_writes)
