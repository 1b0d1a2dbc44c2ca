"""Publishing, upserts and drift detection for the stored report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, struct, when

from cellarbook.plans.report.figures import (
    DEFAULT_OPTIONS,
    CustomerSelector,
    ReportOptions,
    build_report,
    compute_report_metrics,
    is_error,
    filter_customers,
    build_report_rows,
)
from cellarbook.sources.scratch import materialize, scratch_scope
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Table, Write

REPORT = Table.of_shop("report_customer", "customer_id")

# Customers omitted from their latest build because a value overflows its report column.
OMITTED_CUSTOMERS = Table(
    "omitted_customers", "customer_id bigint, reason string", key=("customer_id",)
)

# Rows written by the last merge, with flags for whether each already existed and whether it changed.
MERGED_REPORT_ROWS = Table(
    "merged_report_rows", f"{REPORT.schema}, was_stored boolean, differed boolean"
)

VALUE_COLUMNS = [name for name in REPORT.columns if name not in REPORT.key]


def publish_report(
    store: Store,
    shop: Shop,
    customers: CustomerSelector = None,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> Snapshot:
    """Build and store the report, and record the customers omitted from it.

    A full build overwrites the stored report. A partial build upserts only the selected customers.
    """
    with scratch_scope(store.spark):
        metrics = materialize(
            compute_report_metrics(filter_customers(shop, customers), options)
        )
        report_df = build_report_rows(metrics, options)
        diagnostics = metrics.withColumn("reason", col("code"))
        if customers is None:
            return store.write(
                REPORT.replace(report_df),
                OMITTED_CUSTOMERS.replace(diagnostics.filter(is_error())),
            )
        return store.write(
            REPORT.upsert(report_df),
            OMITTED_CUSTOMERS.upsert(diagnostics, remove_if=~is_error()),
        )


def build_merge_writes(base: Snapshot, report_df: DataFrame) -> list[Write]:
    """Build the writes that upsert report rows and record the merge outcome of each row."""
    stored_df = _pack_values(
        base.read_buckets(REPORT, report_df.select("customer_id")), "stored"
    )
    compared_df = report_df.join(stored_df, "customer_id", "left").withColumns(
        {
            "was_stored": isnotnull("stored"),
            "differed": ~struct(*VALUE_COLUMNS).eqNullSafe(col("stored")),
        }
    )
    return [REPORT.upsert(report_df), MERGED_REPORT_ROWS.replace(compared_df)]


def upsert_report(store: Store, report_df: DataFrame) -> Snapshot:
    """Upsert rows into the stored report, creating the table if it does not exist.

    Matched rows are fully overwritten, including with nulls, and no rows are deleted. A null or
    duplicate ``customer_id`` in the source raises ``ValueError`` before anything is written.
    """
    with scratch_scope(store.spark):
        source_df = materialize(report_df)
        key_counts = source_df.groupBy("customer_id").count()
        invalid_key = key_counts.filter(
            isnull("customer_id") | (col("count") > 1)
        ).first()
        if invalid_key:
            raise ValueError(
                f"null or repeated customer_id in the source: {invalid_key.customer_id}"
            )
        return store.update(lambda base: build_merge_writes(base, source_df))


def _merge_action(tell_unchanged: bool) -> Column:
    action = when(~col("was_stored"), "inserted")
    if tell_unchanged:
        action = action.when(~col("differed"), "unchanged")
    return action.otherwise("updated").alias("action")


def read_merged_rows(snapshot: Snapshot) -> DataFrame:
    """Return the rows written by the last merge, with ``action`` set to inserted or updated."""
    return snapshot.read(MERGED_REPORT_ROWS).select(
        *REPORT.columns, _merge_action(tell_unchanged=False)
    )


def read_report_with_actions(
    snapshot: Snapshot, tell_unchanged: bool = False
) -> DataFrame:
    """Return the full stored report with the action the last merge applied to each row.

    ``action`` is inserted, updated or kept. If ``tell_unchanged`` is set, a row overwritten with
    identical values is labelled unchanged instead of updated.
    """
    actions = snapshot.read(MERGED_REPORT_ROWS).select(
        "customer_id", _merge_action(tell_unchanged)
    )
    return (
        snapshot.read(REPORT)
        .join(actions, "customer_id", "left")
        .fillna({"action": "kept"})
    )


def find_drift(shop: Shop, stored_df: DataFrame) -> DataFrame:
    """Return the customers whose stored report row differs from the recomputed one.

    ``status`` is missing (never stored), stale (``changed_columns`` lists the differences), unfit
    (the recomputed values overflow the report schema) or orphan (the customer no longer exists).
    """
    customers = shop.shop_customer.select("customer_id", lit(True).alias("known"))
    current_df = customers.join(
        _pack_values(build_report(shop), "fresh"), "customer_id", "left"
    )
    joined_df = current_df.join(
        _pack_values(stored_df, "stored"), "customer_id", "full"
    )

    fresh_values = col("fresh")
    stored_values = col("stored")
    status = (
        when(stored_values.isNull(), "missing")
        .when(fresh_values.isNotNull(), "stale")
        .when(col("known"), "unfit")
        .otherwise("orphan")
    )
    changed_columns = [
        when(~fresh_values[name].eqNullSafe(stored_values[name]), name)
        for name in VALUE_COLUMNS
    ]
    return joined_df.filter(~fresh_values.eqNullSafe(stored_values)).select(
        "customer_id",
        status.alias("status"),
        when(status == "stale", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        (fresh_values["total_spent"] - stored_values["total_spent"]).alias(
            "spent_difference"
        ),
    )


def _pack_values(report_df: DataFrame, struct_name: str) -> DataFrame:
    return report_df.select("customer_id", struct(*VALUE_COLUMNS).alias(struct_name))
