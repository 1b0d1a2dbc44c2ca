"""Command-line jobs that update a store from the source tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from cellarbook.plans.catalogue import history, inserts, validation, writes
from cellarbook.plans.catalogue.cap import DEFAULT_RULE, CapRule
from cellarbook.plans.catalogue.changes import (
    DEFAULT_WRITER_ID,
    WINE,
    edit_pdos,
    with_stored_catalogue,
)
from cellarbook.plans.models import recommendations
from cellarbook.plans.quality import loading
from cellarbook.plans.report import incremental, lines, refresh, stored
from cellarbook.plans.report.figures import DEFAULT_OPTIONS, ReportOptions, build_report
from cellarbook.plans.report.history import replay_calls
from cellarbook.plans.sales import sketches
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Snapshot, Store
from cellarbook.sources.tables import Write
from cellarbook.streaming import catalogue, matching, requests, sales


@dataclass(frozen=True)
class Run:
    """The store, data sources and configuration passed to every job."""

    store: Store
    source: Shop
    stream: Callable[[str], DataFrame] | None = None
    rule: CapRule = DEFAULT_RULE
    options: ReportOptions = DEFAULT_OPTIONS
    customers: list[int] | None = None
    every: str | None = None
    writer_id: int = DEFAULT_WRITER_ID

    @cached_property
    def shop(self) -> Shop:
        """The source tables, overlaid with the catalogue from the store's latest snapshot."""
        return with_stored_catalogue(self.source, self.store.latest())

    def catalogue_store(self) -> Store:
        """Return the store, initialising its wine table from the source if it is missing."""
        if WINE.name not in self.store.latest().tables:
            self.store.create(WINE.replace(self.source.wine))
        return self.store

    def catalogue_feed(self) -> tuple[Store, DataFrame, DataFrame, CapRule]:
        """Return the common arguments of cap-enforced writes: store, PDOs, changes and rule."""
        return self.catalogue_store(), self.shop.pdo, self.shop.wine_change, self.rule


def load(run: Run) -> None:
    """Load the seven base tables, bucketed so that a refresh reads only the buckets it needs."""
    loading.load_tables(run.source, run.store)


def merge_logs(run: Run) -> None:
    """Compact each log table's per-micro-batch folders into a single folder."""

    def plan_compaction(snapshot: Snapshot) -> list[Write]:
        log_tables = [
            entry.table
            for entry in snapshot.tables.values()
            if not entry.buckets and len(entry.folders) > 1
        ]
        return [table.replace(snapshot.read(table)) for table in log_tables]

    run.store.update(plan_compaction)


def report(run: Run) -> None:
    """Build and publish the report, and list the customers whose rows exceed its column limits."""
    stored.publish_report(run.store, run.shop, run.customers, run.options)


def upsert(run: Run) -> None:
    """Upsert recomputed rows into the stored report without deleting any rows."""
    stored.upsert_report(run.store, build_report(run.shop, run.customers, run.options))


def refresh_calls(run: Run) -> None:
    """Process each refresh request independently."""
    refresh.refresh_requested(run.store, run.shop, run.shop.report_request, run.options)


def refresh_batches(run: Run) -> None:
    """Process refresh requests in atomic batches."""
    refresh.refresh_in_batches(
        run.store, run.shop, run.shop.report_request, run.options
    )


def refresh_recent(run: Run) -> None:
    """Refresh the customers with orders or lines recorded since the last run."""
    incremental.refresh_since_last_run(run.store, run.shop, options=run.options)


def call_history(run: Run) -> None:
    """Store the point-in-time result of each refresh request, using the orders known then."""
    replay_calls(run.store, run.shop, run.shop.report_request, run.options)


def update_pdos(run: Run) -> None:
    """Upsert the source PDOs into the store, even while streams are running."""
    edit_pdos(run.store, run.source.pdo)


def check_changes(run: Run) -> None:
    """Store the malformed, duplicate and conflicting catalogue changes."""
    wine_df = run.catalogue_store().latest().read(WINE)
    validation.publish_invalid_changes(
        run.store, wine_df, run.shop.pdo, run.shop.wine_change
    )


def load_wines(run: Run) -> None:
    """Load the inserts that do not exceed the cap into the catalogue."""
    inserts.load_inserts(*run.catalogue_feed(), run.writer_id)


def apply_batches(run: Run) -> None:
    """Apply the catalogue changes in atomic batches."""
    writes.apply_batches(*run.catalogue_feed(), run.writer_id)


def apply_statements(run: Run) -> None:
    """Apply each catalogue change independently."""
    writes.apply_statements(*run.catalogue_feed(), writer_id=run.writer_id)


def apply_with_retries(run: Run) -> None:
    """Apply each catalogue change independently, retrying cap rejections until no more succeed."""
    writes.apply_statements(*run.catalogue_feed(), retry=True, writer_id=run.writer_id)


def apply_concurrently(run: Run) -> None:
    """Apply the batches of all writers in the shared change feed concurrently."""
    writes.apply_concurrently(
        run.catalogue_store(), run.shop.pdo, run.shop.writer_change, run.rule
    )


def apply_and_refresh(run: Run) -> None:
    """Apply batches of catalogue changes, then refresh the affected customers."""
    incremental.change_catalogue_and_refresh(
        run.catalogue_store(), run.shop, run.shop.wine_change, run.rule, run.options
    )


def priced_lines(run: Run) -> None:
    """Store the priced order lines that the report is built from."""
    lines.publish_priced_lines(run.store, run.shop)


def price_history(run: Run) -> None:
    """Store each wine's price history as validity intervals (SCD type 2)."""
    history.publish_price_history(run.store, run.source.wine, run.source.wine_change)


def buyer_sketches(run: Run) -> None:
    """Store a sketch of the distinct buyers per winery and year."""
    sketches.publish_buyer_sketches(run.store, run.shop)


def suggestions(run: Run) -> None:
    """Store ten wine recommendations per customer and their evaluation on the last 90 days."""
    recommendations.publish_suggestions(run.store, run.shop)


def stream_refresh(run: Run) -> None:
    """Refresh report rows as requests arrive."""
    requests_df = run.stream("report_request")
    query = requests.start_report_refresh(
        run.store, run.shop, requests_df, run.options, run.every
    )
    query.awaitTermination()


def stream_bursts(run: Run) -> None:
    """Sessionise incoming refresh requests into bursts per customer."""
    requests_df = run.stream("report_request")
    requests.start_request_bursts(
        run.store, requests_df, every=run.every
    ).awaitTermination()


def stream_inserts(run: Run) -> None:
    """Stream inserts into the catalogue, enforcing the cap."""
    store = run.catalogue_store()
    changes_df = run.stream("wine_change")
    settings = run.rule, run.every, run.writer_id
    catalogue.start_capped_inserts(
        store, run.source, changes_df, *settings
    ).awaitTermination()


def stream_batches(run: Run) -> None:
    """Apply each incoming batch of catalogue changes atomically."""
    store = run.catalogue_store()
    changes_df = run.stream("wine_change")
    settings = run.rule, run.every, run.writer_id
    catalogue.start_transactional_writes(
        store, run.source, changes_df, *settings
    ).awaitTermination()


def stream_monitor(run: Run) -> None:
    """Replicate unvalidated catalogue writes and list the groups that exceed the cap."""
    changes_df = run.stream("wine_change")
    query = catalogue.start_cap_monitor(
        run.store, run.source, changes_df, run.rule, run.every
    )
    query.awaitTermination()


def stream_sales(run: Run) -> None:
    """Update daily sales as order lines arrive."""
    query = sales.start_daily_sales(
        run.store, run.shop, run.stream("order_line"), run.every
    )
    query.awaitTermination()


def stream_report(run: Run) -> None:
    """Update each buyer's report metrics as orders and lines arrive."""
    streams = run.stream("customer_order"), run.stream("order_line")
    sales.start_live_report(run.store, run.shop, *streams, run.every).awaitTermination()


def stream_matching(run: Run) -> None:
    """Store the orders and lines that time out without a match."""
    streams = run.stream("customer_order"), run.stream("order_line")
    matching.start_line_matching(
        run.store, *streams, every=run.every
    ).awaitTermination()


def close_matching(run: Run) -> None:
    """Flush the pending orders and lines after both streams have ended."""
    matching.flush_pending_rows(run.store)


JOBS: dict[str, Callable[[Run], None]] = {
    job.__name__.replace("_", "-"): job
    for job in (
        *(load, merge_logs),
        *(report, upsert, refresh_calls, refresh_batches, refresh_recent, call_history),
        *(
            check_changes,
            load_wines,
            apply_batches,
            apply_statements,
            apply_with_retries,
        ),
        *(apply_concurrently, apply_and_refresh, update_pdos),
        *(priced_lines, price_history, buyer_sketches, suggestions),
        *(
            stream_refresh,
            stream_bursts,
            stream_inserts,
            stream_batches,
            stream_monitor,
        ),
        *(stream_sales, stream_report, stream_matching, close_matching),
    )
}
