"""Command-line interface: run a query or job, refresh a customer, write a wine, or read a store."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cellarbook.jobs import JOBS, Run
from cellarbook.plans.catalogue.cap import DEFAULT_RULE, CapRule
from cellarbook.plans.catalogue.changes import (
    CHANGE_SCHEMA,
    INSERT,
    DEFAULT_WRITER_ID,
    UPDATE,
    ConflictingChange,
)
from cellarbook.plans.catalogue.writes import WriteRejected, apply_transaction
from cellarbook.plans.report.figures import DEFAULT_OPTIONS, ReportOptions
from cellarbook.plans.report.refresh import RefreshError, refresh_customer
from cellarbook.plans.report.stored import REPORT
from cellarbook.queries import QUERIES
from cellarbook.session import create_session
from cellarbook.sources.schemas import SchemaError
from cellarbook.sources.scratch import scratch_scope
from cellarbook.sources.shop import Shop
from cellarbook.sources.store import Store
from cellarbook.sources.stored_shop import StoredShop
from cellarbook.sources.streams import read_stream


class UsageError(Exception):
    """Raised when a required argument is missing or refers to data that does not exist."""


# Errors caused by user input, which are printed without a traceback.
_USER_ERRORS = (
    AnalysisException,
    ConflictingChange,
    FileNotFoundError,
    RefreshError,
    SchemaError,
    UsageError,
    WriteRejected,
)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for all rows as Parquet; else print the first"
    )

    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )

    source_parser = argparse.ArgumentParser(add_help=False, parents=[store_parser])
    source_group = source_parser.add_mutually_exclusive_group()
    source_group.add_argument("--data", help="folder of the shop's Parquet tables")
    source_group.add_argument(
        "--database", help="catalog database of the shop's tables"
    )
    source_parser.add_argument(
        "--loaded", help="store that the load job has filled with the base tables"
    )

    cap_parser = argparse.ArgumentParser(add_help=False)
    cap_parser.add_argument(
        "--cap", type=int, default=DEFAULT_RULE.limit, help="wines per group"
    )
    cap_parser.add_argument(
        "--exempt", nargs="*", default=DEFAULT_RULE.exempt_names, help="PDO names"
    )

    report_parser = argparse.ArgumentParser(add_help=False)
    report_parser.add_argument(
        "--count-order-rows", action="store_true", help="count copies of an order"
    )
    report_parser.add_argument(
        "--collation", help="Spark collation for ties between wine names, e.g. es"
    )
    report_parser.add_argument(
        "--name-limit", type=int, default=DEFAULT_OPTIONS.customer_name_limit
    )

    parser = argparse.ArgumentParser(prog="cellarbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all queries and jobs")

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run a query; changes no table"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the shop's Parquet tables"
    )
    query_parser.set_defaults(action=_handle_query)

    run_parser = subparsers.add_parser(
        "run",
        parents=[source_parser, report_parser, cap_parser],
        help="run a job on a store",
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--customers", type=int, nargs="+", help="for report and upsert; default all"
    )
    run_parser.add_argument(
        "--seed-report", action="store_true", help="start from the source's report"
    )
    run_parser.add_argument(
        "--writer", type=int, default=DEFAULT_WRITER_ID, help="who numbered the changes"
    )
    run_parser.add_argument(
        "--sql-database", help="from now on, show the store's tables as views there"
    )
    run_parser.add_argument(
        "--every", help="keep a stream running at this interval, e.g. '1 minute'"
    )
    run_parser.add_argument(
        "--files-per-delivery", type=int, help="for streams; default all new files"
    )
    run_parser.set_defaults(action=_handle_run)

    call_parser = subparsers.add_parser(
        "call", parents=[source_parser, report_parser], help="refresh one customer"
    )
    call_parser.add_argument("customer_id", type=int)
    call_parser.set_defaults(action=_handle_call)

    write_parser = subparsers.add_parser(
        "write",
        parents=[source_parser, cap_parser],
        help="write one wine under the cap",
    )
    write_parser.add_argument("wine_id", type=int)
    write_parser.add_argument(
        "--replaces", type=int, help="id of the wine to update; default insert"
    )
    write_parser.add_argument("--name")
    write_parser.add_argument("--price", type=Decimal)
    for flag in ("--winery", "--vintage", "--pdo"):
        write_parser.add_argument(flag, type=int)
    write_parser.set_defaults(action=_handle_write)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[store_parser, output_parser],
        help="query a store's tables by name",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_handle_sql)

    show_parser = subparsers.add_parser(
        "show", parents=[store_parser, output_parser], help="read a stored table"
    )
    show_parser.add_argument("table")
    show_parser.set_defaults(action=_handle_show)

    superseded_parser = subparsers.add_parser(
        "superseded", parents=[store_parser], help="list folders of old versions"
    )
    superseded_parser.add_argument(
        "--keep-from", type=int, required=True, help="oldest version still needed"
    )
    superseded_parser.add_argument(
        "--since", type=int, default=1, help="--keep-from of the last clean-up"
    )
    superseded_parser.set_defaults(action=_handle_superseded)
    return parser


def _load_shop(spark: SparkSession, args: argparse.Namespace) -> Shop:
    """Read base tables from ``--loaded`` if given, and all others from the folder or database."""
    shop = None
    if args.database:
        shop = Shop.from_database(spark, args.database)
    elif args.data:
        shop = Shop.from_folder(spark, args.data, strict=True)
    if args.loaded:
        if not (snapshot := Store(spark, args.loaded).latest()).version:
            raise UsageError(f"nothing was loaded into {args.loaded}")
        return StoredShop(snapshot, shop)
    if shop is None:
        raise UsageError("name the shop's tables with --data, --database or --loaded")
    return shop


def _build_report_options(args: argparse.Namespace) -> ReportOptions:
    return ReportOptions(args.count_order_rows, args.collation, args.name_limit)


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=100)


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(QUERIES[args.name](spark, args.data), args)


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    def open_stream(name: str) -> DataFrame:
        if not args.data:
            raise UsageError("streams are read from files, so this job needs --data")
        return read_stream(spark, args.data, name, args.files_per_delivery)

    context = Run(
        store=Store(spark, args.store),
        source=_load_shop(spark, args),
        stream=open_stream,
        rule=CapRule(args.cap, tuple(args.exempt)),
        options=_build_report_options(args),
        customers=args.customers,
        every=args.every,
        writer_id=args.writer,
    )
    if args.sql_database:
        context.store.offer_to_sql(args.sql_database)
    if args.seed_report:
        context.store.create(REPORT.replace(context.shop.report_customer))
    with scratch_scope(spark):
        JOBS[args.job](context)
    snapshot = context.store.latest()
    print(f"version {snapshot.version}: {', '.join(sorted(snapshot.tables))}")


def _handle_call(spark: SparkSession, args: argparse.Namespace) -> None:
    context = Run(Store(spark, args.store), _load_shop(spark, args))
    record = refresh_customer(
        context.store, context.shop, args.customer_id, _build_report_options(args)
    )
    print(json.dumps(record.asDict(), default=str, ensure_ascii=False))


def _handle_write(spark: SparkSession, args: argparse.Namespace) -> None:
    context = Run(Store(spark, args.store), _load_shop(spark, args))
    operation = (INSERT, None) if args.replaces is None else (UPDATE, args.replaces)
    wine_values = (
        args.wine_id,
        args.name,
        args.price,
        args.winery,
        args.vintage,
        args.pdo,
    )
    change_df = spark.createDataFrame([(1, 1, *operation, *wine_values)], CHANGE_SCHEMA)
    rule = CapRule(args.cap, tuple(args.exempt))
    print(
        f"version {apply_transaction(context.catalogue_store(), context.shop.pdo, change_df, rule).version}"
    )


def _handle_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = Store(spark, args.store).latest()
    for name in snapshot.tables:
        snapshot.read(snapshot.table(name)).createOrReplaceTempView(name)
    _output_result(spark.sql(args.statement), args)


def _handle_show(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = Store(spark, args.store).latest()
    if args.table not in snapshot.tables:
        raise UsageError(
            f"no table {args.table}; the store has {sorted(snapshot.tables)}"
        )
    _output_result(snapshot.read(snapshot.table(args.table)), args)


def _handle_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Store(spark, args.store).superseded(args.keep_from, args.since):
        print(folder)


def _handle_list() -> None:
    for heading, registry in (("Queries", QUERIES), ("Jobs", JOBS)):
        print(f"{heading}:")
        for name, function in registry.items():
            print(f"  {name:31}{function.__doc__}")


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _handle_list()
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cellarbook").setLevel(logging.INFO)
    try:
        args.action(create_session(), args)
    except _USER_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
