"""Load, store and analyse snapshots of a short-term-rental market.

Arguments can also be listed in a file, one per line, and passed as @FILE.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roomtally.history.backfill import backfill, merged_snapshots
from roomtally.history.merge import import_history, merge_snapshot
from roomtally.history.monthly_report import refresh_monthly_report
from roomtally.history.withdrawal import withdraw_snapshot
from roomtally.operators.compaction import compact
from roomtally.plans.snapshot_run import PUBLISHED_OBJECT, run_snapshot, write_reports
from roomtally.plans.warehouse import Warehouse
from roomtally.reports.drift import MONITORED_COLUMNS, delivery_drift
from roomtally.reports.questions import write_question_report
from roomtally.schema import CALENDARS_SCHEMA, LISTING_FEED_SCHEMA
from roomtally.session import start_session, with_shuffle_partitions
from roomtally.sources.dialect import CsvDialect
from roomtally.sources.drop_folder import (
    SNAPSHOT_FILE_PATTERN,
    load_snapshot,
    read_snapshot,
    validate_drop_files,
)
from roomtally.sources.tables import purge
from roomtally.streaming.arrivals import (
    STATE_PARTITIONS,
    daily_arrivals_writer,
    open_daily_arrivals,
)
from roomtally.streaming.current_listings import (
    current_listings_writer,
    open_current_listings,
)
from roomtally.streaming.feed import run_until_caught_up, read_feed_stream
from roomtally.streaming.history import history_writer
from roomtally.streaming.landing import landing_writer
from roomtally.streaming.large_hosts import (
    large_hosts_writer,
    open_host_listings,
    open_large_hosts,
)
from roomtally.workspace import cached, find_idle_run_folders

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "reports",
    "history",
    "trends",
    "streaming",
    "sketches",
    "models",
)
_STREAM_NAMES = (
    "landing",
    "history",
    "current-listings",
    "large-hosts",
    "daily-arrivals",
)


def available_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"roomtally.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _csv_dialect_from_args(args: Namespace) -> CsvDialect:
    return CsvDialect(args.delimiter, args.encoding)


def _show(df: DataFrame) -> None:
    df.show(100, truncate=100)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Load a snapshot, answer the standard questions, merge the history, write reports and publish."""
    warehouse = Warehouse(spark, args.warehouse)
    result = run_snapshot(
        warehouse,
        args.drop_folder,
        args.publish_to,
        object_name=args.object_name,
        dialect=_csv_dialect_from_args(args),
        pattern=args.files,
        max_columns=args.max_columns,
        allow_empty=args.allow_empty,
    )
    print(result.load, result.merge, result.publication, sep="\n")
    refresh_monthly_report(warehouse.monthly_report(), warehouse.history())


def _check(spark: SparkSession, args: Namespace) -> int:
    """Validate the files in a drop folder before loading; exit with status 1 if any is invalid."""
    with cached(
        validate_drop_files(
            spark, args.drop_folder, dialect=_csv_dialect_from_args(args)
        )
    ) as results_df:
        if args.output:
            results_df.write.parquet(args.output)
        invalid_df = results_df.filter(~results_df.is_valid | ~results_df.is_decodable)
        for row in invalid_df.orderBy("file_name").toLocalIterator():
            print(
                ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
            )
        return 0 if invalid_df.isEmpty() else 1


def _drift(spark: SparkSession, args: Namespace) -> None:
    """Report data drift between a drop folder and the loaded snapshot."""
    incoming_df = read_snapshot(
        spark,
        args.drop_folder,
        _csv_dialect_from_args(args),
        args.files,
        MONITORED_COLUMNS,
    )
    _show(delivery_drift(Warehouse(spark, args.warehouse).listings(), incoming_df))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the listings table with the snapshot in a drop folder."""
    table_path = Warehouse(spark, args.warehouse).listings_location
    load_options = {"max_columns": args.max_columns, "allow_empty": args.allow_empty}
    print(
        load_snapshot(
            spark,
            args.drop_folder,
            table_path,
            _csv_dialect_from_args(args),
            args.files,
            **load_options,
        )
    )


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Truncate the listings table, leaving the history unchanged."""
    print(
        f"{purge(spark, Warehouse(spark, args.warehouse).listings_location)} rows deleted"
    )


def _questions(spark: SparkSession, args: Namespace) -> None:
    """Answer the nine standard questions about the loaded snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    _show(
        write_question_report(
            warehouse.listings(), warehouse.report_location("questions")
        )
    )


def _import_history(spark: SparkSession, args: Namespace) -> None:
    """Replace the history with an existing Parquet table of calendar rows."""
    calendars_df = spark.read.schema(CALENDARS_SCHEMA).parquet(args.calendars)
    history = import_history(
        calendars_df, Warehouse(spark, args.warehouse).history().location
    )
    print(f"{history.read().count()} rows imported")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the loaded snapshot into the history and refresh the affected months of the report."""
    warehouse = Warehouse(spark, args.warehouse)
    print(merge_snapshot(warehouse.listings(), warehouse.history()))
    refresh_monthly_report(warehouse.monthly_report(), warehouse.history())


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Write and show the five standard reports on the loaded snapshot and the history."""
    for name, report_df in write_reports(Warehouse(spark, args.warehouse)).items():
        print(name)
        _show(report_df)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge the pending snapshots of a stored feed into the history."""
    warehouse = Warehouse(spark, args.warehouse)
    feed_df = spark.read.schema(LISTING_FEED_SCHEMA).parquet(args.feed)
    backfill(feed_df, warehouse.history(), stop_after=args.stop_after)
    _show(merged_snapshots(warehouse.history()))
    refresh_monthly_report(warehouse.monthly_report(), warehouse.history())


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back a bad snapshot from the history, restoring the rows it overwrote."""
    warehouse = Warehouse(spark, args.warehouse)
    feed_df = spark.read.schema(LISTING_FEED_SCHEMA).parquet(args.feed)
    imported_df = spark.createDataFrame([], CALENDARS_SCHEMA)
    if args.calendars:
        imported_df = spark.read.schema(CALENDARS_SCHEMA).parquet(args.calendars)
    changes_df = withdraw_snapshot(
        warehouse.history(), args.snapshot, feed_df, imported_df
    )
    _show(changes_df.groupBy("change").count())
    refresh_monthly_report(warehouse.monthly_report(), warehouse.history())


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact accumulated merge changes into the history's data files and drop superseded rows."""
    result = compact(Warehouse(spark, args.warehouse).history())
    print(
        f"Before: {result.before}",
        f"After: {result.after}",
        *result.unused_files,
        sep="\n",
    )


def _build_stream_writer(warehouse: Warehouse, args: Namespace) -> DataStreamWriter:
    spark = warehouse.spark
    table_path = warehouse.location(args.job)
    if args.job == "landing":
        return landing_writer(
            spark,
            args.inbox,
            table_path,
            _csv_dialect_from_args(args),
            args.files_per_batch,
        )
    if args.job == "daily-arrivals":
        spark = with_shuffle_partitions(spark, STATE_PARTITIONS)
    feed_df = read_feed_stream(spark, args.inbox, args.files_per_batch)
    if args.job == "history":
        return history_writer(feed_df, warehouse.history(), warehouse.monthly_report())
    if args.job == "current-listings":
        return current_listings_writer(
            feed_df, open_current_listings(spark, table_path)
        )
    if args.job == "large-hosts":
        host_listings = open_host_listings(spark, warehouse.location("holdings"))
        return large_hosts_writer(
            feed_df, host_listings, open_large_hosts(spark, table_path)
        )
    return daily_arrivals_writer(feed_df, open_daily_arrivals(spark, table_path))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream new files from a folder into a table, once or continuously."""
    warehouse = Warehouse(spark, args.warehouse)
    writer = _build_stream_writer(warehouse, args)
    checkpoint = warehouse.location("progress", args.job)
    if args.every:
        writer = writer.trigger(processingTime=args.every)
        writer.start(checkpointLocation=checkpoint).awaitTermination()
    else:
        run_until_caught_up(writer, checkpoint)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List folders referenced only by superseded table versions, and idle working folders."""
    tables = Warehouse(spark, args.warehouse).versioned_tables()
    unused_folders = [folder for table in tables for folder in table.unused_folders()]
    for folder in unused_folders + find_idle_run_folders(spark, args.idle_hours):
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables, and show or write its result."""
    result_df = available_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``handler`` to the function that runs it."""
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the market's tables"
    )
    dialect_parser = ArgumentParser(add_help=False)
    dialect_parser.add_argument("--delimiter", default=CsvDialect.delimiter)
    dialect_parser.add_argument("--encoding", default=CsvDialect.encoding)
    drop_folder_parser = ArgumentParser(add_help=False, parents=[dialect_parser])
    drop_folder_parser.add_argument(
        "--drop-folder", required=True, help="folder of delivered CSV files"
    )
    snapshot_parser = ArgumentParser(
        add_help=False, parents=[warehouse_parser, drop_folder_parser]
    )
    snapshot_parser.add_argument(
        "--files", default=SNAPSHOT_FILE_PATTERN, help="pattern of the files to read"
    )
    load_parser = ArgumentParser(add_help=False, parents=[snapshot_parser])
    load_parser.add_argument(
        "--allow-empty", action="store_true", help="accept a folder without records"
    )
    load_parser.add_argument(
        "--max-columns", type=int, help="refuse files that name more columns"
    )
    feed_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    feed_parser.add_argument(
        "--feed", required=True, help="Parquet table of delivered records"
    )

    parser = ArgumentParser(
        prog="roomtally", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", _run, load_parser)
    run_parser.add_argument(
        "--publish-to", required=True, help="folder or bucket for the published CSV"
    )
    run_parser.add_argument("--object-name", default=PUBLISHED_OBJECT)
    check_parser = add_command("check", _check, drop_folder_parser)
    check_parser.add_argument(
        "--output", help="new Parquet table for the verdicts on all files"
    )
    add_command("drift", _drift, snapshot_parser)
    add_command("load", _load, load_parser)
    add_command("purge", _purge, warehouse_parser)
    add_command("questions", _questions, warehouse_parser)
    add_command("import-history", _import_history, warehouse_parser).add_argument(
        "--calendars", required=True
    )
    add_command("merge", _merge, warehouse_parser)
    add_command("reports", _reports, warehouse_parser)
    backfill_parser = add_command("backfill", _backfill, feed_parser)
    backfill_parser.add_argument("--stop-after", type=int, metavar="SNAPSHOTS")
    withdraw_parser = add_command("withdraw", _withdraw, feed_parser)
    withdraw_parser.add_argument("snapshot", type=int)
    withdraw_parser.add_argument(
        "--calendars", help="the table that the history was imported from"
    )
    add_command("compact", _compact, warehouse_parser)
    stream_parser = add_command("stream", _stream, warehouse_parser, dialect_parser)
    stream_parser.add_argument("job", choices=_STREAM_NAMES)
    stream_parser.add_argument(
        "--inbox", required=True, help="CSV files for landing, else feed Parquet"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=10_000)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '10 minutes'"
    )
    unused_parser = add_command("unused", _unused, warehouse_parser)
    unused_parser.add_argument(
        "--idle-hours", type=float, default=168, help="age of a working folder"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(available_queries()), metavar="NAME"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    query_parser.add_argument("--output", help="new Parquet table for the whole result")
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in available_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roomtally").setLevel(logging.INFO)
    return args.handler(start_session(), args) or 0
