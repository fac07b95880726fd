"""Batch commands that land, rebuild, repair and inspect tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pagetide.cli.options import (
    Commands,
    add_command,
    add_log_option,
    add_output_option,
    add_tables_option,
    add_views_option,
    get_selected_views,
    moment,
)
from pagetide.functions.times import TimeRange
from pagetide.ingest.flatten import as_processed_records
from pagetide.ingest.landing import LandingZone, read_history
from pagetide.ingest.validation import quarantine_invalid_records
from pagetide.maintenance.backfill import rebuild_views, reprocess_hours
from pagetide.plans.stored import reconcile_tables, summarize_tables
from pagetide.sinks.keyed import KeyedTable
from pagetide.sources.logs import ParquetLog, open_log
from pagetide.sources.messages import logged_events
from pagetide.sources.tables import read_parquet_as_table
from pagetide.workspace import materialize


def add_commands(subparsers: Commands) -> None:
    """Register the maintenance subcommands."""
    parser = add_command(subparsers, "land", land)
    add_log_option(parser, "--source", "the processed log")
    parser.add_argument(
        "--target",
        required=True,
        metavar="PATH",
        help="the folder of the events and their quarantine",
    )

    parser = add_command(subparsers, "validate", validate)
    add_log_option(parser, "--source", "the raw log")
    parser.add_argument(
        "--target", required=True, metavar="PATH", help="the folder of the quarantine"
    )

    parser = add_command(subparsers, "republish", republish)
    parser.add_argument(
        "--history", required=True, metavar="PATH", help="landed events"
    )
    add_log_option(parser, "--target", "the processed log")

    _add_event_and_table_options(add_command(subparsers, "backfill", backfill))

    parser = add_command(subparsers, "reprocess", reprocess)
    _add_event_and_table_options(parser)
    parser.add_argument(
        "--start", required=True, type=moment, help="the first hour to recount"
    )
    parser.add_argument(
        "--end", required=True, type=moment, help="the hour after the last"
    )

    parser = add_command(subparsers, "verify", verify)
    _add_event_and_table_options(parser)
    add_output_option(parser)

    parser = add_command(subparsers, "compact", compact)
    add_tables_option(parser)
    add_views_option(parser)

    parser = add_command(subparsers, "status", status)
    add_tables_option(parser)
    add_views_option(parser)
    add_output_option(parser)


def land(spark: SparkSession, arguments: Namespace) -> None:
    """Load the full processed log into a typed event table."""
    LandingZone(spark, arguments.target).land(
        _read_log_records(spark, arguments.source)
    )


def validate(spark: SparkSession, arguments: Namespace) -> None:
    """Quarantine malformed or incomplete raw records and log the record counts."""
    quarantine_invalid_records(
        _read_log_records(spark, arguments.source), arguments.target
    )


def republish(spark: SparkSession, arguments: Namespace) -> None:
    """Write landed events to a log as processed messages."""
    open_log(arguments.target).write(
        as_processed_records(
            read_parquet_as_table(spark, arguments.history, "page_events")
        )
    )


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the serving tables from scratch."""
    rebuild_views(
        _read_events(spark, arguments),
        arguments.tables,
        get_selected_views(arguments),
        bool(arguments.history),
    )


def reprocess(spark: SparkSession, arguments: Namespace) -> None:
    """Recompute a range of hours in the hourly tables, leaving all other hours unchanged."""
    time_range = TimeRange(arguments.start, arguments.end)
    events = _read_events(spark, arguments)
    for view in get_selected_views(arguments):
        if view.is_hourly:
            reprocess_hours(events, arguments.tables, view, time_range)


def verify(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Reconcile the serving tables by key against results recomputed from the events."""
    return reconcile_tables(
        _read_events(spark, arguments), arguments.tables, get_selected_views(arguments)
    )


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact each serving table and print the directories that are no longer needed."""
    for view in get_selected_views(arguments):
        table = KeyedTable(spark, arguments.tables, view.table)
        if table.exists():
            table.compact()
            print(*table.folder.unused_folders(), sep="\n")


def status(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Show the key count and aggregated event count for each serving table."""
    return summarize_tables(spark, arguments.tables, get_selected_views(arguments))


def _add_event_and_table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--history",
        metavar="PATH",
        help="page events or the target of land; this, --source or both",
    )
    add_log_option(parser, "--source", "the processed log", required=False)
    add_tables_option(parser)
    add_views_option(parser)


def _read_log_records(spark: SparkSession, location: str) -> DataFrame:
    """Read all log records, rejecting non-log files to avoid overwriting a table with an empty result."""
    log = open_log(location)
    return (
        read_parquet_as_table(spark, log.path, "processed_log")
        if isinstance(log, ParquetLog)
        else log.read(spark)
    )


def _read_events(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Union the landed history with the log events, materializing the latter so the log is decoded only once."""
    sources = []
    if arguments.history:
        sources.append(read_history(spark, arguments.history))
    if arguments.source:
        sources.append(
            materialize(
                logged_events(_read_log_records(spark, arguments.source)), "events"
            )
        )
    if not sources:
        raise SystemExit(
            f"pagetide {arguments.command}: error: --history or --source is required"
        )
    return reduce(DataFrame.union, sources)
