"""Commands that run streaming jobs. Each job resumes from its checkpoint on restart."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from pagetide.cli.options import (
    Commands,
    Handler,
    add_command,
    add_log_option,
    add_tables_option,
    add_views_option,
    get_selected_views,
)
from pagetide.functions.times import MINUTE, SECOND
from pagetide.ingest.feed import FeedLog, start_forwarding, start_relay
from pagetide.ingest.flatten import start_ingest
from pagetide.ingest.landing import read_history
from pagetide.maintenance.backfill import load_history
from pagetide.plans.views import USER_ACTIVITY, USER_ACTIVITY_BY_ID
from pagetide.sinks.connectors import cassandra_table
from pagetide.sources.logs import open_log
from pagetide.sources.replay import Replay
from pagetide.sources.tables import stream_frames
from pagetide.streaming.in_order import StartJob, start_in_arrival_order
from pagetide.streaming.monitors import MONITORS
from pagetide.streaming.publish import (
    is_last_write_wins,
    start_overwriting,
    start_publishing,
)
from pagetide.streaming.runner import Run, await_all
from pagetide.streaming.views import start_views


def add_commands(subparsers: Commands) -> None:
    """Register the streaming subcommands."""
    parser = _add_stream_command(subparsers, "forward", forward)
    parser.add_argument(
        "--frames",
        required=True,
        metavar="PATH",
        help="the captured frames of the feed",
    )
    parser.add_argument(
        "--target",
        required=True,
        metavar="PATH",
        help="the folder of the raw log and its quarantine",
    )
    add_log_option(
        parser,
        "--relay",
        "a log that gets a copy of the forwarded messages",
        required=False,
    )

    parser = _add_stream_command(subparsers, "ingest", ingest)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--forwarded", metavar="PATH", help="the target of the forward command"
    )
    add_log_option(source_group, "--source", "any other raw log", required=False)
    add_log_option(parser, "--target", "the processed log")

    parser = _add_stream_command(subparsers, "aggregate", aggregate)
    add_log_option(parser, "--source", "the processed log")
    add_tables_option(parser)
    add_views_option(parser)
    parser.add_argument(
        "--history",
        metavar="PATH",
        help="landed events from before the log, added once",
    )

    parser = _add_stream_command(subparsers, "publish", publish)
    add_log_option(parser, "--source", "the processed log")
    parser.add_argument(
        "--keyspace", required=True, help="the Cassandra keyspace that has the tables"
    )
    add_views_option(parser)
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--complete",
        action="store_true",
        help="write all rows after a batch, not the changed ones",
    )
    mode_group.add_argument(
        "--lateness",
        type=int,
        metavar="MINUTES",
        help="forget an hour this long after its end",
    )
    _add_ordering_options(parser)

    parser = _add_stream_command(subparsers, "monitor", monitor)
    parser.add_argument(
        "names", nargs="+", choices=MONITORS, metavar="NAME", help="%(choices)s"
    )
    add_log_option(parser, "--source", "the processed log")
    add_tables_option(parser)
    _add_ordering_options(parser)


def forward(spark: SparkSession, arguments: Namespace) -> None:
    """Forward valid feed frames to the raw log and route the rest to separate partitions."""
    run_config = _build_run_config(arguments)
    target = FeedLog(arguments.target)
    forward_query = start_forwarding(
        stream_frames(spark, arguments.frames), target, run_config.stage("forward")
    )
    if not (arguments.relay and run_config.every):
        await_all(forward_query)
    if arguments.relay:
        await_all(
            forward_query,
            start_relay(
                spark, target, open_log(arguments.relay), run_config.stage("relay")
            ),
        )


def ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Flatten the raw log into the processed log."""
    source = (
        FeedLog(arguments.forwarded)
        if arguments.forwarded
        else open_log(arguments.source)
    )
    await_all(
        start_ingest(
            source.stream(spark),
            open_log(arguments.target),
            _build_run_config(arguments),
        )
    )


def aggregate(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally update the serving tables from the processed log."""
    views = get_selected_views(arguments)
    if arguments.history:
        load_history(read_history(spark, arguments.history), arguments.tables, views)
    await_all(
        start_views(
            open_log(arguments.source).stream(spark),
            arguments.tables,
            _build_run_config(arguments),
            views,
        )
    )


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Stream updates from the processed log to the serving tables in Cassandra."""
    output_mode = "complete" if arguments.complete else "update"
    in_any_order, in_order = {}, {}
    for view in get_selected_views(arguments):
        store = cassandra_table(arguments.keyspace, view.name)
        published_view = USER_ACTIVITY_BY_ID if view is USER_ACTIVITY else view
        start_stateful_job = partial(
            start_publishing, view=published_view, store=store, output_mode=output_mode
        )
        if is_last_write_wins(view) and not arguments.complete:
            in_order[view.name] = partial(start_overwriting, view=view, store=store)
        elif view.is_hourly and arguments.lateness is not None:
            in_order[view.name] = partial(
                start_stateful_job, lateness=arguments.lateness * MINUTE
            )
        else:
            in_any_order[view.name] = start_stateful_job
    _run_jobs(spark, arguments, in_any_order, in_order)


def monitor(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain live monitoring tables, such as alerts or a leaderboard, from the processed log."""
    jobs = {
        name: partial(MONITORS[name].start, root=arguments.tables)
        for name in arguments.names
    }
    in_order = {
        name: jobs.pop(name) for name in list(jobs) if MONITORS[name].needs_order
    }
    _run_jobs(spark, arguments, jobs, in_order)


def _run_jobs(
    spark: SparkSession,
    arguments: Namespace,
    in_any_order: Mapping[str, StartJob],
    in_order: Mapping[str, StartJob],
) -> None:
    records = open_log(arguments.source).stream(spark)
    run_config = _build_run_config(arguments)
    queries = []
    if in_order:
        replay = Replay(
            spark,
            f"{run_config.checkpoint}/replay",
            arguments.span * MINUTE,
            arguments.disorder * SECOND,
        )
        queries.append(start_in_arrival_order(records, replay, run_config, in_order))
    await_all(
        *queries,
        *(
            start_job(records, run=run_config.stage(name))
            for name, start_job in in_any_order.items()
        ),
    )


def _add_ordering_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "for the tables that need the log in arrival order"
    )
    group.add_argument(
        "--span",
        type=int,
        default=60,
        metavar="MINUTES",
        help="the least arrival time in a batch",
    )
    group.add_argument(
        "--disorder",
        type=int,
        default=0,
        metavar="SECONDS",
        help="accept records this much behind",
    )


def _add_stream_command(
    subparsers: Commands, name: str, handler: Handler
) -> ArgumentParser:
    parser = add_command(subparsers, name, handler)
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="a durable folder for this job alone",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "10 seconds" or so',
    )
    return parser


def _build_run_config(arguments: Namespace) -> Run:
    return Run(arguments.checkpoint, arguments.every)
