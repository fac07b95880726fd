"""Per-domain counts in event-time windows: sliding windows, and hourly tumbling windows published once."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    explode_hours,
    truncate_to_hour,
    add_duration,
)
from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.sinks.spec import TableSpec
from pagetide.sources.logs import POSITION_COLUMNS
from pagetide.sources.messages import dated_ahead, logged_events, with_event_columns
from pagetide.sources.replay import Replay
from pagetide.streaming.in_order import start_in_arrival_order
from pagetide.streaming.runner import Run, await_all, start, start_stateless_stream

# The watermark starts at the Unix epoch and would drop older events as late, so shift event times forward by this offset.
WATERMARK_OFFSET = 1970 * 366 * DAY

SLIDING_COUNTS = TableSpec(
    "sliding_domain_counts",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "domain": "string",
        "page_count": "bigint",
        "pages_by_bots": "bigint",
    },
    key=("window_start", "domain"),
    summed=("page_count", "pages_by_bots"),
    time="window_start",
)


def format_watermark_delay(duration: timedelta) -> str:
    """Format a duration as a delay threshold for ``withWatermark``."""
    return f"{duration // MILLISECOND} milliseconds"


def start_sliding_counts(
    records: DataFrame, root: str, run: Run, hours: int = 6
) -> StreamingQuery:
    """Maintain page and bot-page counts per domain in windows of length ``hours`` that slide hourly.

    Events are pre-aggregated by hour, so only the hourly counts are exploded into windows.
    """

    def upsert_counts(events: DataFrame, write_id: WriteId) -> None:
        window_counts = (
            events.groupBy(truncate_to_hour("created_ts").alias("hour"), "domain")
            .agg(
                count("*").alias("page_count"),
                count_if("is_bot").alias("pages_by_bots"),
            )
            .withColumn("window_start", explode_hours("hour", 1 - hours, 0))
            .withColumn("window_end", add_duration("window_start", hours * HOUR))
        )
        KeyedTable(events.sparkSession, root, SLIDING_COUNTS).upsert(
            window_counts, write_id
        )

    events = logged_events(records, ["domain", "created_ts", "is_bot"]).drop("arrival")
    return start_stateless_stream(
        events.dropna(subset=["domain", "created_ts"]), upsert_counts, run
    )


def read_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the counts for every non-empty window."""
    return KeyedTable(spark, root, SLIDING_COUNTS).read()


def parse_timestamped_events(records: DataFrame) -> DataFrame:
    """Extract each record's log position, domain and creation time, dropping rows where any is null."""
    return (
        with_event_columns(records, ["domain", "created_ts"])
        .select(*POSITION_COLUMNS, "domain", "created_ts")
        .dropna()
    )


def start_closed_hours(
    records: DataFrame, root: str, run: Run, lateness: timedelta = 2 * HOUR
) -> StreamingQuery:
    """Append each hour's count per domain once, when event time has passed the hour's end by ``lateness``.

    ``records`` must be in arrival order. The watermark evicts an hour's state when its count is
    written. Future-dated events are filtered out before the watermark is applied, because a single
    one would close every open window; :func:`start_dated_ahead` quarantines them.
    """
    counts = (
        parse_timestamped_events(records)
        .filter(~dated_ahead("appended_at"))
        .select(
            "domain", add_duration("created_ts", WATERMARK_OFFSET).alias("event_time")
        )
        .withWatermark("event_time", format_watermark_delay(lateness))
        .groupBy(window("event_time", "1 hour"), "domain")
        .agg(count("*").alias("page_count"))
        .select(
            add_duration("window.start", -WATERMARK_OFFSET).alias("hour_window_start"),
            "domain",
            "page_count",
        )
    )
    return start(
        records.sparkSession,
        counts.writeStream.format("parquet").option("path", f"{root}/closed_hours"),
        run,
    )


def start_dated_ahead(records: DataFrame, root: str, run: Run) -> StreamingQuery:
    """Append the future-dated events from :func:`parse_timestamped_events` to the ``dated_ahead`` table."""
    writer = (
        parse_timestamped_events(records)
        .filter(dated_ahead("appended_at"))
        .writeStream.format("parquet")
    )
    return start(
        records.sparkSession, writer.option("path", f"{root}/dated_ahead"), run
    )


def backfill_closed_hours(
    records: DataFrame,
    root: str,
    span: timedelta = HOUR,
    min_batches: int = 3,
    lateness: timedelta = 2 * HOUR,
) -> None:
    """Backfill the closed hourly windows from a stream over an archived log, regardless of file order.

    The log is replayed in whole arrival-time spans, in at least ``min_batches`` batches of bounded size.
    """
    jobs = {
        "closed_hours": partial(start_closed_hours, root=root, lateness=lateness),
        "dated_ahead": partial(start_dated_ahead, root=root),
    }
    replay = Replay(records.sparkSession, f"{root}/replay", span)
    await_all(
        start_in_arrival_order(
            records, replay, Run(f"{root}/checkpoints"), jobs, min_batches
        )
    )


def read_closed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Read the published counts for closed hourly windows."""
    schema = "hour_window_start timestamp, domain string, page_count bigint"
    return spark.read.schema(schema).parquet(f"{root}/closed_hours")


def read_dated_ahead(spark: SparkSession, root: str) -> DataFrame:
    """Read the quarantined future-dated events with their log positions."""
    schema = "log_partition bigint, log_offset bigint, appended_at timestamp, domain string, created_ts timestamp"
    return spark.read.schema(schema).parquet(f"{root}/dated_ahead")
