"""Multi-stage streaming pipelines in which each stage reads the previous stage's output.

Every stage has its own checkpoint under ``root``, so repeated calls with the same ``root``
process only new data.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagetide.functions.times import HOUR, timestamp_literal
from pagetide.ingest.feed import FeedLog, start_forwarding
from pagetide.ingest.flatten import start_ingest
from pagetide.plans.views import PAGE_COUNT_BY_DOMAIN, PAGES_PER_DOMAIN_BY_HOUR, View
from pagetide.serving.lookback import REPORT_HOURS, get_settled_period
from pagetide.serving.reports import pages_by_hour_rows
from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.sources.logs import ParquetLog
from pagetide.sources.replay import Replay
from pagetide.streaming.runner import Run, await_all
from pagetide.streaming.views import start_views


def ingest_and_aggregate(raw_records: DataFrame, root: str, view: View) -> KeyedTable:
    """Ingest into the processed log, then update the table for ``view``. Both streams stop once caught up."""
    spark = raw_records.sparkSession
    run = Run(f"{root}/checkpoints")
    processed_log = ParquetLog(f"{root}/processed_log")
    await_all(start_ingest(raw_records, processed_log, run.stage("ingest")))
    await_all(
        start_views(
            processed_log.stream(spark), f"{root}/tables", run.stage(view.name), [view]
        )
    )
    return KeyedTable(spark, f"{root}/tables", view.table)


def build_report_from_feed(
    frames: DataFrame, root: str, as_of: datetime, hours: int = REPORT_HOURS
) -> DataFrame:
    """Stream feed frames through the input and processed logs into the hourly table, then build its report."""
    input_log = FeedLog(f"{root}/input_log")
    await_all(start_forwarding(frames, input_log, Run(f"{root}/checkpoints/forward")))
    table = ingest_and_aggregate(
        input_log.stream(frames.sparkSession), root, PAGES_PER_DOMAIN_BY_HOUR
    )
    period = get_settled_period(as_of, hours)
    return pages_by_hour_rows(table.read(period), period)


def backfill_domain_counts(
    records: DataFrame, backfill_id: str, root: str, span: timedelta = HOUR
) -> DataFrame:
    """Replay archived raw records through ingest and aggregation, and return each domain's stored total.

    Records are staged once per ``backfill_id``. Each batch contains as many whole arrival-time buckets as fit.
    """
    replay = Replay(records.sparkSession, f"{root}/input_log", span)
    replay.stage(records, WriteId(backfill_id))
    for stream in replay.deliveries():
        table = ingest_and_aggregate(stream, root, PAGE_COUNT_BY_DOMAIN)
    return table.read()


def restart_drill(
    archive: DataFrame, root: str, stop_at: datetime, span: timedelta = HOUR
) -> DataFrame:
    """Simulate an outage on an archived raw input log to verify that a restart causes no data loss.

    The streams process the records appended before ``stop_at``, stop, and then restart from their
    checkpoints to process the rest. Returns each domain's stored total at the stop and at the end.
    """
    is_before_stop = col("appended_at") < timestamp_literal(stop_at)
    counts_at_stop = backfill_domain_counts(
        archive.filter(is_before_stop), "before the stop", root, span
    )
    final_counts = backfill_domain_counts(
        archive.filter(~is_before_stop), "after the stop", root, span
    )
    return (
        final_counts.join(
            counts_at_stop.withColumnRenamed("page_count", "count_at_stop"),
            "domain",
            "left",
        )
        .fillna({"count_at_stop": 0})
        .select("domain", "count_at_stop", "page_count")
    )
