"""Maintenance jobs that run on the tables in a data directory and return the written results."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pagetide.functions.times import TimeRange, timestamp_literal
from pagetide.maintenance import backfill, merges
from pagetide.plans.stored import read_stored_view
from pagetide.plans.views import ALL_VIEWS, PAGES_PER_DOMAIN_BY_HOUR
from pagetide.sources.logs import processed_log
from pagetide.sources.messages import normalize_landed_events
from pagetide.sources.tables import page_events, read_table
from pagetide.streaming.runner import Run, await_all
from pagetide.streaming.views import start_views
from pagetide.workspace import new_folder

DEFAULT_CUTOFF = datetime(2024, 1, 8, tzinfo=UTC)
DEFAULT_REPAIR_START = datetime(2024, 1, 5, 6, tzinfo=UTC)
DEFAULT_REPAIR_END = datetime(2024, 1, 8, 18, tzinfo=UTC)

_LOAD_ID = "page_events"
# Map equivalent columns to a common name before the tables are unioned.
_COLUMN_ALIASES = {
    "hour_window_start": "hour_start",
    "time_window_start": "hour_start",
    "created_at": "created_ts",
    "pages_by_bots": "page_count",
}


def backfill_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eight serving tables from the landed events and return the union of their rows."""
    root = new_folder(spark, "backfill")
    backfill.rebuild_views(normalize_landed_events(page_events(spark, data_dir)), root)
    tables = [
        read_stored_view(spark, root, view)
        .withColumnsRenamed(_COLUMN_ALIASES)
        .withColumn("table_name", lit(view.name))
        for view in ALL_VIEWS
    ]
    keys = ("table_name", "hour_start", "domain", "user_id", "user_name", "page_id")
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return combined.select(*keys, "page_title", "is_bot", "created_ts", "page_count")


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly table from the landed events, then stream updates from the live log."""
    root = new_folder(spark, "backfill-then-stream")
    view = PAGES_PER_DOMAIN_BY_HOUR
    backfill.load_history(
        normalize_landed_events(page_events(spark, data_dir)), root, [view]
    )
    history = read_stored_view(spark, root, view)
    await_all(
        start_views(
            processed_log(data_dir).stream(spark),
            root,
            Run(f"{root}/checkpoint"),
            [view],
        )
    )
    return merges.with_previous_count(
        read_stored_view(spark, root, view), history, "history_count"
    )


def reprocess_hour_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_REPAIR_START,
    end: datetime = DEFAULT_REPAIR_END,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build the hourly table as of ``cutoff``, then recompute a range of hours from all events."""
    root = new_folder(spark, "reprocess")
    view = PAGES_PER_DOMAIN_BY_HOUR
    events = normalize_landed_events(page_events(spark, data_dir))
    backfill.rebuild_views(
        events.filter(col("arrived_at") < timestamp_literal(cutoff)), root, [view]
    )
    previous = read_stored_view(spark, root, view)
    backfill.reprocess_hours(events, root, view, TimeRange(start, end))
    return merges.with_previous_count(
        read_stored_view(spark, root, view), previous, "previous_count"
    )


def upsert_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the events into the stored pages-by-user table; the last write of a key wins."""
    stored = read_table(spark, data_dir, "stored_user_pages")
    return merges.merge_user_pages(
        stored, page_events(spark, data_dir), new_folder(spark, "merge"), _LOAD_ID
    )


def insert_new_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new page IDs into the stored pages table (first write wins for each key)."""
    stored = read_table(spark, data_dir, "stored_pages")
    return merges.merge_pages(
        stored, page_events(spark, data_dir), new_folder(spark, "merge"), _LOAD_ID
    )


def register_new_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored domain registry and report which domains are new or inactive."""
    stored = read_table(spark, data_dir, "stored_domains")
    return merges.merge_domains(
        stored, page_events(spark, data_dir), new_folder(spark, "merge"), _LOAD_ID
    )


def merge_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events, including late arrivals, into the hourly counts stored by a previous run."""
    writes = read_table(spark, data_dir, "hourly_count_writes")
    return merges.merge_counts(
        writes, page_events(spark, data_dir), new_folder(spark, "merge"), _LOAD_ID
    )


def compact_count_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the per-batch writes of the hourly count table into one current row per key."""
    writes = read_table(spark, data_dir, "hourly_count_writes")
    return merges.compact_writes(writes, new_folder(spark, "compact")).read()
