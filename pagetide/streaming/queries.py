"""Queries that run a streaming job to completion over a data directory and return its output."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import MINUTE
from pagetide.plans import views
from pagetide.plans.stored import (
    count_null_key_exclusions,
    read_stored_view,
    reconcile_tables,
    summarize_tables,
)
from pagetide.serving.lookback import DEFAULT_AS_OF, REPORT_HOURS
from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.sources.logs import input_log, processed_log
from pagetide.sources.messages import logged_events
from pagetide.sources.replay import Replay
from pagetide.sources.tables import read_table, stream_frames, table_path
from pagetide.streaming import (
    chains,
    first_seen,
    leaders,
    publish,
    recreations,
    sessions,
    silences,
    windows,
)
from pagetide.streaming.in_order import StartJob, start_in_arrival_order
from pagetide.streaming.runner import OutputMode, Run, await_all
from pagetide.streaming.views import start_views
from pagetide.workspace import materialize, new_folder

DEFAULT_STOP = datetime(2024, 1, 15, tzinfo=UTC)

_log = logging.getLogger(__name__)


def _run_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    **options,
) -> str:
    """Run a job over the entire processed log and return the new directory containing its tables."""
    root = new_folder(spark, "stream")
    await_all(
        start_job(
            processed_log(data_dir).stream(spark),
            root=root,
            run=Run(f"{root}/checkpoint"),
            **options,
        )
    )
    return root


def _run_in_order(
    spark: SparkSession,
    data_dir: str,
    root: str,
    start_job: StartJob,
    span_minutes: int,
) -> None:
    """Run a job over the entire processed log in arrival order."""
    records = processed_log(data_dir).stream(spark)
    replay = Replay(spark, f"{root}/replay", span_minutes * MINUTE)
    await_all(
        start_in_arrival_order(
            records, replay, Run(f"{root}/checkpoints"), {"job": start_job}
        )
    )


def _run_view_stream(spark: SparkSession, data_dir: str, view: views.View) -> DataFrame:
    root = _run_to_completion(spark, data_dir, start_views, views=[view])
    if view.key_need and _log.isEnabledFor(logging.INFO):
        _log.info(
            "%s set aside for %s: %d events",
            *count_null_key_exclusions(spark, root, [view]).first(),
        )
    return read_stored_view(spark, root, view)


def _run_view_publisher(
    spark: SparkSession, data_dir: str, view: views.View, mode: OutputMode
) -> DataFrame:
    root = new_folder(spark, "published")
    store = KeyedTable(spark, root, publish.get_published_spec(view))
    records = processed_log(data_dir).stream(spark)
    await_all(
        publish.start_publishing(records, view, store, Run(f"{root}/checkpoint"), mode)
    )
    return store.read()


def stream_pages_per_domain_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain page counts per hour and domain; a late event updates the hour it belongs to."""
    return _run_view_stream(spark, data_dir, views.PAGES_PER_DOMAIN_BY_HOUR)


def stream_bot_pages_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of pages created by flagged bots per hour and domain."""
    return _run_view_stream(spark, data_dir, views.BOT_PAGES_PER_DOMAIN)


def stream_top_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's hourly count and first-seen name; anonymous events are counted separately."""
    return _run_view_stream(spark, data_dir, views.TOP_USERS_HOURLY)


def stream_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the distinct domains, each with the first page that arrived for it."""
    return _run_view_stream(spark, data_dir, views.DOMAINS)


def stream_pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's pages, keeping the last record to arrive for each page."""
    return _run_view_stream(spark, data_dir, views.PAGES_BY_USER)


def stream_page_count_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the all-time page count per domain."""
    return _run_view_stream(spark, data_dir, views.PAGE_COUNT_BY_DOMAIN)


def stream_page_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the page lookup table, keeping the first record to arrive for each page id."""
    return _run_view_stream(spark, data_dir, views.PAGE_BY_ID)


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts per user and name; events without a valid timestamp are counted separately."""
    return _run_view_stream(spark, data_dir, views.USER_ACTIVITY)


def maintain_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all eight serving tables from one stream and return each table's key and event counts."""
    return summarize_tables(spark, _run_to_completion(spark, data_dir, start_views))


def stream_set_aside_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the two hourly user tables and count the events each excluded for a null key."""
    key_required_views = [view for view in views.ALL_VIEWS if view.key_need]
    return count_null_key_exclusions(
        spark,
        _run_to_completion(spark, data_dir, start_views, views=key_required_views),
    )


def verify_streamed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all eight serving tables and reconcile them by key with a batch recomputation from the log."""
    root = _run_to_completion(spark, data_dir, start_views)
    return reconcile_tables(
        materialize(logged_events(processed_log(data_dir).read(spark)), "events"), root
    )


def publish_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly totals changed by each batch to an overwrite-only table."""
    return _run_view_publisher(
        spark, data_dir, views.PAGES_PER_DOMAIN_BY_HOUR, "update"
    )


def publish_domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every domain's total after each batch, which also restores rows missing from the table."""
    return _run_view_publisher(spark, data_dir, views.PAGE_COUNT_BY_DOMAIN, "complete")


def publish_user_pages(
    spark: SparkSession, data_dir: str, span_minutes: int = 60
) -> DataFrame:
    """Upsert users' pages into a preloaded overwrite-only table, keeping no state between batches."""
    root = new_folder(spark, "published")
    view = views.PAGES_BY_USER
    store = KeyedTable(spark, root, publish.get_published_spec(view))
    store.load(read_table(spark, data_dir, "stored_user_pages"), WriteId("stored-rows"))
    _run_in_order(
        spark,
        data_dir,
        root,
        partial(publish.start_overwriting, view=view, store=store),
        span_minutes,
    )
    return store.read()


def feed_to_hourly_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = REPORT_HOURS,
) -> DataFrame:
    """Run every stage from the feed's frames to the pages-by-hour report."""
    frames = stream_frames(spark, table_path(data_dir, "feed_frames"))
    return chains.build_report_from_feed(
        frames, new_folder(spark, "feed-to-report"), as_of, hours
    )


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = DEFAULT_STOP,
    span_minutes: int = 60,
) -> DataFrame:
    """Stop ingestion and aggregation midway, restart them, and return the totals at the stop and at the end."""
    archive = input_log(data_dir).read(spark)
    root = new_folder(spark, "restart-drill")
    return chains.restart_drill(archive, root, stop_at, span_minutes * MINUTE)


def stream_closed_hours(
    spark: SparkSession, data_dir: str, span_minutes: int = 60
) -> DataFrame:
    """Publish each hour's count per domain once, two hours after the hour ends, using bounded state."""
    root = new_folder(spark, "closed-hours")
    windows.backfill_closed_hours(
        processed_log(data_dir).stream(spark), root, span_minutes * MINUTE
    )
    return windows.read_closed_hours(spark, root)


def stream_sliding_domain_counts(
    spark: SparkSession, data_dir: str, hours: int = REPORT_HOURS
) -> DataFrame:
    """Maintain page and bot-page counts per domain in windows (six hours by default) that slide hourly."""
    root = _run_to_completion(
        spark, data_dir, windows.start_sliding_counts, hours=hours
    )
    return windows.read_sliding_counts(spark, root)


def stream_drop_replays(
    spark: SparkSession, data_dir: str, span_minutes: int = 60
) -> DataFrame:
    """Deduplicate the at-least-once log, keeping the first record to arrive for each page."""
    root = new_folder(spark, "stream")
    _run_in_order(
        spark,
        data_dir,
        root,
        partial(first_seen.start_dropping_replays, root=root),
        span_minutes,
    )
    return first_seen.read_distinct_pages(spark, root)


def stream_new_creators(
    spark: SparkSession, data_dir: str, span_minutes: int = 60
) -> DataFrame:
    """Emit one record for each creator with no stored pages, at their first page in the stream."""
    root = new_folder(spark, "stream")
    user_pages = read_table(spark, data_dir, "stored_user_pages")
    start_job = partial(
        first_seen.start_announcing_creators, user_pages=user_pages, root=root
    )
    _run_in_order(spark, data_dir, root, start_job, span_minutes)
    return first_seen.read_new_creators(spark, root)


def stream_live_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Maintain the all-time top creators, overwriting the entire leaderboard after every batch."""
    root = _run_to_completion(spark, data_dir, leaders.start_leaderboard, places=places)
    return leaders.read_leaderboard(spark, root)


def approx_heavy_creators(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Estimate the stream's top creators (heavy hitters) without keeping a count for every user."""
    return leaders.heaviest_creators(
        spark,
        _run_to_completion(spark, data_dir, leaders.start_creator_summary),
        places,
    )


def stream_creation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by creator and domain, merging two sessions when a late event bridges them."""
    return sessions.read_sessions(
        spark, _run_to_completion(spark, data_dir, sessions.start_sessions)
    )


def stream_domain_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a domain is inactive for over an hour, and close it when events resume."""
    return silences.read_alerts(
        spark, _run_to_completion(spark, data_dir, silences.start_silence_alerts)
    )


def stream_recreated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect titles that are recreated on the same domain with a new page id within a day."""
    return recreations.read_recreations(
        spark, _run_to_completion(spark, data_dir, recreations.start_recreated_titles)
    )
