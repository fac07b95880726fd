"""Test the streaming jobs' output between micro-batches, their lifecycle and failure handling."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagetide.functions.times import EPOCH, HOUR, add_duration
from pagetide.ingest.feed import FeedLog, start_forwarding
from pagetide.ingest.flatten import start_ingest
from pagetide.plans import views
from pagetide.plans.stored import (
    count_null_key_exclusions,
    read_stored_view,
    reconcile_tables,
)
from pagetide.sinks import keyed
from pagetide.sinks.keyed import KeyedTable
from pagetide.sources.logs import ParquetLog, processed_log
from pagetide.sources.messages import logged_events
from pagetide.sources.tables import SCHEMAS, stream_frames
from pagetide.streaming import chains, leaders, windows
from pagetide.streaming.monitors import MONITORS
from pagetide.streaming.publish import start_publishing
from pagetide.streaming.runner import (
    Run,
    await_all,
    start_aggregation_stream,
    start_stateless_stream,
)
from pagetide.streaming.views import start_views
from tests.support import (
    NOON,
    AppendableLog,
    make_arrow_table,
    at,
    as_multiset,
    drain,
    uncommit_last_batch,
    message,
    make_raw_message,
    collect_rows,
)


@pytest.fixture
def log(spark, tmp_path):
    return AppendableLog(spark, tmp_path / "log")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"))


@pytest.fixture
def catch_up(spark, log, root, run):
    """Return a function that runs a monitor over the available log records and returns its table."""

    def run_monitor(name, **options):
        await_all(MONITORS[name].start(log.stream(), root, run, **options))
        return MONITORS[name].read(spark, root)

    return run_monitor


class RecordingStore:
    """Fake store that records the rows upserted by each micro-batch."""

    def __init__(self):
        self.batches = []

    def upsert(self, df, write):
        self.batches.append(sorted(collect_rows(df)))


def count_written_rows(tmp_path, table_name):
    return sum(
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "tables" / table_name).glob("parts/*/*.parquet")
    )


def test_running_stream_counts_very_late_event_in_its_event_hour(spark, log, root, run):
    view = views.PAGES_PER_DOMAIN_BY_HOUR
    query = start_views(
        log.stream(), root, Run(run.checkpoint, every="100 milliseconds"), [view]
    )
    try:
        log.append(message(), message(created_at=at(days=20)))
        drain(query)
        log.append(message(created_at=at(minutes=59)))
        drain(query)
    finally:
        query.stop()
    assert as_multiset(read_stored_view(spark, root, view)) == as_multiset(
        [(NOON, "a", 2), (at(days=20), "a", 1)]
    )


def test_table_write_failure_fails_run_and_retry_does_not_double_count(
    spark, tmp_path, log, root, run
):
    blocking_file = tmp_path / "tables" / views.PAGE_BY_ID.name
    blocking_file.parent.mkdir()
    blocking_file.write_text("a file where the table's folder belongs")
    log.append(message(is_bot=True))
    with pytest.raises(StreamingQueryException):
        await_all(start_views(log.stream(), root, run))
    assert collect_rows(read_stored_view(spark, root, views.PAGE_COUNT_BY_DOMAIN)) == [
        ("a", 1)
    ]

    blocking_file.unlink()
    await_all(start_views(log.stream(), root, run))
    reconciliation_df = reconcile_tables(logged_events(log.read()), root)
    assert as_multiset(reconciliation_df) == as_multiset(
        (view.name, 1, 0, 0, 0) for view in views.ALL_VIEWS
    )


def test_stream_with_lost_checkpoint_fails_instead_of_double_counting(
    spark, log, root, run
):
    log.append(message())
    await_all(
        start_views(log.stream(), root, run.stage("lost"), [views.PAGE_COUNT_BY_DOMAIN])
    )
    with pytest.raises(StreamingQueryException, match="belongs to another stream"):
        await_all(
            start_views(
                log.stream(), root, run.stage("new"), [views.PAGE_COUNT_BY_DOMAIN]
            )
        )
    assert collect_rows(read_stored_view(spark, root, views.PAGE_COUNT_BY_DOMAIN)) == [
        ("a", 1)
    ]


def test_await_all_raises_later_query_failure_and_stops_earlier_query(log, run):
    def fail_batch(batch_df, write):
        raise RuntimeError("the store is down")

    log.append(message())
    live_run = Run(run.checkpoint, every="1 second")
    healthy_query = start_stateless_stream(
        log.stream(), lambda batch_df, write: None, live_run.stage("healthy")
    )
    with pytest.raises(StreamingQueryException, match="the store is down"):
        await_all(
            healthy_query,
            start_stateless_stream(log.stream(), fail_batch, live_run.stage("failing")),
        )
    assert not healthy_query.isActive


def test_aggregation_uses_rocksdb_state_store_without_changing_session_conf(
    spark, log, run
):
    log.append(message())
    original_conf = spark.conf.getAll
    query = start_aggregation_stream(
        log.stream().groupBy("log_partition").count(), lambda batch_df, write: None, run
    )
    await_all(query)
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_events_excluded_only_for_null_key_are_counted_separately(
    spark, log, root, run
):
    log.append(
        message(),
        message(user_id=None),
        message(user_id=None),
        message(created_at="soon"),
    )
    log.append(
        message(user_id=None, domain=None), message(created_at=None, page_id=None)
    )
    await_all(
        start_views(
            log.stream(), root, run, [views.TOP_USERS_HOURLY, views.USER_ACTIVITY]
        )
    )
    expected = [
        ("top_users_page_creation", "no_user", 2),
        ("user_activity", "no_time", 1),
    ]
    assert as_multiset(count_null_key_exclusions(spark, root)) == as_multiset(expected)


@pytest.mark.parametrize(
    ("mode", "second"), [("update", [("b", 2)]), ("complete", [("a", 1), ("b", 2)])]
)
def test_publishing_emits_changed_or_all_totals_by_output_mode(log, run, mode, second):
    store = RecordingStore()
    for domains in ("ab", "b"):
        log.append(*(message(domain=domain) for domain in domains))
        await_all(
            start_publishing(log.stream(), views.PAGE_COUNT_BY_DOMAIN, store, run, mode)
        )
    assert store.batches == [[("a", 1), ("b", 1)], second]


@pytest.mark.parametrize(("lateness", "total"), [(None, 2), (4 * HOUR, 2), (HOUR, 1)])
def test_publishing_drops_only_events_beyond_allowed_lateness(
    log, run, lateness, total
):
    store = RecordingStore()
    view = views.PAGES_PER_DOMAIN_BY_HOUR
    for event_times in ([NOON, at(hours=3), at(days=3_650)], [NOON]):
        log.append(
            *(message(created_at=time) for time in event_times), appended_at=at(hours=3)
        )
        await_all(start_publishing(log.stream(), view, store, run, lateness=lateness))
    assert {hour: count for batch in store.batches for hour, _, count in batch}[
        NOON
    ] == total


def test_user_activity_by_id_preserves_count_across_user_renames(log, run):
    store = RecordingStore()
    log.append(
        message(user_name=None), message(user_name="Old"), message(user_name="New")
    )
    await_all(start_publishing(log.stream(), views.USER_ACTIVITY_BY_ID, store, run))
    assert store.batches == [[(NOON, at(hours=1), "1", "New", 3)]]


def test_publishing_rejects_lateness_for_non_hourly_view(log, run):
    with pytest.raises(ValueError, match="hourly"):
        start_publishing(
            log.stream(), views.DOMAINS, RecordingStore(), run, lateness=HOUR
        )


def test_distinct_pages_deduplicates_arbitrarily_late_replays(tmp_path, log, catch_up):
    log.append(
        message(page_title=None), message(page_title="Second"), message(domain="b")
    )
    catch_up("distinct-pages")
    log.append(message(page_title="Third"), appended_at=at(days=400))
    assert as_multiset(
        catch_up("distinct-pages").select("domain", "page_title")
    ) == as_multiset([("a", None), ("b", "Title")])
    assert count_written_rows(tmp_path, "distinct_pages") == 2


def test_leaderboard_is_overwritten_and_retains_counts_for_unranked_users(
    log, catch_up
):
    log.append(*(message(user_id=user) for user in "aaabbc"))
    first_snapshot_df = catch_up("leaderboard", places=2)
    log.append(*(message(user_id="c", user_name=name) for name in ("Old", "Old", None)))
    assert as_multiset(catch_up("leaderboard", places=2)) == as_multiset(
        [(1, "c", None, 4), (2, "a", "Ann", 3)]
    )
    assert as_multiset(first_snapshot_df) == as_multiset(
        [(1, "a", "Ann", 3), (2, "b", "Ann", 2)]
    )


def test_creator_summary_stays_within_size_and_error_bounds_across_crashes(
    spark, tmp_path, log, root, catch_up
):
    max_counters, exact_counts = 30, Counter()
    for batch in range(3):
        users = (
            [f"once-{batch}-{n}" for n in range(100)]
            + ["heavy"] * 50
            + ["rising"] * (40 * batch)
        )
        exact_counts.update(users)
        log.append(
            *(message(user_id=user) for user in users), message(page_id=None), None
        )
        top_creators = collect_rows(catch_up("heavy-creators", counters=max_counters))
        uncommit_last_batch(tmp_path / "checkpoint")
        assert (
            KeyedTable(spark, root, leaders.CREATOR_SUMMARY).read().count()
            == max_counters
        )
    assert [rank for rank, *_ in top_creators] == list(range(1, 21))
    assert [user for _, user, *_ in top_creators[:2]] == ["heavy", "rising"]
    for _, user, estimate, total in top_creators:
        assert total == exact_counts.total()
        assert abs(estimate - exact_counts[user]) <= total / max_counters


def test_late_event_merges_two_sessions(log, catch_up):
    log.append(
        message(), message(created_at=at(minutes=60)), message(created_at=at(hours=5))
    )
    assert catch_up("sessions").count() == 3
    log.append(message(created_at=at(minutes=30)), message(created_at=at(minutes=-10)))
    expected = [
        ("1", "a", at(minutes=-10), at(minutes=60), 4),
        ("1", "a", at(hours=5), at(hours=5), 1),
    ]
    assert as_multiset(catch_up("sessions")) == as_multiset(expected)


def test_multi_day_session_extends_at_both_ends_after_compaction(
    log, catch_up, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_WIDTH", 2)
    # Offsets are half hours from noon. The session starts and ends at midnight, and first arrives as two fragments.
    for offsets in ([*range(24, 70), *range(71, 120)], [70], [120], [23]):
        log.append(*(message(created_at=at(minutes=30 * offset)) for offset in offsets))
        sessions_df = catch_up("sessions")
    assert collect_rows(sessions_df) == [("1", "a", at(hours=11.5), at(hours=60), 98)]


def test_inactivity_alert_opens_after_threshold_and_closes_on_next_event(log, catch_up):
    log.append(message())
    log.append(None, appended_at=at(minutes=60))
    assert collect_rows(catch_up("silences")) == []
    log.append(None, appended_at=at(minutes=61))
    assert collect_rows(catch_up("silences")) == [("a", NOON, None)]
    log.append(message(), appended_at=at(minutes=90))
    assert collect_rows(catch_up("silences")) == [("a", NOON, at(minutes=90))]


def test_recreated_title_is_written_once_regardless_of_arrival_order(
    tmp_path, log, catch_up
):
    log.append(
        message(page_id="later", created_at=at(days=1)),
        message(page_id="far", created_at=at(days=3)),
    )
    assert catch_up("recreated-titles").count() == 0
    for _ in range(2):
        log.append(message(page_id="earlier"))
        assert collect_rows(catch_up("recreated-titles")) == [
            ("a", "Title", "earlier", NOON, "later", at(days=1))
        ]
    assert count_written_rows(tmp_path, "recreated_titles") == 1


def test_closed_hour_is_published_once_and_its_state_is_evicted(
    spark, log, run, catch_up
):
    def process_events(*event_times, appended_at):
        log.append(
            *(message(created_at=time) for time in event_times), appended_at=appended_at
        )
        return collect_rows(catch_up("closed-hours"))

    assert (
        process_events(NOON, at(minutes=179), at(days=3_650), appended_at=at(hours=3))
        == []
    )
    assert process_events(NOON, at(hours=3), appended_at=at(hours=3)) == [
        (NOON, "a", 2)
    ]
    assert process_events(NOON, appended_at=at(hours=4)) == [(NOON, "a", 2)]
    state_df = spark.read.format("statestore").load(run.checkpoint)
    open_hours_df = state_df.select(
        add_duration("key.window.start", -windows.WATERMARK_OFFSET)
    )
    assert as_multiset(open_hours_df) == as_multiset([(at(hours=2),), (at(hours=3),)])


@pytest.fixture(params=["sample", "awkward", "before the epoch"])
def archive(request, samples, awkward, log):
    if request.param == "before the epoch":
        log.append(*(message(created_at=time) for time in (EPOCH - HOUR, EPOCH, NOON)))
        return ParquetLog(log.path)
    return processed_log(
        str(awkward if request.param == "awkward" else samples / "sf0.01")
    )


def test_closed_hours_backfill_counts_at_least_on_time_events(spark, archive, root):
    windows.backfill_closed_hours(archive.stream(spark), root)

    ordered_df = windows.parse_timestamped_events(archive.read(spark)).orderBy(
        "appended_at", "log_partition", "log_offset"
    )
    on_time_counts, valid_counts, future_dated_count, max_event_time = (
        Counter(),
        Counter(),
        0,
        datetime.min.replace(tzinfo=NOON.tzinfo),
    )
    for _, _, appended_at, domain, event_time in collect_rows(ordered_df):
        if event_time > appended_at + timedelta(minutes=5):
            future_dated_count += 1
            continue
        key = (event_time.replace(minute=0, second=0, microsecond=0), domain)
        valid_counts[key] += 1
        on_time_counts[key] += max_event_time - event_time < 2 * HOUR
        max_event_time = max(max_event_time, event_time)

    published_rows = collect_rows(windows.read_closed_hours(spark, root))
    published_counts = {(hour, domain): count for hour, domain, count in published_rows}
    closed_keys = {key for key in valid_counts if key[0] + 3 * HOUR <= max_event_time}
    assert (
        len(published_counts) == len(published_rows)
        and published_counts.keys() <= closed_keys
    )
    assert all(
        on_time_counts[key] <= published_counts.get(key, 0) <= valid_counts[key]
        for key in closed_keys
    )
    assert windows.read_dated_ahead(spark, root).count() == future_dated_count


@pytest.fixture
def receive_frame(tmp_path):
    """Return a function that writes a file with one valid frame to the ``frames`` directory."""
    (tmp_path / "frames").mkdir()

    def write_frame(seq):
        frames = make_arrow_table(
            SCHEMAS["feed_frames"],
            [(seq, NOON, "message", json.dumps(make_raw_message()))],
        )
        pq.write_table(frames, tmp_path / "draft")
        (tmp_path / "draft").rename(tmp_path / "frames" / f"{seq}.parquet")

    return write_frame


def test_pipeline_processes_only_new_frames_on_second_run(
    spark, tmp_path, root, receive_frame
):
    for seq in (1, 2):
        receive_frame(seq)
        report_df = chains.build_report_from_feed(
            stream_frames(spark, str(tmp_path / "frames")), root, at(hours=2), hours=2
        )
        assert collect_rows(report_df) == [
            (at(hours=-1), "11:00", "12:00", None, 0),
            (NOON, "12:00", "13:00", "a", seq),
        ]


def test_all_stages_run_concurrently_when_started_before_first_frame(
    spark, tmp_path, root, run, receive_frame
):
    raw = FeedLog(str(tmp_path / "raw"))
    processed = ParquetLog(str(tmp_path / "processed"))
    live_run = Run(run.checkpoint, every="100 milliseconds")
    view = views.PAGE_COUNT_BY_DOMAIN
    queries = [
        start_forwarding(
            stream_frames(spark, str(tmp_path / "frames")),
            raw,
            live_run.stage("forward"),
        ),
        start_ingest(raw.stream(spark), processed, live_run.stage("ingest")),
        start_views(processed.stream(spark), root, live_run.stage("aggregate"), [view]),
    ]
    try:
        for seq in (1, 2):
            receive_frame(seq)
            for query in queries:
                drain(query)
            assert collect_rows(read_stored_view(spark, root, view)) == [("a", seq)]
    finally:
        for query in queries:
            query.stop()
