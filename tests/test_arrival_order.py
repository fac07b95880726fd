"""Test that order-sensitive streams process records in arrival order, regardless of file order and batch size."""

from __future__ import annotations

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagetide.functions.times import HOUR, MINUTE
from pagetide.plans.views import PAGE_COUNT_BY_DOMAIN, PAGES_BY_USER
from pagetide.sinks.keyed import KeyedTable
from pagetide.sources.replay import Replay
from pagetide.sources.tables import BATCH_BYTES_SETTING
from pagetide.streaming import chains, queries
from pagetide.streaming.in_order import start_in_arrival_order
from pagetide.streaming.publish import get_published_spec, start_overwriting
from pagetide.streaming.runner import Run, await_all, start_stateless_stream
from tests.awkward_data import write_tables
from tests.support import (
    NOON,
    AppendableLog,
    at,
    as_multiset,
    drain,
    uncommit_last_batch,
    message,
    make_raw_message,
    collect_rows,
    setting,
)


@pytest.fixture
def log(spark, tmp_path):
    return AppendableLog(spark, tmp_path / "log")


@pytest.fixture
def by_partition(spark, tmp_path, monkeypatch):
    """Yield a function that runs a query at the minimum batch size on a log with one file per partition.

    In file order, the first file advances time by five hours before the second supplies page ``y``'s first delivery.
    """

    def make_record(partition, hour, user):
        fields = message(
            created_at=at(hours=hour).isoformat(),
            user_id=user,
            page_id=user,
            page_title=f"At {hour}",
        )
        return partition, hour, at(hours=hour), json.dumps(fields).encode()

    records = [
        make_record(0, 0, "x"),
        make_record(1, 0, "y"),
        make_record(0, 5, "y"),
        make_record(1, 1, "x"),
    ]
    write_tables(tmp_path, {"processed_log": records}, files=2)
    monkeypatch.setattr(
        queries, "new_folder", lambda spark, label: str(tmp_path / "job")
    )
    with setting(spark, BATCH_BYTES_SETTING, 1):
        yield lambda query: query(spark, str(tmp_path))


def count_written_rows(tmp_path, table):
    return sum(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob(f"job/{table}/parts/*/*.parquet")
    )


def test_hourly_windows_include_all_on_time_events(by_partition):
    assert as_multiset(by_partition(queries.stream_closed_hours)) == as_multiset(
        [(NOON, "a", 2), (at(hours=1), "a", 1)]
    )


def test_each_page_is_written_once(by_partition, tmp_path):
    pages = by_partition(queries.stream_drop_replays).select("page_id", "page_title")
    assert as_multiset(pages) == as_multiset([("x", "At 0"), ("y", "At 0")])
    assert count_written_rows(tmp_path, "distinct_pages") == 2


def test_each_new_creator_is_emitted_once(by_partition, tmp_path):
    creators = by_partition(queries.stream_new_creators).select("user_id", "first_seen")
    assert as_multiset(creators) == as_multiset([("x", NOON), ("y", NOON)])
    assert count_written_rows(tmp_path, "new_creators") == 2


def test_publish_keeps_latest_delivery_without_a_state_store(by_partition, tmp_path):
    pages = by_partition(queries.publish_user_pages).select("page_id", "page_title")
    assert as_multiset(pages) == as_multiset([("x", "At 1"), ("y", "At 5")])
    assert not list(tmp_path.rglob("state"))


def test_replaying_a_published_batch_is_idempotent(spark, tmp_path, log):
    store = KeyedTable(spark, str(tmp_path), get_published_spec(PAGES_BY_USER))
    jobs = {"publish": partial(start_overwriting, view=PAGES_BY_USER, store=store)}
    for hours, title in enumerate(["Old", None]):
        log.append(message(page_title=title), appended_at=at(hours=hours))
        await_all(
            start_in_arrival_order(
                log.stream(),
                Replay(spark, f"{tmp_path}/replay"),
                Run(f"{tmp_path}/c"),
                jobs,
            )
        )
        assert collect_rows(store.read()) == [("1", "p", title, "a", False)]
        for stream in ("staging", "publish"):
            uncommit_last_batch(tmp_path / "c" / stream)
    with pytest.raises(ValueError, match="earlier batches"):
        start_overwriting(
            log.stream(), PAGE_COUNT_BY_DOMAIN, store, Run(f"{tmp_path}/other")
        )


def test_running_stream_sorts_backlog_and_fails_on_late_record(spark, tmp_path, log):
    batches = []

    def capture_arrival_times(records, run):
        return start_stateless_stream(
            records.select("appended_at"),
            lambda batch_df, write: batches.append(as_multiset(batch_df)),
            run,
        )

    for hours in (2, 0, 2.5):
        log.append(message(), appended_at=at(hours=hours))
    replay = Replay(spark, f"{tmp_path}/replay", HOUR, MINUTE)
    run = Run(f"{tmp_path}/c", every="100 milliseconds")
    with setting(spark, BATCH_BYTES_SETTING, 1):
        query = start_in_arrival_order(
            log.stream(), replay, run, {"note": capture_arrival_times}
        )
    try:
        log.append(message(), appended_at=at(hours=2, minutes=29))
        drain(query)
        log.append(message(), appended_at=at(hours=2, minutes=29, microseconds=-1))
        with pytest.raises(
            StreamingQueryException,
            match="record 4 of partition 0 is out of arrival order",
        ):
            drain(query)
    finally:
        query.stop()
    assert batches == [
        as_multiset(zip(at(minutes=n) for n in minutes))
        for minutes in ([0], [120, 150], [149])
    ]


def test_restart_does_not_double_count_replayed_batch(tmp_path, log):
    for hours, domain in enumerate("aab"):
        log.append(make_raw_message(domain), appended_at=at(hours=hours))
    early_df = log.read().filter("log_offset = 0")
    late_df = log.read().filter("log_offset > 0")
    assert collect_rows(
        chains.backfill_domain_counts(early_df, "early", str(tmp_path))
    ) == [("a", 1)]
    for stream in ("ingest", PAGE_COUNT_BY_DOMAIN.name):
        uncommit_last_batch(tmp_path / "checkpoints" / stream)
    assert as_multiset(
        chains.backfill_domain_counts(late_df, "late", str(tmp_path))
    ) == as_multiset([("a", 2), ("b", 1)])
