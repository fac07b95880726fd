"""Test that backfills, reprocessing and merges are idempotent."""

from __future__ import annotations

import pytest

from pagetide.functions.times import TimeRange
from pagetide.maintenance import backfill, merges
from pagetide.plans import views
from pagetide.plans.stored import read_stored_view, reconcile_tables
from pagetide.sources.messages import normalize_landed_events
from pagetide.sources.tables import SCHEMAS
from pagetide.streaming.runner import Run, await_all
from pagetide.streaming.views import start_views
from tests.support import (
    NOON,
    AppendableLog,
    at,
    as_multiset,
    events,
    failing,
    make_df,
    message,
    collect_rows,
)

HOURLY_VIEW = views.PAGES_PER_DOMAIN_BY_HOUR


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


@pytest.fixture
def history(spark):
    return lambda *rows: normalize_landed_events(events(spark, rows))


@pytest.mark.parametrize(
    ("merge", "table", "stored", "expected"),
    [
        (
            merges.merge_user_pages,
            "stored_user_pages",
            [("1", "old", "Stored", "a", True), ("2", "old", None, None, None)],
            [
                ("1", "old", None, "a", False, "updated"),
                ("2", "old", None, None, None, "unchanged"),
                ("1", "new", "Last", "b", False, "inserted"),
            ],
        ),
        (
            merges.merge_pages,
            "stored_pages",
            [("old", None, None), ("idle", "a", "Idle")],
            [
                ("old", None, None, False, 1),
                ("idle", "a", "Idle", False, 0),
                ("new", "b", "First", True, 1),
            ],
        ),
        (
            merges.merge_domains,
            "stored_domains",
            [("a", None, "1"), ("closed", NOON, "2")],
            [
                ("a", None, "1", "active", NOON),
                ("closed", NOON, "2", "silent", None),
                ("b", NOON, "new", "new", NOON),
            ],
        ),
        (
            merges.merge_counts,
            "hourly_count_writes",
            [(1, NOON, "a", 9), (2, NOON, "a", 5), (2, NOON, "a", 5)],
            [(NOON, "a", 5, 1, 6), (NOON, "b", 0, 2, 2)],
        ),
    ],
    ids=["user pages", "pages", "domains", "counts"],
)
def test_merge_applies_exactly_once_across_failures_and_retries(
    spark, root, merge, table, stored, expected
):
    stored = make_df(spark, SCHEMAS[table], stored)
    new = {"page_id": "new", "domain": "b"}
    updates_df = events(
        spark,
        [
            {"page_id": "old", "page_title": None},
            {**new, "page_title": "First"},
            {**new, "page_title": "Last"},
        ],
    )
    with pytest.raises(Exception, match="interrupted"):
        merge(stored, failing(updates_df), root, "monday")
    for _ in range(2):
        assert as_multiset(merge(stored, updates_df, root, "monday")) == as_multiset(
            expected
        )


def test_compact_writes_is_idempotent(spark, root):
    writes_df = make_df(
        spark,
        SCHEMAS["hourly_count_writes"],
        [(1, NOON, "a", 9), (4, NOON, "a", 5), (4, NOON, "a", 5)],
    )
    for _ in range(2):
        assert collect_rows(merges.compact_writes(writes_df, root).read()) == [
            (NOON, "a", 5, 4, 2)
        ]


def test_second_backfill_overwrites_all_tables(root, history):
    backfill.rebuild_views(
        history(
            {"domain": "gone", "user_id": "gone", "page_id": "gone", "is_bot": True}
        ),
        root,
    )
    current_df = history({"is_bot": True})
    backfill.rebuild_views(current_df, root)
    assert as_multiset(reconcile_tables(current_df, root)) == as_multiset(
        (view.name, 1, 0, 0, 0) for view in views.ALL_VIEWS
    )


def test_reconciliation_counts_each_mismatch_type(root, history):
    backfill.rebuild_views(
        history(*({"domain": domain} for domain in "abcxyz")), root, [HOURLY_VIEW]
    )
    diff_df = reconcile_tables(
        history(*({"domain": domain} for domain in "abbccdefg")), root, [HOURLY_VIEW]
    )
    assert collect_rows(diff_df) == [(HOURLY_VIEW.name, 1, 2, 4, 3)]


def test_reprocess_updates_only_hours_in_range(spark, root, history):
    hourly_events = [{"created_ts": at(hours=hours)} for hours in (-1, 0, 1)]
    backfill.rebuild_views(
        history(*hourly_events, {"domain": "mistaken"}), root, [HOURLY_VIEW]
    )
    for _ in range(2):
        backfill.reprocess_hours(
            history(*hourly_events, *hourly_events),
            root,
            HOURLY_VIEW,
            TimeRange(NOON, at(hours=1)),
        )
    expected = [(at(hours=-1), "a", 1), (NOON, "a", 2), (at(hours=1), "a", 1)]
    assert as_multiset(read_stored_view(spark, root, HOURLY_VIEW)) == as_multiset(
        expected
    )


def test_reprocess_rejects_partial_hours(root, history):
    with pytest.raises(ValueError, match="whole hours"):
        backfill.reprocess_hours(
            history({}), root, HOURLY_VIEW, TimeRange(NOON, at(minutes=30))
        )


def test_history_is_loaded_once_and_ordered_before_stream_events(
    spark, tmp_path, root, history
):
    log = AppendableLog(spark, tmp_path / "log")
    target_views = [HOURLY_VIEW, views.PAGE_BY_ID, views.PAGES_BY_USER]
    for _ in range(2):
        log.append(message(page_title="Logged"))
        backfill.load_history(
            history({"page_id": "p", "page_title": "Landed", "arrival_seq": 10**9}),
            root,
            target_views,
        )
        await_all(
            start_views(
                log.stream(), root, Run(str(tmp_path / "checkpoint")), target_views
            )
        )
    assert [
        collect_rows(read_stored_view(spark, root, view)) for view in target_views
    ] == [
        [(NOON, "a", 3)],
        [("p", "a", "Landed")],
        [("1", "p", "Logged", "a", False)],
    ]
