"""Test reports and lookups over stored serving tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from pagetide.functions.times import TimeRange
from pagetide.maintenance.backfill import rebuild_views
from pagetide.plans.views import PAGES_BY_USER, TOP_USERS_HOURLY, compute_view
from pagetide.serving import queries
from pagetide.serving.history import top_users_by_range
from pagetide.serving.lookback import get_settled_period
from pagetide.serving.responses import render_page_list_documents
from pagetide.serving.service import ServingTables
from pagetide.sources.messages import normalize_landed_events
from pagetide.sources.tables import read_table
from tests.support import NOON, at, as_multiset, events, collect_rows

AS_OF = at(minutes=34)
FIVE, TEN, ELEVEN = (NOON.replace(hour=hour) for hour in (5, 10, 11))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    history = [
        {
            "created_ts": FIVE - timedelta(microseconds=1),
            "user_id": "early",
            "page_id": "7",
            "page_title": None,
        },
        {
            "created_ts": FIVE,
            "user_id": "z",
            "user_name": "Old name",
            "domain": "B",
            "page_id": "7",
        },
        {"created_ts": TEN, "user_id": "z", "user_name": "New name", "page_id": "007"},
        {"created_ts": TEN, "user_id": "9", "is_bot": True},
        {
            "created_ts": TEN,
            "user_id": "9",
            "is_bot": True,
            "domain": "unregistered",
            "page_id": None,
        },
        {"created_ts": TEN, "user_id": "10", "is_bot": None, "page_id": "twice"},
        {
            "created_ts": TEN,
            "user_id": "10",
            "page_id": "twice",
            "page_title": "Renamed",
        },
        {"created_ts": ELEVEN, "user_id": "late", "is_bot": True},
    ]
    root = str(tmp_path_factory.mktemp("serving"))
    rebuild_views(normalize_landed_events(events(spark, history)), root)
    return ServingTables(spark, root)


def test_settled_period_excludes_current_and_previous_hour():
    assert (
        get_settled_period(AS_OF) == get_settled_period(NOON) == TimeRange(FIVE, ELEVEN)
    )
    assert get_settled_period(datetime(2024, 1, 15, 12, 59)) == TimeRange(FIVE, ELEVEN)
    assert get_settled_period(
        AS_OF.astimezone(timezone(timedelta(minutes=345)))
    ) == TimeRange(FIVE, ELEVEN)


def test_pages_by_hour_lists_every_hour_and_its_domains_in_order(tables):
    report = collect_rows(
        tables.pages_by_hour(AS_OF).selectExpr(
            "time_start", "time_end", "to_json(statistics)"
        )
    )
    assert report == [
        ("05:00", "06:00", '[{"B":1}]'),
        *((f"{hour:02}:00", f"{hour + 1:02}:00", "[]") for hour in range(6, 10)),
        ("10:00", "11:00", '[{"a":4},{"unregistered":1}]'),
    ]


def test_bot_report_excludes_unregistered_domains(tables):
    assert collect_rows(tables.bot_pages_by_domain(AS_OF)) == [
        ("a", 1, "05:00", "11:00")
    ]


def test_top_users_breaks_ties_by_first_hour_then_lexicographic_id(tables):
    top_users_df = tables.top_users(AS_OF, places=2).select(
        "place", "user_id", "user_name", "pages_created"
    )
    assert collect_rows(top_users_df) == [(1, "z", "New name", 2), (2, "10", "Ann", 2)]


def test_user_can_rank_first_in_range_without_ranking_first_in_any_hour(spark):
    steady_rows = [
        {"user_id": "steady", "created_ts": at(hours=hour)}
        for hour in range(3)
        for _ in range(2)
    ]
    burst_rows = [
        {"user_id": f"brief-{hour}", "created_ts": at(hours=hour)}
        for hour in range(3)
        for _ in range(5)
    ]
    reports_df = top_users_by_range(
        compute_view(events(spark, steady_rows + burst_rows), TOP_USERS_HOURLY),
        hours=3,
        places=1,
    )
    top_users = [
        user
        for (user,) in collect_rows(reports_df.orderBy("range_end").select("user_id"))
    ]
    assert top_users == ["brief-0", "brief-0", "steady", "brief-1", "brief-2"]


def test_active_users_are_reported_per_hour_and_in_total(tables):
    expected_hourly = [
        (FIVE, "z", "Old name", 1),
        (TEN, "10", "Ann", 2),
        (TEN, "9", "Ann", 1),
        (TEN, "z", "New name", 1),
    ]
    assert collect_rows(tables.active_users(AS_OF)) == expected_hourly
    assert as_multiset(tables.active_users_total(AS_OF)) == as_multiset(
        [("z", "New name", 2), ("10", "Ann", 2), ("9", "Ann", 1)]
    )


@pytest.mark.parametrize(
    ("hours", "rows"), [(0, 0), (-3, 0), (100_000, 5), (2**31 - 1, 5)]
)
def test_lookback_window_can_be_empty_or_exceed_data_range(tables, hours, rows):
    assert tables.active_users(AS_OF, hours).count() == rows


def test_lookups_use_exact_match_and_handle_unknown_keys(tables):
    assert collect_rows(tables.domains()) == [(1, "B"), (2, "a")]
    assert collect_rows(tables.articles_count("a")) == [("a", 6)]
    assert collect_rows(tables.articles_count("b")) == [("b", 0)]
    assert collect_rows(tables.page("7")) == [("7", True, "a", None)]
    assert collect_rows(tables.page("7 ")) == [("7 ", False, None, None)]
    assert collect_rows(tables.pages_by_user("10")) == [
        ("10", "twice", "Renamed", "a", False)
    ]
    assert collect_rows(tables.pages_by_user("nobody")) == []


def test_missing_table_raises_instead_of_returning_empty_result(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="page_count_by_domain"):
        ServingTables(spark, str(tmp_path)).articles_count("a")


def test_reports_are_rendered_as_json_documents(tables):
    documents = collect_rows(tables.report_documents(AS_OF, hours=2, places=1))
    period_bounds = {"time_start": "09:00", "time_end": "11:00"}
    assert {endpoint: json.loads(body) for endpoint, _, body in documents} == {
        "pages-by-hour": [
            {"time_start": "09:00", "time_end": "10:00", "statistics": []},
            {
                "time_start": "10:00",
                "time_end": "11:00",
                "statistics": [{"a": 4}, {"unregistered": 1}],
            },
        ],
        "bot-pages-by-domain": {
            **period_bounds,
            "statistics": [{"domain": "a", "created_by_bots": 1}],
        },
        "top-users": [
            {"user_id": "10", "user_name": "Ann", "pages_created": 2, **period_bounds}
        ],
        "domains": {"domains": ["B", "a"]},
    }


def test_long_page_list_is_paginated(tables):
    parts_df = render_page_list_documents(
        tables.table(PAGES_BY_USER), part_size=1
    ).filter("user_id = 'z'")
    page_ids_by_part = {
        part: [page["page_id"] for page in json.loads(body)["pages"]]
        for _, part, _, body in collect_rows(parts_df)
    }
    assert page_ids_by_part == {1: ["007"], 2: ["7"]}


@pytest.mark.parametrize("rows", [10, 1_000])
def test_peek_returns_sequentially_numbered_subset_of_stored_rows(spark, awkward, rows):
    stored_rows = as_multiset(read_table(spark, str(awkward), "stored_user_pages"))
    preview_rows = collect_rows(queries.peek_user_pages(spark, str(awkward), rows))
    assert [row[0] for row in preview_rows] == list(
        range(1, min(rows, stored_rows.total()) + 1)
    )
    assert as_multiset(row[1:] for row in preview_rows) <= stored_rows
