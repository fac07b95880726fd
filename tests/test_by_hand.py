"""Test query edge cases on small synthetic datasets against manually computed results."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from hashlib import sha256
from typing import NamedTuple

import pytest

from pagetide.catalog import get_queries
from pagetide.functions.times import EPOCH, HOUR
from tests.awkward_data import write_tables
from tests.support import (
    NOON,
    at,
    as_multiset,
    make_event_rows,
    message,
    make_raw_message,
    compute_in_parallel,
)

TODAY = NOON.date()
SERIES_START = datetime(2023, 12, 19, tzinfo=UTC)


class Case(NamedTuple):
    """Landed input ``events``, ``expected`` output rows, and additional input ``tables`` keyed by name."""

    events: list[dict]
    expected: list[tuple]
    tables: dict[str, list] = {}


def log(*messages, appended_at=NOON, partition=0):
    values = [
        json.dumps(fields, default=datetime.isoformat).encode() for fields in messages
    ]
    return [
        (partition, offset, appended_at, value) for offset, value in enumerate(values)
    ]


def compact(document):
    return json.dumps(document, separators=(",", ":"))


def make_page_entries(page_ids):
    return [
        {"page_id": page_id, "page_title": "Title", "domain": "a", "is_bot": False}
        for page_id in page_ids
    ]


MANY_IDS = sorted(map(str, range(101)))
ACTIVE_USERS = [{"id": user_id, "name": "Ann", "page_count": 1} for user_id in MANY_IDS]
UNNAMED_USER = {"id": "99", "name": None, "page_count": 2}

AUDIT_CASES = {
    "view_exclusion_audit": Case(
        [
            {"domain": "", "is_bot": None},
            {"domain": None, "created_ts": None},
            {"user_id": None, "page_id": None},
        ],
        [
            *[
                ("pages_per_domain_by_hour", "taken", 2),
                ("pages_per_domain_by_hour", "no_domain", 1),
            ],
            *[
                ("bot_pages_per_domain_summary", "no_bot", 2),
                ("bot_pages_per_domain_summary", "no_domain", 1),
            ],
            *[
                ("top_users_page_creation", outcome, 1)
                for outcome in ("taken", "no_domain", "no_user")
            ],
            *[("domains", outcome, 1) for outcome in ("taken", "no_domain", "no_page")],
            *[("pages_by_user", "taken", 2), ("pages_by_user", "no_user", 1)],
            *[
                ("page_count_by_domain", outcome, 1)
                for outcome in ("taken", "no_domain", "no_page")
            ],
            *[("page_by_id", "taken", 2), ("page_by_id", "no_page", 1)],
            *[
                ("user_activity", outcome, 1)
                for outcome in ("taken", "no_time", "no_user")
            ],
        ],
    ),
    "view_totals_reconciliation": Case(
        [
            {"page_id": "p"},
            {"page_id": "p", "domain": "b", "created_ts": None},
            {"page_id": None},
            {"domain": None},
        ],
        [("a", 2, 1, 0, 1, 1, 0), ("b", 0, 1, 1, 0, 0, 1)],
    ),
    "replay_inflation": Case(
        [
            *[{"page_id": "p", "is_bot": None}] * 2,
            {"page_id": "p", "arrived_at": at(hours=12)},
            {"page_id": None},
        ],
        [("a", TODAY, 2, 1, 1, 0, 0.5), ("a", date(2024, 1, 16), 1, 0, 0, 1, 1)],
    ),
    "page_id_collisions": Case(
        [
            *(
                {"page_id": "p", "domain": site, "page_title": title}
                for site, title in zip("bab", [None, "A", "B"])
            ),
            *({"page_id": "q", "domain": domain} for domain in (None, "a", "b")),
            *({"page_id": "r", "domain": domain} for domain in (None, "a")),
        ],
        [
            ("p", "b", None, 2, True),
            ("p", "a", "A", 2, False),
            *(("q", domain, "Title", 2, False) for domain in "ab"),
        ],
    ),
    "bot_flag_conflicts": Case(
        [
            {"domain": domain, "is_bot": is_bot}
            for domain, is_bot in zip("abcc", [True, None, True, False])
        ]
        + [{"user_id": "2", "is_bot": True}, {"user_id": "2", "domain": None}],
        [("1", 2, 2, 1, 1, 1)],
    ),
    "late_count_restatements": Case(
        [
            {"arrived_at": at(hours=hours, microseconds=us)}
            for hours in (2, 8)
            for us in (-1, 0)
        ]
        + [{"domain": "b"}],
        [(NOON, "a", 1, 4, 1, at(hours=8))],
    ),
    "lateness_allowance_report": Case(
        [
            {"arrival_seq": 10**6 * n, "created_ts": event_ts}
            for n, event_ts in enumerate(
                [
                    at(seconds=301),
                    at(minutes=5),
                    at(minutes=4),
                    at(minutes=-55),
                    None,
                    NOON,
                ]
            )
        ],
        [
            (TODAY, 1, 4, 2, 0.5),
            (TODAY, 10, 4, 1, 0.25),
            *((TODAY, n, 4, 0, 0) for n in (60, 120, 360, 1440, 10080)),
        ],
    ),
    "delivery_backlog": Case(
        [
            {"arrived_at": at(hours=3)},
            {"created_ts": EPOCH},
            {"created_ts": at(days=9), "arrived_at": at(hours=6)},
        ],
        [
            ("a", NOON, 1, 0, 1, 1),
            ("a", at(hours=1), 0, 0, 0, 1),
            ("a", at(hours=2), 0, 0, 0, 1),
            ("a", at(hours=3), 0, 1, 0, 0),
            ("a", at(hours=6), 1, 1, 0, 0),
        ],
    ),
    "page_lookup_misses": Case(
        [
            {"page_id": "p", "arrived_at": at(seconds=90)},
            {"page_id": "p", "arrived_at": at(seconds=30)},
        ],
        [(NOON, 3, 1, 1, 1, 30)],
        {
            "api_requests": [
                *[(1, NOON, "page", "p")] * 2,
                (2, at(seconds=30), "page", "p"),
                (3, NOON, "page", "p "),
            ]
        },
    ),
    "feed_health_by_hour": Case(
        [],
        [(NOON, 3, 1, 1, 1, 0, 4), (at(hours=1), 1, 0, 0, 0, 1, 0)],
        {
            "feed_frames": [
                *[(1, NOON, "message", '"é"'), (2, NOON, "Message", "{}")],
                *[
                    (3, at(minutes=59), "message", " "),
                    (4, at(hours=1), "message", "{"),
                ],
            ]
        },
    ),
    "log_offset_gaps": Case(
        [],
        [
            ("input_log", 0, 7, 7, 1, at(seconds=6), at(seconds=8)),
            ("input_log", 0, 9, 999_999, 999_991, at(seconds=8), at(seconds=10**6)),
        ],
        {
            "input_log": [
                (0, offset, at(seconds=offset)) for offset in (8, 5, 10**6, 6)
            ]
            + [(1, 7, NOON)],
            "processed_log": [(0, 7, NOON)],
        },
    ),
    "cached_answer_staleness": Case(
        [
            {"created_ts": at(hours=-2), "arrived_at": at(seconds=seconds)}
            for seconds in (0, 59, 61)
        ]
        + [{"created_ts": at(hours=-1), "arrived_at": at(seconds=1), "domain": "b"}],
        [
            (0, "top-users", NOON, False, NOON, 0),
            (1, "top-users", NOON, True, NOON, 0),
            (2, "top-users", at(seconds=59), True, NOON, 1),
            (3, "top-users", at(seconds=60), False, at(seconds=60), 0),
            (4, "top-users", at(seconds=119), True, at(seconds=60), 1),
            (5, "top-users", at(seconds=130), False, at(seconds=130), 0),
            (6, "top-users", at(seconds=189), True, at(seconds=130), 0),
            (7, "top-users", at(seconds=900), False, at(seconds=900), 0),
            (8, "domains", NOON, False, NOON, 0),
            (9, "domains", at(minutes=59), True, NOON, 1),
        ],
        {
            "api_requests": [
                *(
                    (n, at(seconds=s), "top-users")
                    for n, s in enumerate([0, 0, 59, 60, 119, 130, 189, 900])
                ),
                *[
                    (8, NOON, "domains"),
                    (9, at(minutes=59), "domains"),
                    (9, at(minutes=59), "domains"),
                ],
                *[
                    (10, NOON, "active-users", None, 0),
                    (11, NOON, "active-users", None, 1, "soon"),
                    (12, NOON, "page"),
                ],
            ]
        },
    ),
}

ANALYTICS_CASES = {
    "top_users_per_domain": Case(
        [
            {"user_id": "9"},
            {"user_id": "10"},
            {},
            {"user_name": None},
            {"page_id": None},
            {"user_id": None},
        ],
        [
            ("a", 1, "1", None, 2, 0.5, 0.5),
            ("a", 2, "10", "Ann", 1, 0.25, 0.75),
            ("a", 3, "9", "Ann", 1, 0.25, 1),
        ],
    ),
    "activity_rollup": Case(
        [
            {"is_bot": True},
            {"is_bot": True, "user_id": None},
            {"is_bot": None},
            {"user_id": None},
            {"domain": None},
        ],
        [
            (
                4 * (day is None) + 2 * (domain is None) + (kind is None),
                day,
                domain,
                kind,
                pages,
                creators,
            )
            for day in (TODAY, None)
            for domain in ("a", None)
            for kind, pages, creators in [
                ("bot", 2, 1),
                ("registered", 1, 1),
                ("anonymous", 1, 0),
                (None, 4, 1),
            ]
        ],
    ),
    "dense_hourly_series": Case(
        [
            {"created_ts": SERIES_START + hours * HOUR}
            for hours in (-24, -23, 671.99, 672)
        ],
        [
            ("a", SERIES_START, 0, 1, 2),
            *(("a", SERIES_START + hours * HOUR, 0, 0, 2) for hours in range(1, 671)),
            ("a", SERIES_START + 671 * HOUR, 1, 1, 3),
        ],
    ),
    "domain_spikes": Case(
        [{"created_ts": at(hours=-24), "user_id": None}] * 48
        + [{}] * 10
        + [
            {"created_ts": at(hours=1), "user_id": user_id, "is_bot": user_id == "9"}
            for user_id in ("9", "10")
        ]
        * 5
        + [{"domain": "b"}] * 9,
        [
            ("a", at(hours=-24), 48, 0, 0, None),
            ("a", at(hours=1), 10, 0.416666666667, 5, "10"),
        ],
    ),
    "active_creators_daily": Case(
        [
            {},
            {},
            {"user_id": "2", "created_ts": at(days=6)},
            {"user_id": "2", "created_ts": at(days=6, hours=12)},
        ],
        [
            ("a", TODAY, 1, 1, 1),
            ("a", date(2024, 1, 21), 1, 2, 1),
            ("a", date(2024, 1, 22), 1, 1, 0),
        ],
    ),
    "creator_profiles": Case(
        [
            {"created_ts": at(seconds=s), "domain": d}
            for s, d in zip([0, 0, 1, 701, 43_200], [*"bbaa", None])
        ]
        + [
            {"created_ts": None, "domain": None, "user_name": name, "is_bot": True}
            for name in ("New", None)
        ]
        + [{"user_id": "2", "created_ts": None, "domain": None, "user_name": None}],
        [
            ("1", "New", 7, 2, 2, "a", NOON, at(hours=12), 2, 350.5),
            ("2", None, 1, 0, 0, None, None, None, 0, None),
        ],
    ),
    "creation_sessions": Case(
        [
            {"created_ts": at(hours=1, microseconds=1), "domain": None},
            {"created_ts": at(minutes=30), "domain": "b"},
        ]
        + [{}, {"is_bot": True}],
        [
            ("1", NOON, at(minutes=30), 3, 2, 1),
            ("1", *[at(hours=1, microseconds=1)] * 2, 1, 0, 0),
        ],
    ),
    "creator_retention": Case(
        [
            {"user_id": user_id, "created_ts": at(hours=-12, microseconds=-1)}
            for user_id in "123"
        ]
        + [{"created_ts": at(hours=-12)}, {"created_ts": at(days=14)}]
        + [{"user_id": "3", "is_bot": True, "created_ts": None}],
        [
            (date(2024, 1, 8), 0, 2, 2, 1),
            (date(2024, 1, 8), 1, 2, 1, 0.5),
            (date(2024, 1, 8), 3, 2, 1, 0.5),
        ],
    ),
    "user_name_history": Case(
        [
            {"created_ts": at(hours=h), "user_name": n}
            for h, n in [(2, "A"), (0, "A"), (1, None), (2, ""), (2, "A")]
        ],
        [
            ("1", 1, "A", NOON, at(hours=2), 2),
            ("1", 2, "", *[at(hours=2)] * 2, 1),
            ("1", 3, "A", at(hours=2), None, 1),
        ],
    ),
    "linked_account_groups": Case(
        [
            {"user_id": user_id, "user_name": name}
            for user_id, name in zip(["9", "2", "2", "10", None], "xxyyx")
        ]
        + [
            {"user_id": user_id, "user_name": name}
            for user_id, name in zip("933", ["", "", "X"])
        ],
        [("9", "10", 3, 5), ("2", "10", 3, 5), ("10", "10", 3, 5), ("3", "3", 1, 2)],
    ),
    "title_prefix_breakdown": Case(
        [
            {"page_title": title, "is_bot": title == ":b"}
            for title in ("File:a:b", ":b", "Plain", None)
        ]
        + [{"page_id": "p0", "page_title": "Talk:a"}],
        [("a", "File", 1, 0, 0.25), ("a", "", 2, 1, 0.5), ("a", None, 1, 0, 0.25)],
    ),
    "titles_across_domains": Case(
        [
            {"domain": domain, "created_ts": at(seconds=seconds)}
            for domain, seconds in zip("acba", [9, 0, 0, 1.5])
        ]
        + [{"page_title": "title"}, {"domain": "d", "created_ts": None}],
        [("Title", 3, ("b", "c", "a"), NOON, 1.5)],
    ),
    "sample_pages_for_review": Case(
        [{"is_bot": None}] * 11
        + [
            {"page_id": "p0", "is_bot": True},
            {"page_id": "b", "is_bot": True, "user_id": None},
        ],
        [
            ("a", False, rank, f"p{n}", "Title", "1", 11)
            for rank, n in enumerate(
                sorted(range(11), key=lambda n: sha256(f"a|p{n}".encode()).digest())[
                    :10
                ],
                1,
            )
        ]
        + [("a", True, 1, "b", "Title", None, 1)],
    ),
    "domain_creator_overlap": Case(
        [
            {"domain": domain, "user_id": user_id}
            for domain, user_id in zip("aaaaBBcB", [*"112334", None, None])
        ],
        [("B", "a", 1, 2, 3, 0.25)],
    ),
}

SERVING_CASES = {
    "articles_count_as_of": Case(
        [
            {"created_ts": None},
            {"arrived_at": at(hours=1)},
            {"arrived_at": at(hours=2), "page_id": None},
        ],
        [
            (1, "a", at(microseconds=-1), 0, None),
            (2, "a", NOON, 1, NOON),
            (3, "a", at(hours=3), 2, at(hours=1)),
        ],
        {
            "api_requests": [
                (request_id, requested_at, "articles-count", "a")
                for request_id, requested_at in [
                    (1, at(microseconds=-1)),
                    (2, NOON),
                    (2, NOON),
                    (3, at(hours=3)),
                ]
            ]
        },
    ),
    "bot_report_every_hour": Case(
        [{"is_bot": True, "page_id": None, "domain": domain} for domain in "ab"]
        + [{"created_ts": at(hours=5)}],
        [
            *((at(hours=hours), "a", 1, 1, 1) for hours in range(1, 6)),
            (at(hours=6), "a", 1, 2, 0.5),
        ],
    ),
    "serve_active_users": Case(
        [
            {},
            {"user_name": None},
            {"created_ts": at(hours=1)},
            {"created_ts": at(microseconds=-1)},
            {"page_id": None},
        ],
        [
            (at(hours=1), hours, NOON, "1", name, 1)
            for hours in (1, 10**9)
            for name in ("Ann", None)
        ]
        + [(at(hours=1), 10**9, at(hours=-1), "1", "Ann", 1)],
        {
            "api_requests": [
                (n, at(hours=2), "active-users", None, *params)
                for n, params in enumerate(
                    [
                        (1, ""),
                        (1, "2024-01-15T16:59:59+02:00"),
                        (10**9,),
                        (0,),
                        (2, "soon"),
                    ]
                )
            ]
        },
    ),
    "serve_pages_by_user": Case(
        [
            {"page_id": "p"},
            {"page_id": "p", "page_title": None},
            {"user_id": "2", "page_id": None},
            {"user_id": "3"},
        ],
        [
            ("1", "p", None, "a", False),
            ("2", None, None, None, None),
            ("3 ", None, None, None, None),
        ],
        {
            "api_requests": [
                (n, NOON, "pages-by-user", key)
                for n, key in enumerate(["1", "1", "2", "3 ", None])
            ]
        },
    ),
    "answer_lookup_requests": Case(
        [{"page_id": page_id} for page_id in MANY_IDS]
        + [{"page_id": "p", "user_id": "2", "page_title": None}],
        [
            ("page", "p", 1, '{"page_id":"p","domain":"a","page_title":null}'),
            ("page", "q", 1, '{"error":"Page not found"}'),
            ("articles-count", "a", 1, '{"domain":"a","article_count":103}'),
            ("articles-count", "b", 1, '{"domain":"b","article_count":0}'),
            (
                "pages-by-user",
                "1",
                1,
                compact({"user_id": "1", "pages": make_page_entries(MANY_IDS[:100])}),
            ),
            (
                "pages-by-user",
                "1",
                2,
                compact({"user_id": "1", "pages": make_page_entries(["99"])}),
            ),
            (
                "pages-by-user",
                "2",
                1,
                compact({"user_id": "2", "pages": make_page_entries(["p"])}),
            ),
            ("pages-by-user", "3", 1, '{"user_id":"3","pages":[]}'),
        ],
        {
            "processed_log": log(message(user_id=2)),
            "api_requests": [
                (ord(key), NOON, endpoint, key)
                for endpoint, keys in [
                    ("page", "ppq"),
                    ("articles-count", "ab"),
                    ("pages-by-user", "123"),
                ]
                for key in keys
            ],
        },
    ),
    "answer_active_user_requests": Case(
        [],
        [
            (at(hours=1), 0, 1, "[]"),
            (at(hours=1), 1, 1, compact(ACTIVE_USERS[:100])),
            (at(hours=1), 1, 2, compact([ACTIVE_USERS[100], UNNAMED_USER])),
            (at(hours=1), 2, 1, compact([ACTIVE_USERS[1], *ACTIVE_USERS[:99]])),
            (at(hours=1), 2, 2, compact([*ACTIVE_USERS[99:], UNNAMED_USER])),
        ],
        {
            "processed_log": log(
                *[message(user_id="99", user_name=None)] * 2,
                *(message(user_id=user_id) for user_id in MANY_IDS),
                *(message(created_at=at(hours=hours)) for hours in (-1, 1)),
            ),
            "api_requests": [
                (n, at(hours=2), "active-users", None, hours)
                for n, hours in enumerate([0, 1, 2, None])
            ],
        },
    ),
}

TABLE_CASES = {
    "view_page_by_domain_and_id": Case(
        [
            {"page_id": "p", "domain": site, "page_title": title}
            for site, title in zip([*"aab", None], [None, *"xyz"])
        ],
        [("p", "a", None), ("p", "b", "y")],
    ),
    "stream_sliding_domain_counts": Case(
        [],
        [
            (at(hours=n), at(hours=n + 6), "a", (n <= 0) + (n >= -4), int(n <= 0))
            for n in range(-5, 2)
        ],
        {
            "processed_log": log(
                message(is_bot=True), message(created_at=at(hours=1), is_bot="true"), {}
            )
        },
    ),
    "resume_after_stop": Case(
        [],
        [("a", 2, 3), ("b", 0, 1)],
        {
            "input_log": log(
                make_raw_message(),
                make_raw_message(),
                appended_at=at(hours=-12, microseconds=-1),
            )
            + log(
                make_raw_message(),
                make_raw_message("b"),
                make_raw_message(page_id=None),
                appended_at=at(hours=-12),
                partition=1,
            )
        },
    ),
}

CASES = AUDIT_CASES | ANALYTICS_CASES | SERVING_CASES | TABLE_CASES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def run_case(name):
        write_tables(
            data_dirs[name],
            {"page_events": make_event_rows(CASES[name].events), **CASES[name].tables},
        )
        return as_multiset(get_queries()[name](spark, str(data_dirs[name])))

    return compute_in_parallel(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == as_multiset(CASES[name].expected)
