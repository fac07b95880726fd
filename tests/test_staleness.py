"""Test the staleness audit against a simulated cache that processes requests sequentially."""

from __future__ import annotations

from bisect import bisect_right
from datetime import datetime

from pagetide.functions.times import HOUR, MINUTE
from pagetide.quality.queries import cached_answer_staleness
from pagetide.serving.lookback import get_settled_period
from pagetide.sources.tables import page_events, read_table
from tests.support import as_multiset, collect_dicts, collect_rows

REQUIRED_COLUMNS = {
    "pages-by-hour": ["domain"],
    "bot-pages-by-domain": ["domain", "is_bot"],
    "top-users": ["domain", "user_id"],
    "active-users": ["user_id", "page_id"],
    "domains": ["domain", "page_id"],
}


def get_requested_period(endpoint, requested_at, hours, now_text):
    """Return the request's time range, False if it is invalid, or True for ``domains``, which has no range."""
    if endpoint != "active-users":
        return endpoint in REQUIRED_COLUMNS and (
            endpoint == "domains" or get_settled_period(requested_at)
        )
    try:
        return (hours or 0) > 0 and get_settled_period(
            datetime.fromisoformat(now_text) if now_text else requested_at, hours
        )
    except ValueError:
        return False


def test_staleness_audit_matches_simulated_cache(spark, samples):
    data_dir = str(samples / "sf0.1")
    events = collect_dicts(
        page_events(spark, data_dir)
        .replace(False, None)
        .drop("page_title")
        .orderBy("arrived_at")
    )
    events_by_endpoint = {
        name: [e for e in events if all(e[column] is not None for column in columns)]
        for name, columns in REQUIRED_COLUMNS.items()
    }
    first_event_by_domain = {
        event["domain"]: event for event in reversed(events_by_endpoint["domains"])
    }
    events_by_endpoint["domains"] = sorted(
        first_event_by_domain.values(), key=lambda event: event["arrived_at"]
    )

    cache, expected = {}, []
    requests_df = (
        read_table(spark, data_dir, "api_requests")
        .distinct()
        .orderBy("requested_at", "request_id")
    )
    for request_id, requested_at, endpoint, _, hours, now_text in collect_rows(
        requests_df
    ):
        if not (
            period := get_requested_period(endpoint, requested_at, hours, now_text)
        ):
            continue
        ttl = HOUR if endpoint in ("active-users", "domains") else MINUTE
        is_hit = requested_at - cache.get((endpoint, period), requested_at - ttl) < ttl
        cached_at = cache[endpoint, period] = (
            cache[endpoint, period] if is_hit else requested_at
        )
        start, end = (
            bisect_right(
                events_by_endpoint[endpoint], time, key=lambda e: e["arrived_at"]
            )
            for time in (cached_at, requested_at)
        )
        event_times = [
            event["created_ts"] for event in events_by_endpoint[endpoint][start:end]
        ]
        missed_count = sum(
            endpoint == "domains" or bool(time and period.start <= time < period.end)
            for time in event_times
        )
        expected.append(
            (request_id, endpoint, requested_at, is_hit, cached_at, missed_count)
        )

    assert any(row[-1] for row in expected)
    assert as_multiset(cached_answer_staleness(spark, data_dir)) == as_multiset(
        expected
    )
