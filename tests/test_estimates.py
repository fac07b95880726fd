"""Test that approximate queries stay within tolerance of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pagetide.analytics import sketches
from pagetide.functions.times import HOUR, MILLISECOND
from pagetide.quality.lateness import compute_lag_quantiles
from pagetide.sources.logs import processed_log
from pagetide.sources.messages import logged_events
from pagetide.sources.tables import page_events
from pagetide.streaming.queries import approx_heavy_creators
from tests.support import at, events, collect_rows


def test_distinct_creator_estimates_are_within_tolerance_at_low_and_high_cardinality(
    spark, awkward, tmp_path
):
    bulk_rows = [
        {"domain": "crowded", "user_id": str(n % 25_000), "created_ts": at(seconds=n)}
        for n in range(40_000)
    ]
    history_df = page_events(spark, str(awkward)).union(events(spark, bulk_rows))
    hourly_users = defaultdict(set)
    for domain, user_id, created_ts in collect_rows(
        history_df.select("domain", "user_id", "created_ts").dropna()
    ):
        hourly_users[domain, created_ts.replace(minute=0, second=0, microsecond=0)].add(
            user_id
        )
    window_users = defaultdict(set)
    for (domain, hour), users in hourly_users.items():
        for lookback in (6, 24):
            for hour_offset in range(1, lookback + 1):
                window_users[domain, hour + hour_offset * HOUR, lookback] |= users

    sketches_df = sketches.write_creator_sketches(history_df, str(tmp_path))
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(sketches.estimate_distinct_creators(sketches_df))
    }
    assert estimates.keys() == window_users.keys()
    assert all(
        abs(estimates[key] - len(users)) <= max(0.03 * len(users), 1)
        for key, users in window_users.items()
    )
    assert sketches_df.count() == len(hourly_users)
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 20_000


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, awkward):
    long_tail = [
        {"domain": "slow", "arrived_at": at(milliseconds=(n * 7_919 % 30_000) ** 2)}
        for n in range(30_000)
    ]
    history_df = (
        page_events(spark, str(awkward)).union(events(spark, long_tail)).repartition(8)
    )
    lags = defaultdict(list)
    for domain, created_ts, arrived_at in collect_rows(
        history_df.select("domain", "created_ts", "arrived_at").dropna()
    ):
        for group in (domain, None):
            lags[group].append((arrived_at - created_ts) // MILLISECOND)

    estimates = collect_rows(compute_lag_quantiles(history_df))
    assert Counter(domain for domain, *_ in estimates) == Counter(lags.keys())
    for domain, count, *quantiles in estimates:
        sorted_lags = sorted(lags[domain])
        assert count == len(sorted_lags)
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(sorted_lags, lag) + 1
            max_rank = bisect_right(sorted_lags, lag)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_heavy_hitters_are_exact_when_all_users_fit_in_sketch(spark, awkward):
    events_df = logged_events(processed_log(str(awkward)).read(spark)).dropna(
        subset=["user_id", "page_id"]
    )
    exact_counts = Counter(
        user_id for (user_id,) in collect_rows(events_df.select("user_id"))
    )
    top_users = sorted(exact_counts.items(), key=lambda entry: (-entry[1], entry[0]))[
        :20
    ]
    expected = [
        (rank, *entry, exact_counts.total()) for rank, entry in enumerate(top_users, 1)
    ]
    assert collect_rows(approx_heavy_creators(spark, str(awkward))) == expected
