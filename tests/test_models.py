"""Test the models on held-out data and synthetic patterns."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, desc, lit

from pagetide.functions.times import DAY, HOUR, TimeRange, timestamp_literal
from pagetide.models import bots, forecast, habits, queries, segments
from pagetide.models.queries import DEFAULT_SPLIT
from pagetide.sources.tables import page_events
from tests.support import at, as_multiset, events, collect_dicts, collect_rows

TRAINING_PERIOD = TimeRange(DEFAULT_SPLIT - 20 * DAY, DEFAULT_SPLIT)
FORECAST_PERIOD = TimeRange(DEFAULT_SPLIT, DEFAULT_SPLIT + 7 * DAY)


def test_bots_score_higher_than_humans_on_holdout_period(spark, samples):
    scored = collect_dicts(queries.bot_likelihood(spark, str(samples / "sf0.1")))
    bot_scores, human_scores = (
        np.array([r["bot_score"] for r in scored if r["flagged"] is label])
        for label in (True, False)
    )
    assert min(len(bot_scores), len(human_scores)) >= 100
    assert all(
        0 <= row["bot_score"] <= 1 and row["page_count"] >= bots.MIN_EVENTS
        for row in scored
    )
    assert (bot_scores[:, None] > human_scores).mean() > 0.85


def test_bot_score_ignores_user_id_name_and_bot_flag(spark, awkward, tmp_path):
    events_df = page_events(spark, str(awkward))
    model_path = str(tmp_path / "model")
    bots.train(events_df, model_path)
    masked_df = events_df.withColumns(
        {
            "user_id": concat(lit("x"), "user_id"),
            "user_name": lit("SomeBot"),
            "is_bot": lit(True),
        }
    )
    scores, masked_scores = (
        as_multiset(bots.score(df, model_path).select("page_count", "bot_score"))
        for df in (events_df, masked_df)
    )
    assert scores and scores == masked_scores


def test_forecast_beats_domain_mean_baseline_on_holdout_week(spark, samples):
    data_dir = str(samples / "sf0.1")
    training_counts = Counter(
        collect_rows(
            page_events(spark, data_dir)
            .filter(TRAINING_PERIOD.holds("created_ts"))
            .select("domain")
        )
    )
    del training_counts[(None,)]
    domains, _, actual, predicted = map(
        np.array, zip(*collect_rows(queries.hourly_volume_forecast(spark, data_dir)))
    )
    baseline = np.array([training_counts[(domain,)] for domain in domains]) / len(
        TRAINING_PERIOD.hour_slots
    )
    assert len(domains) == len(training_counts) * len(FORECAST_PERIOD.hour_slots)
    assert predicted.min() >= 0
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.1)
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_learns_daily_seasonality_without_data_leakage(spark):
    hours = [TRAINING_PERIOD.start + step * HOUR for step in range(27 * 24)]
    seasonal_rows = [
        {"created_ts": hour}
        for hour in hours
        for _ in range(round(10 + 8 * math.cos(hour.hour * math.pi / 12)))
    ]
    events_df = events(
        spark,
        [
            *seasonal_rows,
            {"domain": "born later", "created_ts": DEFAULT_SPLIT},
            {"created_ts": None},
        ],
    )
    with_future_df = forecast.forecast(events_df, TRAINING_PERIOD, FORECAST_PERIOD)
    without_future_df = forecast.forecast(
        events_df.filter(col("created_ts") < timestamp_literal(DEFAULT_SPLIT)),
        TRAINING_PERIOD,
        FORECAST_PERIOD,
    )
    assert as_multiset(with_future_df.drop("actual")) == as_multiset(
        without_future_df.drop("actual")
    )
    assert all(
        abs(actual - predicted) < 1
        for _, _, actual, predicted in collect_rows(with_future_df)
    )


def test_segments_are_compact_and_creators_are_assigned_to_nearest_centroid(
    spark, samples
):
    creators = collect_dicts(queries.creator_segments(spark, str(samples / "sf0.01")))
    features = np.log1p(
        [
            [creator[column] for column in segments.FEATURE_COLUMNS]
            for creator in creators
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([creator["segment"] for creator in creators])
    assert set(labels) == set(range(5))

    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert ((features - centroids[labels]) ** 2).sum() <= 0.25 * (features**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    ("users", "expected"),
    [("ab", {"a": 0, "b": 0}), ("abccc", {"a": 0, "b": 0, "c": 1})],
)
def test_segmentation_handles_fewer_distinct_feature_vectors_than_segments(
    spark, users, expected
):
    events_df = events(
        spark,
        [*({"user_id": user, "domain": None} for user in users), {"user_id": None}],
    )
    assert (
        dict(
            collect_rows(
                segments.segment_creators(events_df).select("user_id", "segment")
            )
        )
        == expected
    )


def test_daily_anomaly_also_requires_deviation_from_creator_baseline(spark):
    def make_daily_events(user, day, page_count, hour=0):
        return [
            {"user_id": user, "created_ts": at(days=day, hours=hour, seconds=n)}
            for n in range(page_count)
        ]

    history = [
        row
        for user in range(8)
        for day in range(12)
        for row in make_daily_events(f"person-{user}", day, 2)
    ]
    history += [
        row for day in range(12) for row in make_daily_events("always busy", day, 40)
    ]
    history += [
        *make_daily_events("person-0", 12, 40),
        *make_daily_events("person-1", 12, 2, hour=-11),
        {"user_id": None},
        {"created_ts": None},
    ]

    ranked = collect_dicts(
        habits.score_daily_anomalies(events(spark, history)).orderBy(desc("score"))
    )
    assert len(ranked) == 9 * 12 + 2
    assert {
        (row["user_id"], row["event_day"], row["main_departure"]) for row in ranked[:2]
    } == {
        ("person-0", at(days=12).date(), "volume"),
        ("person-1", at(days=12).date(), "time_of_day"),
    }
    assert ranked[1]["score"] > 2 * ranked[2]["score"]
