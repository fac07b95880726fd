"""Measure event lateness and its impact on the reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    grouping,
    inline,
    lead,
    least,
    lit,
    percentile_approx,
    struct,
    timestamp_seconds,
    when,
)

from pagetide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_utc_date,
    truncate_to_hour,
    millis_between,
    seconds_between,
    add_duration,
)
from pagetide.operators.joins import join_lookup, semi_join
from pagetide.operators.ordered import (
    RunningAggregate,
    sequence_bucket,
    with_ordered_window_columns,
)
from pagetide.serving.lookback import REPORT_HOURS, SETTLING_TIME
from pagetide.sources.messages import dated_ahead

ALLOWED_LATENESS_MINUTES = (1, 10, 60, 120, 360, 1440, 10080)

_TRANSITIONS = ("created", "arrived", "misdated")


def find_restated_hours(page_events: DataFrame) -> DataFrame:
    """Find hourly counts that increased after their hour entered the report window, or even after it left."""
    report_delay = HOUR + SETTLING_TIME
    arrived_at = col("arrived_at")
    return (
        page_events.dropna(subset=["domain", "created_ts"])
        .withColumn("hour_start", truncate_to_hour("created_ts"))
        .groupBy("hour_start", "domain")
        .agg(
            count_if(arrived_at < add_duration("hour_start", report_delay)).alias(
                "first_reported"
            ),
            count("*").alias("final_count"),
            count_if(
                arrived_at
                >= add_duration("hour_start", report_delay + REPORT_HOURS * HOUR)
            ).alias("never_reported"),
            F.max(arrived_at).alias("settled_at"),
        )
        .filter("first_reported < final_count")
    )


def count_late_events_by_threshold(
    page_events: DataFrame, threshold_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Count events per arrival day that lag the running maximum creation time by more than each threshold.

    Events dated far in the future are ignored, as they must be in a watermarked stream.
    """
    events = page_events.filter(~dated_ahead("arrived_at"))
    with_max_event_time = with_ordered_window_columns(
        events.select(
            "arrival_seq", "created_ts", to_utc_date("arrived_at").alias("arrival_day")
        ),
        keys=[],
        order=["arrival_seq"],
        block=sequence_bucket("arrival_seq"),
        running={"newest": RunningAggregate(F.max, col("created_ts"))},
    )
    late_counts = [
        struct(
            lit(minutes).alias("allowance_minutes"),
            count_if(
                add_duration("created_ts", minutes * MINUTE) < col("newest")
            ).alias("late_events"),
        )
        for minutes in threshold_minutes
    ]
    return (
        with_max_event_time.groupBy("arrival_day")
        .agg(count("*").alias("event_count"), array(*late_counts).alias("losses"))
        .select("*", inline("losses"))
        .select("arrival_day", "allowance_minutes", "event_count", "late_events")
        .withColumn("late_share", col("late_events") / col("event_count"))
    )


def compute_lag_quantiles(page_events: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p95 and p99 creation-to-arrival lag, per domain and overall (null domain).

    Each quantile is an observed lag with a relative rank error of at most about 1 / ``accuracy``.
    """
    events = page_events.dropna(subset=["domain", "created_ts"])
    lags = events.select(
        "domain", millis_between("created_ts", "arrived_at").alias("lag")
    )
    # A rollup of empty input has no grand total row, so add an all-null row that the aggregates ignore.
    null_row = events.sparkSession.range(1, numPartitions=1).selectExpr("NULL", "NULL")
    return (
        lags.union(null_row)
        .rollup("domain")
        .agg(
            count("lag").alias("event_count"),
            percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("ms"),
            grouping("domain").alias("is_overall"),
        )
        .filter("domain IS NOT NULL OR is_overall = 1")
        .selectExpr(
            "domain",
            "event_count",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
        )
    )


def backlog(page_events: DataFrame, max_delay: timedelta = 90 * DAY) -> DataFrame:
    """Count ``created`` and ``arrived`` events and the end-of-hour ``backlog`` per domain and hour.

    Every hour with activity or a nonzero backlog gets a row, so an outage appears as a backlog that
    grows and then drains. An event dated after its arrival counts as created on arrival. An event dated
    more than ``max_delay`` before its arrival is assumed to have a bad timestamp and counts only as ``misdated``.
    """
    is_misdated = add_duration("created_ts", max_delay) < col("arrived_at")
    effective_created_at = when(is_misdated, col("arrived_at")).otherwise(
        least("created_ts", "arrived_at")
    )
    hourly_counts = (
        page_events.dropna(subset=["domain", "created_ts"])
        .groupBy(
            "domain",
            truncate_to_hour(effective_created_at).alias("made_in"),
            truncate_to_hour("arrived_at").alias("came_in"),
        )
        .agg(count_if(~is_misdated).alias("n"), count_if(is_misdated).alias("odd"))
        .selectExpr(
            "domain",
            "stack(2, made_in, n, 0L, 0L, came_in, 0L, n, odd) AS (hour, created, arrived, misdated)",
        )
        .groupBy("domain", "hour")
        .agg(*(F.sum(name).alias(name) for name in _TRANSITIONS))
    )
    # The window input is already aggregated to one row per domain and hour.
    domain_window = Window.partitionBy("domain").orderBy("hour")
    fill_until = when(
        col("backlog") > 0, add_duration(lead("hour").over(domain_window), -HOUR)
    ).otherwise(col("hour"))
    return (
        hourly_counts.withColumn(
            "backlog", F.sum(col("created") - col("arrived")).over(domain_window)
        )
        .withColumn("last_hour", fill_until)
        .withColumn(
            "second",
            expr(
                "explode(sequence(unix_seconds(hour), unix_seconds(last_hour), 3600))"
            ),
        )
        .withColumn("hour_start", timestamp_seconds("second"))
        .selectExpr(
            "domain",
            "hour_start",
            *(f"IF(hour_start = hour, {name}, 0) AS {name}" for name in _TRANSITIONS),
            "backlog",
        )
    )


def count_premature_lookups(page_events: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each hour's requests (``page_id``, ``requested_at``) by whether the page had arrived yet.

    Distinguishes misses caused by ingestion lag (``too_early``) from requests for nonexistent
    pages (``unknown``), and reports the longest wait between a request and its page's arrival.
    """
    requested_page_events = semi_join(page_events, requests.select("page_id"))
    first_arrivals = requested_page_events.groupBy("page_id").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    return (
        join_lookup(requests, first_arrivals, ["page_id"], "left")
        .withColumn("wait", seconds_between("requested_at", "arrived_at"))
        .groupBy(truncate_to_hour("requested_at").alias("hour_start"))
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(wait <= 0) AS found"),
            expr("count_if(wait > 0) AS too_early"),
            expr("count_if(wait IS NULL) AS unknown"),
            expr("max(wait) FILTER (WHERE wait > 0) AS longest_wait_seconds"),
        )
    )
