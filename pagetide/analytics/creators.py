"""Creator analytics: profiles, sessions, bursts and retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    sequence,
    struct,
    trunc,
    unix_micros,
    when,
)

from pagetide.functions.times import (
    MICROSECOND,
    MINUTE,
    to_utc_date,
    seconds_between,
    add_duration,
    to_time_bucket,
)
from pagetide.operators.ordered import with_ordered_window_columns, time_bucket
from pagetide.operators.ranking import most_frequent
from pagetide.operators.sessions import aggregate_spans, with_session_start


def build_creator_profiles(page_events: DataFrame) -> DataFrame:
    """Return one row per creator: latest name, page and domain counts, main domain and activity statistics."""
    events = page_events.filter("user_id IS NOT NULL")
    name_by_arrival = when(
        col("user_name").isNotNull(), struct("arrival_seq", "user_name")
    )
    creator_totals = (
        events.groupBy("user_id", "domain")
        .agg(
            count("*").alias("pages"),
            count_if("is_bot").alias("bot_pages"),
            F.min("created_ts").alias("first_created"),
            F.max("created_ts").alias("last_created"),
            F.max(name_by_arrival).alias("naming"),
        )
        .groupBy("user_id")
        .agg(
            F.max("naming")["user_name"].alias("user_name"),
            F.sum("pages").alias("page_count"),
            F.sum("bot_pages").alias("bot_pages"),
            count("domain").alias("domain_count"),
            most_frequent("domain", "pages").alias("main_domain"),
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
        )
    )
    return creator_totals.join(
        _compute_activity_stats(events), "user_id", "left"
    ).fillna({"active_days": 0})


def sessions(page_events: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Sessionize each creator's events across all domains. Inactivity longer than ``gap`` ends a session."""
    events = page_events.dropna(subset=["user_id", "created_ts"])
    count_exprs = (count("*").alias("pages"), count_if("is_bot").alias("bot_pages"))
    return (
        with_session_start(
            aggregate_spans(
                events, ["user_id", "domain"], "created_ts", gap, *count_exprs
            ),
            ["user_id"],
            gap,
        )
        .groupBy("user_id", "session_start")
        .agg(
            F.max("span_end").alias("session_end"),
            F.sum("pages").alias("page_count"),
            count_distinct("domain").alias("domain_count"),
            F.sum("bot_pages").alias("bot_pages"),
        )
    )


def find_unflagged_bursts(
    page_events: DataFrame, window_size: timedelta = MINUTE, min_pages: int = 10
) -> DataFrame:
    """Find accounts that created at least ``min_pages`` distinct pages within ``window_size`` without the bot flag.

    Each time bucket is several windows long, and rows in its first window are replicated to the previous
    bucket. Every sliding window then fits in one bucket, which bounds the partition size. A window's page
    count is the difference of two running sums, so its cost is independent of event density.
    """
    timestamp_counts = (
        page_events.filter("is_bot IS NOT TRUE")
        .dropna(subset=["user_id", "domain", "page_id", "created_ts"])
        .groupBy("user_id", "domain", "page_id")
        .agg(F.min("created_ts").alias("created_ts"))
        .groupBy("user_id", "created_ts")
        .count()
    )
    event_bucket, overlap_bucket = (
        to_time_bucket(ts, 5 * window_size)
        for ts in ("created_ts", add_duration("created_ts", -window_size))
    )
    bucket_window = Window.partitionBy("user_id", "slot").orderBy(
        unix_micros("created_ts")
    )
    total_at_start, total_at_end = (
        F.sum("count").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset_micros)
        )
        for offset_micros in (0, window_size // MICROSECOND - 1)
    )
    return (
        timestamp_counts.withColumn(
            "slot", explode(sequence(overlap_bucket, event_bucket))
        )
        .withColumn("load", total_at_end - total_at_start + col("count"))
        .filter(col("slot") == event_bucket)
        .groupBy("user_id")
        .agg(
            F.max("load").alias("peak_pages"),
            most_frequent("created_ts", "load").alias("peak_start"),
            F.sum("count").alias("unflagged_pages"),
        )
        .filter(col("peak_pages") >= min_pages)
    )


def compute_weekly_retention(page_events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of creators, grouped by their first active week.

    Accounts that were ever flagged as bots are excluded. Weeks start on Monday.
    """
    user_window = Window.partitionBy("user_id")
    return (
        page_events.filter("user_id IS NOT NULL")
        .groupBy("user_id", trunc(to_utc_date("created_ts"), "week").alias("week"))
        .agg(bool_or("is_bot").alias("is_bot"))
        .withColumns(
            {
                "cohort_week": F.min("week").over(user_window),
                "ever_bot": bool_or("is_bot").over(user_window),
            }
        )
        .filter("week IS NOT NULL AND ever_bot IS NOT TRUE")
        .groupBy(
            "cohort_week",
            expr("int(date_diff(week, cohort_week) div 7) AS weeks_since"),
        )
        .agg(count("*").alias("active_creators"))
        .withColumn(
            "cohort_size",
            F.max("active_creators").over(Window.partitionBy("cohort_week")),
        )
        .select("cohort_week", "weeks_since", "cohort_size", "active_creators")
        .withColumn("retention", col("active_creators") / col("cohort_size"))
    )


def _compute_activity_stats(events: DataFrame) -> DataFrame:
    """Compute each user's number of active days and exact median gap between consecutive events.

    The median is computed from a histogram of gap lengths. Distinct gaps sum to at most the user's active
    period, so the histogram size is bounded by the square root of that period rather than the event count.
    """
    timeline = with_ordered_window_columns(
        events.filter("created_ts IS NOT NULL").select(
            "user_id", "created_ts", "arrival_seq"
        ),
        keys=["user_id"],
        order=["created_ts", "arrival_seq"],
        block=time_bucket("created_ts"),
        previous={"before": "created_ts"},
    )
    is_new_day = ~to_utc_date("created_ts").eqNullSafe(to_utc_date("before"))
    histogram = timeline.groupBy(
        "user_id", seconds_between("before", "created_ts").alias("gap")
    ).agg(count("before").alias("gaps"), count_if(is_new_day).alias("days"))
    gap_window = Window.partitionBy("user_id").orderBy("gap")
    user_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_median = expr("min(gap) FILTER (WHERE 2 * so_far >= total)")
    upper_median = expr("min(gap) FILTER (WHERE 2 * so_far > total)")
    return (
        histogram.withColumns(
            {
                "so_far": F.sum("gaps").over(gap_window),
                "total": F.sum("gaps").over(user_window),
            }
        )
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            ((lower_median + upper_median) / 2).alias("median_gap_seconds"),
        )
    )
