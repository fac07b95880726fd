"""Reports over hour-aligned periods, computed from the hourly serving tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    expr,
    max_by,
    sort_array,
    struct,
    transform,
)

from pagetide.functions.times import (
    HOUR,
    TimeRange,
    format_hour,
    add_duration,
    time_bucket_start,
)
from pagetide.operators.ranking import top_n
from pagetide.serving.lookback import period_labels


def pages_by_hour(pages_per_domain_by_hour: DataFrame, period: TimeRange) -> DataFrame:
    """Return one row per hour, oldest first, with ``{domain: count}`` entries sorted by domain."""
    hourly_counts = collect_counts_by_hour(
        pages_per_domain_by_hour.filter(period.holds("hour_window_start"))
    )
    statistics = format_domain_statistics(col("counts"))
    return (
        _fill_missing_hours(hourly_counts, period)
        .withColumn("statistics", statistics)
        .drop("counts")
        .orderBy("hour_start")
    )


def pages_by_hour_rows(
    pages_per_domain_by_hour: DataFrame, period: TimeRange
) -> DataFrame:
    """Return :func:`pages_by_hour` as one row per hour and domain. Empty hours have a null domain and count 0."""
    counts = pages_per_domain_by_hour.filter(period.holds("hour_window_start"))
    filled_counts = _fill_missing_hours(
        counts.withColumnRenamed("hour_window_start", "hour_start"), period
    )
    return filled_counts.fillna({"page_count": 0}).orderBy("hour_start", "domain")


def collect_counts_by_hour(pages_per_domain_by_hour: DataFrame) -> DataFrame:
    """Collect a ``counts`` array per ``hour_start``, with one entry per active domain, sorted by domain."""
    counts = sort_array(collect_list(struct("domain", "page_count")))
    return pages_per_domain_by_hour.groupBy(
        col("hour_window_start").alias("hour_start")
    ).agg(counts.alias("counts"))


def format_domain_statistics(counts: Column) -> Column:
    """Convert a ``counts`` array to ``{domain: count}`` entries, treating null as an empty array."""
    return transform(
        coalesce(counts, array()),
        lambda entry: create_map(entry["domain"], entry["page_count"]),
    )


def bot_pages_by_domain(
    bot_pages_per_domain: DataFrame, domains: DataFrame, period: TimeRange
) -> DataFrame:
    """Count bot-created pages for each domain in ``domains``, omitting domains with none."""
    return (
        bot_pages_per_domain.filter(period.holds("time_window_start"))
        .groupBy("domain")
        .agg(F.sum("pages_by_bots").alias("created_by_bots"))
        .filter("created_by_bots > 0")
        .join(domains.select("domain"), "domain", "left_semi")
        .withColumns(period_labels(period))
    )


def aggregate_user_totals(
    top_users_hourly: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each user's total page count, first active hour, and name from their latest active hour."""
    return top_users_hourly.groupBy("user_id", *group_by).agg(
        max_by("user_name", "time_window_start").alias("user_name"),
        F.sum("page_count").alias("pages_created"),
        F.min("time_window_start").alias("first_hour"),
    )


def user_ranking_order() -> list[Column]:
    """Return the sort order: page count descending, with ties broken by first active hour, then id as a string."""
    return [desc("pages_created"), asc("first_hour"), asc("user_id")]


def top_users(
    top_users_hourly: DataFrame, period: TimeRange, places: int = 20
) -> DataFrame:
    """Return the users who created the most pages, including bots."""
    user_totals = aggregate_user_totals(
        top_users_hourly.filter(period.holds("time_window_start"))
    )
    return (
        top_n(user_totals, user_ranking_order(), places)
        .drop("first_hour")
        .withColumns(period_labels(period))
    )


def active_users(user_activity: DataFrame, period: TimeRange) -> DataFrame:
    """Return the users who created pages in each hour, ordered by hour, id and name."""
    return to_activity_entries(
        user_activity.filter(period.holds("time_window_start"))
    ).orderBy("hour_start", "id", "name")


def to_activity_entries(user_activity: DataFrame) -> DataFrame:
    """Select and rename the user activity columns to match the response schema."""
    return user_activity.selectExpr(
        "time_window_start AS hour_start",
        "user_id AS id",
        "user_name AS name",
        "page_count",
    )


def active_users_total(user_activity: DataFrame, period: TimeRange) -> DataFrame:
    """Return each user's total page count and the most frequent name in their latest active hour.

    Ties are broken by name in ascending order, nulls last.
    """
    name_sort_key = expr(
        "struct(-unix_micros(hour_start), -page_count, name IS NULL, name)"
    )
    return (
        to_activity_entries(user_activity.filter(period.holds("time_window_start")))
        .groupBy("id")
        .agg(
            F.min(name_sort_key)["name"].alias("name"),
            F.sum("page_count").alias("page_count"),
        )
    )


def _fill_missing_hours(df: DataFrame, period: TimeRange) -> DataFrame:
    """Generate a labelled row for each hour of ``period`` and left join ``df``, so hours with no data still appear."""
    buckets = period.hour_slots
    hours = df.sparkSession.range(buckets.start, buckets.stop, numPartitions=1)
    return (
        hours.select(time_bucket_start(col("id"), HOUR).alias("hour_start"))
        .withColumns(
            {
                "time_start": format_hour("hour_start"),
                "time_end": format_hour(add_duration("hour_start", HOUR)),
            }
        )
        .join(df, "hour_start", "left")
    )
