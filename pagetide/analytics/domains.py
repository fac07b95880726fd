"""Activity per domain over time.

Events are aggregated before window functions are applied, so a domain's window partition has at most
one row per hour or day, regardless of data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from pagetide.functions.times import (
    HOUR,
    TimeRange,
    to_utc_date,
    to_time_bucket,
    time_bucket_start,
)
from pagetide.operators.ranking import most_frequent, top_n_per_group


def get_top_creators(page_events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each domain's top creators with their latest name and share of the domain's pages."""
    events = page_events.dropna(subset=["domain", "user_id", "page_id"])
    creators = events.groupBy("user_id", "domain").agg(
        max_by("user_name", "arrival_seq").alias("user_name"),
        count("*").alias("pages_created"),
    )
    top_creators = top_n_per_group(
        creators, ["domain"], [desc("pages_created"), "user_id"], top_n
    )
    return (
        top_creators.withColumn(
            "so_far",
            F.sum("pages_created").over(Window.partitionBy("domain").orderBy("place")),
        )
        .join(events.groupBy("domain").count(), "domain")
        .selectExpr(
            "domain",
            "place",
            "user_id",
            "user_name",
            "pages_created",
            "pages_created / count AS page_share",
            "so_far / count AS cumulative_share",
        )
    )


def build_activity_cube(page_events: DataFrame) -> DataFrame:
    """Build a cube of page and distinct creator counts over day, domain and creator kind.

    ``summed_over`` is a bitmask of the rolled-up dimensions: 4 for day, 2 for domain and 1 for creator kind.
    Creator kinds are only unpivoted at the end, which halves the intermediate rows per creator.
    """
    page_exprs_by_kind = {
        "bot": "bot_pages",
        "anonymous": "IF(user_id IS NULL, pages - bot_pages, 0)",
        "registered": "IF(user_id IS NULL, 0, pages - bot_pages)",
        None: "pages",
    }
    kind_aggregates = [
        struct(
            lit(kind).cast("string").alias("creator_kind"),
            expr(f"sum({page_expr}) AS page_count"),
            expr(f"count_if({page_expr} > 0 AND user_id IS NOT NULL) AS creators"),
        )
        for kind, page_expr in page_exprs_by_kind.items()
    ]
    grouping_sets = [["event_day", "domain"], ["event_day"], ["domain"], []]
    grouping_id_expr = "4 * int(event_day IS NULL) + 2 * int(domain IS NULL) + int(creator_kind IS NULL)"
    return (
        page_events.dropna(subset=["domain", "created_ts"])
        .groupBy(to_utc_date("created_ts").alias("event_day"), "domain", "user_id")
        .agg(count("*").alias("pages"), count_if("is_bot").alias("bot_pages"))
        .groupingSets(
            [[*group_cols, "user_id"] for group_cols in grouping_sets],
            "event_day",
            "domain",
            "user_id",
        )
        .agg(F.sum("pages").alias("pages"), F.sum("bot_pages").alias("bot_pages"))
        .groupBy("event_day", "domain")
        .agg(array(*kind_aggregates).alias("kinds"))
        .select("event_day", "domain", inline("kinds"))
        .filter("page_count > 0")
        .selectExpr(f"{grouping_id_expr} AS summed_over", "*")
    )


def build_hourly_series(page_events: DataFrame, period: TimeRange) -> DataFrame:
    """Return one row per domain and hour in ``period``, with trailing 24-hour and all-time running totals.

    Hours before the earliest trailing window are clamped into one bucket, and hours after the period into another.
    """
    hour_buckets = period.hour_slots
    clamped_bucket = least(
        greatest(to_time_bucket("created_ts", HOUR), lit(hour_buckets.start - 24)),
        lit(hour_buckets.stop),
    )
    counts = (
        page_events.dropna(subset=["domain", "created_ts"])
        .groupBy("domain", clamped_bucket.alias("slot"))
        .count()
    )

    hour_window = Window.partitionBy("domain").orderBy("slot")
    fill_start = when(
        lag("slot").over(hour_window).isNull(), lit(hour_buckets.start - 24)
    ).otherwise(col("slot"))
    fill_end = lead("slot", default=hour_buckets.stop + 1).over(hour_window) - 1
    dense_counts = (
        counts.withColumn("stretch", sequence(fill_start, fill_end))
        .withColumn("filled", explode("stretch"))
        .selectExpr(
            "domain", "IF(filled = slot, count, 0) AS page_count", "filled AS slot"
        )
    )
    return dense_counts.select(
        "domain",
        time_bucket_start(col("slot"), HOUR).alias("hour_start"),
        "page_count",
        F.sum("page_count").over(hour_window.rowsBetween(-23, 0)).alias("trailing_24h"),
        F.sum("page_count")
        .over(hour_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_total"),
    ).filter(period.holds("hour_start"))


def detect_spikes(
    page_events: DataFrame, min_pages: int = 10, factor: int = 5
) -> DataFrame:
    """Find hours with at least ``min_pages`` and over ``factor`` times the domain's mean for the prior 24 hours."""
    baseline_window = Window.partitionBy("domain").orderBy("slot").rangeBetween(-24, -1)
    return (
        page_events.dropna(subset=["domain", "created_ts"])
        .groupBy("domain", to_time_bucket("created_ts", HOUR).alias("slot"), "user_id")
        .agg(count("*").alias("pages"), count_if("is_bot").alias("bot_pages"))
        .groupBy("domain", "slot")
        .agg(
            F.sum("pages").alias("page_count"),
            F.sum("bot_pages").alias("bot_pages"),
            most_frequent("user_id", "pages").alias("top_user_id"),
        )
        .withColumn(
            "earlier", coalesce(F.sum("page_count").over(baseline_window), lit(0))
        )
        .filter(
            (col("page_count") >= min_pages)
            & (col("page_count") * 24 > col("earlier") * factor)
        )
        .withColumns(
            {
                "hour_start": time_bucket_start(col("slot"), HOUR),
                "baseline": col("earlier") / 24,
            }
        )
        .select(
            "domain", "hour_start", "page_count", "baseline", "bot_pages", "top_user_id"
        )
    )


def daily_creators(page_events: DataFrame) -> DataFrame:
    """Compute exact daily, trailing 7-day and first-time creator counts for each domain's active days.

    Each active day is expanded to cover seven days, stopping before the user's next active day.
    A user therefore appears at most once per domain and day, which avoids distinct counts.
    """
    day_window = Window.partitionBy("domain", "user_id").orderBy("day")
    days_counted = least(date_diff(lead("day").over(day_window), "day"), lit(7))
    return (
        page_events.dropna(subset=["domain", "user_id", "created_ts"])
        .select("domain", "user_id", to_utc_date("created_ts").alias("day"))
        .distinct()
        .withColumns(
            {
                "is_first": lag("day").over(day_window).isNull(),
                "days_counted": days_counted,
            }
        )
        .withColumn("days_later", explode(expr("sequence(0, days_counted - 1)")))
        .groupBy("domain", date_add("day", "days_later").alias("event_day"))
        .agg(
            expr("count_if(days_later = 0) AS daily_creators"),
            expr("count(*) AS weekly_creators"),
            expr("count_if(days_later = 0 AND is_first) AS new_creators"),
        )
        .filter("daily_creators > 0")
    )
