"""Point-in-time reports and lookups over the full event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from pagetide.functions.times import (
    HOUR,
    explode_hours,
    truncate_to_hour,
    to_time_bucket,
)
from pagetide.operators.joins import join_lookup
from pagetide.operators.ordered import (
    RunningAggregate,
    with_ordered_window_columns,
    time_bucket,
)
from pagetide.operators.ranking import top_n_per_group
from pagetide.plans import views
from pagetide.serving.lookback import REPORT_HOURS
from pagetide.serving.reports import user_ranking_order, aggregate_user_totals
from pagetide.workspace import materialize


def top_users_by_range(
    top_users_hourly: DataFrame, hours: int = REPORT_HOURS, places: int = 20
) -> DataFrame:
    """Compute the top-users report for the ``hours`` before each ``range_end``, omitting ranges with no activity."""
    candidates = _filter_top_user_candidates(
        materialize(top_users_hourly.drop("time_window_end"), "user-hours"),
        hours,
        places,
    )
    ranges = candidates.withColumn(
        "range_end", explode_hours("time_window_start", 1, hours)
    )
    top_users = top_n_per_group(
        aggregate_user_totals(ranges, ["range_end"]),
        ["range_end"],
        user_ranking_order(),
        places,
    )
    return top_users.select(
        "range_end", "place", "user_id", "user_name", "pages_created"
    )


def bot_pages_by_range(page_events: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Compute the bot report for the ``hours`` before each ``range_end``, including the bot share of all pages."""
    hourly_counts = (
        page_events.filter(views.meets_requirements(["domain"]))
        .groupBy("domain", truncate_to_hour("created_ts").alias("hour"))
        .agg(
            count_if("is_bot").alias("bot_pages"),
            count("*").alias("pages"),
            bool_or(views.meets_requirements(views.DOMAINS.needs)).alias("registers"),
        )
    )
    # The input is already one row per domain and hour. The aggregation below reuses the window's partitioning.
    return (
        hourly_counts.withColumn(
            "is_known", bool_or("registers").over(Window.partitionBy("domain"))
        )
        .filter("is_known AND hour IS NOT NULL")
        .withColumn("range_end", explode_hours("hour", 1, hours))
        .groupBy("range_end", "domain")
        .agg(
            F.sum("bot_pages").alias("created_by_bots"),
            F.sum("pages").alias("page_count"),
        )
        .filter("created_by_bots > 0")
        .withColumn("bot_share", col("created_by_bots") / col("page_count"))
    )


def article_counts_at_request(page_events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the article count as of each request (``request_id``, ``domain``, ``requested_at``).

    This as-of join unions arrivals and requests into one timeline per domain and takes the running
    totals at each request. Arrivals before the first request are pre-aggregated to one row per domain and
    those after the last are filtered out, so a day of requests does not require sorting years of events.
    """
    request_micros = unix_micros("requested_at")
    bounds = requests.agg(F.min(request_micros), F.max(request_micros)).first()
    first_request_ts, last_request_ts = (
        timestamp_micros(lit(micros).cast("bigint")) for micros in bounds
    )
    arrivals = (
        page_events.filter(
            views.meets_requirements(views.PAGE_COUNT_BY_DOMAIN.needs)
            & (col("arrived_at") <= last_request_ts)
        )
        .groupBy("domain", greatest("arrived_at", first_request_ts).alias("moment"))
        .agg(count("*").alias("pages"), F.max("arrived_at").alias("arrived_at"))
        .withColumns({"is_request": lit(False), "request_id": lit(0).cast("bigint")})
    )
    request_rows = requests.selectExpr(
        "domain",
        "requested_at AS moment",
        "0L AS pages",
        "true AS is_request",
        "request_id",
    )
    running_totals = with_ordered_window_columns(
        materialize(
            arrivals.unionByName(request_rows, allowMissingColumns=True), "timeline"
        ),
        keys=["domain"],
        order=["moment", "is_request", "request_id"],
        block=time_bucket("moment"),
        running={
            "article_count": RunningAggregate(F.sum, col("pages")),
            "last_arrived_at": RunningAggregate(F.max, col("arrived_at")),
        },
    )
    return running_totals.filter("is_request").selectExpr(
        "request_id",
        "domain",
        "moment AS requested_at",
        "article_count",
        "last_arrived_at",
    )


def _filter_top_user_candidates(
    user_hours: DataFrame, hours: int, places: int
) -> DataFrame:
    """Prune user-hour rows that cannot affect a report, so fewer rows are exploded into ranges.

    The page count at rank ``places`` in one hour is a minimum threshold for every range containing that
    hour. A user whose total across all those ranges is below the threshold cannot rank in any of them.
    """
    ranked_by_hour = top_n_per_group(
        user_hours, ["time_window_start"], [desc("page_count")], places
    )
    thresholds = ranked_by_hour.filter(col("place") == places).selectExpr(
        "time_window_start", "page_count AS bar"
    )
    # Each user's window partition has at most one row per hour.
    user_window = Window.partitionBy("user_id").orderBy(
        to_time_bucket("time_window_start", HOUR)
    )
    with_upper_bounds = user_hours.withColumn(
        "at_best",
        F.sum("page_count").over(user_window.rangeBetween(1 - hours, hours - 1)),
    )
    with_thresholds = join_lookup(
        with_upper_bounds,
        materialize(thresholds, "hourly-bars"),
        ["time_window_start"],
        "left",
    )
    return with_thresholds.filter("bar IS NULL OR at_best >= bar")
