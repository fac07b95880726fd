"""Single-key and batch lookups against the serving tables.

Each lookup joins a DataFrame of requests to a serving table. There are no broadcast hints: adaptive
query execution broadcasts a side that is small enough, and otherwise splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, pmod, row_number, when, xxhash64

from pagetide.functions.times import HOUR, parse_timestamp, to_time_bucket
from pagetide.operators.joins import join_lookup
from pagetide.operators.ranges import join_points_to_ranges
from pagetide.operators.ranking import top_n
from pagetide.serving.lookback import settled_period_end
from pagetide.serving.reports import to_activity_entries
from pagetide.workspace import materialize


def get_endpoint_requests(
    api_requests: DataFrame, endpoint: str, key: str, *columns: str
) -> DataFrame:
    """Return deduplicated ``endpoint`` requests: the id, the non-null path key as ``key``, and extra ``columns``."""
    requests = api_requests.filter(
        (col("endpoint") == endpoint) & col("path_key").isNotNull()
    )
    return requests.select(
        "request_id", col("path_key").alias(key), *columns
    ).distinct()


def request_as_of_time() -> Column:
    """The time that an active-users request asks about: its ``now_text`` if it has one, null if that is unreadable."""
    return when(col("now_text") != "", parse_timestamp(col("now_text"))).otherwise(
        col("requested_at")
    )


def get_requested_ranges(api_requests: DataFrame) -> DataFrame:
    """The distinct look-back ranges of the active-users requests that have a readable time and a number of hours."""
    return (
        api_requests.filter("endpoint = 'active-users' AND lookback_hours IS NOT NULL")
        .select(
            settled_period_end(request_as_of_time()).alias("range_end"),
            "lookback_hours",
        )
        .distinct()
        .filter("range_end IS NOT NULL")
    )


def build_domain_list(page_count_by_domain: DataFrame) -> DataFrame:
    """Number all domains in code point order. The unpartitioned window is safe with only one row per domain."""
    return page_count_by_domain.select(
        row_number().over(Window.orderBy("domain")).alias("place"), "domain"
    )


def include_users_without_pages(user_pages: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``user_pages``, the pages of the distinct ``users``, plus a null-padded row per user with no pages.

    An outer join from the users would skew all pages of a high-volume user into a single task. Instead,
    the pages are materialized once and reused in an anti join to find the unmatched users.
    """
    pages = materialize(user_pages, "wanted-pages")
    return pages.unionByName(
        find_users_without_pages(pages, users), allowMissingColumns=True
    )


def find_users_without_pages(pages: DataFrame, users: DataFrame) -> DataFrame:
    """Return the ``users`` with no matching row in ``pages``."""
    return users.join(pages.select("user_id").distinct(), "user_id", "left_anti")


def lookup_article_counts(
    page_count_by_domain: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add the page count for each request's ``domain``, defaulting to 0 for unknown domains."""
    counts = requests.join(page_count_by_domain, "domain", "left")
    return counts.select(
        *requests.columns, coalesce("page_count", lit(0)).alias("article_count")
    )


def lookup_pages_by_id(page_by_id: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request's ``page_id`` and add a ``found`` flag, the domain and the page title."""
    # A left join cannot broadcast the requests. This semi join can, which avoids shuffling the full page table.
    matched_pages = page_by_id.join(
        requests.select("page_id").distinct(), "page_id", "left_semi"
    )
    pages = join_lookup(
        requests, matched_pages.withColumn("found", lit(True)), ["page_id"], "left"
    )
    return pages.fillna({"found": False}).select(
        *requests.columns, "found", "domain", "page_title"
    )


def join_hours_to_ranges(hourly_df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each range to the rows whose ``hour_start`` is within the ``lookback_hours`` before its ``range_end``.

    Cost scales with the number of matching rows, even for ranges that span years.
    """
    end_bucket = to_time_bucket("range_end", HOUR)
    return join_points_to_ranges(
        hourly_df,
        to_time_bucket("hour_start", HOUR),
        ranges,
        end_bucket - col("lookback_hours"),
        end_bucket,
    )


def join_activity_to_ranges(user_activity: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the user activity within each range, ordered by hour and user id.

    Most ranges cover the same few hours, so the join key is salted with a shard number to reduce skew.
    """
    shard = pmod(
        xxhash64("id"),
        lit(int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    activity = materialize(to_activity_entries(user_activity), "activity").withColumn(
        "shard", shard
    )
    range_shards = join_hours_to_ranges(
        activity.select("hour_start", "shard").distinct(), ranges
    )
    sort_columns = ["range_end", "lookback_hours", "hour_start", "id", "name"]
    return (
        range_shards.join(activity, ["hour_start", "shard"])
        .select(*sort_columns, "page_count")
        .orderBy(*sort_columns)
    )


def preview_table(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, with a row number in ``slot``."""
    return top_n(df.limit(num_rows), df.columns, num_rows, place="slot")
