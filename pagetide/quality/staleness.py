"""Measure the staleness of cached responses to the logged requests."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from pagetide.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_div,
    to_time_bucket,
)
from pagetide.operators.chains import with_chain_link
from pagetide.operators.joins import join_lookup
from pagetide.operators.ordered import (
    RunningAggregate,
    with_ordered_window_columns,
    time_bucket,
)
from pagetide.plans import views
from pagetide.serving.lookback import REPORT_HOURS, settled_period_end
from pagetide.serving.lookups import request_as_of_time
from pagetide.workspace import materialize


class CachePolicy(NamedTuple):
    """An endpoint's cache TTL and the serving table behind its responses."""

    lifetime: timedelta
    view: views.View


CACHED_ENDPOINTS = {
    "pages-by-hour": CachePolicy(MINUTE, views.PAGES_PER_DOMAIN_BY_HOUR),
    "bot-pages-by-domain": CachePolicy(MINUTE, views.BOT_PAGES_PER_DOMAIN),
    "top-users": CachePolicy(MINUTE, views.TOP_USERS_HOURLY),
    "active-users": CachePolicy(HOUR, views.USER_ACTIVITY),
    "domains": CachePolicy(HOUR, views.DOMAINS),
}

# Cache entries are keyed by endpoint and time range in epoch hours. The domain list uses only hour 0.
_CACHE_KEY = ["endpoint", "first_hour", "end_hour"]
_CACHE_FILL_KEY = [*_CACHE_KEY, "cached_at"]


def compute_response_staleness(
    api_requests: DataFrame, page_events: DataFrame
) -> DataFrame:
    """Return the cache hit flag, fill time and missed change count for each valid request to a cached endpoint.

    The cache starts empty. A request fills its entry if the entry is missing or its TTL has expired.
    ``arrived_since`` counts the events (or domains, for the domain list) that a fresh response would have added.
    """
    requests = _get_cacheable_requests(api_requests)
    expires_at = timestamp_micros(unix_micros("requested_at") + _ttl_micros())
    request_times = materialize(
        with_chain_link(requests, _CACHE_KEY, "requested_at", expires_at, "cached_at"),
        "cached-moments",
    )
    change_rows = _count_changes_while_cached(
        _count_changes(page_events), request_times
    )
    request_rows = request_times.selectExpr(
        *_CACHE_FILL_KEY,
        "requested_at AS moment",
        "true AS is_request",
        "0L AS changes",
    )
    timeline = materialize(request_rows.union(change_rows), "timeline")
    running_aggs = {"arrived_since": RunningAggregate(F.sum, col("changes"))}
    totals = with_ordered_window_columns(
        timeline,
        _CACHE_FILL_KEY,
        ["moment", "is_request"],
        time_bucket("moment"),
        running=running_aggs,
    )

    join_keys = [*_CACHE_KEY, "requested_at"]
    first_requests = requests.groupBy(*join_keys).agg(
        F.min("request_id").alias("first_id")
    )
    responses = (
        totals.filter("is_request")
        .withColumnRenamed("moment", "requested_at")
        .join(first_requests, join_keys)
    )
    return join_lookup(requests, responses, join_keys).selectExpr(
        "request_id",
        "endpoint",
        "requested_at",
        "requested_at > cached_at OR request_id > first_id AS cache_hit",
        "cached_at",
        "arrived_since",
    )


def _ttl_micros() -> Column:
    ttls = [policy.lifetime // MICROSECOND for policy in CACHED_ENDPOINTS.values()]
    return map_from_arrays(lit(list(CACHED_ENDPOINTS)), lit(ttls))[col("endpoint")]


def _get_cacheable_requests(api_requests: DataFrame) -> DataFrame:
    endpoint = col("endpoint")
    as_of = when(endpoint == "active-users", request_as_of_time()).otherwise(
        col("requested_at")
    )
    end_hour = when(endpoint == "domains", 1).otherwise(
        to_time_bucket(settled_period_end(as_of), HOUR)
    )
    lookback_hours = when(endpoint == "active-users", col("lookback_hours")).when(
        endpoint == "domains", 1
    )
    return (
        api_requests.filter(endpoint.isin(*CACHED_ENDPOINTS))
        .withColumns(
            {
                "first_hour": end_hour - lookback_hours.otherwise(REPORT_HOURS),
                "end_hour": end_hour,
            }
        )
        .filter("first_hour < end_hour")
        .select("request_id", "requested_at", *_CACHE_KEY)
        .distinct()
    )


def _count_changes(page_events: DataFrame) -> DataFrame:
    """Count ``changes`` per ``endpoint``, creation ``hour`` and arrival time (``moment``)."""
    hourly_views = {
        name: policy.view
        for name, policy in CACHED_ENDPOINTS.items()
        if policy.view.is_hourly
    }
    affected_endpoints = array_compact(
        array(
            *(
                when(views.meets_requirements(view.needs), name)
                for name, view in hourly_views.items()
            )
        )
    )
    page_changes = page_events.select(
        explode(affected_endpoints), to_time_bucket("created_ts", HOUR), "arrived_at"
    )
    first_arrivals = (
        page_events.filter(views.meets_requirements(views.DOMAINS.needs))
        .groupBy("domain")
        .agg(F.min("arrived_at").alias("at"))
    )
    changes = page_changes.union(
        first_arrivals.selectExpr("'domains'", "0L", "at")
    ).toDF("endpoint", "hour", "moment")
    return changes.groupBy("endpoint", "hour", "moment").agg(
        count("*").alias("changes")
    )


def _count_changes_while_cached(
    changes: DataFrame, request_times: DataFrame
) -> DataFrame:
    """Return the changes in each cache fill's range that arrived between the fill and the last request it served.

    A fill lasts at most one TTL, so the range join only needs to match it against two TTL-sized time buckets.
    """

    def to_ttl_bucket(time_column: str) -> Column:
        return floor_div(unix_micros(time_column), _ttl_micros())

    cache_fills = (
        request_times.groupBy(*_CACHE_FILL_KEY)
        .agg(F.max("requested_at").alias("until"))
        .filter("until > cached_at")
    )
    return (
        cache_fills.withColumn(
            "slot",
            explode(sequence(to_ttl_bucket("cached_at"), to_ttl_bucket("until"))),
        )
        .join(changes.withColumn("slot", to_ttl_bucket("moment")), ["endpoint", "slot"])
        .filter(
            "hour >= first_hour AND hour < end_hour AND moment > cached_at AND moment <= until"
        )
        .selectExpr(*_CACHE_FILL_KEY, "moment", "false AS is_request", "changes")
    )
