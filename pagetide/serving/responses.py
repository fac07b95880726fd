"""Pre-rendered JSON responses that a web service or cache can serve directly.

All requests for a report within the same hour share a response, so one document is rendered per
endpoint and ``range_end``. Document size is bounded: a report lists each domain or rank once, and
user page lists are paginated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from pagetide.functions.json_text import to_compact_json
from pagetide.functions.times import (
    HOUR,
    explode_hours,
    floor_div,
    format_hour,
    add_duration,
)
from pagetide.operators.ordered import with_ordered_window_columns, running_row_number
from pagetide.operators.ranking import top_n_per_group
from pagetide.plans import views
from pagetide.serving.lookback import REPORT_HOURS, settled_period_end
from pagetide.serving.reports import (
    collect_counts_by_hour,
    format_domain_statistics,
    user_ranking_order,
    aggregate_user_totals,
)

REPORT_ENDPOINTS = ("pages-by-hour", "bot-pages-by-domain", "top-users", "domains")


def count_report_requests(api_requests: DataFrame) -> DataFrame:
    """Count distinct ``requests`` per report ``endpoint`` and ``range_end``."""
    return (
        api_requests.filter(col("endpoint").isin(*REPORT_ENDPOINTS))
        .groupBy("endpoint", settled_period_end(col("requested_at")).alias("range_end"))
        .agg(count_distinct("request_id").alias("requests"))
    )


def report_documents(
    requested_reports: DataFrame,
    load_view: Callable[[views.View], DataFrame],
    hours: int = REPORT_HOURS,
    places: int = 20,
) -> DataFrame:
    """Add the response ``body`` to ``requested_reports``, which has one row per ``endpoint`` and ``range_end``.

    ``load_view`` returns the serving table for a given view.
    """
    range_ends = requested_reports.select("range_end").distinct()
    range_hours = range_ends.withColumn(
        "hour_start", explode_hours("range_end", -hours, -1)
    )
    labels = _time_labels(add_duration("range_end", -hours * HOUR), col("range_end"))
    bodies = {
        "pages-by-hour": _render_pages_by_hour(
            range_hours, load_view(views.PAGES_PER_DOMAIN_BY_HOUR)
        ),
        "bot-pages-by-domain": _render_bot_pages(
            range_hours,
            load_view(views.BOT_PAGES_PER_DOMAIN),
            load_view(views.DOMAINS),
            labels,
        ),
        "top-users": _render_top_users(
            range_hours, load_view(views.TOP_USERS_HOURLY), labels, places
        ),
        "domains": _render_domains(range_ends, load_view(views.PAGE_COUNT_BY_DOMAIN)),
    }
    rendered = [
        body.withColumn("endpoint", lit(endpoint)) for endpoint, body in bodies.items()
    ]
    return requested_reports.join(
        reduce(DataFrame.union, rendered), ["endpoint", "range_end"]
    )


def render_page_list_documents(
    pages_by_user: DataFrame, part_size: int = 100
) -> DataFrame:
    """Paginate each user's pages by page id into JSON documents of up to ``part_size`` entries, numbered from 1."""
    id_prefix = substring("page_id", 1, 4)
    numbered = with_ordered_window_columns(
        pages_by_user,
        ["user_id"],
        ["page_id"],
        id_prefix,
        running={"position": running_row_number()},
    )
    pages = sort_array(
        collect_list(struct("page_id", "page_title", "domain", "is_bot"))
    )
    return (
        numbered.groupBy(
            "user_id", (floor_div(col("position") - 1, part_size) + 1).alias("part")
        )
        .agg(count("*").alias("page_count"), pages.alias("pages"))
        .select("user_id", "part", "page_count", _json_body(struct("user_id", "pages")))
    )


def _render_pages_by_hour(
    range_hours: DataFrame, pages_per_domain_by_hour: DataFrame
) -> DataFrame:
    def build_hour_entry(hour: Column) -> Column:
        start = hour["hour_start"]
        return struct(
            *_time_labels(start, add_duration(start, HOUR)),
            format_domain_statistics(hour["counts"]).alias("statistics"),
        )

    return (
        range_hours.join(
            collect_counts_by_hour(pages_per_domain_by_hour), "hour_start", "left"
        )
        .groupBy("range_end")
        .agg(sort_array(collect_list(struct("hour_start", "counts"))).alias("hours"))
        .select("range_end", _json_body(transform("hours", build_hour_entry)))
    )


def _render_bot_pages(
    range_hours: DataFrame,
    bot_pages: DataFrame,
    domains: DataFrame,
    labels: list[Column],
) -> DataFrame:
    known_domain_counts = bot_pages.join(
        domains.select("domain"), "domain", "left_semi"
    )
    entry = when(col("created_by_bots") > 0, struct("domain", "created_by_bots"))
    return (
        range_hours.join(
            known_domain_counts, col("hour_start") == col("time_window_start"), "left"
        )
        .groupBy("range_end", "domain")
        .agg(F.sum("pages_by_bots").alias("created_by_bots"))
        .groupBy("range_end")
        .agg(sort_array(collect_list(entry)).alias("statistics"))
        .select("range_end", _json_body(struct(*labels, "statistics")))
    )


def _render_top_users(
    range_hours: DataFrame,
    top_users_hourly: DataFrame,
    labels: list[Column],
    places: int,
) -> DataFrame:
    range_activity = top_users_hourly.join(
        range_hours, col("hour_start") == col("time_window_start")
    )
    top_users = top_n_per_group(
        aggregate_user_totals(range_activity, ["range_end"]),
        ["range_end"],
        user_ranking_order(),
        places,
    )
    entry = struct(
        "place", struct("user_id", "user_name", "pages_created", *labels).alias("user")
    )
    return (
        range_hours.select("range_end")
        .distinct()
        .join(top_users.select("range_end", entry.alias("entry")), "range_end", "left")
        .groupBy("range_end")
        .agg(_json_body(sort_array(collect_list("entry"))["user"]))
    )


def _render_domains(
    range_ends: DataFrame, page_count_by_domain: DataFrame
) -> DataFrame:
    domains = page_count_by_domain.agg(sort_array(collect_list("domain"))).scalar()
    return range_ends.withColumn("domains", domains).select(
        "range_end", _json_body(struct("domains"))
    )


def _time_labels(start: Column, end: Column) -> list[Column]:
    return [format_hour(start).alias("time_start"), format_hour(end).alias("time_end")]


def _json_body(document: Column) -> Column:
    return to_compact_json(document).alias("body")
