"""Reports and lookups over serving tables computed from the events in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetide.maintenance.backfill import load_history
from pagetide.operators.joins import semi_join
from pagetide.plans import views
from pagetide.plans.views import compute_view
from pagetide.serving import history, lookups, reports, responses
from pagetide.serving.lookback import (
    DEFAULT_AS_OF,
    REPORT_HOURS,
    get_covering_period,
    get_settled_period,
)
from pagetide.serving.service import LOOKUP_VIEWS, ServingTables
from pagetide.sources.logs import processed_log
from pagetide.sources.messages import normalize_landed_events
from pagetide.sources.tables import page_events, read_table
from pagetide.streaming.runner import Run, await_all
from pagetide.streaming.views import start_views
from pagetide.workspace import materialize, new_folder


def _read_requests(
    spark: SparkSession, data_dir: str, endpoint: str, key: str, *columns: str
) -> DataFrame:
    return lookups.get_endpoint_requests(
        read_table(spark, data_dir, "api_requests"), endpoint, key, *columns
    )


def serve_pages_by_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = REPORT_HOURS,
) -> DataFrame:
    """Return page creation counts per domain for each hour of the lookback period."""
    period = get_settled_period(as_of, hours)
    hourly_counts = compute_view(
        page_events(spark, data_dir), views.PAGES_PER_DOMAIN_BY_HOUR, period
    )
    return reports.pages_by_hour(hourly_counts, period)


def serve_bot_pages_by_domain(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = REPORT_HOURS,
) -> DataFrame:
    """Count bot-created pages per known domain in the lookback period."""
    events = page_events(spark, data_dir)
    period = get_settled_period(as_of, hours)
    bot_pages = compute_view(events, views.BOT_PAGES_PER_DOMAIN, period)
    valid_domain_events = events.filter(views.meets_requirements(views.DOMAINS.needs))
    return reports.bot_pages_by_domain(
        bot_pages, valid_domain_events.select("domain").distinct(), period
    )


def serve_top_users(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = REPORT_HOURS,
    places: int = 20,
) -> DataFrame:
    """Return the users who created the most pages in the lookback period."""
    period = get_settled_period(as_of, hours)
    hourly_counts = compute_view(
        page_events(spark, data_dir), views.TOP_USERS_HOURLY, period
    )
    return reports.top_users(hourly_counts, period, places)


def serve_active_users_total(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = REPORT_HOURS,
) -> DataFrame:
    """Return one row per active user in the lookback period, with their name and total page count."""
    period = get_settled_period(as_of, hours)
    return reports.active_users_total(
        compute_view(page_events(spark, data_dir), views.USER_ACTIVITY, period), period
    )


def serve_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly user activity for each lookback range in the request log."""
    ranges = lookups.get_requested_ranges(read_table(spark, data_dir, "api_requests"))
    period = get_covering_period(ranges, col("lookback_hours"))
    return lookups.join_activity_to_ranges(
        compute_view(page_events(spark, data_dir), views.USER_ACTIVITY, period), ranges
    )


def serve_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all domains with created pages, in sorted order."""
    return lookups.build_domain_list(
        compute_view(page_events(spark, data_dir), views.PAGE_COUNT_BY_DOMAIN)
    )


def serve_pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages for each user looked up in the request log."""
    users = (
        _read_requests(spark, data_dir, "pages-by-user", "user_id")
        .select("user_id")
        .distinct()
    )
    events = semi_join(page_events(spark, data_dir), users)
    return lookups.include_users_without_pages(
        compute_view(events, views.PAGES_BY_USER), users
    )


def serve_articles_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain's page count for each logged articles-count request, or 0 for an unknown domain."""
    requests = _read_requests(spark, data_dir, "articles-count", "domain")
    return lookups.lookup_article_counts(
        compute_view(page_events(spark, data_dir), views.PAGE_COUNT_BY_DOMAIN), requests
    )


def serve_page_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the page for each logged page request, flagging whether it was found."""
    requests = _read_requests(spark, data_dir, "page", "page_id")
    events = semi_join(page_events(spark, data_dir), requests.select("page_id"))
    return lookups.lookup_pages_by_id(compute_view(events, views.PAGE_BY_ID), requests)


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lookup tables, update them from the live log, and return JSON responses to the logged lookups."""
    root = new_folder(spark, "lookup-tables")
    load_history(
        normalize_landed_events(page_events(spark, data_dir)), root, LOOKUP_VIEWS
    )
    await_all(
        start_views(
            processed_log(data_dir).stream(spark),
            root,
            Run(f"{root}/checkpoint"),
            LOOKUP_VIEWS,
        )
    )
    return ServingTables(spark, root).lookup_answers(
        read_table(spark, data_dir, "api_requests")
    )


def answer_active_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the user activity table from the live log, and answer the logged active-users requests from it as JSON."""
    root = new_folder(spark, "activity-table")
    activity_views = [views.USER_ACTIVITY]
    await_all(
        start_views(
            processed_log(data_dir).stream(spark),
            root,
            Run(f"{root}/checkpoint"),
            activity_views,
        )
    )
    return ServingTables(spark, root).activity_answers(
        read_table(spark, data_dir, "api_requests")
    )


def render_report_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render one JSON response per endpoint and range for the logged report and domain list requests."""
    request_counts = materialize(
        responses.count_report_requests(read_table(spark, data_dir, "api_requests")),
        "wanted-reports",
    )
    events = page_events(spark, data_dir)
    period = get_covering_period(request_counts)
    return responses.report_documents(
        request_counts, lambda view: compute_view(events, view, period)
    )


def render_user_page_lists(
    spark: SparkSession, data_dir: str, part_size: int = 100
) -> DataFrame:
    """Render each user's pages as paginated JSON, keeping responses bounded even for bots."""
    pages = materialize(
        compute_view(page_events(spark, data_dir), views.PAGES_BY_USER), "pages-by-user"
    )
    return responses.render_page_list_documents(pages, part_size)


def peek_user_pages(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Any few rows of the stored pages-by-user table, to see that it is being filled."""
    return lookups.preview_table(read_table(spark, data_dir, "stored_user_pages"), rows)


def articles_count_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain's page count as of the time of each logged articles-count request."""
    requests = _read_requests(
        spark, data_dir, "articles-count", "domain", "requested_at"
    )
    return history.article_counts_at_request(page_events(spark, data_dir), requests)


def top_users_every_hour(
    spark: SparkSession, data_dir: str, hours: int = REPORT_HOURS, places: int = 20
) -> DataFrame:
    """Precompute the top-users report for every hour of the event history."""
    hourly_counts = compute_view(page_events(spark, data_dir), views.TOP_USERS_HOURLY)
    return history.top_users_by_range(hourly_counts, hours, places)


def bot_report_every_hour(
    spark: SparkSession, data_dir: str, hours: int = REPORT_HOURS
) -> DataFrame:
    """Precompute the bot report, including the bot share of pages, for every hour of the event history."""
    return history.bot_pages_by_range(page_events(spark, data_dir), hours)
