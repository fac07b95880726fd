"""Compute each serving table directly from the landed events in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans import views
from pagetide.plans.views import compute_view
from pagetide.sources.tables import page_events


def view_pages_per_domain_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages created per hour and domain."""
    return compute_view(page_events(spark, data_dir), views.PAGES_PER_DOMAIN_BY_HOUR)


def view_bot_pages_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages created by bots per hour and domain."""
    return compute_view(page_events(spark, data_dir), views.BOT_PAGES_PER_DOMAIN)


def view_top_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per user and hour, keeping the first user name delivered for that hour."""
    return compute_view(page_events(spark, data_dir), views.TOP_USERS_HOURLY)


def view_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain with its first delivered page."""
    return compute_view(page_events(spark, data_dir), views.DOMAINS)


def view_pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last delivered record for each user and page ID."""
    return compute_view(page_events(spark, data_dir), views.PAGES_BY_USER)


def view_page_count_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages created per domain over all time."""
    return compute_view(page_events(spark, data_dir), views.PAGE_COUNT_BY_DOMAIN)


def view_page_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page lookup table from the first delivered record for each page ID."""
    return compute_view(page_events(spark, data_dir), views.PAGE_BY_ID)


def view_page_by_domain_and_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page lookup table keyed by page ID and domain, so ID collisions drop no pages."""
    return compute_view(page_events(spark, data_dir), views.PAGE_BY_DOMAIN_AND_ID)


def view_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per hour, user ID and user name."""
    return compute_view(page_events(spark, data_dir), views.USER_ACTIVITY)
