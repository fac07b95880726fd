"""Analytics queries over the ingested events in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import (
    campaigns,
    creators,
    domains,
    identities,
    networks,
    pages,
    sketches,
)
from pagetide.functions.times import TimeRange
from pagetide.sources.tables import page_events
from pagetide.workspace import new_folder

DEFAULT_SERIES_START = datetime(2023, 12, 19, tzinfo=UTC)
DEFAULT_SERIES_END = datetime(2024, 1, 16, tzinfo=UTC)


def top_users_per_domain(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Rank each domain's top creators and compute their share of its pages."""
    return domains.get_top_creators(page_events(spark, data_dir), top_n)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and distinct creators by day, domain and creator kind, including all subtotals."""
    return domains.build_activity_cube(page_events(spark, data_dir))


def dense_hourly_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_SERIES_START,
    end: datetime = DEFAULT_SERIES_END,
) -> DataFrame:
    """Build a gap-filled hourly series per domain, with trailing 24-hour and running totals."""
    return domains.build_hourly_series(
        page_events(spark, data_dir), TimeRange(start, end)
    )


def domain_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a domain's page count far exceeds its mean for the prior 24 hours."""
    return domains.detect_spikes(page_events(spark, data_dir))


def active_creators_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and first-time creators for each domain."""
    return domains.daily_creators(page_events(spark, data_dir))


def approx_creators_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each domain's distinct creators over 6 and 24 hours from stored hourly sketches."""
    hourly_sketches = sketches.write_creator_sketches(
        page_events(spark, data_dir), new_folder(spark, "creator-sketches")
    )
    return sketches.estimate_distinct_creators(hourly_sketches)


def creator_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per creator: page and domain counts, main domain and activity statistics."""
    return creators.build_creator_profiles(page_events(spark, data_dir))


def creation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each creator's events, splitting on inactivity gaps of over 30 minutes."""
    return creators.sessions(page_events(spark, data_dir))


def unflagged_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that create pages at bot-like rates without the bot flag."""
    return creators.find_unflagged_bursts(page_events(spark, data_dir))


def creator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for non-bot creators."""
    return creators.compute_weekly_retention(page_events(spark, data_dir))


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's name history with validity periods."""
    return identities.build_name_history(page_events(spark, data_dir))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids linked by shared or reused names."""
    return identities.group_linked_accounts(page_events(spark, data_dir))


def anonymous_network_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anonymous creators' pages by subnet, since user reports exclude them."""
    return identities.aggregate_anonymous_networks(page_events(spark, data_dir))


def title_prefix_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each domain's pages by title prefix to distinguish articles from files and talk pages."""
    return pages.compute_prefix_shares(page_events(spark, data_dir))


def titles_across_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles created on multiple domains, where each first appeared and how fast it spread."""
    return pages.find_shared_titles(page_events(spark, data_dir))


def sample_pages_for_review(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return a deterministic sample of bot and non-bot pages from every domain for manual review."""
    return pages.stratified_sample(page_events(spark, data_dir), size)


def mass_creation_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group templated pages created in quick succession into campaigns, across accounts and domains."""
    return campaigns.find_campaigns(page_events(spark, data_dir))


def domain_creator_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creators shared by each pair of domains."""
    return networks.compute_creator_overlap(page_events(spark, data_dir))


def domain_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains by PageRank on the graph of creator transitions between domains."""
    return networks.compute_domain_pagerank(page_events(spark, data_dir))


def domain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of domains and the creators who work across them."""
    return networks.communities(page_events(spark, data_dir))
