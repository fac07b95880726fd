"""Run the data quality audits against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.quality import coverage, lateness, log_health, staleness
from pagetide.serving.lookups import get_endpoint_requests
from pagetide.sources.logs import input_log
from pagetide.sources.tables import page_events, read_table


def view_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each serving table's included events, and its excluded events by reason."""
    return coverage.count_exclusions(page_events(spark, data_dir))


def view_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-domain totals across the hourly table, the all-time counts and the two page tables."""
    return coverage.reconcile_totals(page_events(spark, data_dir))


def replay_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate deliveries inflate the page counts per domain and day."""
    return coverage.count_duplicate_deliveries(page_events(spark, data_dir))


def page_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pages that share an ID across domains, flagging the one returned by a lookup by ID."""
    return coverage.find_page_id_collisions(page_events(spark, data_dir))


def bot_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts with inconsistent bot flags and how many of their pages the bot report omits."""
    return coverage.find_bot_flag_conflicts(page_events(spark, data_dir))


def late_count_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly counts that changed after they were first reported."""
    return lateness.find_restated_hours(page_events(spark, data_dir))


def lateness_allowance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would be dropped at each allowed lateness threshold."""
    return lateness.count_late_events_by_threshold(page_events(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail lag between a page's creation and its arrival."""
    return lateness.compute_lag_quantiles(page_events(spark, data_dir))


def delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages created but not yet delivered, per domain and hour."""
    return lateness.backlog(page_events(spark, data_dir))


def page_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hour's page lookups by outcome: found, requested before the page arrived, or unknown page."""
    requests = get_endpoint_requests(
        read_table(spark, data_dir, "api_requests"), "page", "page_id", "requested_at"
    )
    return lateness.count_premature_lookups(page_events(spark, data_dir), requests)


def cached_answer_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged requests hit the cache, when each response was cached and how much had arrived since."""
    return staleness.compute_response_staleness(
        read_table(spark, data_dir, "api_requests"), page_events(spark, data_dir)
    )


def feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hour's feed frames by outcome, to detect when the feed starts sending invalid data."""
    return log_health.count_frame_outcomes(read_table(spark, data_dir, "feed_frames"))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the input and processed logs."""
    return log_health.find_offset_gaps(
        {
            name: read_table(spark, data_dir, name)
            for name in ("input_log", "processed_log")
        }
    )


def raw_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log's fields and types to detect drift that the ingest schema ignores or misparses."""
    return log_health.profile_fields(input_log(data_dir).read(spark))
