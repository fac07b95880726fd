"""Queries that train and apply models on the landed events in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetide.functions.times import DAY, TimeRange, timestamp_literal
from pagetide.models import bots, forecast, habits, segments
from pagetide.sources.tables import page_events
from pagetide.workspace import new_folder

# Train/test split: models are trained on events created before this timestamp and applied to the rest.
DEFAULT_SPLIT = datetime(2024, 1, 8, tzinfo=UTC)


def bot_likelihood(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train and save the bot classifier on events before ``split``, then score accounts on the remaining events."""
    events = page_events(spark, data_dir)
    model_path = new_folder(spark, "bot-model")
    bots.train(events.filter(col("created_ts") < timestamp_literal(split)), model_path)
    return bots.score(
        events.filter(col("created_ts") >= timestamp_literal(split)), model_path
    )


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    split: datetime = DEFAULT_SPLIT,
    training_days: int = 20,
    horizon_days: int = 7,
) -> DataFrame:
    """Return forecast and actual hourly page counts per domain, one week ahead by default."""
    training = TimeRange(split - training_days * DAY, split)
    horizon = TimeRange(split, split + horizon_days * DAY)
    return forecast.forecast(page_events(spark, data_dir), training, horizon)


def creator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creators into five segments by page count, domain count and active hours."""
    return segments.segment_creators(page_events(spark, data_dir))


def unusual_creator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalies in each creator's daily activity against creator and domain baselines."""
    return habits.score_daily_anomalies(page_events(spark, data_dir))
