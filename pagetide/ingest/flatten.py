"""Build processed messages from raw messages for ingestion, or from landed events for republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import parse_timestamp
from pagetide.sources.logs import POSITION_COLUMNS, Log
from pagetide.sources.messages import (
    RAW_MESSAGE_SCHEMA,
    serialize_processed_message,
    with_parsed_message,
)
from pagetide.streaming.runner import Run, start


def flatten(raw_records: DataFrame) -> DataFrame:
    """Flatten each raw record into a processed record at the same log position. Unparseable messages become ``{}``."""
    events = with_parsed_message(raw_records, RAW_MESSAGE_SCHEMA).selectExpr(
        *POSITION_COLUMNS,
        "message.meta.*",
        "message.performer.user_id",
        "message.performer.user_text AS user_name",
        "message.performer.user_is_bot AS is_bot",
        "message.page_title",
        "message.page_id",
    )
    timestamped_events = events.withColumn("created_time", parse_timestamp(col("dt")))
    return timestamped_events.select(
        *POSITION_COLUMNS,
        serialize_processed_message(col("dt"), col("created_time")).alias("value"),
    )


def start_ingest(
    raw_records: DataFrame, target: Log, run_config: Run
) -> StreamingQuery:
    """Start a streaming query that flattens each raw record and appends it to ``target``."""
    return start(
        raw_records.sparkSession, target.stream_writer(flatten(raw_records)), run_config
    )


def as_processed_records(page_events: DataFrame) -> DataFrame:
    """Convert landed events to processed log records, using ``arrival_seq`` as the offset."""
    return page_events.select(
        lit(0).cast("bigint").alias("log_partition"),
        col("arrival_seq").alias("log_offset"),
        col("arrived_at").alias("appended_at"),
        serialize_processed_message(col("created_ts"), col("created_ts")).alias(
            "value"
        ),
    )
