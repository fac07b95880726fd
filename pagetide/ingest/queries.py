"""Queries that run the ingestion jobs on the tables in a data directory and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.ingest.feed import FeedLog, start_forwarding
from pagetide.ingest.flatten import as_processed_records, start_ingest
from pagetide.ingest.landing import LandingZone
from pagetide.ingest.validation import quarantine_invalid_records
from pagetide.sources.logs import ParquetLog, input_log, processed_log
from pagetide.sources.messages import decode_messages
from pagetide.sources.tables import page_events, stream_frames, table_path
from pagetide.streaming.runner import Run, await_all
from pagetide.workspace import new_folder


def forward_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward valid feed frames to a raw input log and return each frame's routing outcome."""
    work_dir = new_folder(spark, "forward")
    target = FeedLog(f"{work_dir}/input_log")
    frames = stream_frames(spark, table_path(data_dir, "feed_frames"))
    await_all(start_forwarding(frames, target, Run(f"{work_dir}/checkpoint")))
    return target.outcomes(spark)


def ingest_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw input log into a processed log and return the decoded messages."""
    work_dir = new_folder(spark, "ingest")
    target = ParquetLog(f"{work_dir}/processed_log")
    await_all(
        start_ingest(
            input_log(data_dir).stream(spark), target, Run(f"{work_dir}/checkpoint")
        )
    )
    return decode_messages(target.read(spark))


def land_processed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full processed log into a typed event table, quarantining records with no event fields."""
    landing_zone = LandingZone(spark, new_folder(spark, "landing"))
    landing_zone.land(processed_log(data_dir).read(spark))
    return landing_zone.events()


def encode_processed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the landed events as a log of flat JSON messages."""
    target = ParquetLog(new_folder(spark, "republished"))
    target.write(as_processed_records(page_events(spark, data_dir)))
    return target.read(spark).selectExpr(
        "log_offset AS arrival_seq", "string(value) AS value"
    )


def quarantine_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed or incomplete raw records and return their rejection reasons and payload sizes."""
    result = quarantine_invalid_records(
        input_log(data_dir).read(spark), new_folder(spark, "quarantine")
    )
    return result.quarantine.selectExpr(
        "log_partition", "log_offset", "reason", "bigint(length(value)) AS value_bytes"
    )
