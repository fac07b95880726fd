"""Forward valid event feed frames to the raw input log and route the rest to separate partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from pagetide.functions.json_text import is_json_value, parse_json_object
from pagetide.sources.logs import POSITION_COLUMNS, Log
from pagetide.sources.tables import LOG_RECORD_SCHEMA, stream_messages
from pagetide.streaming.runner import Run, start

OUTCOMES = ("forwarded", "other_event", "blank", "bad_json")

_MESSAGE_ID_SCHEMA = StructType().add("meta", StructType().add("id", StringType()))
_ROUTED_FRAME_SCHEMA = f"{LOG_RECORD_SCHEMA}, message_id string, outcome string"


@dataclass(frozen=True)
class FeedLog:
    """Output directory of the forwarding job, partitioned by outcome.

    ``outcome=forwarded`` is the raw input log and ``outcome=bad_json`` is the quarantine. A single commit covers
    all partitions, so each frame is validated once and written to exactly one partition, even across restarts.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw input log as a batch DataFrame."""
        return self._forwarded(self._frames(spark))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the raw input log as a streaming DataFrame."""
        return self._forwarded(stream_messages(spark, self.path, _ROUTED_FRAME_SCHEMA))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Return the message frames with invalid JSON, including their payloads."""
        invalid_frames = self._frames(spark).filter("outcome = 'bad_json'")
        return invalid_frames.selectExpr(
            "log_offset AS frame_seq",
            "appended_at AS received_at",
            "string(value) AS data",
        )

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Return each frame's routing outcome, with the message ID and payload for forwarded frames."""
        return self._frames(spark).selectExpr(
            "log_offset AS frame_seq",
            "outcome",
            "message_id",
            "IF(outcome = 'forwarded', string(value), NULL) AS message",
        )

    def _frames(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_ROUTED_FRAME_SCHEMA).parquet(self.path)

    @staticmethod
    def _forwarded(frames: DataFrame) -> DataFrame:
        return frames.filter("outcome = 'forwarded'").select(*POSITION_COLUMNS, "value")


def route_frames(frames: DataFrame) -> DataFrame:
    """Convert each frame to a log record with a routing ``outcome``.

    The outcome is ``other_event`` for non-message frames, ``blank`` for null, empty or whitespace-only payloads,
    ``forwarded`` if the payload is exactly one JSON value of any type, and ``bad_json`` otherwise.
    """
    payload = col("data")
    outcome = (
        when(~col("event").eqNullSafe("message"), "other_event")
        .when(payload.isNull() | ~payload.rlike(r"\P{IsWhite_Space}"), "blank")
        .when(
            is_valid_utf8(payload)
            & (col("message").isNotNull() | is_json_value(payload)),
            "forwarded",
        )
        .otherwise("bad_json")
    )
    routed_frames = frames.withColumn(
        "message", parse_json_object(payload, _MESSAGE_ID_SCHEMA)
    ).withColumn("outcome", outcome)
    return routed_frames.selectExpr(
        "0L AS log_partition",
        "frame_seq AS log_offset",
        "received_at AS appended_at",
        "IF(outcome IN ('forwarded', 'bad_json'), binary(data), NULL) AS value",
        "IF(outcome = 'forwarded', coalesce(message.meta.id, 'no_id'), NULL) AS message_id",
        "outcome",
    )


def start_forwarding(
    frames: DataFrame, target: FeedLog, run_config: Run
) -> StreamingQuery:
    """Start a streaming query that routes frames to ``target``. Malformed frames never fail the job."""
    writer = (
        route_frames(frames)
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", target.path)
    )
    return start(frames.sparkSession, writer, run_config)


def start_relay(
    spark: SparkSession, source: FeedLog, target: Log, run_config: Run
) -> StreamingQuery:
    """Start relaying forwarded messages to another log, such as a topic for downstream consumers."""
    return start(spark, target.stream_writer(source.stream(spark)), run_config)
