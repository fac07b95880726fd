"""Append-only message logs with a common record schema across storage backends.

A record consists of ``log_partition``, ``log_offset``, ``appended_at`` and a binary ``value``.
Arrival order is defined by (``appended_at``, ``log_partition``, ``log_offset``).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from pagetide.sources.tables import LOG_RECORD_SCHEMA, stream_messages, table_path

POSITION_COLUMNS = ("log_partition", "log_offset", "appended_at")

_KAFKA_SCHEME = "kafka://"


class Log(Protocol):
    """The interface that jobs use to read and write a message log."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records, starting from the earliest."""

    def write(self, records: DataFrame) -> None:
        """Publish a batch of records."""

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of records."""


@dataclass(frozen=True)
class ParquetLog:
    """A log backed by a Parquet file or directory. Streaming appends are exactly-once and preserve log positions."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records as a batch."""
        return spark.read.schema(LOG_RECORD_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records, starting from the oldest file."""
        return stream_messages(spark, self.path, LOG_RECORD_SCHEMA)

    def write(self, records: DataFrame) -> None:
        """Create the log from a batch. This fails if the log exists, so a rerun cannot write duplicates."""
        records.select(*POSITION_COLUMNS, "value").write.parquet(self.path)

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer whose files become visible only when their batch is committed."""
        return (
            records.select(*POSITION_COLUMNS, "value")
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's Kafka connector; writes are at-least-once.

    Each Kafka partition is read in splits of ``records_per_task``, so parallelism can exceed the partition count.
    """

    servers: str
    topic: str
    records_per_batch: int = 500_000_000
    records_per_task: int = 500_000

    @property
    def read_options(self) -> dict[str, str]:
        """Connector options for reading from the earliest offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(self.records_per_task),
        }

    @property
    def write_options(self) -> dict[str, str]:
        """Connector options for writes acknowledged by all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
        }

    @staticmethod
    def as_records(messages: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the log record schema."""
        return messages.select(
            col("partition").cast("bigint").alias("log_partition"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("appended_at"),
            "value",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records retained in the topic as a batch."""
        return self.as_records(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records, starting from the earliest offsets."""
        reader = spark.readStream.format("kafka").options(**self.read_options)
        return self.as_records(
            reader.option("maxOffsetsPerTrigger", self.records_per_batch).load()
        )

    def write(self, records: DataFrame) -> None:
        """Publish a batch of record values. Kafka assigns them new log positions."""
        records.select("value").write.format("kafka").options(
            **self.write_options
        ).save()

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of record values."""
        return (
            records.select("value")
            .writeStream.format("kafka")
            .options(**self.write_options)
        )


def open_log(location: str) -> Log:
    """Open the log at a Parquet path or a ``kafka://host:port[,host:port]/topic`` URI."""
    if not location.startswith(_KAFKA_SCHEME):
        return ParquetLog(location)
    servers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"{location} must name both servers and a topic")
    return KafkaLog(servers, topic)


def input_log(data_dir: str) -> ParquetLog:
    """Return the log of raw, nested events in ``data_dir``."""
    return ParquetLog(table_path(data_dir, "input_log"))


def processed_log(data_dir: str) -> ParquetLog:
    """Return the log of flattened events in ``data_dir``."""
    return ParquetLog(table_path(data_dir, "processed_log"))
