"""Replay log records to a stream in arrival order, in bounded batches.

Log files are unordered, which affects streams that use a watermark or write each key only once.
Records are therefore staged first, partitioned by arrival-time bucket. Each release then moves the
earliest buckets, in full, into the stream's source directory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    raise_error,
    unix_micros,
    unix_seconds,
    when,
)

from pagetide.files import HadoopFileSystem
from pagetide.functions.times import (
    HOUR,
    MICROSECOND,
    to_time_bucket,
    time_bucket_start,
)
from pagetide.sinks.commits import Part, TableDirectory, WriteId
from pagetide.sources.tables import LOG_RECORD_SCHEMA, get_batch_bytes

_SPAN_PARTITION_PREFIX = "span="


class Replay:
    """A resumable replay that stores its staged and released records under ``folder``.

    Each batch covers at least one arrival-time bucket of width ``span``. A record staged after later ones were
    released cannot be replayed in order, and is rejected if it is more than ``disorder`` behind them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        span: timedelta = HOUR,
        disorder: timedelta = timedelta(0),
    ) -> None:
        self._spark = spark
        self._span = span
        self._disorder = disorder
        self._files = HadoopFileSystem(spark, folder)
        self._staging = TableDirectory(spark, f"{folder}/waiting")
        self._released = f"{folder}/released"
        self._files.make_folder(self._released)

    def stage(self, records: DataFrame, write_id: WriteId) -> None:
        """Stage a batch of records in any order. This is a no-op if ``write_id`` is already committed."""
        commit = self._staging.latest()
        if not commit.includes(write_id):
            bucket = unix_seconds(
                time_bucket_start(to_time_bucket("appended_at", self._span), self._span)
            )
            bucketed = (
                self._checked(records)
                .withColumn("span", bucket)
                .hint("rebalance", "span")
            )
            pending_parts = [part for part in commit.parts if self._spans_of(part)]
            self._staging.commit(
                commit,
                [*pending_parts, Part(self._staging.write_part(bucketed, ["span"]))],
                write_id,
            )

    def stream(self) -> DataFrame:
        """Stream the released records."""
        return (
            self._spark.readStream.schema(LOG_RECORD_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self._released)
        )

    def deliveries(self, min_batches: int = 1) -> Iterator[DataFrame]:
        """Release all staged records in batches, yielding :meth:`stream` after each, or once if nothing is staged.

        Each batch takes buckets up to the batch size limit, or fewer to reach ``min_batches``. Stop the stream
        before requesting the next batch, because directory moves are not atomic on object stores.
        """
        pending = defaultdict(dict)
        for part in self._staging.latest().parts:
            for bucket, path in self._spans_of(part).items():
                pending[bucket][part.folder] = path
        bucket_sizes = {
            bucket: sum(map(self._files.size_of, paths.values()))
            for bucket, paths in pending.items()
        }
        max_bytes = min(
            get_batch_bytes(self._spark), sum(bucket_sizes.values()) // min_batches
        )
        batch_bytes = 0
        for bucket in sorted(pending):
            if batch_bytes and batch_bytes + bucket_sizes[bucket] > max_bytes:
                yield self.stream()
                batch_bytes = 0
            self._files.make_folder(f"{self._released}/{bucket}")
            for name, path in pending[bucket].items():
                self._files.move(path, f"{self._released}/{bucket}/{name}")
            batch_bytes += bucket_sizes[bucket]
        yield self.stream()

    def _spans_of(self, part: Part) -> dict[int, str]:
        path = self._staging.part_path(part.folder)
        names = [
            name
            for name in self._files.names_in(path)
            if name.startswith(_SPAN_PARTITION_PREFIX)
        ]
        return {
            int(name.removeprefix(_SPAN_PARTITION_PREFIX)): f"{path}/{name}"
            for name in names
        }

    def _checked(self, records: DataFrame) -> DataFrame:
        """Add a lazy check that fails the job if a record exceeds the allowed lateness."""
        buckets = self._files.names_in(self._released)
        if not buckets:
            return records
        reader = self._spark.read.schema(LOG_RECORD_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        latest_bucket = reader.parquet(f"{self._released}/{max(buckets, key=int)}")
        (max_released_micros,) = latest_bucket.agg(
            F.max(unix_micros("appended_at"))
        ).first()
        is_too_late = unix_micros("appended_at") + self._disorder // MICROSECOND < lit(
            max_released_micros
        )
        error_msg = format_string(
            "record %d of partition %d is out of arrival order",
            "log_offset",
            "log_partition",
        )
        return records.filter(when(is_too_late, raise_error(error_msg)).otherwise(True))
