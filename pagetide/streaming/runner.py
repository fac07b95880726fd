"""Helpers to start streaming queries, assign write ids to their batches and await termination."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.sinks.commits import WriteId
from pagetide.workspace import computed

BatchHandler = Callable[[DataFrame, WriteId], None]
OutputMode = Literal["update", "complete"]

_POLL_SECONDS = 0.1

# Config defaults for every stream, applied unless already set on the session. They are visible to other
# threads while a stream starts, so none of them may affect batch query planning.
_STREAM_DEFAULTS = {
    # A cached batch is read only a few times before it is unpersisted, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Each stream runs in a cloned session. With isolation, every clone would recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Additional defaults for aggregations whose state grows with the number of users or pages.
_LARGE_STATE_DEFAULTS = {
    # Keep state on disk instead of on the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Start streams one at a time, because each temporarily modifies the session config during startup.
_start_lock = threading.RLock()


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger of a stream.

    With a trigger interval in ``every``, such as ``"10 seconds"``, the stream runs until it is stopped.
    Otherwise it processes all available data and terminates.
    """

    checkpoint: str
    every: str | None = None

    def stage(self, name: str) -> Run:
        """Return the settings for one stream of a pipeline, with its own checkpoint subdirectory."""
        return Run(f"{self.checkpoint}/{name}", self.every)


def start(spark: SparkSession, writer: DataStreamWriter, run: Run) -> StreamingQuery:
    """Start a stream, or resume it if its checkpoint exists."""
    triggered_writer = (
        writer.trigger(processingTime=run.every)
        if run.every
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(spark, _STREAM_DEFAULTS):
        return triggered_writer.option("checkpointLocation", run.checkpoint).start()


def start_stateless_stream(
    df: DataFrame, handler: BatchHandler, run: Run
) -> StreamingQuery:
    """Start a stateless stream that passes each micro-batch to ``handler``.

    The write id combines the query id, which is stored in the checkpoint, and the batch id. It stays
    the same when a batch is retried after a failure, so tables can make their writes idempotent.
    """
    return _start_foreach_batch(df, handler, run, "append")


def start_aggregation_stream(
    aggregates: DataFrame, handler: BatchHandler, run: Run, mode: OutputMode = "update"
) -> StreamingQuery:
    """Like :func:`start_stateless_stream`, for an aggregation that outputs changed rows or all rows.

    State only advances when a batch is evaluated, so each batch is materialized before ``handler`` runs.
    Otherwise a table that skips a retried batch would leave the state store behind the checkpoint.
    """

    def materialize_and_process(batch: DataFrame, write_id: WriteId) -> None:
        with computed(batch):
            handler(batch, write_id)

    with _temporary_conf_defaults(aggregates.sparkSession, _LARGE_STATE_DEFAULTS):
        return _start_foreach_batch(aggregates, materialize_and_process, run, mode)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _start_foreach_batch(
    df: DataFrame, handler: BatchHandler, run: Run, mode: str
) -> StreamingQuery:
    query_id: Future[str] = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(batch, WriteId.of_stream(query_id.result(), batch_id))

    with _start_lock:
        query = start(
            df.sparkSession,
            df.writeStream.outputMode(mode).foreachBatch(process_batch),
            run,
        )
    query_id.set_result(str(query.id))
    return query


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys while a starting stream clones the session."""
    with _start_lock:
        missing_conf = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in missing_conf:
                spark.conf.unset(key)
