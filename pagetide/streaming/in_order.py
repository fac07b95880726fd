"""Run streaming jobs whose results depend on batch order."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.sinks.commits import WriteId
from pagetide.sources.replay import Replay
from pagetide.streaming.runner import Run, await_all, start_stateless_stream

# Starts a job on a stream of records. Must accept ``run`` as a keyword argument.
StartJob = Callable[..., StreamingQuery]


def start_in_arrival_order(
    records: DataFrame,
    replay: Replay,
    run: Run,
    jobs: Mapping[str, StartJob],
    min_backlog_batches: int = 1,
) -> StreamingQuery:
    """Feed a stream of ``records`` through ``replay`` to the named ``jobs`` in arrival order.

    The entire backlog is staged first and then released in at least ``min_backlog_batches`` batches, so
    results do not depend on file order or batch size. This call blocks until the backlog is processed.
    For a continuous run, the returned query stages and releases each later batch the same way.
    """

    def process_staged(min_batches: int) -> None:
        for stream in replay.deliveries(min_batches):
            await_all(
                *(
                    start_job(stream, run=Run(run.checkpoint).stage(name))
                    for name, start_job in jobs.items()
                )
            )

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        replay.stage(batch, write_id)
        process_staged(1)

    backlog_query = start_stateless_stream(
        records, replay.stage, Run(run.checkpoint).stage("staging")
    )
    await_all(backlog_query)
    process_staged(min_backlog_batches)
    return (
        start_stateless_stream(records, process_batch, run.stage("staging"))
        if run.every
        else backlog_query
    )
