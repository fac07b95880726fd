"""The aggregation job: incrementally maintain the serving tables from the processed log.

A single stream reads and decodes the log once for all tables. Each batch is aggregated to one row
per key and upserted: counts are summed, and the first or last record to arrive for a key wins. The
tables are therefore the job's only state, so events may be arbitrarily late and no state accumulates
on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.plans.views import ALL_VIEWS, View
from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.sources.messages import with_arrival, with_event_columns
from pagetide.streaming.runner import Run, start_stateless_stream
from pagetide.workspace import computed, run_concurrently


def start_views(
    records: DataFrame, root: str, run: Run, views: Sequence[View] = ALL_VIEWS
) -> StreamingQuery:
    """Maintain the tables of ``views`` under ``root`` from a stream of processed-log records.

    A failed write to any table fails the batch and the stream. When the batch is retried, tables that
    have already committed it skip it.
    """

    def upsert_all(batch: DataFrame, write_id: WriteId) -> None:
        spark = batch.sparkSession
        events = with_arrival(batch)
        upserts = [
            partial(
                KeyedTable(spark, root, view.table).upsert,
                view.entries(events),
                write_id,
            )
            for view in views
        ]
        if len(upserts) == 1:
            upserts[0]()
            return
        # Populate the cache first, or the concurrent jobs would each decode the batch on different executors.
        with computed(batch):
            run_concurrently(spark, upserts)

    columns = sorted({name for view in views for name in view.event_columns})
    return start_stateless_stream(
        with_event_columns(records, columns).drop("value"), upsert_all, run
    )
