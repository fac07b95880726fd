"""Publish a serving table to an overwrite-only key-value store, such as Cassandra.

Such a store cannot increment a count or compare arrival order, so aggregates are kept in Spark's
state store and every write is a full row. Only a last-write-wins table needs no state: if its
records come in arrival order, overwriting by key already gives the right result.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import HOUR
from pagetide.plans.views import View
from pagetide.sinks.commits import WriteId
from pagetide.sinks.connectors import KeyedStore
from pagetide.sinks.spec import TableSpec
from pagetide.sources.messages import dated_ahead, logged_events
from pagetide.streaming.runner import (
    OutputMode,
    Run,
    start_aggregation_stream,
    start_stateless_stream,
)
from pagetide.streaming.windows import format_watermark_delay


def get_published_spec(view: View) -> TableSpec:
    """Return the spec of a Parquet table for ``view`` that emulates an overwrite-only store."""
    columns = {name: view.table.columns[name] for name in view.columns}
    return replace(view.table, columns=columns).overwriting()


def is_last_write_wins(view: View) -> bool:
    """Return whether the view keeps the last record to arrive for each key, with no summed columns."""
    return view.table.keep == "last" and not view.table.summed


def start_overwriting(
    records: DataFrame, view: View, store: KeyedStore, run: Run
) -> StreamingQuery:
    """Upsert each batch's latest record per key, without state. ``records`` must be in arrival order."""
    if not is_last_write_wins(view):
        raise ValueError(f"the rows of {view.name} depend on earlier batches")

    def upsert_batch(events: DataFrame, write_id: WriteId) -> None:
        store.upsert(view.compute(events), write_id)

    return start_stateless_stream(
        logged_events(records, view.event_columns), upsert_batch, run
    )


def start_publishing(
    records: DataFrame,
    view: View,
    store: KeyedStore,
    run: Run,
    output_mode: OutputMode = "update",
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """After each batch, upsert the changed rows (``update``) or all rows (``complete``).

    By default there is no watermark, so late events are accepted and state is never evicted. With
    ``lateness``, an hourly view evicts an hour's state once event time passes its end by that much and
    drops further events for it, so ``records`` must be in arrival order. Far-future events are then
    dropped too, as they would advance the watermark past every open hour.
    """
    events = logged_events(records, view.event_columns)
    if lateness is None:
        entries = view.keyed_entries(events)
    elif view.is_hourly and output_mode == "update":
        entries = view.keyed_entries(events.filter(~dated_ahead("arrival.appended_at")))
        entries = entries.withWatermark(
            view.table.time, format_watermark_delay(lateness + HOUR)
        )
    else:
        raise ValueError("lateness applies only to hourly views in update mode")
    aggregates = view.table.merge(entries).select(*view.columns)
    return start_aggregation_stream(aggregates, store.upsert, run, output_mode)
