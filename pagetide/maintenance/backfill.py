"""Backfill serving tables from history: rebuild fully, reprocess a range of hours, or bootstrap a stream.

The history is a DataFrame of events with an ``arrival`` column, as returned by
:func:`~pagetide.sources.messages.normalize_landed_events` or :func:`~pagetide.sources.messages.logged_events`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from pagetide.functions.times import TimeRange
from pagetide.plans.views import ALL_VIEWS, View, prefilter_events
from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.workspace import run_concurrently

_HISTORY_WRITE_ID = WriteId("landed-history")


def rebuild_views(
    events: DataFrame,
    root: str,
    views: Sequence[View] = ALL_VIEWS,
    includes_history: bool = True,
) -> None:
    """Fully rebuild the tables concurrently, each reading only the columns it needs.

    If ``includes_history`` is true, the history is marked as loaded so :func:`load_history` does not add it again.
    """

    def rebuild(view: View) -> None:
        table = KeyedTable(events.sparkSession, root, view.table)
        table.rebuild(
            view.entries(prefilter_events(events, view)),
            [_HISTORY_WRITE_ID] if includes_history else [],
        )

    run_concurrently(events.sparkSession, [partial(rebuild, view) for view in views])


def reprocess_hours(
    events: DataFrame, root: str, view: View, period: TimeRange
) -> None:
    """Recompute the hours in ``period`` for an hourly table, leaving all other hours unchanged."""
    if not period.is_whole_hours:
        raise ValueError(
            f"only whole hours can be recounted, not {period.start} to {period.end}"
        )
    entries = view.entries(events.filter(period.holds("created_ts")))
    KeyedTable(events.sparkSession, root, view.table).replace_period(entries, period)


def load_history(
    events: DataFrame, root: str, views: Sequence[View] = ALL_VIEWS
) -> None:
    """Load historical events into tables that are, or will be, maintained by a stream of later events.

    The load is idempotent, so it is safe to run before every stream start.
    """

    def load(view: View) -> None:
        KeyedTable(events.sparkSession, root, view.table).load(
            view.entries(prefilter_events(events, view)), _HISTORY_WRITE_ID
        )

    run_concurrently(events.sparkSession, [partial(load, view) for view in views])
