"""Registry of the streaming monitors whose only input is the processed log."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetide.streaming import (
    first_seen,
    leaders,
    recreations,
    sessions,
    silences,
    windows,
)
from pagetide.streaming.runner import Run

StartMonitor = Callable[[DataFrame, str, Run], StreamingQuery]


class Monitor(NamedTuple):
    """Functions to ``start`` a streaming job that writes under a root directory and to ``read`` its output.

    If ``needs_order`` is true, the job must receive its records in arrival order.
    """

    start: StartMonitor
    read: Callable[[SparkSession, str], DataFrame]
    needs_order: bool = False


MONITORS = {
    "closed-hours": Monitor(
        windows.start_closed_hours, windows.read_closed_hours, needs_order=True
    ),
    "dated-ahead": Monitor(windows.start_dated_ahead, windows.read_dated_ahead),
    "distinct-pages": Monitor(
        first_seen.start_dropping_replays,
        first_seen.read_distinct_pages,
        needs_order=True,
    ),
    "heavy-creators": Monitor(leaders.start_creator_summary, leaders.heaviest_creators),
    "leaderboard": Monitor(leaders.start_leaderboard, leaders.read_leaderboard),
    "recreated-titles": Monitor(
        recreations.start_recreated_titles, recreations.read_recreations
    ),
    "sessions": Monitor(sessions.start_sessions, sessions.read_sessions),
    "silences": Monitor(silences.start_silence_alerts, silences.read_alerts),
    "sliding-counts": Monitor(
        windows.start_sliding_counts, windows.read_sliding_counts
    ),
}
