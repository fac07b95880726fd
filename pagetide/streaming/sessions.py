"""Incremental sessionization by creator and domain, with support for arbitrarily late events.

A session window would need a watermark and drop late events, so the sessions table serves as the
state: each batch updates the sessions that are within the session gap of its events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import MINUTE, add_duration
from pagetide.operators.ranges import build_day_overlap_filter
from pagetide.operators.sessions import merge_sessions, aggregate_spans
from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.sinks.spec import TableSpec
from pagetide.sources.messages import logged_events
from pagetide.streaming.runner import Run, start_stateless_stream
from pagetide.workspace import cached

SESSIONS = TableSpec(
    "creation_sessions",
    {
        "user_id": "string",
        "domain": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "page_count": "bigint",
    },
    key=("user_id", "domain", "session_start"),
    time="session_end",
    folder_per="day",
).overwriting()

_KEYS = ["user_id", "domain"]
_SESSION_TO_SPAN_COLUMNS = {"session_start": "span_start", "session_end": "span_end"}
_SPAN_TO_SESSION_COLUMNS = {
    span: session for session, span in _SESSION_TO_SPAN_COLUMNS.items()
}


def start_sessions(
    records: DataFrame, root: str, run: Run, gap: timedelta = 30 * MINUTE
) -> StreamingQuery:
    """Maintain the sessions table under ``root``. Inactivity longer than ``gap`` ends a session."""

    def upsert_sessions(events: DataFrame, write_id: WriteId) -> None:
        table = KeyedTable(events.sparkSession, root, SESSIONS)
        with cached(
            aggregate_spans(
                events, _KEYS, "created_ts", gap, count("*").alias("page_count")
            )
        ) as spans:
            changes = merge_sessions(
                _read_candidate_sessions(table, spans, gap),
                spans,
                _KEYS,
                gap,
                ["page_count"],
            )
            table.upsert(changes.withColumnsRenamed(_SPAN_TO_SESSION_COLUMNS), write_id)

    return start_stateless_stream(
        logged_events(records, [*_KEYS, "created_ts"]).drop("arrival").dropna(),
        upsert_sessions,
        run,
    )


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Read the sessions as of the latest batch."""
    return KeyedTable(spark, root, SESSIONS).read()


def _read_candidate_sessions(
    table: KeyedTable, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Read the stored sessions that the new ``spans`` may extend or merge, and return them as spans."""
    if not table.exists():
        return table.read().withColumnsRenamed(_SESSION_TO_SPAN_COLUMNS)
    # A new span is shorter than the gap. Sessions only grow, so if any version is in range, the latest is too.
    day_filter = build_day_overlap_filter(
        spans, "span_start", 2 * gap, "session_start", "session_end", "day"
    )
    stored = table.read_narrowed(spans.select(*_KEYS), day_filter).withColumnsRenamed(
        _SESSION_TO_SPAN_COLUMNS
    )
    time_bounds = spans.groupBy(*_KEYS).agg(
        add_duration(F.min("span_start"), -gap).alias("reach_start"),
        add_duration(F.max("span_end"), gap).alias("reach_end"),
    )
    candidates = stored.join(time_bounds, _KEYS).filter(
        "span_end >= reach_start AND span_start <= reach_end"
    )
    return candidates.select(*stored.columns)
