"""Inactivity alerts for domains that have stopped sending events.

The table holds each domain's *active periods*: intervals in which events arrived without a long
gap. The end of a period becomes an alert once the log's latest append time is more than the timeout
past it. The alert stays open until a later period sets ``heard_again``. Records with a null domain
form active periods too. These raise no alerts, but they do advance the latest append time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import HOUR, add_duration
from pagetide.operators.sessions import merge_sessions, aggregate_spans
from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.sinks.spec import TableSpec
from pagetide.sources.messages import with_event_columns
from pagetide.streaming.runner import Run, start_stateless_stream
from pagetide.workspace import cached

SILENCES = TableSpec(
    "domain_silences",
    {
        "domain": "string",
        "first_heard": "timestamp",
        "last_heard": "timestamp",
        "heard_again": "timestamp",
        "is_alert": "boolean",
    },
    key=("domain", "first_heard"),
).overwriting()


def start_silence_alerts(
    records: DataFrame, root: str, run: Run, patience: timedelta = HOUR
) -> StreamingQuery:
    """Open an alert when a domain is inactive for longer than ``patience``; close it when events resume."""

    def upsert_active_periods(arrivals: DataFrame, write_id: WriteId) -> None:
        table = KeyedTable(arrivals.sparkSession, root, SILENCES)
        with cached(
            aggregate_spans(arrivals, ["domain"], "appended_at", patience)
        ) as spans:
            table.upsert(_merge_active_periods(table.read(), spans, patience), write_id)

    return start_stateless_stream(
        with_event_columns(records, ["domain"]).select("domain", "appended_at"),
        upsert_active_periods,
        run,
    )


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read all alerts raised so far. Open alerts have a null ``heard_again``."""
    return (
        KeyedTable(spark, root, SILENCES)
        .read()
        .filter("is_alert")
        .select("domain", "last_heard", "heard_again")
    )


def _merge_active_periods(
    periods: DataFrame, spans: DataFrame, patience: timedelta
) -> DataFrame:
    """Update each domain's latest active period, and any earlier ones affected by out-of-order records."""
    timestamps = spans.select("span_start", "span_end").union(
        periods.select(lit(None), "last_heard")
    )
    bounds = timestamps.agg(
        unix_micros(F.min("span_start")), unix_micros(F.max("span_end"))
    ).first()
    batch_start, latest_append_time = (
        timestamp_micros(lit(micros).cast("bigint")) for micros in bounds
    )

    candidates = periods.filter(
        col("heard_again").isNull() | (col("heard_again") > batch_start)
    )
    stored = candidates.selectExpr(
        "domain", "first_heard AS span_start", "last_heard AS span_end"
    )
    return merge_sessions(stored, spans, ["domain"], patience).select(
        "domain",
        col("span_start").alias("first_heard"),
        col("span_end").alias("last_heard"),
        lead("span_start")
        .over(Window.partitionBy("domain", "removed").orderBy("span_start"))
        .alias("heard_again"),
        (
            col("domain").isNotNull()
            & (add_duration("span_end", patience) < latest_append_time)
        ).alias("is_alert"),
        "removed",
    )
