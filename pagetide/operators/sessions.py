"""Sessionization: group each key's events into sessions, split by inactivity longer than a given gap.

Events are pre-aggregated into *spans*, one per key and time bucket. Buckets are as wide as the gap,
so no session boundary can fall within a span. The input to the window that merges spans into sessions
is then bounded by the number of buckets, however many events the key has. A session is itself a
span, so stored sessions and new spans can be merged in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, expr, lit, when

from pagetide.functions.times import add_duration, to_time_bucket


def aggregate_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *agg_exprs: Column,
) -> DataFrame:
    """Compute ``span_start``, ``span_end`` and ``agg_exprs`` for each key and time bucket."""
    return (
        events.groupBy(*keys, to_time_bucket(time_col, gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_end"),
            *agg_exprs,
        )
        .drop("_slot")
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add the start of the session that each span belongs to. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    max_previous_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("span_start") <= add_duration(max_previous_end, gap)
    session_start = F.max("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spans.withColumn(
            "_opens", when(continues_session, None).otherwise(col("span_start"))
        )
        .withColumn("session_start", session_start)
        .drop("_opens")
    )


def merge_sessions(
    stored: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge new ``spans`` into ``stored`` sessions, extending or bridging them, and return the sessions as spans.

    A stored session merged into one that starts earlier is also returned, as a tombstone with ``removed`` set.
    """
    combined = stored.withColumn("_stored", lit(True)).unionByName(
        spans.withColumn("_stored", lit(False))
    )
    affected_starts = array_distinct(
        array("session_start", expr("IF(_stored, span_start, session_start)"))
    )
    return (
        with_session_start(combined, keys, gap)
        .withColumn("_start", explode(affected_starts))
        .groupBy(
            *keys,
            col("_start").alias("span_start"),
            expr("_start <> session_start").alias("removed"),
        )
        .agg(
            F.max("span_end").alias("span_end"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
