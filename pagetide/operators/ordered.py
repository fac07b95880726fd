"""Skew-tolerant lag values and running aggregates per key.

A standard window processes all rows for a key in one task. Here, each key's rows are split into *blocks*
by bucketing the sort order, for example by time. Each block is aggregated to one row, and a window over
those rows gives every later block a *seed* row with the last values and aggregates of the preceding
blocks. A window over a block and its seed then gives the same result as a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lag, lit, shiftright, struct

from pagetide.functions.times import MINUTE, to_time_bucket


class RunningAggregate(NamedTuple):
    """A running ``aggregate`` (``F.sum``, ``F.min`` or ``F.max``) of ``value``, including the current row."""

    aggregate: Callable[[Column | str], Column]
    value: Column


def running_row_number() -> RunningAggregate:
    """Return a running aggregate that numbers the rows within each key, starting at 1."""
    return RunningAggregate(F.sum, lit(1).cast("bigint"))


def time_bucket(time_col: str) -> Column:
    """Bucket a timestamp column into ten-minute blocks, about 50,000 per key per year."""
    return to_time_bucket(time_col, 10 * MINUTE)


def sequence_bucket(sequence_col: str) -> Column:
    """Bucket a sequence number column into blocks of 2**18 (262,144) values."""
    return shiftright(sequence_col, 18)


def with_ordered_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    previous: Mapping[str, str] | None = None,
    running: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add lag and running aggregate columns, partitioned by ``keys`` and sorted by ``order``.

    ``order`` must be ascending, non-null and unique within a key; with no ``keys`` the ordering is global.
    ``block`` must be non-decreasing in that order. ``previous`` maps output column names to the columns
    to lag by one row, and ``running`` maps output column names to running aggregates. ``df`` is scanned
    twice, so pass a narrow projection of a materialized table.
    """
    previous, running = previous or {}, running or {}
    lag_cols = list(dict.fromkeys(previous.values()))
    bucketed = df.select(
        "*",
        block.alias("_block"),
        *(spec.value.alias(name) for name, spec in running.items()),
    )

    last_row = (
        [F.max(struct(*dict.fromkeys([*order, *lag_cols]))).alias("_last")]
        if lag_cols
        else []
    )
    block_aggs = [spec.aggregate(name).alias(name) for name, spec in running.items()]
    summary_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    summaries = bucketed.groupBy(*keys, "_block").agg(*last_row, *block_aggs)
    seeds = summaries.select(
        *keys,
        "_block",
        lag("_block").over(summary_window).alias("_follows"),
        *(lag("_last").over(summary_window)[name].alias(name) for name in lag_cols),
        *(
            spec.aggregate(name).over(preceding_window).alias(name)
            for name, spec in running.items()
        ),
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_last("_follows"), *order
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_cols = {
        name: lag(source).over(block_window) for name, source in previous.items()
    }
    output_cols |= {
        name: spec.aggregate(name).over(running_window)
        for name, spec in running.items()
    }
    seeded = bucketed.unionByName(
        seeds.filter("_follows IS NOT NULL"), allowMissingColumns=True
    )
    return (
        seeded.withColumns(output_cols)
        .filter("_follows IS NULL")
        .select(*df.columns, *output_cols)
    )
