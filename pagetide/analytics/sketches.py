"""Estimate distinct creators over any lookback window from HyperLogLog sketches stored per hour and domain."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    xxhash64,
)

from pagetide.functions.times import HOUR, explode_hours, truncate_to_hour, add_duration
from pagetide.sinks.commits import TableDirectory

# 2**14 registers: a sketch takes about 8 KB at most and has a standard error below 1%.
_REGISTER_BITS = 14


def write_creator_sketches(page_events: DataFrame, path: str) -> DataFrame:
    """Overwrite the hourly sketch table at ``path`` and read it back."""
    # Hash the id because HLL sketches ignore empty strings, which are valid ids.
    creators = page_events.dropna(subset=["domain", "user_id", "created_ts"]).select(
        truncate_to_hour("created_ts").alias("hour_start"),
        "domain",
        xxhash64("user_id").alias("creator"),
    )
    sketch = hll_sketch_agg("creator", _REGISTER_BITS)
    table_dir = TableDirectory(page_events.sparkSession, path)
    table_dir.replace(
        creators.groupBy("hour_start", "domain").agg(sketch.alias("sketch"))
    )
    return table_dir.read("hour_start timestamp, domain string, sketch binary")


def estimate_distinct_creators(
    sketches: DataFrame, lookback_hours: Sequence[int] = (6, 24)
) -> DataFrame:
    """Estimate distinct creators per domain for each non-empty lookback window ending at ``range_end``.

    Hourly sketches are first merged into strides whose length is the GCD of the lookbacks. Longer
    windows are then merged from those strides.
    """
    stride_hours = math.gcd(*lookback_hours)
    stride_sketches = (
        sketches.withColumn("stride_end", explode_hours("hour_start", 1, stride_hours))
        .groupBy("domain", "stride_end")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    ranges = [
        struct(
            add_duration("stride_end", offset_hours * HOUR).alias("range_end"),
            lit(hours).alias("lookback_hours"),
        )
        for hours in lookback_hours
        for offset_hours in range(0, hours, stride_hours)
    ]
    return (
        stride_sketches.select("domain", "sketch", inline(array(*ranges)))
        .groupBy("domain", "range_end", "lookback_hours")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("creators"))
    )
