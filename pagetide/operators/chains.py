"""Greedy timestamp chains: select each key's earliest timestamp, then the first at or after its expiry, and so on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from pagetide.operators.joins import join_lookup
from pagetide.operators.ordered import (
    RunningAggregate,
    with_ordered_window_columns,
    time_bucket,
)
from pagetide.workspace import materialize


def with_chain_link(
    df: DataFrame, keys: Sequence[str], time_col: str, expiry: Column, output_col: str
) -> DataFrame:
    """Return the distinct ``keys`` and ``time_col`` values, each with its most recent chain link as ``output_col``.

    A link's successor is the first timestamp at or after its ``expiry``. Each link depends on the previous
    one, so the chain is resolved by pointer jumping: each iteration doubles the number of known links.
    """
    node_cols = [*keys, time_col]
    timestamps = materialize(
        df.select(*node_cols, expiry.alias("_expiry")).distinct(), "moments"
    )
    nodes = materialize(_with_successors(timestamps, keys, time_col), "chain")
    while not (
        active_links := nodes.filter("_is_link AND _jump IS NOT NULL")
    ).isEmpty():
        new_links = active_links.select(
            *keys, col("_jump").alias(time_col), lit(True).alias("_is_new")
        )
        next_jumps = nodes.select(*node_cols, "_jump").toDF(*keys, "_jump", "_onward")
        joined = join_lookup(
            join_lookup(nodes, new_links, node_cols, "left"),
            next_jumps,
            [*keys, "_jump"],
            "left",
        )
        nodes = materialize(
            joined.selectExpr(
                *node_cols, "_onward AS _jump", "_is_link OR _is_new AS _is_link"
            ),
            "chain",
        )
    latest_link = {
        output_col: RunningAggregate(F.max, when(col("_is_link"), col(time_col)))
    }
    return with_ordered_window_columns(
        nodes, keys, [time_col], time_bucket(time_col), running=latest_link
    ).select(*node_cols, output_col)


def _with_successors(
    timestamps: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Mark each key's first timestamp as a link, and find each timestamp's successor with a reverse-order scan."""
    timeline = timestamps.selectExpr(
        *keys,
        time_col,
        f"stack(2, {time_col}, false, _expiry, true) AS (_at, _is_expiry)",
    )
    reverse_timeline = timeline.withColumn("_back", -unix_micros("_at"))
    next_timestamp = {
        "_jump": RunningAggregate(F.min, when(~col("_is_expiry"), col(time_col)))
    }
    successors = with_ordered_window_columns(
        reverse_timeline,
        keys,
        ["_back", "_is_expiry"],
        -time_bucket("_at"),
        running=next_timestamp,
    )
    first_timestamps = timestamps.groupBy(*keys).agg(F.min(time_col).alias("_first"))
    joined = join_lookup(successors.filter("_is_expiry"), first_timestamps, keys)
    return joined.select(
        *keys, time_col, "_jump", (col(time_col) == col("_first")).alias("_is_link")
    )
