"""Track a stream's most frequent keys (heavy hitters) with a fixed number of counters.

Implements the mergeable Misra-Gries summary from Agarwal et al., "Mergeable Summaries" (2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from pagetide.operators.ranking import top_n


def update_frequency_summary(
    summary: DataFrame, batch_counts: DataFrame, key: str, capacity: int
) -> DataFrame:
    """Merge exact ``batch_counts`` (``key``, ``count``) into a summary of at most ``capacity`` rows.

    The summary has columns ``key``, ``weight`` and ``seen``. The highest-weight keys are retained and
    decremented by the largest evicted weight, which allows new keys to displace them. ``seen`` counts
    a key's events since it last entered the summary. After n total events, it underestimates the true
    count by at most n / (``capacity`` + 1), and any key with more events than that is in the summary.
    """
    updates = batch_counts.select(
        key, col("count").alias("weight"), col("count").alias("seen")
    )
    merged = (
        summary.select(key, "weight", "seen")
        .union(updates)
        .groupBy(key)
        .agg(F.sum("weight").alias("weight"), F.sum("seen").alias("seen"))
    )
    top_keys = top_n(merged, [desc("weight"), desc("seen"), key], capacity + 1)
    max_evicted_weight = F.max(
        when(col("place") > capacity, col("weight")).otherwise(0)
    ).over(Window.partitionBy())
    return (
        top_keys.withColumn("weight", col("weight") - max_evicted_weight)
        .filter(col("place") <= capacity)
        .select(key, "weight", "seen")
    )
