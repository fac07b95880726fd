"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, shiftright

from pagetide.workspace import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def numbered(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based global row number ordered by ``order``.

    The sort range-partitions the rows, and each partition is numbered independently. The sorted rows
    are materialized because recomputing the sort may change the partition boundaries. Only the
    per-partition counts are processed in a single task.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id()), "sorted"
    )
    indexed = indexed.withColumn("_part", shiftright("_place", _ROW_BITS))
    partition_stats = indexed.groupBy("_part").agg(
        count("*").alias("rows"), F.min("_place").alias("first_place")
    )
    preceding_count = F.sum("rows").over(Window.orderBy("_part")) - col("rows")
    offsets = partition_stats.select(
        "_part", (preceding_count - col("first_place")).alias("_shift")
    )
    result = indexed.join(offsets, "_part").withColumn(
        output_col, col("_place") + col("_shift")
    )
    return result.drop("_part", "_place", "_shift")
