"""First-row and top-N operators that reduce each partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``order_col`` and ``columns`` from each key's first row by ``order_col``, without skipping nulls."""
    return top_n_per_group(
        df.select(*keys, order_col, *columns), keys, [order_col], 1, "_place"
    ).drop("_place")


def top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, place: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, ranked from 1. The limit is applied before the window."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias(place), "*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, ranked from 1.

    Spark rewrites the filter as a per-group limit on both sides of the shuffle, so even the task for
    the largest group receives at most ``n`` of its rows from each upstream task. This applies for
    ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(place) <= n)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the highest ``count_col``, breaking ties by smallest value."""
    sort_key = struct((-col(count_col)).alias("rank"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), sort_key))["value"]
