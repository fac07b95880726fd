"""Read, summarize and reconcile the serving tables stored under a root directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from pagetide.functions.times import TimeRange
from pagetide.plans.views import ALL_VIEWS, View
from pagetide.sinks.keyed import KeyedTable


def read_stored_view(
    spark: SparkSession, root: str, view: View, period: TimeRange | None = None
) -> DataFrame:
    """Read the current rows of the table for ``view``, filtered to ``period`` if the view is hourly."""
    return (
        KeyedTable(spark, root, view.table)
        .read(period if view.is_hourly else None)
        .select(*view.columns)
    )


def summarize_tables(
    spark: SparkSession, root: str, views: Sequence[View] = ALL_VIEWS
) -> DataFrame:
    """Return each table's row count and, for tables with a counter column, the total event count."""

    def summarize_view(view: View) -> DataFrame:
        total_expr = (
            f"coalesce(sum({view.table.summed[0]}), 0)"
            if view.table.summed
            else "CAST(NULL AS bigint)"
        )
        return read_stored_view(spark, root, view).selectExpr(
            f"'{view.name}' AS table_name",
            "count(*) AS row_count",
            f"{total_expr} AS counted_events",
        )

    return reduce(DataFrame.union, map(summarize_view, views))


def count_null_key_exclusions(
    spark: SparkSession, root: str, views: Sequence[View] = ALL_VIEWS
) -> DataFrame:
    """Count events excluded solely for a null key column, for each table that quarantines them."""

    def count_quarantined_events(view: View) -> DataFrame:
        quarantined = KeyedTable(spark, root, view.table).read_set_aside()
        return quarantined.selectExpr(
            f"'{view.name}' AS table_name",
            f"'no_{view.key_need}' AS reason",
            f"coalesce(sum({view.table.summed[0]}), 0) AS event_count",
        )

    return reduce(
        DataFrame.union,
        [count_quarantined_events(view) for view in views if view.key_need],
    )


def reconcile_tables(
    events: DataFrame, root: str, views: Sequence[View] = ALL_VIEWS
) -> DataFrame:
    """Compare each stored table with the result recomputed from ``events``, which must have an ``arrival`` column.

    Keys are counted as ``matching``, ``differing`` in a value, ``missing`` from the table, or
    ``unexpected`` in it. Values are compared by hash to avoid shuffling long titles a second time.
    """

    def reconcile_view(view: View) -> DataFrame:
        row_hash = xxhash64(*view.columns, *(isnull(name) for name in view.columns))
        stored = read_stored_view(events.sparkSession, root, view).select(
            *view.table.key, row_hash.alias("stored")
        )
        expected = view.compute(events).select(
            *view.table.key, row_hash.alias("expected")
        )
        return (
            stored.unionByName(expected, allowMissingColumns=True)
            .groupBy(*view.table.key)
            .agg(F.max("stored").alias("stored"), F.max("expected").alias("expected"))
            .selectExpr(
                f"'{view.name}' AS table_name",
                "count_if(stored = expected) AS matching",
                "count_if(stored <> expected) AS differing",
                "count_if(stored IS NULL) AS missing",
                "count_if(expected IS NULL) AS unexpected",
            )
        )

    return reduce(DataFrame.union, map(reconcile_view, views))
