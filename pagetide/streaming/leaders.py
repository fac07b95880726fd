"""Top creators by page count: an exact leaderboard and a heavy-hitters estimate with bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from pagetide.operators.frequent import update_frequency_summary
from pagetide.operators.ranking import top_n
from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.sinks.spec import TableSpec
from pagetide.sources.messages import logged_events
from pagetide.streaming.runner import (
    Run,
    start_aggregation_stream,
    start_stateless_stream,
)
from pagetide.workspace import cached

LEADERBOARD = TableSpec(
    "leaderboard",
    {
        "place": "int",
        "user_id": "string",
        "user_name": "string",
        "pages_created": "bigint",
    },
    key=("place",),
)

CREATOR_SUMMARY = TableSpec(
    "creator_summary",
    {
        "user_id": "string",
        "weight": "bigint",
        "seen": "bigint",
        "total_events": "bigint",
    },
    key=("user_id",),
)


def start_leaderboard(
    records: DataFrame, root: str, run: Run, places: int = 20
) -> StreamingQuery:
    """Maintain the all-time leaderboard, overwriting its table after each batch.

    Per-user totals are kept in the state store. They increase monotonically, so only the current
    leaders and the users updated in the batch need to be ranked, which avoids scanning all users.
    """

    def overwrite_leaderboard(updated_totals: DataFrame, write_id: WriteId) -> None:
        table = KeyedTable(updated_totals.sparkSession, root, LEADERBOARD)
        candidates = (
            updated_totals.unionByName(table.read().drop("place"))
            .groupBy("user_id")
            .agg(
                max_by("user_name", "pages_created").alias("user_name"),
                F.max("pages_created").alias("pages_created"),
            )
        )
        table.replace(
            top_n(candidates, [desc("pages_created"), "user_id"], places), write_id
        )

    totals = (
        logged_events(records, ["user_id", "user_name", "page_id"])
        .dropna(subset=["user_id", "page_id"])
        .groupBy("user_id")
        .agg(
            max_by("user_name", "arrival").alias("user_name"),
            count("*").alias("pages_created"),
        )
    )
    return start_aggregation_stream(totals, overwrite_leaderboard, run)


def read_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Read the leaderboard as of the latest batch."""
    return KeyedTable(spark, root, LEADERBOARD).read()


def start_creator_summary(
    records: DataFrame, root: str, run: Run, counters: int = 4_000
) -> StreamingQuery:
    """Maintain approximate counts for at most ``counters`` users, with error below total events / ``counters``."""

    def update_summary(events: DataFrame, write_id: WriteId) -> None:
        table = KeyedTable(events.sparkSession, root, CREATOR_SUMMARY)
        summary = table.read()
        with cached(events.groupBy("user_id").count()) as batch_counts:
            previous_total = summary.agg(F.max("total_events").alias("count"))
            total_events = (
                previous_total.union(batch_counts.select("count"))
                .agg(F.sum("count"))
                .first()[0]
            )
            updated_summary = update_frequency_summary(
                summary, batch_counts, "user_id", counters
            )
            table.replace(
                updated_summary.withColumn("total_events", lit(total_events)), write_id
            )

    events = logged_events(records, ["user_id", "page_id"]).dropna(
        subset=["user_id", "page_id"]
    )
    return start_stateless_stream(events.select("user_id"), update_summary, run)


def heaviest_creators(spark: SparkSession, root: str, places: int = 20) -> DataFrame:
    """Return the top creators by estimated page count from the stored frequency summary."""
    estimates = KeyedTable(spark, root, CREATOR_SUMMARY).read()
    estimates = estimates.select(
        "user_id", col("seen").alias("estimated_pages"), "total_events"
    )
    return top_n(estimates, [desc("estimated_pages"), "user_id"], places)
