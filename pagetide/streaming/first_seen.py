"""Streaming deduplication that keeps the first record for each page or creator.

The output table tracks which keys have been seen, so no other state is needed. With records in arrival
order, each key is written once. Otherwise a key is upserted again when an earlier record is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.sinks.spec import TableSpec
from pagetide.sources.messages import ARRIVAL_TYPE, logged_events
from pagetide.streaming.runner import Run, start_stateless_stream
from pagetide.workspace import cached

DISTINCT_PAGES = TableSpec(
    "distinct_pages",
    {
        "domain": "string",
        "page_id": "string",
        "created_ts": "timestamp",
        "user_id": "string",
        "user_name": "string",
        "is_bot": "boolean",
        "page_title": "string",
        "arrival": ARRIVAL_TYPE,
    },
    key=("domain", "page_id"),
    keep="first",
)

NEW_CREATORS = TableSpec(
    "new_creators",
    {
        "user_id": "string",
        "user_name": "string",
        "domain": "string",
        "page_id": "string",
        "arrival": ARRIVAL_TYPE,
    },
    key=("user_id",),
    keep="first",
)

KNOWN_CREATORS = TableSpec("known_creators", {"user_id": "string"}, key=("user_id",))


def start_dropping_replays(records: DataFrame, root: str, run: Run) -> StreamingQuery:
    """Deduplicate pages by key, regardless of how late a duplicate arrives or whether its values differ."""

    def deduplicate_batch(pages: DataFrame, write_id: WriteId) -> None:
        with cached(DISTINCT_PAGES.merge(pages)) as deduped:
            _write_first_seen(
                KeyedTable(pages.sparkSession, root, DISTINCT_PAGES), deduped, write_id
            )

    return start_stateless_stream(
        logged_events(records).dropna(subset=list(DISTINCT_PAGES.key)),
        deduplicate_batch,
        run,
    )


def read_distinct_pages(spark: SparkSession, root: str) -> DataFrame:
    """Read the first record for each page, with its log partition and offset."""
    position_columns = ("arrival.log_partition", "arrival.log_offset")
    value_columns = ("created_ts", "user_id", "user_name", "is_bot", "page_title")
    return (
        KeyedTable(spark, root, DISTINCT_PAGES)
        .read()
        .select(*DISTINCT_PAGES.key, *position_columns, *value_columns)
    )


def start_announcing_creators(
    records: DataFrame, user_pages: DataFrame, root: str, run: Run
) -> StreamingQuery:
    """Write the first page event of each creator who is not in the stored ``user_pages``.

    The distinct users in ``user_pages`` are saved once, on the first run. The anti join against them
    runs after each batch is deduplicated, when a hot user key has been reduced to one row.
    """
    KeyedTable(records.sparkSession, root, KNOWN_CREATORS).replace(
        user_pages, WriteId("stored-rows")
    )

    def upsert_new_creators(pages: DataFrame, write_id: WriteId) -> None:
        known_table, new_table = (
            KeyedTable(pages.sparkSession, root, spec)
            for spec in (KNOWN_CREATORS, NEW_CREATORS)
        )
        with cached(NEW_CREATORS.merge(pages)) as deduped:
            new_creators = deduped.join(
                known_table.read_narrowed(deduped.select("user_id")),
                "user_id",
                "left_anti",
            )
            _write_first_seen(new_table, new_creators, write_id)

    events = logged_events(records, ["user_id", "user_name", "domain", "page_id"])
    return start_stateless_stream(
        events.dropna(subset=["user_id", "page_id"]), upsert_new_creators, run
    )


def read_new_creators(spark: SparkSession, root: str) -> DataFrame:
    """Read the new creators detected so far, with the time their first page was logged."""
    creators = KeyedTable(spark, root, NEW_CREATORS).read()
    return creators.withColumn("first_seen", col("arrival.appended_at")).drop("arrival")


def _write_first_seen(table: KeyedTable, batch: DataFrame, write_id: WriteId) -> None:
    """Upsert the rows of a deduplicated batch that have a new key or an earlier arrival than the stored row."""
    key = list(table.spec.key)
    stored = table.read_narrowed(batch.select(*key)).select(
        *key, col("arrival").alias("stored_arrival")
    )
    table.upsert(
        batch.join(stored, key, "left").filter(
            "stored_arrival IS NULL OR arrival < stored_arrival"
        ),
        write_id,
    )
