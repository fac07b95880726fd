"""Detect titles that are recreated on the same domain with a new page id within a short interval.

The two creation events may arrive in either order and arbitrarily late, so a stream-stream join
could never evict its state. Creations are stored in a table instead, and each batch is joined with
the stored creations that match its titles and date range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import DAY
from pagetide.operators.joins import semi_join
from pagetide.operators.ranges import (
    build_day_overlap_filter,
    self_join_within_interval,
)
from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.sinks.spec import TableSpec
from pagetide.sources.messages import logged_events
from pagetide.streaming.runner import Run, start_stateless_stream
from pagetide.workspace import computed

_TITLE_COLUMNS = {"domain": "string", "page_title": "string"}
_CREATION_COLUMNS = {
    "page_title": "string",
    "domain": "string",
    "page_id": "string",
    "created_ts": "timestamp",
}
_PAIR_COLUMNS = {
    **_TITLE_COLUMNS,
    "earlier_page_id": "string",
    "earlier_created": "timestamp",
    "later_page_id": "string",
    "later_created": "timestamp",
}

CREATIONS = TableSpec(
    "title_creations",
    _CREATION_COLUMNS,
    key=tuple(_CREATION_COLUMNS),
    time="created_ts",
    folder_per="day",
)
RECREATIONS = TableSpec("recreated_titles", _PAIR_COLUMNS, key=tuple(_PAIR_COLUMNS))


def start_recreated_titles(
    records: DataFrame, root: str, run: Run, within: timedelta = DAY
) -> StreamingQuery:
    """Write each pair of creations at most ``within`` apart once, as soon as both have arrived."""

    def detect_recreations(events: DataFrame, write_id: WriteId) -> None:
        creations_table, pairs_table = (
            KeyedTable(events.sparkSession, root, spec)
            for spec in (CREATIONS, RECREATIONS)
        )
        with computed(events) as incoming:
            stored = _read_candidate_creations(creations_table, incoming, within)
            with computed(_filter_recurring_titles(stored, incoming)) as candidates:
                # Upsert the pairs first: once the creations are stored, a retry would not treat them as new.
                pairs_table.upsert(_find_new_pairs(candidates, within), write_id)
            creations_table.upsert(incoming, write_id)

    return start_stateless_stream(
        logged_events(records, list(_CREATION_COLUMNS)).drop("arrival").dropna(),
        detect_recreations,
        run,
    )


def read_recreations(spark: SparkSession, root: str) -> DataFrame:
    """Read all creation pairs detected so far."""
    return KeyedTable(spark, root, RECREATIONS).read()


def _read_candidate_creations(
    creations_table: KeyedTable, incoming: DataFrame, within: timedelta
) -> DataFrame:
    """Read the stored creations that could match an incoming one."""
    if not creations_table.exists():
        return creations_table.read()
    day_filter = build_day_overlap_filter(
        incoming, "created_ts", within, "created_ts", "created_ts", "day"
    )
    return creations_table.read_narrowed(incoming.select(*_TITLE_COLUMNS), day_filter)


def _filter_recurring_titles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct creations that may have a match, with ``is_new`` set on those not yet stored.

    Most titles are created only once and are filtered out by hash. A collision only adds false positives.
    """
    creations = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    hashed = creations.withColumn("title_hash", xxhash64(*_TITLE_COLUMNS))
    titles = hashed.groupBy("title_hash").agg(
        (F.min("created_ts") < F.max("created_ts")).alias("recurs")
    )
    candidates = semi_join(hashed, titles.filter("recurs").select("title_hash"))
    return candidates.groupBy(*_CREATION_COLUMNS).agg(
        bool_and("is_new").alias("is_new")
    )


def _find_new_pairs(creations: DataFrame, within: timedelta) -> DataFrame:
    pairs = self_join_within_interval(
        creations,
        list(_TITLE_COLUMNS),
        "created_ts",
        within,
        unlike="page_id",
        is_new="is_new",
    )
    return pairs.selectExpr(
        *_TITLE_COLUMNS,
        "earlier.page_id AS earlier_page_id",
        "earlier.created_ts AS earlier_created",
        "later.page_id AS later_page_id",
        "later.created_ts AS later_created",
    )
