"""Load the processed log into a typed event table, quarantining records with no event fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.sinks.commits import TableDirectory
from pagetide.sources.logs import POSITION_COLUMNS
from pagetide.sources.messages import (
    EVENT_COLUMNS,
    normalize_landed_events,
    with_arrival,
    with_event_columns,
)
from pagetide.sources.tables import LOG_RECORD_SCHEMA, read_parquet_as_table

_STORED_RECORD_SCHEMA = (
    f"{LOG_RECORD_SCHEMA}, created_ts timestamp, domain string, user_id string, user_name string, "
    "is_bot boolean, page_id string, page_title string, section string"
)


class LandingZone:
    """The event and quarantine tables at ``path``, written in a single pass and a single commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = TableDirectory(spark, path)

    def exists(self) -> bool:
        """Return whether the landing zone has a committed version."""
        return self._folder.latest().version > 0

    def land(self, records: DataFrame) -> None:
        """Overwrite both tables from processed log records, so that reruns are idempotent."""
        all_fields_null = " AND ".join(f"{name} IS NULL" for name in EVENT_COLUMNS)
        routed_records = with_event_columns(records).selectExpr(
            *POSITION_COLUMNS,
            f"IF({all_fields_null}, value, NULL) AS value",
            *EVENT_COLUMNS,
            f"IF({all_fields_null}, 'quarantine', 'events') AS section",
        )
        self._folder.replace(routed_records, partition_by=["section"])

    def events(self) -> DataFrame:
        """Return the records with at least one non-null event field, including those without a timestamp."""
        return (
            self._folder.read(_STORED_RECORD_SCHEMA)
            .filter("section = 'events'")
            .select(*POSITION_COLUMNS, *EVENT_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their original bytes."""
        return (
            self._folder.read(_STORED_RECORD_SCHEMA)
            .filter("section = 'quarantine'")
            .select(*POSITION_COLUMNS, "value")
        )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read events from a :class:`LandingZone` or a ``page_events`` table, including the ``arrival`` column.

    Any other input is rejected so that an incorrect path is not silently treated as an empty history.
    """
    landing_zone = LandingZone(spark, path)
    events = (
        with_arrival(landing_zone.events())
        if landing_zone.exists()
        else normalize_landed_events(read_parquet_as_table(spark, path, "page_events"))
    )
    return events.select(*EVENT_COLUMNS, "arrival")
