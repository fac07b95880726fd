"""Schemas, parsing and serialization for the two JSON formats of a page-creation event.

*Raw* messages are nested, as sent by the feed. *Processed* messages are flat, as written by the
ingest job. In both, fields outside the schema are ignored, a number in a string field keeps its
literal text, and a message that is not exactly one UTF-8 JSON object parses to all nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import BooleanType, DataType, StringType, StructField, StructType

from pagetide.functions.json_text import (
    parse_json_object,
    with_pushdown_barrier,
    decode_utf8,
    preserve_number_literals,
)
from pagetide.functions.times import (
    MINUTE,
    truncate_to_hour,
    parse_timestamp,
    add_duration,
)
from pagetide.sources.logs import POSITION_COLUMNS

_STRING = StringType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The feed event fields that the ingest job reads.
RAW_MESSAGE_SCHEMA = _struct_type(
    meta=_struct_type(domain=_STRING, dt=_STRING),
    performer=_struct_type(
        user_id=_STRING, user_text=_STRING, user_is_bot=BooleanType()
    ),
    page_title=_STRING,
    page_id=_STRING,
)

# The fields of a processed message, in serialization order.
PROCESSED_MESSAGE_SCHEMA = _struct_type(
    domain=_STRING,
    created_at=_STRING,
    created_ts=_STRING,
    user_id=_STRING,
    user_name=_STRING,
    is_bot=BooleanType(),
    page_title=_STRING,
    page_id=_STRING,
    created_hour=_STRING,
)

EVENT_COLUMNS = (
    "created_ts",
    "domain",
    "user_id",
    "user_name",
    "is_bot",
    "page_id",
    "page_title",
)
ARRIVAL_TYPE = (
    "struct<appended_at: timestamp, log_partition: bigint, log_offset: bigint>"
)

# How far ahead a source's clock may run before its events are treated as future-dated.
CLOCK_SKEW = 5 * MINUTE

_JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def with_parsed_message(records: DataFrame, schema: StructType) -> DataFrame:
    """Add the decoded ``text`` (null unless valid UTF-8) and parsed ``message`` (null unless one JSON object)."""
    decoded = records.withColumn("text", decode_utf8(col("value")))
    parsed = decoded.withColumn("message", parse_json_object(col("text"), schema))
    return parsed.withColumn(
        "message", preserve_number_literals(col("message"), col("text"), schema)
    )


def serialize_processed_message(created_at: Column, event_time: Column) -> Column:
    """Serialize an event row to the JSON bytes of a processed message, omitting null fields.

    ``created_at`` is the creation time to write, as a string or a timestamp, and
    ``event_time`` is its parsed timestamp.
    """
    time_fields = {
        "created_at": created_at,
        "created_ts": created_at,
        "created_hour": truncate_to_hour(event_time),
    }
    fields = [
        time_fields.get(name, col(name)).alias(name)
        for name in PROCESSED_MESSAGE_SCHEMA.names
    ]
    return to_json(struct(*fields), _JSON_WRITE_OPTIONS).cast("binary")


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode all fields of each processed message, leaving the creation time as a string."""
    return (
        with_parsed_message(records, PROCESSED_MESSAGE_SCHEMA)
        .select(
            "log_partition",
            "log_offset",
            *(f"message.{name}" for name in PROCESSED_MESSAGE_SCHEMA.names),
        )
        .withColumn("created_hour", parse_timestamp(col("created_hour")))
    )


def with_event_columns(
    records: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Add the typed event ``columns`` to processed log records, parsing only the fields they need."""
    source_fields = {
        name: "created_at" if name == "created_ts" else name for name in columns
    }
    schema = StructType(
        [PROCESSED_MESSAGE_SCHEMA[field] for field in source_fields.values()]
    )
    column_exprs = {
        name: col(f"message.{field}") for name, field in source_fields.items()
    }
    if "created_ts" in column_exprs:
        column_exprs["created_ts"] = parse_timestamp(column_exprs["created_ts"])
    event = with_pushdown_barrier(
        *(expr.alias(name) for name, expr in column_exprs.items())
    )
    return with_parsed_message(records, schema).select(*records.columns, event)


def with_arrival(records: DataFrame) -> DataFrame:
    """Replace the log position columns with an ``arrival`` struct that sorts in arrival order."""
    return records.withColumn(
        "arrival", struct("appended_at", "log_partition", "log_offset")
    ).drop(*POSITION_COLUMNS)


def logged_events(
    records: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Parse processed log records into events with an ``arrival`` column."""
    return with_arrival(with_event_columns(records, columns)).select(
        *columns, "arrival"
    )


def normalize_landed_events(page_events: DataFrame) -> DataFrame:
    """Add an ``arrival`` column to landed events to make them compatible with logged events.

    Landed events have no log position and nulls sort first, so their ``arrival`` precedes that of
    every logged event. A stream can therefore keep updating a table backfilled from history.
    """
    arrival = struct(lit(None), lit(None), col("arrival_seq")).cast(ARRIVAL_TYPE)
    return page_events.withColumn("arrival", arrival)


def min_arrival_sentinel() -> Column:
    """Return the ``arrival`` for pre-existing rows, which sorts before any landed or logged event."""
    return struct(lit(None), lit(None), lit(None)).cast(ARRIVAL_TYPE)


def dated_ahead(received_column: str) -> Column:
    """Return a predicate for events dated more than ``CLOCK_SKEW`` after ``received_column``."""
    return col("created_ts") > add_duration(received_column, CLOCK_SKEW)
