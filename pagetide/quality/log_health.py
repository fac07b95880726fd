"""Health checks for the feed and logs: rejected frames, offset gaps and schema drift."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    length,
    lit,
    map_entries,
    md5,
    regexp_replace,
    reverse,
    transform,
    when,
)
from pyspark.sql.types import StructType

from pagetide.functions.json_text import NUMBER, STRING_TAIL, is_json_value, decode_utf8
from pagetide.functions.times import truncate_to_hour
from pagetide.ingest.feed import OUTCOMES, route_frames
from pagetide.operators.ordered import sequence_bucket, with_ordered_window_columns
from pagetide.sources.messages import RAW_MESSAGE_SCHEMA

# Matches keys, punctuation and keywords up to the next string or number value, then the value itself.
_NEXT_VALUE_PATTERN = (
    rf'\G((?:[^"\d-]++|"{STRING_TAIL}\s*+:)*+)(?:("){STRING_TAIL}|{NUMBER})'
)
# Preserves the text before the value. Strings become " 0" and numbers 0, so they differ when parsed as strings.
_PLACEHOLDER = "$1$2 0$2"


def count_frame_outcomes(frames: DataFrame) -> DataFrame:
    """Count feed frames by routing outcome and sum the forwarded bytes, per hour received."""
    outcome = col("outcome")
    return (
        route_frames(frames)
        .groupBy(truncate_to_hour("appended_at").alias("hour_start"))
        .agg(
            count("*").alias("frames"),
            *(count_if(outcome == name).alias(name) for name in OUTCOMES),
            F.sum(when(outcome == "forwarded", length("value")).otherwise(0)).alias(
                "forwarded_bytes"
            ),
        )
    )


def find_offset_gaps(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Find missing offset ranges between consecutive records in each partition of the given logs."""
    offset_dfs = [
        records.select(
            lit(name).alias("log_name"), "log_partition", "log_offset", "appended_at"
        )
        for name, records in logs.items()
    ]
    with_previous_offset = with_ordered_window_columns(
        reduce(DataFrame.union, offset_dfs),
        keys=["log_name", "log_partition"],
        order=["log_offset"],
        block=sequence_bucket("log_offset"),
        previous={"offset_before": "log_offset", "appended_before": "appended_at"},
    )
    return with_previous_offset.filter("log_offset > offset_before + 1").selectExpr(
        "log_name",
        "log_partition",
        "offset_before + 1 AS first_missing",
        "log_offset - 1 AS last_missing",
        "log_offset - offset_before - 1 AS missing_records",
        "appended_before",
        "appended_at AS appended_after",
    )


def profile_fields(raw_records: DataFrame) -> DataFrame:
    """Profile raw message fields two levels deep, with record counts and first/last seen times per JSON type.

    Messages are first grouped by *shape*: their text with every valid string and number value masked. A log
    has few shapes, and a shape is valid JSON only if its messages are, so only the shapes are parsed.
    """
    shape = regexp_replace(decode_utf8(col("value")), _NEXT_VALUE_PATTERN, _PLACEHOLDER)
    shapes = raw_records.groupBy(shape.alias("shape")).agg(
        count("*").alias("records"),
        F.min("appended_at").alias("first"),
        F.max("appended_at").alias("last"),
    )
    members = shapes.withColumn(
        "member",
        explode(when(is_json_value(col("shape")), _parse_json_members(col("shape")))),
    )
    nested_members = transform(
        _parse_json_members(col("member.value")),
        lambda child: child.withField(
            "key", concat_ws(".", "member.key", child["key"])
        ),
    )
    # A key containing a dot can collide with a nested field's path, so deduplicate to count each record once.
    return (
        members.withColumn("field", explode(concat(array("member"), nested_members)))
        .withColumns(
            {
                "field_path": col("field.key"),
                "json_type": _json_type(col("field.value")),
            }
        )
        .select(md5("shape"), "records", "first", "last", "field_path", "json_type")
        .distinct()
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn(
            "declared", col("field_path").isin(_list_field_paths(RAW_MESSAGE_SCHEMA))
        )
    )


def _parse_json_members(json_text: Column) -> Column:
    """Parse a JSON object into key/value strings (empty for non-objects). Duplicate keys keep the last value."""
    entries = reverse(
        coalesce(map_entries(from_json(json_text, "map<string, string>")), array())
    )
    return F.filter(
        entries,
        lambda entry, index: array_position(entries["key"], entry["key"]) == index + 1,
    )


def _json_type(masked_value: Column) -> Column:
    return (
        when(masked_value.isNull(), "null")
        .when(masked_value.startswith(" "), "string")
        .when(masked_value.startswith("{"), "object")
        .when(masked_value.startswith("["), "array")
        .when(masked_value == "0", "number")
        .otherwise("boolean")
    )


def _list_field_paths(schema: StructType) -> list[str]:
    struct_fields = [
        field for field in schema if isinstance(field.dataType, StructType)
    ]
    return [
        *schema.names,
        *(
            f"{field.name}.{path}"
            for field in struct_fields
            for path in _list_field_paths(field.dataType)
        ),
    ]
