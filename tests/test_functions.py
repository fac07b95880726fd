"""Test strict JSON parsing and UTC timestamp parsing and truncation."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, struct

from pagetide.functions.json_text import (
    to_compact_json,
    is_json_value,
    parse_json_object,
    decode_utf8,
)
from pagetide.functions.times import (
    TimeRange,
    to_utc_date,
    format_hour,
    truncate_to_hour,
    millis_between,
    parse_timestamp,
)
from pagetide.sources.messages import RAW_MESSAGE_SCHEMA, with_parsed_message
from tests.damaged_json import VALID_MESSAGE, generate_mutated_json, parse_json_type
from tests.support import NOON, at, make_df, collect_rows

# The malformed messages in this module are synthetic test data.
JSON_TEXTS = [
    VALID_MESSAGE,
    f" \t{VALID_MESSAGE}\r\n",
    VALID_MESSAGE + VALID_MESSAGE,
    f"{VALID_MESSAGE},{VALID_MESSAGE}",
    f"{VALID_MESSAGE} junk",
    f"{VALID_MESSAGE}]",
    f'{VALID_MESSAGE},{{"_seal":0}}]}}',
    f"[{VALID_MESSAGE}]",
    VALID_MESSAGE[:-1],
    "{'page_id':'7'}",
    '{"page_id":NaN}',
    '{"page_id":07}',
    '{"page_title":"a\\q,"page_id":1}',
    '{"meta":{"domain":tru},"page_id":1}',
    '{"page_id":1,}',
    '{"_seal":"x","_suspect":"y","page_id":1}',
    "{}",
    "null",
    "12",
    '"text"',
    "1,2",
    "",
    " ",
]


def test_json_validation_matches_strict_parser(spark):
    texts = [*JSON_TEXTS, *generate_mutated_json(3_000)]
    text_col = col("text")
    result_df = make_df(spark, "text string", zip(texts)).select(
        text_col,
        is_json_value(text_col),
        parse_json_object(text_col, RAW_MESSAGE_SCHEMA).isNotNull(),
    )
    assert collect_rows(result_df) == [
        (text, parse_json_type(text) is not None, parse_json_type(text) is dict)
        for text in texts
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    texts = [
        '{"performer":{"user_is_bot":"true","user_id":12},"meta":{"domain":"a"},"page_id":7}',
        '{"performer":"someone","meta":{"domain":"a"},"page_id":"007"}',
        '{"meta":[{"domain":"a"}],"performer":{"user_is_bot":false},"page_id":12345678901234567890}',
    ]
    parsed_df = make_df(spark, "text string", zip(texts)).select(
        parse_json_object(col("text"), RAW_MESSAGE_SCHEMA).alias("m")
    )
    fields_df = parsed_df.select(
        "m.meta.domain", "m.performer.user_id", "m.performer.user_is_bot", "m.page_id"
    )
    assert collect_rows(fields_df) == [
        ("a", "12", None, "7"),
        ("a", None, None, "007"),
        (None, None, False, "12345678901234567890"),
    ]


def test_numeric_literals_are_preserved_in_string_fields(spark):
    numbers = [
        "1.50",
        "12345678.0",
        "-0.0",
        "1e3",
        "2.5E-400",
        "1e999",
        "7",
        "123456789012345678901234567890.5",
    ]
    template = '{"page_title":"a \\" 2.50","x":[1.0,3],"performer":{"user_id":%s,"user_is_bot":1.0},"page_id":%s}'
    texts = [
        *(template % (number, 12) for number in numbers),
        '{"page_id":"1.50"}',
        '{"page_id":1.50}junk',
    ]
    parsed_df = with_parsed_message(
        make_df(spark, "value string", zip(texts)), RAW_MESSAGE_SCHEMA
    ).selectExpr("message AS m")
    assert collect_rows(
        parsed_df.select(
            "m.performer.user_id",
            "m.performer.user_is_bot",
            "m.page_id",
            "m.page_title",
        )
    ) == [
        *((number, None, "12", 'a " 2.50') for number in numbers),
        (None, None, "1.50", None),
        (None, None, None, None),
    ]


def test_compact_json_uses_minimal_escaping(spark):
    texts = ["".join(map(chr, range(160))), "\\u001F \\\x1f\x1f\x0b é😀\u2028/", None]
    json_df = make_df(spark, "text string", zip(texts)).select(
        to_compact_json(struct("text"))
    )
    expected = [
        json.dumps({"text": text}, separators=(",", ":"), ensure_ascii=False)
        for text in texts
    ]
    assert collect_rows(json_df) == list(zip(expected))


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    binary_df = make_df(
        spark, "value binary", zip(["é😀".encode(), b"\xff", b"\xc3", b"", None])
    )
    assert collect_rows(binary_df.select(decode_utf8(col("value")))) == [
        ("é😀",),
        (None,),
        (None,),
        ("",),
        (None,),
    ]


def test_parse_timestamp_defaults_to_utc_and_respects_offsets(spark):
    expected = {
        "2024-01-15T12:00:00Z": NOON,
        "2024-01-15T12:00:00": NOON,
        "2024-01-15T17:45:00+05:45": NOON,
        "2024-01-15T04:00:00.250-08:00": at(milliseconds=250),
        "2024-01-15T12:00:00.000001999Z": at(microseconds=1),
        **dict.fromkeys(
            [
                "",
                "now",
                "2024",
                "12:00:00",
                "15/01/2024",
                "2024-02-30T12:00:00Z",
                "2024-01-15T24:30:00",
            ]
        ),
    }
    parsed_df = make_df(spark, "text string", zip(expected)).select(
        "text", parse_timestamp(col("text"))
    )
    assert dict(collect_rows(parsed_df)) == expected


def test_timestamps_are_floored_in_utc_before_and_after_epoch(spark):
    timestamps = [
        at(microseconds=-1),
        NOON,
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    truncated_df = make_df(spark, "time timestamp", zip(timestamps)).select(
        truncate_to_hour("time"), to_utc_date("time"), format_hour("time")
    )
    assert collect_rows(truncated_df) == [
        (t.replace(minute=0, second=0, microsecond=0), t.date(), f"{t:%H}:00")
        for t in timestamps
    ]


def test_millis_between_floors_negative_durations(spark):
    pairs_df = make_df(
        spark,
        "earlier timestamp, later timestamp",
        [(NOON, at(microseconds=n)) for n in (-1, 0, 1_999)],
    )
    assert collect_rows(pairs_df.select(millis_between("earlier", "later"))) == [
        (-1,),
        (0,),
        (1,),
    ]


def test_time_range_defaults_to_utc_computes_hour_slots_and_validates_bounds():
    time_range = TimeRange(datetime(2024, 1, 15, 11, 30), at(hours=2))
    assert time_range.start == at(minutes=-30)
    assert len(time_range.hour_slots) == 2
    assert not time_range.is_whole_hours
    with pytest.raises(ValueError, match="before it starts"):
        TimeRange(NOON, at(seconds=-1))
