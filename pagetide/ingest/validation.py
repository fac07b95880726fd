"""Validate raw input log records and quarantine those that cannot be parsed into complete events."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, when

from pagetide.functions.json_text import is_json_value, with_pushdown_barrier
from pagetide.functions.times import parse_timestamp
from pagetide.sinks.commits import TableDirectory
from pagetide.sources.logs import POSITION_COLUMNS
from pagetide.sources.messages import RAW_MESSAGE_SCHEMA, with_parsed_message
from pagetide.sources.tables import LOG_RECORD_SCHEMA

_log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The written quarantine table, with accepted and quarantined counts that sum to the input row count."""

    quarantine: DataFrame
    accepted: int
    quarantined: int


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed check (JSON, domain, timestamp, page ID), or null if valid."""
    text, message = col("text"), col("message")
    parse_failure_reason = (
        when(col("value").isNull() | ~text.rlike(r"[^ \t\r\n]"), "empty")
        .when(is_json_value(text), "not_object")
        .otherwise("bad_json")
    )
    reason = (
        when(message.isNull(), parse_failure_reason)
        .when(message["meta"]["domain"].isNull(), "no_domain")
        .when(message["meta"]["dt"].isNull(), "no_time")
        .when(parse_timestamp(message["meta"]["dt"]).isNull(), "bad_time")
        .when(message["page_id"].isNull(), "no_page_id")
    )
    checked_records = with_parsed_message(records, RAW_MESSAGE_SCHEMA).withColumn(
        "reason", reason
    )
    return checked_records.select(
        *POSITION_COLUMNS, "value", with_pushdown_barrier(col("reason"))
    )


def quarantine_invalid_records(records: DataFrame, path: str) -> ValidationResult:
    """Overwrite the quarantine table at ``path`` with the invalid records, preserving their original bytes."""
    observation = Observation()
    checked_records = with_rejection_reason(records).observe(
        observation, count("*").alias("records"), count("reason").alias("faulty")
    )
    table_dir = TableDirectory(records.sparkSession, path)
    table_dir.replace(checked_records.filter("reason IS NOT NULL"))

    metrics = observation.get
    accepted_count = metrics["records"] - metrics["faulty"]
    quarantined_count = metrics["faulty"]
    _log.info(
        "accepted %d raw records and quarantined %d", accepted_count, quarantined_count
    )
    return ValidationResult(
        table_dir.read(f"{LOG_RECORD_SCHEMA}, reason string"),
        accepted_count,
        quarantined_count,
    )
