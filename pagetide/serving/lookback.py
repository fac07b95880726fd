"""Lookback ranges over settled hours. The current and previous hours are excluded as they may be incomplete."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pagetide.functions.times import (
    EPOCH,
    HOUR,
    TimeRange,
    as_utc,
    truncate_to_hour,
    add_duration,
    to_time_bucket,
)

SETTLING_TIME = HOUR
REPORT_HOURS = 6
# Default as-of time for reports. It is fixed to keep reruns reproducible.
DEFAULT_AS_OF = datetime(2024, 1, 15, 12, 34, 56, tzinfo=UTC)

# Bounds for clamping lookbacks that exceed the range supported by datetime.
_FIRST_DAY = datetime.min.replace(tzinfo=UTC)
_LAST_DAY = datetime.max.replace(tzinfo=UTC)


def get_settled_period(as_of: datetime, hours: int = REPORT_HOURS) -> TimeRange:
    """Return the last ``hours`` settled hours, e.g. 05:00 to 11:00 for six at 12:34. Empty if ``hours`` < 1."""
    end = as_utc(as_of).replace(minute=0, second=0, microsecond=0) - SETTLING_TIME
    return TimeRange(end - min(max(hours, 0), (end - _FIRST_DAY) // HOUR) * HOUR, end)


def settled_period_end(as_of: Column) -> Column:
    """Return the end of :func:`get_settled_period` for a timestamp column."""
    return add_duration(truncate_to_hour(as_of), -SETTLING_TIME)


def get_covering_period(
    ranges: DataFrame, hours: Column | int = REPORT_HOURS
) -> TimeRange:
    """Return the shortest period covering the ``hours`` before every ``range_end``, clamped to datetime limits."""
    end_bucket = to_time_bucket("range_end", HOUR)
    bounds = (
        ranges.filter(lit(hours) > 0)
        .agg(F.min(end_bucket - hours), F.max(end_bucket))
        .first()
    )
    min_bucket, max_bucket = ((day - EPOCH) // HOUR for day in (_FIRST_DAY, _LAST_DAY))
    return TimeRange(
        *(
            EPOCH + min(max(bucket or 0, min_bucket), max_bucket) * HOUR
            for bucket in bounds
        )
    )


def period_labels(period: TimeRange) -> dict[str, Column]:
    """Format the period bounds as ``HH:mm`` report columns."""
    return {
        "time_start": lit(f"{period.start:%H:%M}"),
        "time_end": lit(f"{period.end:%H:%M}"),
    }
