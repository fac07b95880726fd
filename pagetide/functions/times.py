"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    date_from_unix_date,
    explode,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE_AND_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (as_utc(dt) - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return timestamp_micros(lit(to_micros(dt)))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide and round towards negative infinity. The result is exact over the full bigint range."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def to_time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the bucket index of ``timestamp``, counting buckets of size ``width`` from the epoch."""
    return floor_div(unix_micros(timestamp), width // MICROSECOND)


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return timestamp_micros(bucket.cast("bigint") * (width // MICROSECOND))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(HOUR // MICROSECOND)))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_time_bucket(timestamp, DAY).cast("int"))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + duration // MICROSECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return floor_div(micros_between(start, end), MILLISECOND // MICROSECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / (SECOND // MICROSECOND)


def explode_hours(hour: Column | str, start_offset: int, end_offset: int) -> Column:
    """Explode ``hour`` into one timestamp per hourly offset from ``start_offset`` to ``end_offset``, inclusive."""
    return explode(
        array(
            *(
                add_duration(hour, offset * HOUR)
                for offset in range(start_offset, end_offset + 1)
            )
        )
    )


def format_hour(hour: Column | str) -> Column:
    """Format a UTC hour as ``HH:00``."""
    return format_string("%02d:00", pmod(to_time_bucket(hour, HOUR), lit(24)))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because a plain cast also accepts a bare year, and resolves a
    time-only string against the date on which the job runs.
    """
    with_offset = when(
        text.rlike(_DATE_AND_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"), text
    ).when(text.rlike(_DATE_AND_TIME + r"\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval ``[start, end)`` with both bounds normalized to UTC."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))
        if self.end < self.start:
            raise ValueError(
                f"a period cannot end ({self.end}) before it starts ({self.start})"
            )

    @property
    def is_whole_hours(self) -> bool:
        """Whether both bounds are aligned to UTC hour boundaries."""
        return not ((self.start - EPOCH) % HOUR or (self.end - EPOCH) % HOUR)

    @property
    def hour_slots(self) -> range:
        """The epoch-based indices of the hourly buckets that start within this range."""
        return range(-((EPOCH - self.start) // HOUR), -((EPOCH - self.end) // HOUR))

    def holds(self, column: str) -> Column:
        """Return a range predicate on a timestamp column that can be pushed down to the file scan."""
        return (col(column) >= timestamp_literal(self.start)) & (
            col(column) < timestamp_literal(self.end)
        )
