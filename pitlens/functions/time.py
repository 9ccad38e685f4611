"""Event-time arithmetic that is independent of the session time zone."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def from_epoch_micros(epoch_us: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_us)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def time_bucket_index(epoch_us: Column, step: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``step`` that contains ``epoch_us``."""
    return call_function("div", floor_to(epoch_us, step), lit(to_micros(step)))


def floor_to(epoch_us: Column, step: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of ``step``."""
    return epoch_us - pmod(epoch_us, lit(to_micros(step)))


def event_time() -> Column:
    """Return the event time as a timestamp."""
    return timestamp_micros("event_us")


def event_second() -> Column:
    """Return the event time truncated to the second, the resolution of alert timestamps."""
    return timestamp_micros(floor_to(col("event_us"), SECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        time_bucket_index(unix_micros(timestamp), DAY).cast("int")
    )


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of timezone-aware datetimes; ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def widened(self, margin: timedelta) -> "TimeRange":
        """Return the range extended by ``margin`` on both sides."""
        return TimeRange(
            self.start and self.start - margin, self.end and self.end + margin
        )

    def touches(self, day: date) -> bool:
        """Check whether the range overlaps the given UTC date."""
        start_date = self.start.astimezone(UTC).date() if self.start else date.min
        end_date = self.end.astimezone(UTC).date() if self.end else date.max
        return start_date <= day <= end_date

    def contains(self, timestamp: Column) -> Column:
        return _between(timestamp, self.start, self.end)

    def contains_micros(self, epoch_us: Column) -> Column:
        """Like ``contains``, but on raw epoch microseconds to allow Parquet predicate pushdown."""
        start, end = (
            None if ts is None else to_micros(ts) for ts in (self.start, self.end)
        )
        return _between(epoch_us, start, end)


ALL_TIME = TimeRange()

# The range that datetime can represent. A faulty producer can send any 64-bit value as a timestamp.
FULL_DATETIME_RANGE = TimeRange(
    datetime.min.replace(tzinfo=UTC), datetime.max.replace(tzinfo=UTC)
)


def in_any_range(ranges: Iterable[TimeRange], timestamp: Column) -> Column:
    """Check whether any of the ranges contains the timestamp."""
    return reduce(
        operator.or_, (span.contains(timestamp) for span in ranges), lit(False)
    )


def _between(value: Column, low: object, high: object) -> Column:
    in_range = value.isNotNull()
    if low is not None:
        in_range &= value >= lit(low)
    if high is not None:
        in_range &= value <= lit(high)
    return in_range
