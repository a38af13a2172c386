"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc_datetime(timestamp: str | datetime) -> datetime:
    """Convert a timestamp such as ``2024-04-12 06:00:07`` to an aware datetime, assuming UTC if naive."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def to_epoch_micros(timestamp: str | datetime) -> int:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (to_utc_datetime(timestamp) - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime; the inverse of :func:`to_epoch_micros`."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(timestamp: str | datetime) -> Column:
    """Build a timestamp literal, assuming UTC if no time zone is given."""
    return timestamp_micros(lit(to_epoch_micros(timestamp)))


def time_bucket_index(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(time) / bucket_seconds)


def time_bucket_start(time: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the fixed-width bucket containing a timestamp."""
    return timestamp_seconds(time_bucket_index(time, bucket_seconds) * bucket_seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
