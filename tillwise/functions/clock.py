"""Timestamp literals, tumbling windows, and timestamp parsing and formatting."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# UTC offset for times entered by or displayed to the chain's staff.
LOCAL_OFFSET = "+07:00"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"\.\d{1,6}"
_OFFSET_PATTERN = r"[+-]\d\d:\d\d"


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, Spark's timestamp precision."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime | date | Column) -> Column:
    """Convert a date or datetime to a timestamp column. Dates map to midnight and naive datetimes are treated as UTC."""
    if isinstance(timestamp, Column):
        return timestamp
    if not isinstance(timestamp, datetime):
        timestamp = datetime.combine(timestamp, time())
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit(to_microseconds(timestamp - _EPOCH)))


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window ``[start, start + duration)`` containing ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(duration)))
    )


def parse_time(text: Column, default_offset: str | None = None) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with optional fractional seconds and offset; return null for any other format.

    Timestamps without an offset use ``default_offset`` if given, otherwise UTC.
    """
    is_valid_format = text.rlike(
        rf"{_DATETIME_PATTERN}({_FRACTION_PATTERN})?(Z|{_OFFSET_PATTERN})?\z"
    )
    if default_offset:
        text = when(text.rlike(rf"(Z|{_OFFSET_PATTERN})\z"), text).otherwise(
            concat(text, lit(default_offset))
        )
    return when(is_valid_format, text.try_cast("timestamp"))


def parse_sender_time(text: Column) -> Column:
    """Parse the three timestamp formats that POS terminals may send: ``...Z``, ``....123Z`` and ``...+07:00``."""
    return when(
        text.rlike(rf"{_DATETIME_PATTERN}(Z|{_FRACTION_PATTERN}Z|{_OFFSET_PATTERN})\z"),
        text.try_cast("timestamp"),
    )


def lag_seconds(event_time: Column | str, arrival_time: Column | str) -> Column:
    """Return arrival time minus event time, each truncated to seconds. Negative if the sender's clock is ahead."""
    return unix_seconds(arrival_time) - unix_seconds(event_time)


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5


def format_local_time(timestamp: Column | str) -> Column:
    """Format a timestamp in the chain's local time zone, with second precision."""
    return date_format(
        from_utc_timestamp(timestamp, LOCAL_OFFSET), "yyyy-MM-dd HH:mm:ss"
    )
