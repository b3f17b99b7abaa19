"""Time range filters anchored to an as-of timestamp, so reports are reproducible regardless of when they run."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillwise.functions import clock

AsOf = datetime | Column | None


def get_time_bounds(df: DataFrame, time_col: Column | str) -> tuple[Column, Column]:
    """Return the minimum and maximum of ``time_col`` as literals, which are null if ``df`` is empty.

    Collecting the values eagerly allows filters built from them to be pushed down to the Parquet scan.
    """
    bounds = df.select(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    min_time, max_time = (
        timestamp_micros(lit(bound).cast("bigint")) for bound in bounds
    )
    return min_time, max_time


def resolve_as_of(
    df: DataFrame, as_of: AsOf = None, column: str = "event_time"
) -> Column:
    """Return ``as_of`` as a timestamp column, defaulting to the latest timestamp in the data."""
    return (
        get_time_bounds(df, column)[1]
        if as_of is None
        else clock.timestamp_literal(as_of)
    )


def recent(
    df: DataFrame, lookback: timedelta, as_of: AsOf = None, column: str = "event_time"
) -> DataFrame:
    """Filter to rows at or after ``as_of - lookback``, with no upper bound."""
    return df.filter(col(column) >= resolve_as_of(df, as_of, column) - lookback)


def filter_date_range(
    df: DataFrame, start: date | None, end: date | None, column: str = "event_time"
) -> DataFrame:
    """Filter to UTC dates from ``start`` to ``end``, inclusive. Pass ``None`` to leave either side unbounded."""
    if start is not None:
        df = df.filter(col(column) >= clock.timestamp_literal(start))
    if end is not None:
        df = df.filter(col(column) < clock.timestamp_literal(end) + clock.DAY)
    return df
