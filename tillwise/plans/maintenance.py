"""Retention and purge jobs. Each writes the retained rows to ``output`` without modifying its input.

If ``output`` is the input table, the job writes a new version of that table.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, date_sub, lit, to_date

from tillwise.operators.recency import AsOf, resolve_as_of
from tillwise.sources.outputs import OutputTable, partition_by_day, replace_table
from tillwise.sources.tables import MissingTableError

logger = logging.getLogger(__name__)

FORECAST_RETENTION_DAYS = 7
MONITORING_RETENTION_DAYS = 90
OUTLIER_REVENUE = 5.0
CHEAP_PRICE = 4.0


class PurgeResult(NamedTuple):
    """The retained rows as written, the deleted rows, and the deleted row count."""

    kept: DataFrame
    deleted: DataFrame
    rows_deleted: int


def purge_forecasts(
    forecasts: DataFrame, now: Column, output: str, days: int = FORECAST_RETENTION_DAYS
) -> PurgeResult:
    """Delete forecasts dated more than ``days`` before the date of ``now``."""
    return _purge(
        forecasts, col("forecast_date") < date_sub(to_date(now), days), output
    )


def purge_monitoring_events(
    events: DataFrame,
    output: str,
    days: int = MONITORING_RETENTION_DAYS,
    as_of: AsOf = None,
) -> DataFrame:
    """Delete events older than ``days`` and return a one-row summary. Events with a null timestamp are retained."""
    cutoff = resolve_as_of(events, as_of) - timedelta(days=days)
    result = _purge(events, col("event_time") < cutoff, output)
    return result.kept.agg(
        lit(result.rows_deleted).cast("bigint").alias("rows_deleted"),
        count("*").alias("rows_kept"),
        cutoff.alias("cutoff_date"),
    )


def purge_outliers(
    transactions: DataFrame,
    products: DataFrame,
    output: str,
    min_revenue: float = OUTLIER_REVENUE,
    max_base_price: float = CHEAP_PRICE,
    partitioned_by_day: bool = False,
) -> PurgeResult:
    """Delete single-unit sales of at least ``min_revenue`` for products unlisted or priced up to ``max_base_price``.

    Set ``partitioned_by_day`` to skip the shuffle when the source table is already partitioned by day.
    """
    expensive_products = products.filter(col("base_price") > max_base_price).select(
        "product_id", lit(True).alias("is_dear")
    )
    is_outlier = (
        (col("units_sold") == 1)
        & (col("revenue") >= min_revenue)
        & col("is_dear").isNull()
    )
    joined = transactions.join(expensive_products, "product_id", "left")
    return _purge(
        joined,
        is_outlier,
        output,
        transactions.columns,
        partition_by_day("event_time"),
        partitioned_by_day,
    )


def matches_store_pattern(store_pattern: str) -> Column:
    """Return a null-safe SQL LIKE predicate on ``store_id``: ``_`` matches one character and ``%`` zero or more."""
    return col("store_id").like(store_pattern.replace("\\", "\\\\")).eqNullSafe(True)


def reload_stores(
    table: OutputTable, store_pattern: str, replacement: DataFrame
) -> DataFrame:
    """Overwrite the rows of stores matching ``store_pattern`` with ``replacement`` and return the full table.

    The change is committed as a single version, so a failure leaves the table unchanged. A replacement containing
    other stores is rejected, because a rerun would duplicate their rows.
    """
    if not table.exists():
        raise MissingTableError(f"There is no table at {table.path}")
    is_target_store = matches_store_pattern(store_pattern)
    if unmatched_row := replacement.filter(~is_target_store).select("store_id").first():
        raise ValueError(
            f"The delivery holds store {unmatched_row.store_id!r}, which does not fit {store_pattern!r}."
        )
    return table.replace(table.read().filter(~is_target_store).unionByName(replacement))


def _purge(
    df: DataFrame,
    delete_condition: Column,
    output: str,
    columns: list[str] | None = None,
    partition_by: Mapping[str, Column] | None = None,
    already_partitioned: bool = False,
) -> PurgeResult:
    columns = columns or df.columns
    deleted = df.filter(delete_condition).select(*columns)
    retained = df.filter(~delete_condition.eqNullSafe(True)).select(*columns)
    result = PurgeResult(
        replace_table(retained, output, partition_by, already_partitioned),
        deleted,
        deleted.count(),
    )
    logger.info("Left %d rows out of %s", result.rows_deleted, output)
    return result
