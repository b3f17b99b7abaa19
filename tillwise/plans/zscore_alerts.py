"""Detect revenue spikes and dips in five-minute windows using z-scores against each store's rolling baseline."""

from __future__ import annotations

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, try_divide, when

from tillwise.functions import clock
from tillwise.functions.arithmetic import round_to_cents
from tillwise.operators.ordering import with_new_ids
from tillwise.operators.recency import AsOf, recent, resolve_as_of
from tillwise.sources import schemas
from tillwise.sources.outputs import OutputTable
from tillwise.sources.tables import Tables

logger = logging.getLogger(__name__)

LOOKBACK_HOURS = 24
Z_THRESHOLD = 2.5
BASELINE_WINDOWS = 12


class InsertResult(NamedTuple):
    """The alerts inserted by a run and their count."""

    alerts: DataFrame
    inserted: int


def find_alerts(
    transactions: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
    threshold: float = Z_THRESHOLD,
    as_of: AsOf = None,
) -> DataFrame:
    """Return alerts for recent windows whose absolute revenue z-score is at least ``threshold``."""
    now = resolve_as_of(transactions, as_of)
    lookback = timedelta(hours=lookback_hours)
    window_end = (
        clock.window_start("event_time", clock.FIVE_MINUTES) + clock.FIVE_MINUTES
    )
    window_totals = (
        recent(transactions, lookback + clock.FIVE_MINUTES, now)
        .filter(window_end >= now - lookback)
        .groupBy(window_end.alias("alert_time"), "store_id")
        .agg(round_to_cents(F.sum("revenue")).alias("revenue"))
    )
    # Partition size is bounded: each store has at most twelve rows per hour, regardless of sales volume.
    baseline = (
        Window.partitionBy("store_id")
        .orderBy("alert_time")
        .rowsBetween(-BASELINE_WINDOWS, -1)
    )
    revenue = col("revenue")
    has_variance = F.min(revenue).over(baseline) < F.max(revenue).over(baseline)
    z_score = try_divide(
        revenue - avg(revenue).over(baseline), stddev_samp(revenue).over(baseline)
    )
    return (
        window_totals.withColumn("z", when(has_variance, z_score))
        .filter(F.round(F.abs("z"), 6) >= threshold)
        .select(
            "alert_time",
            "store_id",
            when(col("z") > 0, "spike").otherwise("dip").alias("alert_type"),
            F.abs("z").alias("alert_value"),
        )
    )


def insert_alerts(
    tables: Tables,
    output: str,
    lookback_hours: int = LOOKBACK_HOURS,
    threshold: float = Z_THRESHOLD,
    as_of: AsOf = None,
) -> InsertResult:
    """Insert alerts not already in the table at ``output``, which is initialized from ``tables.alerts``."""
    lookback = timedelta(hours=lookback_hours)
    transactions = tables.with_recent_sales(
        lookback + clock.FIVE_MINUTES, as_of
    ).transactions
    source_alerts = tables.alerts
    table = OutputTable(tables.spark, output, schemas.SALES_ALERTS).start_as_copy_of(
        source_alerts
    )
    existing_alerts = table.settled()
    now = resolve_as_of(transactions, as_of)
    join_keys = ["alert_time", "store_id", "alert_type"]
    existing_keys = (
        recent(existing_alerts, lookback, now, "alert_time")
        .select(*join_keys)
        .distinct()
    )
    new_alerts = find_alerts(transactions, lookback_hours, threshold, now).join(
        existing_keys, join_keys, "anti"
    )
    inserted = table.append_next(with_new_ids(new_alerts, "alert_id", existing_alerts))
    result = InsertResult(inserted, inserted.count())
    logger.info("Inserted %d alerts into %s", result.inserted, output)
    return result
