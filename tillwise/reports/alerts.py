"""Alert summaries and activity feeds for the operations page."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    hour,
    lit,
    to_date,
    when,
)

from tillwise.functions import clock
from tillwise.operators.ordering import get_top_rows
from tillwise.operators.recency import resolve_as_of


@dataclass(frozen=True)
class SeverityThresholds:
    """Thresholds above which an alert has medium or high severity."""

    medium: float
    high: float

    def grade(self, value: Column) -> Column:
        """Classify an alert value as low, medium or high severity."""
        return (
            when(value > self.high, "high")
            .when(value > self.medium, "medium")
            .otherwise("low")
        )


SCORE_THRESHOLDS = SeverityThresholds(medium=20, high=50)
REVENUE_THRESHOLDS = SeverityThresholds(medium=100, high=1000)


def build_hourly_summary(
    alerts: DataFrame, thresholds: SeverityThresholds = SCORE_THRESHOLDS
) -> DataFrame:
    """Aggregate alerts by hour, store, type and severity."""
    return alerts.groupBy(
        to_date("alert_time").alias("alert_date"),
        hour("alert_time").alias("alert_hour"),
        "store_id",
        "alert_type",
        thresholds.grade(col("alert_value")).alias("severity"),
    ).agg(
        count("*").alias("alert_count"),
        avg("alert_value").alias("avg_alert_value"),
        F.max("alert_value").alias("max_alert_value"),
    )


def build_regional_summary(
    alerts: DataFrame,
    stores: DataFrame,
    thresholds: SeverityThresholds = REVENUE_THRESHOLDS,
) -> DataFrame:
    """Aggregate alerts by day, store, type and severity, adding region and city. Unknown stores are excluded."""
    latest_day = to_date(resolve_as_of(alerts, column="alert_time"))
    daily_summary = alerts.groupBy(
        to_date("alert_time").alias("alert_date"),
        "store_id",
        "alert_type",
        thresholds.grade(col("alert_value")).alias("severity"),
    ).agg(
        count("*").alias("alert_count"),
        avg("alert_value").alias("avg_value"),
        F.max("alert_value").alias("max_value"),
        count_if(col("alert_value") > thresholds.high).alias("high_value_count"),
    )
    return daily_summary.join(stores, "store_id").select(
        *("alert_date", "store_id", "region", "city", "alert_type", "severity"),
        *("alert_count", "avg_value", "max_value", "high_value_count"),
        (col("alert_date") == latest_day).alias("is_latest_day"),
    )


def build_activity_feeds(
    alerts: DataFrame, monitoring_events: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the latest alert, the latest 50 monitoring events and the latest 20 report requests, with local times."""
    report_requests = requests.filter(col("endpoint").startswith("/report/"))
    feeds = [
        _build_feed("alerts", alerts.select("alert_id", "alert_time", "alert_type"), 1),
        _build_feed(
            "monitoring",
            monitoring_events.select("monitor_id", "event_time", "event_type"),
            50,
        ),
        _build_feed(
            "access", report_requests.select("request_id", "received_at", "outcome"), 20
        ),
    ]
    return reduce(DataFrame.unionByName, feeds)


def _build_feed(name: str, entries: DataFrame, limit: int) -> DataFrame:
    timestamped = entries.toDF("row_id", "happened_at", "label").dropna(
        subset="happened_at"
    )
    return get_top_rows(
        timestamped, [desc("happened_at"), desc("row_id")], limit
    ).select(
        lit(name).alias("feed"),
        "list_position",
        "row_id",
        "happened_at",
        clock.format_local_time("happened_at").alias("local_time"),
        "label",
    )
