"""Readiness KPIs that operators use to validate the dashboard, and the dashboard's live feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit

from tillwise.functions import clock
from tillwise.functions.arithmetic import round_to_cents, coalesce_zero
from tillwise.operators.recency import AsOf, recent, resolve_as_of
from tillwise.reports.forecasts import forecast_time, compare_to_actuals

# The longest lookback period of any readiness KPI.
FORECAST_PERIOD = 2 * clock.DAY


def compute_readiness_kpis(
    transactions: DataFrame, alerts: DataFrame, forecasts: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Return the last hour's sales, last day's top stores and alerts, and two days of forecast error in one schema."""
    now = resolve_as_of(transactions, as_of)
    all_label = lit("all").alias("item")
    sales_aggregates = _kpi_aggregates(
        "revenue",
        "event_time",
        coalesce_zero(F.sum("units_sold")),
        coalesce_zero(avg("unit_price")),
    )

    snapshot = recent(transactions, clock.HOUR, now).agg(all_label, *sales_aggregates)
    store_sales = (
        recent(transactions, clock.DAY, now)
        .groupBy(col("store_id").alias("item"))
        .agg(*sales_aggregates)
    )
    top_stores = store_sales.orderBy(round_to_cents("total").desc(), "item").limit(5)
    alerts_by_type = recent(alerts, clock.DAY, now, "alert_time").groupBy(
        col("alert_type").alias("item")
    )
    forecast_errors = compare_to_actuals(
        forecasts.filter(forecast_time() >= now - FORECAST_PERIOD), transactions
    )
    return (
        _with_kpi_name("snapshot", snapshot)
        .union(_with_kpi_name("top_stores", top_stores))
        .union(
            _with_kpi_name(
                "alerts",
                alerts_by_type.agg(*_kpi_aggregates("alert_value", "alert_time")),
            )
        )
        .union(
            _with_kpi_name(
                "forecast",
                forecast_errors.agg(
                    all_label, *_kpi_aggregates("forecast_error", "forecast_datetime")
                ),
            )
        )
    )


def summarize_signals(
    correlation: DataFrame, period: timedelta = clock.DAY, as_of: AsOf = None
) -> DataFrame:
    """Summarize the count, average conditions and revenue of each weather and market signal in the lookback period."""
    return (
        recent(correlation, period, as_of, "window_end")
        .groupBy("correlation_signal")
        .agg(
            count("*").alias("signal_count"),
            coalesce_zero(avg("avg_temperature")).alias("avg_temperature"),
            coalesce_zero(avg("avg_stock_price")).alias("avg_stock_price"),
            coalesce_zero(avg("total_revenue")).alias("avg_revenue"),
            F.sum("total_revenue").alias("total_revenue"),
            F.min("window_end").alias("first_window"),
            F.max("window_end").alias("last_window"),
        )
    )


def get_recent_best_sellers(
    transactions: DataFrame,
    period: timedelta = clock.FIVE_MINUTES,
    limit: int = 100,
    as_of: AsOf = None,
) -> DataFrame:
    """Return the top store and product combinations by revenue in the lookback period."""
    now = resolve_as_of(transactions, as_of)
    return (
        recent(transactions, period, now)
        .groupBy("store_id", "category", "product_id")
        .agg(
            count("*").alias("transaction_count"),
            round_to_cents(F.sum("revenue")).alias("total_revenue"),
            F.sum("units_sold").alias("total_units"),
            avg("unit_price").alias("avg_price"),
            avg("temperature").alias("avg_temperature"),
        )
        .orderBy(desc("total_revenue"), "store_id", "product_id", "category")
        .limit(limit)
        .select(now.alias("pushed_at"), "*")
    )


def _kpi_aggregates(
    measure_column: str,
    time_column: str,
    total_units: Column | None = None,
    avg_price: Column | None = None,
) -> list[Column]:
    return [
        count("*").alias("row_count"),
        coalesce_zero(F.sum(measure_column)).alias("total"),
        coalesce_zero(avg(measure_column)).alias("average"),
        coalesce_zero(F.max(measure_column)).alias("maximum"),
        lit(total_units).cast("bigint").alias("total_units"),
        lit(avg_price).cast("double").alias("avg_unit_price"),
        F.min(time_column).alias("first_time"),
        F.max(time_column).alias("last_time"),
    ]


def _with_kpi_name(kpi: str, df: DataFrame) -> DataFrame:
    return df.select(lit(kpi).alias("kpi"), "*")
