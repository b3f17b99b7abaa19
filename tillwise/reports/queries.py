"""Report entry points that read their input tables from a folder.

``as_of`` is the reference timestamp. It defaults to the latest timestamp in the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwise.functions import clock
from tillwise.gold.sales import aggregate_hourly_totals
from tillwise.operators.recency import filter_date_range, resolve_as_of, get_time_bounds
from tillwise.operators.sampling import sample_exact
from tillwise.reports import (
    alerts,
    calendar,
    customers,
    dashboard,
    forecasts,
    ingestion,
    promotions,
    regions,
    sales,
    selections,
)
from tillwise.sources.tables import Tables


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall transaction count, units sold and revenue statistics."""
    return sales.compute_sales_totals(Tables(spark, folder).transactions)


def sales_key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall sales volume, average order value, store and product counts, and date range."""
    return sales.compute_key_metrics(Tables(spark, folder).transactions)


def sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction count, units and revenue per store."""
    return sales.aggregate_sales_by(Tables(spark, folder).transactions, "store_id")


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction count, units and revenue per category."""
    return sales.aggregate_sales_by(Tables(spark, folder).transactions, "category")


def daily_sales_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales volume with hour, store and product coverage."""
    return sales.compute_daily_coverage(Tables(spark, folder).transactions)


def product_performance_24h(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return volume, revenue and price range per product for the last 24 hours, to spot top sellers and mispricing."""
    return _run_recent_report(
        sales.product_performance, Tables(spark, folder), clock.DAY, as_of
    )


def store_comparison_hourly(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return hourly sales per store for the last seven days, to compare stores at the same time of day."""
    return _run_recent_report(
        sales.store_comparison, Tables(spark, folder), clock.WEEK, as_of
    )


def weather_impact_7d(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return sales by weather, temperature band, store and category for the last seven days."""
    return _run_recent_report(
        sales.weather_impact, Tables(spark, folder), clock.WEEK, as_of
    )


def sales_trend_5m(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return three days of five-minute totals per store and category for the dashboard's trend lines."""
    return _run_recent_report(
        sales.sales_trend, Tables(spark, folder), sales.TREND_PERIOD, as_of
    )


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue per store and category, with growth over the previous day with sales."""
    return sales.compute_daily_trend(Tables(spark, folder).transactions)


def surge_hours(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest day's hourly revenue, flagging hours over two standard deviations above that day's mean."""
    return sales.detect_surges(
        Tables(spark, folder).with_recent_sales(timedelta(), as_of).transactions,
        as_of=as_of,
    )


def hot_holiday_revenue(
    spark: SparkSession,
    folder: str,
    first_date: date = date(2026, 1, 1),
    last_date: date = date(2026, 3, 31),
) -> DataFrame:
    """Return revenue per store and category on holidays above 30 degrees Celsius in the given date range."""
    return sales.summarize_hot_holiday_sales(
        Tables(spark, folder).with_sales_since(lit(first_date)).transactions,
        first_date,
        last_date,
    )


def latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1000 most recent transactions for the live dashboard."""
    return sales.get_latest_transactions(Tables(spark, folder).transactions)


def largest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 transactions by revenue, to help explain revenue peaks."""
    return sales.get_largest_transactions(Tables(spark, folder).transactions)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue, with their names."""
    tables = Tables(spark, folder)
    return sales.get_top_products(tables.transactions, tables.products)


def sales_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall sales metrics and ranked breakdowns by store, product, category, weather, date and hour."""
    return sales.compute_breakdowns(Tables(spark, folder).transactions)


def random_transaction_sample(
    spark: SparkSession, folder: str, size: int = 10_000, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample of transactions for quick model checks."""
    transactions = Tables(spark, folder).transactions.select(
        "txn_id", "event_time", "store_id", "product_id", "revenue"
    )
    return sample_exact(transactions, "txn_id", size, seed)


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich transactions with store name, location and type for regional reporting."""
    tables = Tables(spark, folder)
    return regions.with_store_details(tables.transactions, tables.stores)


def regional_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily volume, revenue, product and category counts, and average temperature per region and city."""
    tables = Tables(spark, folder)
    return regions.summarize_daily_sales(tables.transactions, tables.stores)


def product_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales per catalog product, region and city."""
    tables = Tables(spark, folder)
    return regions.summarize_product_sales(
        tables.transactions, tables.products, tables.stores
    )


def day_over_day_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue growth between consecutive trading days, per region and overall."""
    tables = Tables(spark, folder)
    return regions.compute_daily_growth(tables.transactions, tables.stores)


def regional_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return store, sales, alert and forecast metrics per region."""
    tables = Tables(spark, folder)
    return regions.build_scorecard(
        tables.stores, tables.transactions, tables.alerts, tables.forecasts
    )


def ingest_health_5m(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return ingestion throughput, latency and health in five-minute buckets for the last 24 hours."""
    return _run_recent_report(
        ingestion.health_buckets, Tables(spark, folder), clock.DAY, as_of
    )


def ingest_performance_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly event rate, latency and the share of events that arrived within five seconds."""
    return ingestion.compute_hourly_performance(Tables(spark, folder).transactions)


def throughput_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily volume, peak rate and worst service level for capacity planning."""
    return ingestion.compute_daily_throughput(Tables(spark, folder).transactions)


def ingest_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact range, mean, median and 95th percentile of ingestion lag."""
    return ingestion.compute_exact_lag_percentiles(Tables(spark, folder).transactions)


def ingest_lag_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ingestion lag percentiles per store using sketches, for tables too large to sort."""
    return ingestion.compute_approximate_lag_percentiles(
        Tables(spark, folder).transactions
    )


def ingest_latency_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return latency percentiles by arrival rate, to show the load at which ingestion falls behind."""
    return ingestion.summarize_latency_by_load(Tables(spark, folder).transactions)


def etl_health_score(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return a combined data freshness and coverage score from 0 to 100 for each region."""
    tables = Tables(spark, folder)
    return ingestion.compute_health_scores(
        tables.transactions, tables.stores, as_of=as_of
    )


def component_health(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Check whether each component's last write is within a day of the latest write by any component."""
    tables = Tables(spark, folder)
    timestamp_columns = {
        "sales_events": "enqueued_time",
        "weather_events": "enqueued_time",
        "stock_events": "enqueued_time",
        "sales_transactions": "event_time",
        "sales_forecasts": "created_at",
        "monitoring_events": "event_time",
        "api_requests": "received_at",
    }
    heartbeats = {
        name: tables.read_or_empty(name).select(column)
        for name, column in timestamp_columns.items()
    }
    return ingestion.check_component_health(heartbeats, clock.DAY, as_of)


def alert_summary_hourly(
    spark: SparkSession,
    folder: str,
    thresholds: alerts.SeverityThresholds = alerts.SCORE_THRESHOLDS,
) -> DataFrame:
    """Return alert counts per hour, store, type and severity for the alert timeline."""
    return alerts.build_hourly_summary(Tables(spark, folder).alerts, thresholds)


def alert_summary_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily alert counts per store and region, using the revenue severity thresholds."""
    tables = Tables(spark, folder)
    return alerts.build_regional_summary(tables.alerts, tables.stores)


def recent_activity_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest alert, monitoring events and report requests in local time for the operations page."""
    tables = Tables(spark, folder)
    return alerts.build_activity_feeds(
        tables.alerts, tables.monitoring_events, tables.requests
    )


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each forecast with actual sales for the same store, category and hour."""
    tables = _filter_sales_since_first_forecast(Tables(spark, folder))
    return forecasts.compare_to_actuals(tables.forecasts, tables.transactions)


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forecast's error, accuracy score and prediction interval coverage against actual product sales."""
    tables = _filter_sales_since_first_forecast(Tables(spark, folder))
    return forecasts.compute_product_accuracy(tables.forecasts, tables.transactions)


def forecast_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily forecast totals with actual revenue, including each store's region."""
    tables = _filter_sales_since_first_forecast(Tables(spark, folder))
    return forecasts.by_region(tables.forecasts, tables.transactions, tables.stores)


def forecast_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean predicted value, actual value and forecast error per store."""
    tables = _filter_sales_since_first_forecast(Tables(spark, folder))
    return forecasts.summarize_by_store(tables.forecasts, tables.transactions)


def forecast_error_metrics(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return error metrics for forecasts due by ``as_of``, to compare deployed model versions."""
    tables = _filter_sales_since_first_forecast(Tables(spark, folder))
    return forecasts.compute_error_metrics(
        tables.forecasts, tables.transactions, as_of=as_of
    )


def sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the first sale date to the last."""
    return calendar.build_calendar_dimension(
        spark, *get_time_bounds(Tables(spark, folder).transactions, "event_time")
    )


def revenue_time_intelligence(
    spark: SparkSession, folder: str, filters: dashboard.Filters = dashboard.Filters()
) -> DataFrame:
    """Return period-to-date revenue, rolling revenue and growth per calendar day for the given filters."""
    tables = Tables(spark, folder)
    sales_history = replace(filters, first_date=None, last_date=None).apply(
        tables.transactions, tables.stores
    )
    return filter_date_range(
        calendar.compute_revenue_trends(sales_history),
        filters.first_date,
        filters.last_date,
        "calendar_date",
    )


def top_customers(
    spark: SparkSession, folder: str, filters: dashboard.Filters = dashboard.Filters()
) -> DataFrame:
    """Return customers in the top five or the top five percent by spend for the given filters."""
    tables = Tables(spark, folder)
    return customers.find_top_spenders(
        filters.apply(tables.transactions, tables.stores)
    )


def dashboard_filtered_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute revenue measures and top customers for every region, category and period filter combination."""
    tables = Tables(spark, folder)
    return selections.build_overview_cube(tables.transactions, tables.stores)


def filtered_overview(
    spark: SparkSession, folder: str, filters: dashboard.Filters = dashboard.Filters()
) -> DataFrame:
    """Return period-to-date revenue, rolling revenue and top customers for the given filters."""
    tables = Tables(spark, folder)
    return selections.build_overview(tables.transactions, tables.stores, filters)


def dashboard_filter_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute product, similarity bin, alert and grant totals for every region, category and period combination."""
    return selections.build_related_totals_cube(Tables(spark, folder))


def filtered_rows(
    spark: SparkSession,
    folder: str,
    table: str,
    filters: dashboard.Filters = dashboard.Filters(),
) -> DataFrame:
    """Return the filtered rows of ``table``, which must be products, similarity_bins, alerts or grants."""
    return selections.propagate_filters(Tables(spark, folder), filters)._asdict()[table]


def dashboard_measures(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Precompute the core dashboard measures for every region and category filter combination."""
    tables = Tables(spark, folder)
    return dashboard.compute_measures_cube(tables.transactions, tables.stores, as_of)


def filtered_measures(
    spark: SparkSession,
    folder: str,
    filters: dashboard.Filters = dashboard.Filters(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the core dashboard measures for the given region, category and date filters."""
    tables = Tables(spark, folder)
    return dashboard.compute_measures(
        tables.transactions, tables.stores, filters, as_of
    )


def dashboard_cards(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return formatted revenue, trend, discount, holiday and throughput cards per region."""
    tables = Tables(spark, folder)
    transactions = tables.transactions
    return dashboard.build_cards(
        aggregate_hourly_totals(transactions, tables.stores),
        resolve_as_of(transactions, as_of),
    )


def promotion_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each transaction with its applicable promotions, discount and expected lift."""
    return promotions.tag_promotions(Tables(spark, folder).transactions)


def demand_multipliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time-of-day, weekend and weather demand multipliers for each transaction."""
    return promotions.compute_demand_factors(Tables(spark, folder).transactions)


def _run_recent_report(
    report_fn: Callable[..., DataFrame],
    tables: Tables,
    period: timedelta,
    as_of: datetime | None,
) -> DataFrame:
    return report_fn(
        tables.with_recent_sales(period, as_of).transactions, period, as_of
    )


def _filter_sales_since_first_forecast(tables: Tables) -> Tables:
    return tables.with_sales_since(
        tables.forecasts.select(F.min("forecast_date")).scalar()
    )
