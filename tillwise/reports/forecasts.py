"""Forecast versus actual sales reports. Forecasts with a null join key match no sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    hour,
    map_from_entries,
    struct,
    timestamp_add,
    to_date,
    try_divide,
    try_element_at,
    when,
)

from tillwise.functions import clock, errors
from tillwise.functions.arithmetic import round_to_cents, coalesce_zero
from tillwise.operators.joins import look_up
from tillwise.operators.recency import AsOf, resolve_as_of, get_time_bounds


def forecast_time() -> Column:
    """Return the forecast's target timestamp, defaulting to midnight when the hour is null."""
    return timestamp_add(
        "HOUR", coalesce_zero("forecast_hour"), col("forecast_date").cast("timestamp")
    )


def compare_to_actuals(forecasts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join each forecast to the actual sales for its date, hour, store and category."""
    join_keys = ["forecast_date", "forecast_hour", "store_id", "category"]
    actuals = (
        _filter_to_forecast_dates(transactions, forecasts)
        .groupBy(*join_keys)
        .agg(*_sales_aggregates())
    )
    actual_revenue = round_to_cents(coalesce_zero("revenue"))
    return look_up(forecasts, actuals, join_keys).select(
        "forecast_id",
        "forecast_date",
        "forecast_hour",
        forecast_time().alias("forecast_datetime"),
        *("store_id", "category", "predicted_quantity", "predicted_revenue"),
        *("confidence_lower", "confidence_upper"),
        coalesce_zero("units_sold").alias("actual_quantity"),
        actual_revenue.alias("actual_revenue"),
        round_to_cents(F.abs(col("predicted_revenue") - actual_revenue)).alias(
            "forecast_error"
        ),
        "model_version",
    )


def compute_product_accuracy(
    forecasts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each forecast's error, accuracy score and confidence interval coverage against its product's sales."""
    day_keys = ["forecast_date", "store_id", "product_id"]
    daily_actuals = (
        _filter_to_forecast_dates(transactions, forecasts)
        .groupBy(*day_keys, "forecast_hour")
        .agg(*_sales_aggregates())
        # Filter early with a semi join, since most products have no forecast on a given day.
        .join(forecasts.select(*day_keys).distinct(), day_keys, "semi")
        .groupBy(*day_keys)
        .agg(
            F.sum("revenue").alias("day_revenue"),
            map_from_entries(collect_list(struct("forecast_hour", "revenue"))).alias(
                "revenue_by_hour"
            ),
        )
    )
    actual = round_to_cents(
        coalesce_zero(try_element_at("revenue_by_hour", col("forecast_hour")))
    )
    error = round_to_cents(F.abs(col("predicted_revenue") - actual))
    is_within_interval = actual.between(
        col("confidence_lower"), col("confidence_upper")
    )
    return look_up(forecasts, daily_actuals, day_keys).select(
        *("forecast_id", "forecast_date", "forecast_hour", "store_id", "product_id"),
        *("predicted_revenue", "model_version"),
        actual.alias("actual_revenue"),
        round_to_cents(coalesce_zero("day_revenue")).alias("day_actual_revenue"),
        error.alias("absolute_error"),
        (try_divide(error, actual) * 100).alias("pct_error"),
        when(
            actual != 0, when(error >= actual, 0.0).otherwise(1 - error / actual)
        ).alias("accuracy_score"),
        when(is_within_interval, 1).otherwise(0).alias("within_confidence"),
    )


def by_region(
    forecasts: DataFrame, transactions: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compare daily predicted and actual revenue per store, category and model version, adding region and city."""
    join_keys = ["forecast_date", "store_id", "category"]
    actuals = (
        _filter_to_forecast_dates(transactions, forecasts)
        .groupBy(*join_keys)
        .agg(*_sales_aggregates())
    )
    return (
        forecasts.groupBy(*join_keys, "model_version")
        .agg(F.sum("predicted_revenue").cast("double").alias("predicted_revenue"))
        .join(actuals, join_keys, "left")
        .join(stores, "store_id")
        .select(
            *(
                "forecast_date",
                "store_id",
                "region",
                "city",
                "category",
                "model_version",
                "predicted_revenue",
            ),
            round_to_cents(coalesce_zero("revenue")).alias("actual_revenue"),
        )
    )


def summarize_by_store(forecasts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarize forecast magnitude and error per store to help detect incorrectly scaled forecasts."""
    predicted = col("predicted_revenue").cast("double")
    return (
        compare_to_actuals(forecasts, transactions)
        .groupBy("store_id")
        .agg(
            count("*").alias("forecast_count"),
            avg(predicted).alias("avg_predicted_revenue"),
            avg("actual_revenue").alias("avg_actual_revenue"),
            avg("forecast_error").alias("mae"),
        )
    )


def compute_error_metrics(
    forecasts: DataFrame, transactions: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Compute error metrics per model version for forecasts with a target time at or before ``as_of``."""
    past_forecasts = forecasts.dropna(subset="predicted_revenue").filter(
        forecast_time() <= resolve_as_of(transactions, as_of)
    )
    actual = col("actual_revenue")
    predicted = col("predicted_revenue")
    return (
        compare_to_actuals(past_forecasts, transactions)
        .groupBy("model_version")
        .agg(
            count("*").alias("n_samples"),
            *errors.regression_metrics(actual, predicted),
            errors.mape(actual, predicted, "nonzero").alias("mape_nonzero"),
            errors.mape(actual, predicted, "floor").alias("mape_floor"),
            errors.mape(actual, predicted, "positive").alias("mape_positive"),
            errors.mape(actual, predicted, "ratio").alias("mape_ratio"),
        )
    )


def _filter_to_forecast_dates(
    transactions: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Filter transactions to the forecast date range to avoid scanning years of sales for days of forecasts."""
    first_date, last_date = get_time_bounds(
        forecasts, col("forecast_date").cast("timestamp")
    )
    event_time = col("event_time")
    return transactions.filter(
        (event_time >= first_date) & (event_time < last_date + clock.DAY)
    ).withColumns(
        {"forecast_date": to_date(event_time), "forecast_hour": hour(event_time)}
    )


def _sales_aggregates() -> list[Column]:
    return [F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue")]
