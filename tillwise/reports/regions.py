"""Regional reports.

The store dimension grows with the chain, so it has no broadcast hint: Spark broadcasts it while it is
small enough and otherwise uses a shuffle join. Where the measures allow, facts are pre-aggregated per
store before the join, which also reduces skew from high-volume stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    hour,
    lead,
    row_number,
    to_date,
    try_divide,
    when,
)

from tillwise.functions.arithmetic import round_to_cents, coalesce_zero, relative_change
from tillwise.operators.recency import resolve_as_of

# Days with revenue at or below this threshold are treated as incomplete loads rather than trading days.
TRADING_DAY_REVENUE_THRESHOLD = 100

ALERT_SEVERITY_THRESHOLDS = (100, 500, 1000)


def with_store_details(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Enrich transactions with store name, location and type, dropping those with no matching store."""
    return transactions.join(stores, "store_id").select(
        "txn_id",
        "event_time",
        to_date("event_time").alias("sale_date"),
        hour("event_time").alias("sale_hour"),
        *("store_id", "store_name", "region", "city", "province", "store_type"),
        *(
            "product_id",
            "category",
            "units_sold",
            "unit_price",
            "revenue",
            "temperature",
            "weather",
            "holiday",
        ),
    )


def summarize_daily_sales(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate daily sales metrics per region and city."""
    return (
        transactions.join(stores, "store_id")
        .groupBy(
            "region",
            "city",
            to_date("event_time").alias("sale_date"),
            "product_id",
            "category",
        )
        .agg(
            count("*").alias("orders"),
            F.sum("units_sold").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum("temperature").alias("degrees"),
            count("temperature").alias("readings"),
        )
        .groupBy("region", "city", "sale_date")
        .agg(
            F.sum("orders").alias("total_transactions"),
            F.sum("units").alias("total_units"),
            round_to_cents(F.sum("revenue")).alias("total_revenue"),
            (F.sum("revenue") / F.sum("orders")).alias("avg_order_value"),
            count_distinct("product_id").alias("unique_products"),
            count_distinct("category").alias("unique_categories"),
            try_divide(F.sum("degrees"), F.sum("readings")).alias("avg_temperature"),
        )
    )


def summarize_product_sales(
    transactions: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate daily sales per catalog product, region and city."""
    daily_sales = (
        transactions.join(stores, "store_id")
        .groupBy(
            "product_id", "region", "city", to_date("event_time").alias("sale_date")
        )
        .agg(
            count("*").alias("transactions"),
            F.sum("units_sold").alias("units_sold"),
            round_to_cents(F.sum("revenue")).alias("revenue"),
            avg("unit_price").alias("avg_price"),
        )
    )
    return products.select("product_id", "product_name", "category", "base_price").join(
        daily_sales, "product_id"
    )


def compute_daily_growth(
    transactions: DataFrame,
    stores: DataFrame,
    revenue_threshold: float = TRADING_DAY_REVENUE_THRESHOLD,
) -> DataFrame:
    """Compute revenue growth between consecutive trading days, per region and overall, in a single scan."""
    store_sales = transactions.groupBy(
        "store_id", to_date("event_time").alias("sale_date")
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units_sold").alias("units"),
        count("*").alias("orders"),
    )
    daily_sales = (
        store_sales.join(stores, "store_id", "left")
        .groupingSets([["region", "sale_date"], ["sale_date"]], "region", "sale_date")
        .agg(
            when(grouping("region") == 0, "region").otherwise("overall").alias("scope"),
            round_to_cents(F.sum("revenue")).alias("daily_revenue"),
            F.sum("units").alias("daily_quantity"),
            F.sum("orders").alias("daily_orders"),
        )
        .filter((col("scope") == "overall") | col("region").isNotNull())
        .filter(col("daily_revenue") > revenue_threshold)
    )
    date_desc_window = Window.partitionBy("scope", "region").orderBy(desc("sale_date"))
    previous_revenue = lead("daily_revenue").over(date_desc_window)
    return daily_sales.select(
        *(
            "scope",
            "region",
            "sale_date",
            "daily_revenue",
            "daily_quantity",
            "daily_orders",
        ),
        lead("sale_date").over(date_desc_window).alias("prev_date"),
        previous_revenue.alias("prev_revenue"),
        (relative_change(col("daily_revenue"), previous_revenue) * 100).alias(
            "dod_growth_pct"
        ),
        row_number().over(date_desc_window).alias("date_rank"),
    )


def build_scorecard(
    stores: DataFrame, transactions: DataFrame, alerts: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Combine store, sales, alert and forecast metrics into one row per region.

    Each fact table is pre-aggregated to one row per store to avoid join fan-out.
    """
    latest_alert_day = to_date(resolve_as_of(alerts, column="alert_time"))
    severity_conditions = {
        f"alerts_over_{threshold}": col("alert_value") > threshold
        for threshold in ALERT_SEVERITY_THRESHOLDS
    }
    alert_conditions = {
        **severity_conditions,
        "alerts_latest_day": to_date("alert_time") == latest_alert_day,
    }

    store_sales = transactions.groupBy("store_id").agg(
        count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    store_alerts = alerts.groupBy("store_id").agg(
        count("*").alias("alerts"),
        F.sum("alert_value").alias("alert_total"),
        *(
            count_if(condition).alias(name)
            for name, condition in alert_conditions.items()
        ),
    )
    store_forecasts = forecasts.groupBy("store_id").agg(
        count("*").alias("forecasts"),
        count("predicted_revenue").alias("predictions"),
        F.sum("predicted_revenue").alias("predicted"),
    )
    predicted_total = F.sum("predicted").cast("double")
    return (
        stores.join(store_sales, "store_id", "left")
        .join(store_alerts, "store_id", "left")
        .join(store_forecasts, "store_id", "left")
        .groupBy("region")
        .agg(
            count("*").alias("store_count"),
            coalesce_zero(F.sum("orders")).alias("order_total"),
            coalesce_zero(F.sum("revenue")).alias("revenue_total"),
            coalesce_zero(F.sum("alerts")).alias("alert_count"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in alert_conditions),
            try_divide(F.sum("alert_total"), F.sum("alerts")).alias("avg_alert_value"),
            coalesce_zero(F.sum("forecasts")).alias("forecast_count"),
            coalesce_zero(predicted_total).alias("predicted_revenue"),
            try_divide(predicted_total, F.sum("predictions")).alias(
                "avg_predicted_revenue"
            ),
        )
    )
