"""The calendar dimension and revenue trends over calendar periods. All results have one row per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_format,
    date_sub,
    datediff,
    explode,
    format_string,
    lag,
    lead,
    month,
    posexplode,
    quarter,
    sequence,
    to_date,
    trunc,
    weekday,
    when,
    year,
)

from tillwise.functions import clock
from tillwise.functions.arithmetic import round_to_cents, coalesce_zero, relative_change


def date_attributes(day: Column) -> dict[str, Column]:
    """Return the date attributes used for report filters and labels. Weeks start on Monday."""
    return {
        "calendar_year": year(day),
        "calendar_month": month(day),
        "month_name": date_format(day, "MMMM"),
        "year_month": date_format(day, "yyyy-MM"),
        "quarter_name": format_string("Q%d", quarter(day)),
        "weekday_name": date_format(day, "EEEE"),
        "weekday_num": weekday(day) + 1,
        "is_weekend": clock.is_weekend(day),
    }


def build_calendar_dimension(
    spark: SparkSession, start: Column, end: Column
) -> DataFrame:
    """Return one row per date from ``start`` to ``end`` inclusive, with its date attributes."""
    dates = spark.range(1).select(
        explode(sequence(to_date(start), to_date(end))).alias("calendar_date")
    )
    return dates.withColumns(date_attributes(col("calendar_date")))


def day_over_day_growth(current: Column, previous: Column) -> Column:
    """Return relative growth, or null if either day has zero revenue, which is treated as missing data."""
    return when(current != 0, relative_change(current, previous))


def compute_revenue_trends(transactions: DataFrame) -> DataFrame:
    """Compute MTD, YTD and rolling revenue, plus day-over-day and month-over-month growth, for each calendar day."""
    day = col("calendar_date")
    date_window = Window.orderBy(day)
    dates_until_next_sale = sequence(
        day, coalesce(date_sub(lead(day).over(date_window), 1), day)
    )
    daily_revenue = (
        transactions.groupBy(to_date("event_time").alias("calendar_date"))
        .agg(F.sum("revenue").alias("taken"))
        .select("taken", dates_until_next_sale.alias("days"))
        .select("taken", posexplode("days").alias("idle_days", "calendar_date"))
        .withColumn("taken", when(col("idle_days") == 0, col("taken")).otherwise(0.0))
    )

    def rolling_revenue(num_days: int) -> Column:
        return round_to_cents(
            F.sum("taken").over(date_window.rowsBetween(1 - num_days, 0))
        )

    def period_to_date_revenue(period: str) -> Column:
        return round_to_cents(
            F.sum("taken").over(Window.partitionBy(trunc(day, period)).orderBy(day))
        )

    totals = daily_revenue.withColumns(
        {
            **date_attributes(day),
            "revenue": round_to_cents("taken"),
            "revenue_previous_day": round_to_cents(
                coalesce_zero(lag("taken").over(date_window))
            ),
            "revenue_mtd": period_to_date_revenue("month"),
            "revenue_ytd": period_to_date_revenue("year"),
            "rolling_7d": rolling_revenue(7),
            "rolling_30d": rolling_revenue(30),
        }
    )
    lag_days = datediff(day, add_months(day, -1))
    prior_mtd_candidates = [
        when(lag_days == days, lag("revenue_mtd", days).over(date_window))
        for days in range(28, 32)
    ]
    return totals.withColumn(
        "revenue_prior_month", coalesce_zero(coalesce(*prior_mtd_candidates))
    ).select(
        *("calendar_date", "year_month", "quarter_name", "weekday_num", "is_weekend"),
        *(
            "revenue",
            "revenue_previous_day",
            "revenue_mtd",
            "revenue_ytd",
            "revenue_prior_month",
        ),
        *("rolling_7d", "rolling_30d"),
        day_over_day_growth(col("revenue"), col("revenue_previous_day")).alias(
            "dod_growth"
        ),
        relative_change(col("revenue_mtd"), col("revenue_prior_month")).alias(
            "mom_growth"
        ),
    )
