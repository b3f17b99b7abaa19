"""Dashboard measures, filtered by region, category and date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    grouping,
    to_date,
    try_divide,
)

from tillwise.functions import clock, display
from tillwise.functions.arithmetic import (
    round_to_cents,
    coalesce_zero,
    relative_change,
    sum_if,
)
from tillwise.operators.recency import AsOf, filter_date_range, resolve_as_of
from tillwise.reports.calendar import day_over_day_growth

REVENUE_TARGET = 1_000_000
THROUGHPUT_DAYS = 30

_ADDITIVE_MEASURES = (
    "order_total",
    "units_sold",
    "revenue",
    "latest_day",
    "previous_day",
    "on_holidays",
    "on_other_days",
)
_CUSTOMER_COUNTS = ("distinct_customers", "active_customers")


@dataclass(frozen=True)
class Filters:
    """Dashboard filter selections. An empty selection means no filter.

    To filter any other report the same way, pass it ``filters.apply(transactions, stores)``.
    """

    regions: Sequence[str] = ()
    categories: Sequence[str] = ()
    first_date: date | None = None
    last_date: date | None = None

    def apply(
        self, facts: DataFrame, stores: DataFrame, time_column: str = "event_time"
    ) -> DataFrame:
        """Filter a fact table, skipping filters whose columns are missing.

        Tables without a region column are filtered by a semi join on ``store_id``, which never duplicates rows.
        """
        if time_column in facts.columns:
            facts = filter_date_range(
                facts, self.first_date, self.last_date, time_column
            )
        if self.categories and "category" in facts.columns:
            facts = facts.filter(col("category").isin(*self.categories))
        region_filter = col("region").isin(*self.regions)
        if self.regions and "region" in facts.columns:
            return facts.filter(region_filter)
        if self.regions and "store_id" in facts.columns:
            return facts.join(stores.filter(region_filter), "store_id", "semi").select(
                *facts.columns
            )
        return facts


def compute_measures(
    transactions: DataFrame,
    stores: DataFrame,
    filters: Filters = Filters(),
    as_of: AsOf = None,
) -> DataFrame:
    """Compute the filtered core measures as one row. The latest day is resolved from the unfiltered table."""
    filtered = filters.apply(transactions, stores)
    sales_totals = _aggregate_additive_measures(
        filtered, resolve_as_of(transactions, as_of)
    )
    customer_counts = (
        _aggregate_visits(filtered)
        .groupBy("customer_id")
        .count()
        .agg(*_customer_counts())
    )
    partial_aggregates = sales_totals.unionByName(
        customer_counts, allowMissingColumns=True
    )
    return partial_aggregates.agg(
        *_sum_columns(*_ADDITIVE_MEASURES, *_CUSTOMER_COUNTS)
    ).select(*_measure_columns())


def compute_measures_cube(
    transactions: DataFrame, stores: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Compute the core measures over a region and category cube. A null dimension means all values."""
    store_totals = _aggregate_additive_measures(
        transactions, resolve_as_of(transactions, as_of)
    ).join(stores, "store_id", "left")
    sales_totals = _aggregate_cube(store_totals, _sum_columns(*_ADDITIVE_MEASURES))
    visits = _aggregate_visits(transactions).join(stores, "store_id", "left")
    customer_counts = _aggregate_cube(
        visits.groupBy("customer_id", "region", "category").count(), _customer_counts()
    )
    return (
        sales_totals.unionByName(customer_counts, allowMissingColumns=True)
        .groupBy("region", "category")
        .agg(*_sum_columns(*_ADDITIVE_MEASURES, *_CUSTOMER_COUNTS))
        .select("region", "category", *_measure_columns())
    )


def build_cards(hourly: DataFrame, now: Column) -> DataFrame:
    """Build formatted KPI cards per region from the hourly reporting table. Unknown stores have a null region."""
    days_ago = datediff(to_date(now), to_date("hour_timestamp"))
    window_minutes = THROUGHPUT_DAYS * clock.DAY / clock.MINUTE
    is_recent = days_ago.between(0, THROUGHPUT_DAYS - 1)
    revenue = round_to_cents(F.sum("total_revenue"))
    orders = F.sum("order_count")
    revenue_today, revenue_yesterday = (
        round_to_cents(sum_if(days_ago == offset, "total_revenue")) for offset in (0, 1)
    )
    return hourly.groupBy("region").agg(
        revenue.alias("revenue_total"),
        display.format_money(revenue).alias("revenue_text"),
        display.order_value_colour(revenue / orders).alias("order_value_colour"),
        display.format_trend(
            day_over_day_growth(revenue_today, revenue_yesterday)
        ).alias("dod_text"),
        F.sum("total_discount_amount").alias("total_discounts"),
        avg("avg_discount").alias("avg_discount_rate"),
        round_to_cents(sum_if(col("is_holiday") == 1, "total_revenue")).alias(
            "revenue_holiday"
        ),
        round_to_cents(sum_if(col("is_holiday") == 0, "total_revenue")).alias(
            "revenue_non_holiday"
        ),
        (sum_if(is_recent, "total_revenue") / window_minutes).alias(
            "revenue_per_minute"
        ),
        (sum_if(is_recent, "order_count") / window_minutes).alias("orders_per_minute"),
    )


def _aggregate_additive_measures(transactions: DataFrame, now: Column) -> DataFrame:
    """Aggregate the additive measures by store and category."""
    days_ago = datediff(to_date(now), to_date("event_time"))
    return transactions.groupBy("store_id", "category").agg(
        count("*").alias("order_total"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        sum_if(days_ago == 0, "revenue").alias("latest_day"),
        sum_if(days_ago == 1, "revenue").alias("previous_day"),
        sum_if(col("holiday") == 1, "revenue").alias("on_holidays"),
        sum_if(col("holiday") == 0, "revenue").alias("on_other_days"),
    )


def _aggregate_visits(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions to one row per non-null customer, store, category and hour."""
    customer_transactions = transactions.filter(col("customer_id").isNotNull())
    return customer_transactions.select(
        "customer_id",
        "store_id",
        "category",
        clock.window_start("event_time", clock.HOUR),
    ).distinct()


def _customer_counts() -> list[Column]:
    """Return customer count aggregates for rows with a ``customer_id`` and a visit ``count``."""
    return [
        count_distinct("customer_id").alias("distinct_customers"),
        F.sum("count").alias("active_customers"),
    ]


def _sum_columns(*column_names: str) -> list[Column]:
    return [coalesce_zero(F.sum(name)).alias(name) for name in column_names]


def _aggregate_cube(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    # Unknown stores and null categories count towards the "all" totals but are not selectable filter values.
    is_valid_region, is_valid_category = (
        (grouping(name) == 1) | col(name).isNotNull() for name in ("region", "category")
    )
    cube = df.cube("region", "category")
    return cube.agg(
        *aggregates, (is_valid_region & is_valid_category).alias("is_choice")
    ).filter("is_choice")


def _measure_columns() -> list[Column | str]:
    revenue = round_to_cents("revenue")
    latest_day = round_to_cents("latest_day")
    previous_day = round_to_cents("previous_day")
    return [
        revenue.alias("revenue_total"),
        "order_total",
        "units_sold",
        coalesce_zero(try_divide(revenue, col("order_total"))).alias("avg_order_value"),
        "distinct_customers",
        "active_customers",
        coalesce_zero(try_divide(revenue, col("active_customers"))).alias(
            "revenue_per_customer"
        ),
        latest_day.alias("revenue_latest_day"),
        previous_day.alias("revenue_previous_day"),
        day_over_day_growth(latest_day, previous_day).alias("dod_growth"),
        relative_change(
            round_to_cents("on_holidays"), round_to_cents("on_other_days")
        ).alias("holiday_uplift"),
        (revenue / REVENUE_TARGET).alias("revenue_vs_target"),
    ]
