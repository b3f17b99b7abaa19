"""Dashboard overview metrics and filter propagation to related tables.

A *filter combination* is one or all regions, one or all categories, and a period: all time, a month or the last
seven days. Null means "all". Cubes are built by exploding small pre-aggregates across their matching combinations,
which avoids scanning the fact tables once per combination.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_format,
    date_sub,
    datediff,
    explode,
    last_day,
    least,
    lit,
    rank,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
)

from tillwise.access.grants import ACTIVE
from tillwise.functions.arithmetic import (
    round_to_cents,
    coalesce_zero,
    relative_change,
    sum_if,
)
from tillwise.gold.sales import build_product_summary, similarity_bins
from tillwise.operators.joins import join_null_safe, look_up
from tillwise.operators.recency import resolve_as_of
from tillwise.reports.dashboard import Filters
from tillwise.session import checkpoint, estimate_num_partitions
from tillwise.sources.schemas import DEFAULT_CATEGORY
from tillwise.sources.tables import Tables

LAST_WEEK = "last_7_days"
TOP_CUSTOMER_LIMIT = 5
HIGH_VALUE_ALERT_THRESHOLD = 1000

# Each purchase can expand to as many as twelve filter combinations.
PURCHASES_PER_TASK = 100_000

_FILTER_COLUMNS = ["region", "category", "period"]


class RelatedRows(NamedTuple):
    """The sales-related tables after filter propagation."""

    products: DataFrame
    similarity_bins: DataFrame
    alerts: DataFrame
    grants: DataFrame


def build_overview(
    transactions: DataFrame, stores: DataFrame, filters: Filters = Filters()
) -> DataFrame:
    """Return one row with total revenue, time measures and top customers for the given filters.

    Time measures end at ``last_date`` or the latest sale date, whichever is earlier, and ignore ``first_date``.
    """
    as_of_date = least(
        to_date(resolve_as_of(transactions)), lit(filters.last_date).cast("date")
    )
    sales_history = replace(filters, first_date=None, last_date=None).apply(
        transactions, stores
    )
    revenue_history = sales_history.select(
        to_date("event_time").alias("day"), as_of_date.alias("as_of_date"), "revenue"
    )
    filtered_sales = filters.apply(transactions, stores)
    top_customers = _get_top_customers(filtered_sales, []).select(struct("*")).scalar()
    total_revenue = filtered_sales.select(
        round_to_cents(coalesce_zero(F.sum("revenue")))
    ).scalar()
    return revenue_history.agg(*_time_measures()).select(
        as_of_date.alias("as_of_date"),
        total_revenue.alias("revenue_total"),
        "*",
        top_customers["top_customer_ids"].alias("top_customer_ids"),
        coalesce_zero(top_customers["top_customer_revenue"]).alias(
            "top_customer_revenue"
        ),
    )


def build_overview_cube(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the ``build_overview`` metrics for every filter combination that has transactions."""
    latest_date = to_date(resolve_as_of(transactions))
    day = to_date("event_time").alias("day")
    daily_revenue = _with_region(
        _sum_revenue_by(transactions, "store_id", "category", day), stores
    )
    daily_revenue = checkpoint(
        _sum_revenue_by(
            _explode_filter_combinations(daily_revenue, "region", "category"),
            "region",
            "category",
            "day",
        )
    )
    month_end = last_day(col("period").try_cast("date"))
    combination_totals = (
        daily_revenue.withColumn(
            "period", explode(_matching_periods(col("day"), latest_date))
        )
        .groupBy(*_FILTER_COLUMNS)
        .agg(round_to_cents(F.sum("revenue")).alias("revenue_total"))
        .select(
            *_FILTER_COLUMNS,
            least(latest_date, month_end).alias("as_of_date"),
            "revenue_total",
        )
    )
    # Join fan-out is bounded by the date range: one row per month joins one row per day in each region and category.
    revenue_measures = (
        join_null_safe(combination_totals, daily_revenue, ["region", "category"])
        .groupBy(*combination_totals.columns)
        .agg(*_time_measures())
    )

    purchases = transactions.dropna(subset="customer_id")
    group_columns = ["customer_id", "region", "category", "periods"]
    num_partitions = estimate_num_partitions(purchases, PURCHASES_PER_TASK)
    purchases = _with_region(purchases, stores).withColumn(
        "periods", _matching_periods(day, latest_date)
    )
    # Even high-volume customers have few aggregated rows. Partition by customer to avoid shuffling the exploded rows.
    customer_spend = _sum_revenue_by(
        purchases.repartition(num_partitions, *group_columns), *group_columns
    ).repartition(num_partitions, "customer_id")
    exploded_spend = _explode_filter_combinations(
        customer_spend, "region", "category"
    ).withColumn("period", explode("periods"))
    top_customers = _get_top_customers(exploded_spend, _FILTER_COLUMNS)
    return join_null_safe(
        revenue_measures, top_customers, _FILTER_COLUMNS, "left"
    ).fillna({"top_customer_revenue": 0})


def propagate_filters(tables: Tables, filters: Filters = Filters()) -> RelatedRows:
    """Propagate filters to the related tables using semi joins, which never duplicate rows.

    Products and similarity bins are filtered by the categories of the matching sales, alerts by their store's
    region, and grants by their own region and grant date.
    """
    transactions = tables.transactions
    stores = tables.stores
    category_tables = [
        build_product_summary(transactions, tables.products),
        similarity_bins(transactions),
    ]
    if filters.regions or filters.categories or filters.first_date or filters.last_date:
        categories = filters.apply(transactions, stores).select("category").distinct()
        category_tables = [
            look_up(df, categories, ["category"], "semi") for df in category_tables
        ]
    alerts = Filters(filters.regions).apply(tables.alerts, stores)
    return RelatedRows(
        *category_tables, alerts, filters.apply(tables.grants, stores, "granted_date")
    )


def build_related_totals_cube(tables: Tables) -> DataFrame:
    """Compute counts and sums of the ``propagate_filters`` rows for every filter combination that has transactions."""
    transactions = tables.transactions
    stores = tables.stores
    latest_date = to_date(resolve_as_of(transactions))
    period = explode("periods").alias("period")
    sold_categories = transactions.select(
        "store_id",
        "category",
        _matching_periods(to_date("event_time"), latest_date).alias("periods"),
    )
    sold_categories = _with_region(sold_categories.distinct(), stores).select(
        "region", "category", period, col("category").alias("sold")
    )
    category_totals = checkpoint(
        _compute_category_totals(transactions, tables.products)
    )
    metric_columns = category_totals.columns[1:]
    grand_totals = category_totals.select(
        struct(*(F.sum(name).alias(name) for name in metric_columns))
    ).scalar()
    is_unfiltered = coalesce(*_FILTER_COLUMNS).isNull()
    combination_totals = (
        look_up(
            _explode_filter_combinations(
                sold_categories, "region", "category"
            ).distinct(),
            category_totals,
            ["sold"],
        )
        .groupBy(*_FILTER_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .withColumns(
            {
                name: when(is_unfiltered, grand_totals[name]).otherwise(col(name))
                for name in metric_columns
            }
        )
    )
    alert_counts = (
        _explode_filter_combinations(_with_region(tables.alerts, stores), "region")
        .groupBy("region")
        .agg(
            count("*").alias("alert_count"),
            count_if(col("alert_value") > HIGH_VALUE_ALERT_THRESHOLD).alias(
                "high_value_alerts"
            ),
        )
    )
    grants_with_periods = tables.grants.withColumn(
        "periods", _matching_periods(col("granted_date"), latest_date)
    )
    grant_counts = (
        _explode_filter_combinations(
            grants_with_periods.select("region", "status", period), "region"
        )
        .groupBy("region", "period")
        .agg(
            count("*").alias("grant_count"),
            count_if(col("status") == ACTIVE).alias("active_grants"),
        )
    )
    totals_with_alerts = join_null_safe(
        combination_totals, alert_counts, ["region"], "left"
    )
    return join_null_safe(
        totals_with_alerts, grant_counts, ["region", "period"], "left"
    ).fillna(0)


def _sum_revenue_by(df: DataFrame, *group_columns: Column | str) -> DataFrame:
    return df.groupBy(*group_columns).agg(F.sum("revenue").alias("revenue"))


def _with_region(df: DataFrame, stores: DataFrame) -> DataFrame:
    return df.join(stores.select("store_id", "region"), "store_id", "left")


def _explode_filter_combinations(df: DataFrame, *filter_columns: str) -> DataFrame:
    """For each filter column, explode rows into a null ("all") copy and, if non-null, a copy with the original value."""
    for name in filter_columns:
        df = df.withColumn(name, explode(array_distinct(array(lit(None), name))))
    return df


def _matching_periods(day: Column, latest_date: Column) -> Column:
    """Return an array of the periods that contain ``day``, including null for all time."""
    last_week = when(datediff(latest_date, day).between(0, 6), LAST_WEEK)
    return array_distinct(array(lit(None), date_format(day, "yyyy-MM"), last_week))


def _time_measures() -> list[Column]:
    """Return period-to-date, rolling and growth aggregates over ``day`` and ``revenue``, relative to ``as_of_date``."""
    as_of_date = col("as_of_date")
    prior_month_date = add_months(as_of_date, -1)

    def sum_revenue_between(
        first_date: Column, last_date: Column = as_of_date
    ) -> Column:
        return round_to_cents(
            sum_if(col("day").between(first_date, last_date), "revenue")
        )

    mtd_revenue = sum_revenue_between(trunc(as_of_date, "month"))
    prior_mtd_revenue = sum_revenue_between(
        trunc(prior_month_date, "month"), prior_month_date
    )
    return [
        mtd_revenue.alias("revenue_mtd"),
        sum_revenue_between(trunc(as_of_date, "year")).alias("revenue_ytd"),
        prior_mtd_revenue.alias("revenue_prior_month"),
        *(
            sum_revenue_between(date_sub(as_of_date, days - 1)).alias(
                f"rolling_{days}d"
            )
            for days in (7, 30)
        ),
        relative_change(mtd_revenue, prior_mtd_revenue).alias("mom_growth"),
    ]


def _get_top_customers(purchases: DataFrame, group_columns: list[str]) -> DataFrame:
    """Return the IDs and combined revenue of the top customers by spend in each group.

    Spark also applies the rank limit before the shuffle, so each task emits only its local top customers.
    """
    total_spend = col("spent")
    sorted_customer_ids = sort_array(collect_list(struct(-total_spend, "customer_id")))[
        "customer_id"
    ]
    return (
        purchases.dropna(subset="customer_id")
        .groupBy(*group_columns, "customer_id")
        .agg(round_to_cents(F.sum("revenue")).alias("spent"))
        .withColumn(
            "rank",
            rank().over(Window.partitionBy(*group_columns).orderBy(total_spend.desc())),
        )
        .filter(col("rank") <= TOP_CUSTOMER_LIMIT)
        .groupBy(*group_columns)
        .agg(
            when(count("*") > 0, array_join(sorted_customer_ids, ", ")).alias(
                "top_customer_ids"
            ),
            round_to_cents(F.sum(total_spend)).alias("top_customer_revenue"),
        )
    )


def _compute_category_totals(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute product count, lifetime revenue and count of sales with a similarity bin per category (aliased ``sold``)."""
    product_sales = _sum_revenue_by(transactions, "product_id").join(
        products, "product_id", "left"
    )
    product_revenue = product_sales.fillna({"category": DEFAULT_CATEGORY}).select(
        "category", round_to_cents("revenue").alias("revenue")
    )
    bin_counts = similarity_bins(transactions).select("category", "txn_count")
    return (
        product_revenue.unionByName(bin_counts, allowMissingColumns=True)
        .groupBy(col("category").alias("sold"))
        .agg(
            count("revenue").alias("product_count"),
            F.sum("revenue").alias("product_revenue"),
            F.sum("txn_count").alias("similarity_count"),
        )
    )
