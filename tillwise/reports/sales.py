"""Sales reports by product, store, weather and time. Duplicate sales and returns are always included."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    explode,
    expr,
    grouping,
    hour,
    lag,
    lit,
    size,
    stddev_samp,
    to_date,
    try_divide,
    when,
)

from tillwise.functions import clock
from tillwise.functions.arithmetic import (
    round_to_cents,
    coalesce_zero,
    pooled_mean,
    relative_change,
)
from tillwise.functions.weather import temperature_band
from tillwise.operators.ordering import get_top_rows, with_rank
from tillwise.operators.recency import (
    AsOf,
    filter_date_range,
    recent,
    resolve_as_of,
    get_time_bounds,
)
from tillwise.session import checkpoint, estimate_num_partitions

TREND_PERIOD = 3 * clock.DAY

SALES_PER_TASK = 250_000


def compute_sales_totals(transactions: DataFrame) -> DataFrame:
    """Return one row with the overall transaction count, units sold and revenue statistics."""
    return transactions.agg(
        count("*").alias("tx_count"),
        coalesce_zero(F.sum("units_sold")).alias("total_units"),
        round_to_cents(coalesce_zero(F.sum("revenue"))).alias("total_revenue"),
        avg("revenue").alias("avg_revenue"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
    )


def compute_key_metrics(transactions: DataFrame) -> DataFrame:
    """Return one row with sales volume, average order value, store and product counts, and date range."""
    store_product_totals = transactions.groupBy("store_id", "product_id").agg(
        count("*").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return store_product_totals.agg(
        coalesce_zero(F.sum("orders")).alias("tx_count"),
        round_to_cents(coalesce_zero(F.sum("revenue"))).alias("total_revenue"),
        pooled_mean("revenue", "orders").alias("avg_order_value"),
        count_distinct("store_id").alias("store_count"),
        count_distinct("product_id").alias("product_count"),
        to_date(F.min("first_time")).alias("first_date"),
        to_date(F.max("last_time")).alias("last_date"),
    )


def aggregate_sales_by(transactions: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate transaction count, units and revenue by the given columns."""
    return transactions.groupBy(*group_columns).agg(
        count("*").alias("tx_count"),
        F.sum("units_sold").alias("total_units"),
        round_to_cents(F.sum("revenue")).alias("total_revenue"),
        avg("revenue").alias("avg_revenue"),
    )


def compute_daily_coverage(transactions: DataFrame) -> DataFrame:
    """Compute daily sales volume with hour, store and product coverage, to help detect incomplete loads."""
    return transactions.groupBy(to_date("event_time").alias("sale_date")).agg(
        count("*").alias("tx_count"),
        round_to_cents(F.sum("revenue")).alias("total_revenue"),
        hour(F.min("event_time")).alias("first_hour"),
        hour(F.max("event_time")).alias("last_hour"),
        count_distinct("store_id").alias("active_stores"),
        count_distinct("product_id").alias("active_products"),
    )


def product_performance(
    transactions: DataFrame, period: timedelta = clock.DAY, as_of: AsOf = None
) -> DataFrame:
    """Compute volume, revenue and price range per product and category over the lookback period."""
    return (
        recent(transactions, period, as_of)
        .groupBy("product_id", "category")
        .agg(
            count("*").alias("total_transactions"),
            F.sum("units_sold").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
            avg("unit_price").alias("avg_price"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            stddev_samp("revenue").alias("revenue_stddev"),
            count_distinct("store_id").alias("stores_selling"),
            F.min("event_time").alias("first_sale"),
            F.max("event_time").alias("last_sale"),
        )
    )


def store_comparison(
    transactions: DataFrame, period: timedelta = clock.WEEK, as_of: AsOf = None
) -> DataFrame:
    """Compute hourly sales metrics per store over the lookback period.

    Each store has few sales per hour, so partial aggregation before the shuffle would save little. ``collect_set``
    gives both distinct counts without tripling the rows, and the set sizes are bounded by the product catalog.
    """
    group_columns = ["store_id", "sale_date", "sale_hour"]
    recent_sales = recent(transactions, period, as_of)
    return (
        recent_sales.withColumns(
            {"sale_date": to_date("event_time"), "sale_hour": hour("event_time")}
        )
        .repartition(
            estimate_num_partitions(recent_sales, SALES_PER_TASK), *group_columns
        )
        .groupBy(*group_columns)
        .agg(
            count("*").alias("transactions"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
            avg("unit_price").alias("avg_price"),
            size(collect_set("product_id")).cast("bigint").alias("unique_products"),
            size(collect_set("category")).cast("bigint").alias("unique_categories"),
            avg("temperature").alias("avg_temperature"),
            count_if(col("holiday") == 1).alias("holiday_transactions"),
        )
    )


def weather_impact(
    transactions: DataFrame, period: timedelta = clock.WEEK, as_of: AsOf = None
) -> DataFrame:
    """Aggregate sales by weather, temperature band, store and category over the lookback period."""
    return (
        recent(transactions, period, as_of)
        .groupBy(
            "weather",
            temperature_band(col("temperature")).alias("temp_range"),
            "store_id",
            "category",
        )
        .agg(
            count("*").alias("transactions"),
            F.sum("revenue").alias("total_revenue"),
            avg("revenue").alias("avg_revenue_per_tx"),
            avg("units_sold").alias("avg_units_per_tx"),
        )
    )


def aggregate_product_windows(transactions: DataFrame, length: timedelta) -> DataFrame:
    """Aggregate sales per store, product and category in clock-aligned tumbling windows."""
    return (
        transactions.withColumn(
            "window_start", clock.window_start("event_time", length)
        )
        .groupBy("window_start", "store_id", "product_id", "category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
            avg("unit_price").alias("avg_price"),
            count("*").alias("tx_count"),
        )
        .transform(_with_window_end, length)
    )


def sales_trend(
    transactions: DataFrame, period: timedelta = TREND_PERIOD, as_of: AsOf = None
) -> DataFrame:
    """Compute five-minute totals per store and category for windows that start within the lookback period.

    ``avg_price`` is the unweighted mean of per-product average prices, so a best seller does not dominate it.
    """
    as_of_time = resolve_as_of(transactions, as_of)
    return (
        aggregate_product_windows(
            recent(transactions, period, as_of_time), clock.FIVE_MINUTES
        )
        .filter(col("window_start") >= as_of_time - period)
        .groupBy("window_start", "store_id", "category")
        .agg(
            F.sum("units_sold").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("tx_count").alias("total_transactions"),
            avg("avg_price").alias("avg_price"),
            count("product_id").alias("unique_products"),
        )
        .transform(_with_window_end, clock.FIVE_MINUTES)
    )


def store_hours(transactions: DataFrame) -> DataFrame:
    """Compute hourly totals per store, with a sorted list of the distinct categories sold."""
    category_list = expr(
        "listagg(DISTINCT category, ',') WITHIN GROUP (ORDER BY category)"
    )
    return (
        transactions.groupBy(
            clock.window_start("event_time", clock.HOUR).alias("window_start"),
            "store_id",
        )
        .agg(
            count("*").alias("total_events"),
            round_to_cents(F.sum("revenue")).alias("total_revenue"),
            avg("unit_price").alias("avg_price"),
            F.sum("units_sold").alias("total_units"),
            category_list.alias("category_breakdown"),
        )
        .transform(_with_window_end, clock.HOUR)
    )


def compute_daily_trend(transactions: DataFrame) -> DataFrame:
    """Compute daily revenue per store and category, with growth over the previous day with sales."""
    daily_sales = transactions.groupBy(
        to_date("event_time").alias("sale_date"), "store_id", "category"
    ).agg(
        round_to_cents(F.sum("revenue")).alias("total_revenue"),
        count("*").alias("total_orders"),
        avg("revenue").alias("avg_order_value"),
    )
    # Each window partition has one row per day, so high-volume stores do not cause skew.
    previous_revenue = lag("total_revenue").over(
        Window.partitionBy("store_id", "category").orderBy("sale_date")
    )
    growth_pct = when(
        previous_revenue > 0,
        relative_change(col("total_revenue"), previous_revenue) * 100,
    )
    return daily_sales.withColumns(
        {"prev_day_revenue": previous_revenue, "dod_growth_pct": growth_pct}
    )


def detect_surges(
    transactions: DataFrame, threshold: float = 2.0, as_of: AsOf = None
) -> DataFrame:
    """Return hourly revenue for the ``as_of`` day, flagging hours whose z-score for that day exceeds ``threshold``."""
    day_start = clock.window_start(resolve_as_of(transactions, as_of), clock.DAY)
    hourly_sales = (
        transactions.filter(
            (col("event_time") >= day_start)
            & (col("event_time") < day_start + clock.DAY)
        )
        .groupBy(
            to_date("event_time").alias("sale_date"),
            hour("event_time").alias("sale_hour"),
        )
        .agg(
            round_to_cents(F.sum("revenue")).alias("revenue"),
            count("*").alias("tx_count"),
        )
    )
    day_window = Window.partitionBy("sale_date")
    revenue = col("revenue")
    has_variance = F.min(revenue).over(day_window) < F.max(revenue).over(day_window)
    z_score = when(
        has_variance,
        try_divide(
            revenue - avg(revenue).over(day_window),
            stddev_samp(revenue).over(day_window),
        ),
    )
    return hourly_sales.withColumn("z_score", z_score).withColumn(
        "status", when(col("z_score") > threshold, "SURGE DETECTED").otherwise("Normal")
    )


def summarize_hot_holiday_sales(
    transactions: DataFrame,
    first_date: date,
    last_date: date,
    threshold_celsius: float = 30.0,
) -> DataFrame:
    """Aggregate revenue per store and category on holidays above ``threshold_celsius`` in the given date range."""
    return (
        filter_date_range(transactions, first_date, last_date)
        .filter((col("holiday") == 1) & (col("temperature") > threshold_celsius))
        .groupBy("store_id", "category")
        .agg(count("*").alias("tx_count"), F.sum("revenue").alias("total_revenue"))
    )


def get_latest_transactions(transactions: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the most recent transactions for the live dashboard.

    The cutoff is computed from ``event_time`` alone, so the other columns are read only for rows at or after it.
    """
    cutoff_time, _ = get_time_bounds(
        transactions.select("event_time").orderBy(desc("event_time")).limit(limit),
        "event_time",
    )
    candidates = transactions.filter(col("event_time") >= cutoff_time).select(
        *(
            "txn_id",
            "event_time",
            "store_id",
            "product_id",
            "category",
            "units_sold",
            "unit_price",
        ),
        *("revenue", "temperature", "weather", "holiday"),
    )
    return get_top_rows(candidates, [desc("event_time"), desc("txn_id")], limit)


def get_largest_transactions(
    transactions: DataFrame, limit: int = 100, above: float = 10.0
) -> DataFrame:
    """Return the top transactions by revenue, among those whose revenue exceeds ``above``."""
    candidates = transactions.filter(col("revenue") > above).select(
        "txn_id", "revenue", "store_id", "category"
    )
    return get_top_rows(candidates, [desc("revenue"), "txn_id"], limit)


def get_top_products(
    transactions: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue. Names missing from the catalog fall back to the product ID."""
    top_products = get_top_rows(
        aggregate_sales_by(transactions, "product_id"),
        [desc("total_revenue"), "product_id"],
        limit,
    )
    return top_products.join(products, "product_id", "left").select(
        "list_position",
        "product_id",
        coalesce("product_name", "product_id").alias("product_name"),
        "total_revenue",
        "tx_count",
        "total_units",
    )


def compute_breakdowns(transactions: DataFrame) -> DataFrame:
    """Compute sales metrics overall and by six dimensions, ranking each dimension's members by revenue.

    A single scan produces three small grouping sets that roll up into the seven breakdowns, so each
    transaction expands to three rows rather than seven.
    """
    dimensions = ["store_id", "product_id", "category", "weather", "date", "hour"]
    grouping_sets = [
        ["store_id"],
        ["product_id", "category", "weather"],
        ["hour_start"],
    ]
    partial_aggregates = (
        transactions.withColumn(
            "hour_start", clock.window_start("event_time", clock.HOUR)
        )
        .groupingSets(
            grouping_sets,
            *(name for grouping_set in grouping_sets for name in grouping_set),
        )
        .agg(
            count("*").alias("tx_count"),
            F.sum("units_sold").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            when(grouping("store_id") == 0, lit(["store_id"]))
            .when(
                grouping("product_id") == 0, lit(["product_id", "category", "weather"])
            )
            .otherwise(lit(["date", "hour", "all"]))
            .alias("feeds"),
        )
    )
    member = coalesce(
        *(when(col("dimension") == name, col(name)) for name in dimensions)
    )
    breakdowns = (
        partial_aggregates.withColumn("dimension", explode("feeds"))
        .withColumns(
            {
                "date": date_format("hour_start", "yyyy-MM-dd"),
                "hour": date_format("hour_start", "HH"),
            }
        )
        .groupBy("dimension", member.alias("member"))
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.sum("units").alias("total_units"),
            round_to_cents(F.sum("revenue")).alias("total_revenue"),
            (F.sum("revenue") / F.sum("tx_count")).alias("avg_revenue"),
            F.min("min_revenue").alias("min_revenue"),
            F.max("max_revenue").alias("max_revenue"),
            F.min("first_event_time").alias("first_event_time"),
            F.max("last_event_time").alias("last_event_time"),
        )
    )
    ranked = with_rank(
        checkpoint(breakdowns), "total_revenue", "revenue_rank", ["dimension"]
    )
    return ranked.withColumn("revenue_rank", col("revenue_rank").cast("int"))


def _with_window_end(windows: DataFrame, length: timedelta) -> DataFrame:
    start_column, *other_columns = windows.columns
    return windows.select(
        start_column, (col(start_column) + length).alias("window_end"), *other_columns
    )
