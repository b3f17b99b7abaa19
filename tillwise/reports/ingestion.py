"""Ingestion throughput, latency, SLA and health reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hour,
    least,
    lit,
    percentile_approx,
    timestamp_diff,
    to_date,
    try_divide,
    when,
)

from tillwise.functions import clock
from tillwise.functions.arithmetic import round_to_cents, pooled_mean, sum_if
from tillwise.operators.joins import look_up
from tillwise.operators.ordering import (
    interpolate_value_at_rank,
    build_cumulative_frequencies,
    with_preceding_totals,
)
from tillwise.operators.recency import AsOf, recent, resolve_as_of

SERVICE_LEVEL_SECONDS = 5

# Maps maximum data age in minutes to a freshness score. Older data scores STALE_POINTS.
FRESHNESS_POINTS = {2: 100, 5: 85, 10: 65, 20: 40}
STALE_POINTS = 15

# Maps minimum health score to status. Lower scores are critical.
HEALTH_STATUSES = {85: "Healthy", 65: "Degraded", 40: "Warning"}

_LAG_COLUMN = "ingest_lag_seconds"
_LAG_PERCENTILES = (50, 95, 99)


def latency_status(average_seconds: Column) -> Column:
    """Map average latency to a health status. Null latency is treated as critical."""
    return (
        when(average_seconds < 5, "Healthy")
        .when(average_seconds < 15, "Warning")
        .otherwise("Critical")
    )


def health_buckets(
    transactions: DataFrame, period: timedelta = clock.DAY, as_of: AsOf = None
) -> DataFrame:
    """Compute throughput, absolute latency and status in five-minute buckets over the lookback period."""
    latency = F.abs(_LAG_COLUMN)
    bucket = clock.window_start("event_time", clock.FIVE_MINUTES).alias("time_bucket")
    # Pre-aggregate by store and product, since Spark expands the input rows once per distinct count.
    partial_aggregates = (
        recent(transactions, period, as_of)
        .groupBy(bucket, "store_id", "product_id", "category")
        .agg(
            count("*").alias("events"),
            F.sum(latency).alias("latency_total"),
            count(latency).alias("timed"),
            F.max(latency).alias("longest"),
            F.min(latency).alias("shortest"),
            F.sum("revenue").alias("revenue"),
        )
    )
    avg_latency = pooled_mean("latency_total", "timed")
    return partial_aggregates.groupBy("time_bucket").agg(
        F.sum("events").alias("events_processed"),
        avg_latency.alias("avg_latency_seconds"),
        F.max("longest").alias("max_latency_seconds"),
        F.min("shortest").alias("min_latency_seconds"),
        count_distinct("store_id").alias("active_stores"),
        count_distinct("product_id").alias("active_products"),
        count_distinct("category").alias("active_categories"),
        F.sum("revenue").alias("total_revenue"),
        latency_status(avg_latency).alias("health_status"),
    )


def compute_hourly_performance(transactions: DataFrame) -> DataFrame:
    """Compute event rate, signed latency and SLA compliance per hour. A null lag counts as an SLA miss."""
    event_count = count("*")
    hourly_metrics = transactions.groupBy(
        clock.window_start("event_time", clock.HOUR).alias("hour")
    ).agg(
        event_count.alias("event_count"),
        (event_count / clock.HOUR.total_seconds()).alias("events_per_second"),
        F.min(_LAG_COLUMN).alias("min_latency_sec"),
        F.max(_LAG_COLUMN).alias("max_latency_sec"),
        avg(_LAG_COLUMN).alias("avg_latency_sec"),
        round_to_cents(F.sum("revenue")).alias("hourly_revenue"),
        count_distinct("store_id").alias("active_stores"),
        count_distinct("product_id").alias("active_products"),
        (100 * count_if(col(_LAG_COLUMN) <= SERVICE_LEVEL_SECONDS) / event_count).alias(
            "sla_pct_under_5sec"
        ),
    )
    keys = [to_date("hour").alias("metric_date"), hour("hour").alias("metric_hour")]
    return hourly_metrics.select(*keys, "*").drop("hour")


def compute_daily_throughput(transactions: DataFrame) -> DataFrame:
    """Compute each day's event volume, peak hourly event rate and lowest hourly SLA compliance."""
    return (
        compute_hourly_performance(transactions)
        .groupBy("metric_date")
        .agg(
            F.sum("event_count").alias("total_events"),
            (F.sum("event_count") / clock.DAY.total_seconds()).alias("avg_eps"),
            F.max("events_per_second").alias("peak_eps"),
            avg("avg_latency_sec").alias("avg_latency"),
            F.min("sla_pct_under_5sec").alias("min_sla"),
        )
    )


def compute_exact_lag_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute the exact range, mean, median and 95th percentile of the ingest lag.

    Spark's ``percentile`` merges all distinct values in one task; a cumulative frequency table keeps them distributed.
    """
    total_rows, lag_rows = transactions.select(count("*"), count(_LAG_COLUMN)).first()
    return build_cumulative_frequencies(
        transactions.filter(col(_LAG_COLUMN).isNotNull()), _LAG_COLUMN
    ).agg(
        lit(total_rows).cast("bigint").alias("total_rows"),
        lit(lag_rows).cast("bigint").alias("lag_rows"),
        F.min(_LAG_COLUMN).alias("min_lag"),
        F.max(_LAG_COLUMN).alias("max_lag"),
        try_divide(
            F.sum(col(_LAG_COLUMN).cast("double") * col("tied_rows")),
            F.sum("tied_rows"),
        ).alias("avg_lag"),
        *(
            interpolate_value_at_rank(
                _LAG_COLUMN, (100 - percentile) * (lag_rows - 1) / 100
            ).alias(f"p{percentile}")
            for percentile in (50, 95)
        ),
    )


def compute_approximate_lag_percentiles(
    transactions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate lag percentiles per store from mergeable sketches, with relative rank error at most ``rank_error``."""
    approx_percentiles = percentile_approx(
        _LAG_COLUMN,
        [percentile / 100 for percentile in _LAG_PERCENTILES],
        round(1 / rank_error),
    )
    return (
        transactions.filter(col(_LAG_COLUMN).isNotNull())
        .groupBy("store_id")
        .agg(
            count("*").alias("lag_rows"),
            *(
                approx_percentiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(_LAG_PERCENTILES)
            ),
        )
    )


def summarize_latency_by_load(transactions: DataFrame) -> DataFrame:
    """Summarize ingest latency by load bucket, excluding sales with a null enqueue time or lag.

    A minute's load is the number of remaining sales enqueued in it, rounded down to a power of two.
    Percentiles are exact and use the nearest-rank method within each load bucket.
    """
    lag, sales = col(_LAG_COLUMN), col("sales")
    arrivals = (
        transactions.dropna(subset=["enqueued_time", _LAG_COLUMN])
        .groupBy(clock.window_start("enqueued_time", clock.MINUTE).alias("minute"), lag)
        .agg(count("*").alias("sales"))
    )
    load_bucket = expr("shiftleft(1L, length(bin(sum(sales))) - 1)")
    load_by_minute = arrivals.groupBy("minute").agg(
        load_bucket.alias("sales_per_minute")
    )
    lag_counts = (
        look_up(arrivals, load_by_minute, ["minute"])
        .groupBy("sales_per_minute", lag)
        .agg(F.sum(sales).alias("sales"))
    )
    cumulative_counts = with_preceding_totals(
        lag_counts, [_LAG_COLUMN], ["sales_per_minute"], sums={"faster_sales": sales}
    )
    # Safe to broadcast: one row per power of two, so at most 63 rows.
    bucket_sizes = cumulative_counts.groupBy("sales_per_minute").agg(
        F.sum(sales).alias("sale_count")
    )
    scaled_cumulative_count = 100 * (col("faster_sales") + sales)
    total = col("sale_count")
    return (
        cumulative_counts.join(broadcast(bucket_sizes), "sales_per_minute")
        .groupBy("sales_per_minute", total)
        .agg(
            (F.sum(lag.cast("double") * sales) / total).alias("avg_lag"),
            *(
                F.min(when(scaled_cumulative_count >= percentile * total, lag)).alias(
                    f"p{percentile}"
                )
                for percentile in _LAG_PERCENTILES
            ),
            (100 * sum_if(lag <= SERVICE_LEVEL_SECONDS, sales) / total).alias(
                "sla_pct_under_5sec"
            ),
        )
    )


def compute_health_scores(
    transactions: DataFrame, stores: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Score each region from 0 to 100, weighted 65% on data freshness and 35% on store and category coverage."""
    now = resolve_as_of(transactions, as_of)
    store_categories = transactions.groupBy("store_id", "category").agg(
        count("*").alias("rows"),
        count_distinct(clock.window_start("event_time", clock.HOUR)).alias("hours"),
        F.max("event_time").alias("last_time"),
    )
    freshness_minutes = timestamp_diff(
        "MINUTE",
        clock.window_start(F.max("last_time"), clock.MINUTE),
        clock.window_start(now, clock.MINUTE),
    )
    region_metrics = (
        store_categories.join(stores, "store_id")
        .groupBy("region")
        .agg(
            F.sum("rows").alias("rows_processed"),
            F.sum("hours").alias("aggregate_rows"),
            (F.sum("rows") / F.sum("hours")).alias("compression_ratio"),
            F.max("last_time").alias("last_event_time"),
            freshness_minutes.alias("freshness_minutes"),
            count_distinct("store_id").alias("active_stores"),
            count_distinct("category").alias("active_categories"),
        )
    )
    freshness_cases = [
        when(col("freshness_minutes") <= max_minutes, points)
        for max_minutes, points in FRESHNESS_POINTS.items()
    ]
    freshness_score = coalesce(*freshness_cases, lit(STALE_POINTS))
    coverage_score = least(
        lit(100), 20 * col("active_stores") + 4 * col("active_categories")
    )
    status_cases = [
        when(col("health_score") >= min_score, status)
        for min_score, status in HEALTH_STATUSES.items()
    ]
    return region_metrics.withColumn(
        "health_score",
        F.round(0.65 * freshness_score + 0.35 * coverage_score).cast("int"),
    ).withColumn("health_status", coalesce(*status_cases, lit("Critical")))


def check_component_health(
    heartbeats: Mapping[str, DataFrame], timeout: timedelta, as_of: AsOf = None
) -> DataFrame:
    """Check that each component wrote within ``timeout`` of ``as_of``. Overall status is healthy only if all did.

    ``heartbeats`` maps each component name to a single-column DataFrame of write timestamps. ``as_of`` defaults
    to the latest write across all components, so a stalled component is not measured against its own last write.
    """
    last_seen_dfs = [
        heartbeat_df.toDF("seen").agg(
            lit(name).alias("component"),
            count("*").alias("row_count"),
            F.max("seen").alias("last_seen"),
        )
        for name, heartbeat_df in heartbeats.items()
    ]
    now = (
        F.max("last_seen").over(Window.partitionBy())
        if as_of is None
        else clock.timestamp_literal(as_of)
    )
    is_healthy = coalesce(col("last_seen") >= now - timeout, lit(False))
    overall_status = when(
        bool_and("healthy").over(Window.partitionBy()), "HEALTHY"
    ).otherwise("DEGRADED")
    return (
        reduce(DataFrame.unionByName, last_seen_dfs)
        .withColumn("healthy", is_healthy)
        .withColumn("overall", overall_status)
    )
