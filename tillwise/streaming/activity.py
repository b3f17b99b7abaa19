"""Chain-wide activity and ingestion health metrics. Windows are never finalised, so late rows are counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import clock
from tillwise.functions.arithmetic import pooled_mean
from tillwise.reports.ingestion import latency_status
from tillwise.session import ensure_parallelism, cached
from tillwise.streaming.lateness import floor_time
from tillwise.streaming.messages import with_fields
from tillwise.streaming.revisions import BatchLog, UpsertTable
from tillwise.streaming.runs import StreamRun

# 2**14 HyperLogLog registers give a standard error below 1%, and low cardinalities are exact.
_HLL_LG_CONFIG_K = 14

_ACTIVE_SCHEMA = """
    window_start timestamp, events_processed bigint, active_stores bigint, active_products bigint,
    active_customers bigint
"""
_ARRIVAL_SCHEMA = """
    window_start timestamp, partition_id int, messages bigint, untimed_messages bigint, late_messages bigint,
    avg_latency_seconds double, max_latency_seconds bigint, health_status string
"""
_ARRIVAL_KEYS = ["window_start", "partition_id"]
_ARRIVAL_TOTALS_SCHEMA = """
    window_start timestamp, partition_id int, messages bigint, timed_messages bigint, late_messages bigint,
    latency_total double, max_latency_seconds bigint
"""


def active_counts(transactions: DataFrame) -> DataFrame:
    """Return exact hourly transaction counts and approximate distinct counts of stores, products and customers."""
    return transactions.groupBy(
        clock.window_start("event_time", clock.HOUR).alias("window_start")
    ).agg(
        count("*").alias("events_processed"),
        _approx_count_distinct("store_id").alias("active_stores"),
        _approx_count_distinct("product_id").alias("active_products"),
        _approx_count_distinct("customer_id").alias("active_customers"),
    )


def arrival_totals(messages: DataFrame) -> DataFrame:
    """Compute partial aggregates per topic partition and five-minute arrival window, mergeable across batches."""
    latency = F.abs(clock.lag_seconds("event_time", "enqueued_time"))
    return (
        with_fields(messages, ["event_time"])
        .groupBy(
            clock.window_start("enqueued_time", clock.FIVE_MINUTES).alias(
                "window_start"
            ),
            "partition_id",
        )
        .agg(
            count("*").alias("messages"),
            count("event_time").alias("timed_messages"),
            count_if(col("event_time") < floor_time()).alias("late_messages"),
            F.sum(latency.cast("double")).alias("latency_total"),
            F.max(latency).alias("max_latency_seconds"),
        )
    )


def arrival_health(totals: DataFrame) -> DataFrame:
    """Merge the ``arrival_totals`` of all batches into volume, latency and status per partition and window."""
    avg_latency = pooled_mean("latency_total", "timed_messages")
    return totals.groupBy(*_ARRIVAL_KEYS).agg(
        F.sum("messages").alias("messages"),
        F.sum(col("messages") - col("timed_messages")).alias("untimed_messages"),
        F.sum("late_messages").alias("late_messages"),
        avg_latency.alias("avg_latency_seconds"),
        F.max("max_latency_seconds").alias("max_latency_seconds"),
        latency_status(avg_latency).alias("health_status"),
    )


def active_count_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the hourly counts table written by ``start_active_counts``."""
    return UpsertTable(
        spark,
        f"{output_path}/active_counts",
        _ACTIVE_SCHEMA,
        "window_start",
        clock.WEEK,
    )


def arrival_health_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the health metrics table written by ``start_arrival_health``."""
    return UpsertTable(
        spark, f"{output_path}/arrival_health", _ARRIVAL_SCHEMA, "window_start"
    )


def start_active_counts(transactions: DataFrame, run: StreamRun) -> StreamingQuery:
    """Start a query that upserts hourly counts. State is only one row per hour, so it uses Spark's state store."""
    table = active_count_table(transactions.sparkSession, run.output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updated_counts:
            # Force evaluation even if the output already exists: the state store only commits computed batches.
            updated_counts.count()
            table.revise(
                updated_counts, updated_counts.select("window_start"), batch_id
            )

    return run.each_batch(
        active_counts(transactions), process_batch, output_mode="update"
    )


def start_arrival_health(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Start a query that upserts arrival health metrics, regardless of how far any partition lags."""
    log = BatchLog(
        messages.sparkSession,
        f"{run.output}/arrival_totals",
        _ARRIVAL_TOTALS_SCHEMA,
        "window_start",
    )
    table = arrival_health_table(messages.sparkSession, run.output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changed_keys = log.append(
            arrival_totals(ensure_parallelism(batch)), batch_id
        ).select(*_ARRIVAL_KEYS)
        totals = log.around(changed_keys.select("window_start")).join(
            changed_keys, _ARRIVAL_KEYS, "semi"
        )
        table.revise(arrival_health(totals), changed_keys, batch_id)

    return run.each_batch(messages, process_batch)


def _approx_count_distinct(column_name: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashed = when(col(column_name).isNotNull(), xxhash64(column_name))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _HLL_LG_CONFIG_K))
