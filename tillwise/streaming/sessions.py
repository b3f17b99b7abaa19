"""Sessionization: group each customer's purchases, across all stores, into sessions split by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import clock
from tillwise.session import cached
from tillwise.streaming.revisions import BatchLog, UpsertTable
from tillwise.streaming.runs import StreamRun

SESSION_GAP = timedelta(minutes=30)

SESSION_SCHEMA = """
    customer_id string, session_start timestamp, session_end timestamp, tx_count bigint, total_units bigint,
    total_revenue double, store_count bigint
"""
_PARTIAL_SESSION_SCHEMA = """
    customer_id string, store_id string, first_time timestamp, last_time timestamp, tx_count bigint,
    total_units bigint, total_revenue double
"""


def session_pieces(transactions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate transactions into partial sessions per customer, store and window of length ``gap``.

    A customer's purchases within one such window always belong to the same session.
    """
    return (
        transactions.filter(col("customer_id").isNotNull())
        .groupBy(
            "customer_id",
            "store_id",
            clock.window_start("event_time", gap).alias("window"),
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("tx_count"),
            F.sum("units_sold").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
        )
        .drop("window")
    )


def merge_partial_sessions(
    partials: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial sessions into full sessions. Inactivity of exactly ``gap`` does not end a session.

    The window functions run on one row per customer and time window, which limits skew: even a shared
    account that is constantly active in every store adds only a few dozen rows per day to its task.
    """
    keys = ["customer_id", "window"]
    partials = partials.withColumn("window", clock.window_start("first_time", gap))
    customer_window = Window.partitionBy("customer_id").orderBy("window")
    is_same_session = col("first_time") <= lag("last_time").over(customer_window) + gap
    session_starts = (
        partials.groupBy(*keys)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .withColumn(
            "opens_at", when(is_same_session, None).otherwise(col("first_time"))
        )
        .select(*keys, F.max("opens_at").over(customer_window).alias("session_start"))
    )
    return (
        partials.join(session_starts, keys)
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("tx_count", "total_units", "total_revenue")
            ),
            count_distinct("store_id").alias("store_count"),
        )
    )


def session_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the job's sessions table, which includes open sessions."""
    return UpsertTable(spark, f"{output}/sessions", SESSION_SCHEMA, "session_end")


def start_sessions(
    transactions: DataFrame, run: StreamRun, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Start the sessionization query. Each batch recomputes only the sessions it extends or merges."""
    spark = transactions.sparkSession
    log = BatchLog(
        spark,
        f"{run.output}/session_pieces",
        _PARTIAL_SESSION_SCHEMA,
        "first_time",
        clock.WEEK,
    )
    sessions = session_table(spark, run.output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_partials = log.append(
            session_pieces(batch_df, gap).repartitionByRange(
                "first_time", "customer_id"
            ),
            batch_id,
        )
        if batch_id == 0:
            sessions.revise(merge_partial_sessions(new_partials, gap), None, batch_id)
            return
        new_intervals = new_partials.select("customer_id", "first_time", "last_time")
        with cached(
            _find_mergeable_sessions(sessions, new_intervals, gap)
        ) as affected_sessions:
            time_bounds = _get_customer_time_bounds(
                new_intervals.union(affected_sessions)
            )
            days = sequence(
                clock.window_start("since", clock.DAY), "until", lit(clock.DAY)
            )
            partials = (
                log.around(time_bounds.select(explode(days)), clock.DAY)
                .join(time_bounds, "customer_id")
                .filter(col("first_time").between(col("since"), col("until")))
            )
            sessions.revise(
                merge_partial_sessions(partials, gap), affected_sessions, batch_id
            )

    columns = ["customer_id", "store_id", "event_time", "units_sold", "revenue"]
    return run.each_batch(transactions.select(*columns), process_batch)


def _get_customer_time_bounds(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("customer_id").agg(
        F.min("first_time").alias("since"), F.max("last_time").alias("until")
    )


def _find_mergeable_sessions(
    sessions: UpsertTable, new_intervals: DataFrame, gap: timedelta
) -> DataFrame:
    return (
        sessions.since(new_intervals.select(col("first_time") - gap))
        .join(_get_customer_time_bounds(new_intervals), "customer_id")
        .filter(
            (col("session_end") >= col("since") - gap)
            & (col("session_start") <= col("until") + gap)
        )
        .select("customer_id", "session_start", "session_end")
    )
