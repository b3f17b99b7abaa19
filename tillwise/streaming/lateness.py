"""Late and out-of-order event policy: timestamps are adjusted forward instead of dropping the events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.joins import look_up
from tillwise.operators.ordering import with_preceding_totals
from tillwise.session import ensure_parallelism, cached
from tillwise.sources.outputs import OutputTable
from tillwise.streaming.messages import with_fields
from tillwise.streaming.revisions import append_batch
from tillwise.streaming.runs import StreamRun

LATE_ARRIVAL_TOLERANCE = timedelta(seconds=60)
OUT_OF_ORDER_TOLERANCE = timedelta(seconds=50)

ADJUSTED_SCHEMA = "event_id bigint, store_id string, event_time timestamp, adjusted_time timestamp, adjustment string"
PROGRESS_SCHEMA = "store_id string, reached timestamp"


def floor_time(late_limit: timedelta = LATE_ARRIVAL_TOLERANCE) -> Column:
    """Clamp the event time to no earlier than ``late_limit`` before the arrival time."""
    return greatest("event_time", col("enqueued_time") - late_limit)


def adjust_times(
    arrivals: DataFrame,
    watermarks: DataFrame,
    disorder_limit: timedelta = OUT_OF_ORDER_TOLERANCE,
) -> DataFrame:
    """Advance each ``floor_time`` to within ``disorder_limit`` of its store's high watermark.

    ``watermarks`` holds each store's high watermark from before these arrivals.
    """
    with_running_max = with_preceding_totals(
        arrivals,
        ["enqueued_time", "event_id"],
        ["store_id"],
        maxima={"reached_in_batch": col("floor_time")},
    )
    adjusted_time = greatest(
        "floor_time", greatest("reached", "reached_in_batch") - disorder_limit
    )
    return look_up(with_running_max, watermarks, ["store_id"]).select(
        "event_id",
        "store_id",
        "event_time",
        adjusted_time.alias("adjusted_time"),
        when(adjusted_time > col("floor_time"), "out_of_order")
        .when(adjusted_time > col("event_time"), "late")
        .otherwise("none")
        .alias("adjustment"),
    )


def adjusted_table(spark: SparkSession, output_path: str) -> OutputTable:
    """Return the adjusted timestamps table written by ``start_time_adjustment``."""
    return OutputTable(spark, f"{output_path}/adjusted", ADJUSTED_SCHEMA)


def start_time_adjustment(
    messages: DataFrame,
    run: StreamRun,
    late_limit: timedelta = LATE_ARRIVAL_TOLERANCE,
    disorder_limit: timedelta = OUT_OF_ORDER_TOLERANCE,
) -> StreamingQuery:
    """Start a query that adjusts event times, persisting one high watermark per store between batches."""
    spark = messages.sparkSession
    watermark_table = OutputTable(spark, f"{run.output}/progress", PROGRESS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        watermarks = _get_high_watermarks(watermark_table.read_load(batch_id - 1))
        parsed = with_fields(
            ensure_parallelism(batch), ["store_id", "event_time"]
        ).dropna(subset=["store_id", "event_time"])
        columns = [
            "event_id",
            "store_id",
            "event_time",
            "enqueued_time",
            floor_time(late_limit).alias("floor_time"),
        ]
        with cached(parsed.select(*columns)) as arrivals:
            append_batch(
                adjusted_table(spark, run.output),
                adjust_times(arrivals, watermarks, disorder_limit),
                batch_id,
            )
            append_batch(
                watermark_table,
                _get_high_watermarks(
                    watermarks.union(arrivals.select("store_id", "floor_time"))
                ),
                batch_id,
            )

    return run.each_batch(messages, process_batch)


def _get_high_watermarks(store_times: DataFrame) -> DataFrame:
    return store_times.groupBy("store_id").agg(F.max("reached").alias("reached"))
