"""Sliding-window alerts on the transactions stream, with a one-minute slide interval."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lead,
    lit,
    sequence,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import clock
from tillwise.functions.arithmetic import round_to_cents
from tillwise.streaming.revisions import BatchLog, IncrementalView
from tillwise.streaming.runs import StreamRun

AVERAGE_THRESHOLD = 200.0
SPIKE_FACTOR = 2.0

_MINUTE_SCHEMA = "minute_end timestamp, store_id string, revenue double, sales bigint"


def minute_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate revenue and sales count per store and minute."""
    minute_end = clock.window_start("event_time", clock.MINUTE) + clock.MINUTE
    return transactions.groupBy(minute_end.alias("minute_end"), "store_id").agg(
        F.sum("revenue").alias("revenue"), count("*").alias("sales")
    )


def high_averages(
    minutes: DataFrame, threshold: float = AVERAGE_THRESHOLD
) -> DataFrame:
    """Return the 15-minute windows in which a store's average sale exceeds ``threshold``."""
    average = col("total") / col("tx_count")
    sum_specs = {"total": ("revenue", 0, 15), "tx_count": ("sales", 0, 15)}
    return _find_alert_windows(
        F.round(average, 6) > threshold, minutes, sum_specs
    ).select(
        (col("window_end") - clock.QUARTER_HOUR).alias("window_start"),
        "window_end",
        "store_id",
        average.alias("avg_revenue"),
        "tx_count",
    )


def revenue_spikes(minutes: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return the five-minute windows whose revenue exceeds ``factor`` times that of the prior five minutes."""
    current = round_to_cents("current")
    previous = round_to_cents("previous")
    sum_specs = {"current": ("revenue", 0, 5), "previous": ("revenue", 5, 10)}
    return _find_alert_windows(
        (previous > 0) & (current > factor * previous), minutes, sum_specs
    ).select(
        "window_end",
        "store_id",
        current.alias("revenue_5m"),
        previous.alias("prev_revenue_5m"),
        (current / previous).alias("growth_ratio"),
    )


HIGH_AVERAGES = IncrementalView(
    name="average_alerts",
    schema="window_start timestamp, window_end timestamp, store_id string, avg_revenue double, tx_count bigint",
    time_column="window_end",
    compute=high_averages,
    look_back=clock.QUARTER_HOUR,
    span=clock.DAY,
)

REVENUE_SPIKES = IncrementalView(
    name="revenue_spikes",
    schema="window_end timestamp, store_id string, revenue_5m double, prev_revenue_5m double, growth_ratio double",
    time_column="window_end",
    compute=revenue_spikes,
    look_back=2 * clock.FIVE_MINUTES,
    span=clock.DAY,
)


def start_average_alerts(
    transactions: DataFrame, run: StreamRun, threshold: float = AVERAGE_THRESHOLD
) -> StreamingQuery:
    """Start a query that maintains ``HIGH_AVERAGES`` from the transactions stream."""
    return _start_view_query(HIGH_AVERAGES, transactions, run, threshold)


def start_revenue_spikes(
    transactions: DataFrame, run: StreamRun, factor: float = SPIKE_FACTOR
) -> StreamingQuery:
    """Start a query that maintains ``REVENUE_SPIKES`` from the transactions stream."""
    return _start_view_query(REVENUE_SPIKES, transactions, run, factor)


def _start_view_query(
    view: IncrementalView, transactions: DataFrame, run: StreamRun, threshold: float
) -> StreamingQuery:
    log = BatchLog(
        transactions.sparkSession,
        f"{run.output}/minute_totals",
        _MINUTE_SCHEMA,
        "minute_end",
        clock.WEEK,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_totals = log.append(
            minute_totals(batch_df).repartitionByRange("minute_end", "store_id"),
            batch_id,
        )
        view.refresh(run.output, log, new_totals, batch_id, threshold)

    return run.each_batch(
        transactions.select("event_time", "store_id", "revenue"), process_batch
    )


def _find_alert_windows(
    condition: Column, minutes: DataFrame, sum_specs: Mapping[str, tuple[str, int, int]]
) -> DataFrame:
    """Return each store and minute-aligned ``window_end`` for which ``condition`` is true.

    ``sum_specs`` maps an output name to ``(column, min_lag, max_lag)``: the column's sum from ``max_lag`` to
    ``min_lag`` minutes before the window end, or null if there were no sales. The sums change only when a
    minute enters or leaves a window frame, so they are computed once per change point and exploded to one row
    per minute only where the condition holds. Rows are partitioned by store and day, so each day's last
    minutes are replicated into the next day's partition.
    """
    change_offsets = sorted(
        {
            0,
            *(
                bound
                for _, min_lag, max_lag in sum_specs.values()
                for bound in (min_lag, max_lag)
            ),
        }
    )
    minute = col("minute")
    change_points = (
        minutes.withColumn("minute", expr("unix_seconds(minute_end) div 60"))
        .withColumn(
            "day",
            explode(
                sequence(_day_index(minute), _day_index(minute + change_offsets[-1]))
            ),
        )
        .withColumn("delay", explode(lit(change_offsets)))
        .withColumn("minute", minute + col("delay"))
    )
    store_day_window = Window.partitionBy("store_id", "day").orderBy(minute)
    rolling_sums = {
        name: F.sum(when(col("delay") == 0, col(column))).over(
            store_day_window.rangeBetween(1 - max_lag, -min_lag)
        )
        for name, (column, min_lag, max_lag) in sum_specs.items()
    }
    return (
        change_points.withColumns(
            {**rolling_sums, "next_change": lead(minute).over(store_day_window)}
        )
        .filter((col("next_change") > minute) & condition)
        .withColumn("minute", explode(sequence(minute, col("next_change") - 1)))
        .filter(_day_index(minute) == col("day"))
        .withColumn("window_end", timestamp_seconds(minute * 60))
    )


def _day_index(minute: Column) -> Column:
    return floor(minute / (clock.DAY // clock.MINUTE))
