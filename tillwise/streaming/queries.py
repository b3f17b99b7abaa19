"""Streaming job entry points. Each reads a directory of tables and returns its output once the query stops.

``run`` sets a job's output path, checkpoint location and trigger mode. If it is omitted, the job
processes all available input and writes to a new scratch path in shared storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.reports.kpis import summarize_signals
from tillwise.sources.tables import Tables, read_table
from tillwise.streaming import (
    activity,
    anomalies,
    correlation,
    landing,
    lateness,
    sales,
    sessions,
    sliding,
    summaries,
    upkeep,
    validation,
)
from tillwise.streaming.runs import StreamRun

_MESSAGES = ["sales_events"]
_TRANSACTIONS = ["sales_transactions"]
_MARKET_STREAMS = ["sales_events", "weather_events", "stock_events"]


def sales_stream_job(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Ingest sales messages as transactions and update the five-minute totals, alerts and dashboard tiles."""
    output = _run_streaming_job(
        spark, folder, run, sales.start_sales_stream, _MESSAGES, ["products"]
    )
    return sales.transaction_log(spark, output).read()


def sales_stream_5m_summary_job(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute five-minute totals per store and product, with previous-window and rolling metrics."""
    output = _run_streaming_job(
        spark, folder, run, summaries.start_summary, _MESSAGES, ["products"]
    )
    return summaries.SUMMARY.read(spark, output)


def stream_realtime_tiles(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute the live dashboard tiles: five-minute totals per store and category."""
    return summaries.TILES.read(
        spark,
        _run_streaming_job(
            spark, folder, run, summaries.start_tiles, _MESSAGES, ["products"]
        ),
    )


def sales_validation_job(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Accept or quarantine each sales message and return the validation results."""
    output = _run_streaming_job(
        spark,
        folder,
        run,
        validation.start_validation,
        _MESSAGES,
        ["stores", "products"],
    )
    return validation.ValidationOutput(spark, output).verdicts()


def stream_accepted_sales(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Return the sales that pass validation, cleaned and deduplicated."""
    output = _run_streaming_job(
        spark,
        folder,
        run,
        validation.start_validation,
        _MESSAGES,
        ["stores", "products"],
    )
    return validation.ValidationOutput(spark, output).accepted_sales()


def stream_rejection_summary(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Count quarantined messages by hour and reason, to show when and why failures began."""
    output = _run_streaming_job(
        spark,
        folder,
        run,
        validation.start_validation,
        _MESSAGES,
        ["stores", "products"],
    )
    return validation.count_rejections_by_hour(
        validation.ValidationOutput(spark, output).rejected.read()
    )


def weather_stock_correlation_job(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute signals over a fan-out join of each sale with subsequent weather readings and market ticks."""
    return correlation.FAN_OUT_CORRELATION.read(
        spark,
        _run_streaming_job(
            spark, folder, run, correlation.start_correlation, _MARKET_STREAMS
        ),
    )


def stream_weather_correlation_once(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute signals per store and window, counting each sale once."""
    view = correlation.SINGLE_COUNT_CORRELATION
    return view.read(
        spark,
        _run_streaming_job(
            spark,
            folder,
            run,
            correlation.start_correlation,
            _MARKET_STREAMS,
            view=view,
        ),
    )


def correlation_signal_summary(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Summarize the last 24 hours of the correlation job's output by signal."""
    return summarize_signals(weather_stock_correlation_job(spark, folder, run))


def stream_regional_weather_join(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Join each sale to its region's weather readings from the following 15 minutes."""
    streams = ["sales_events", "weather_events"]
    output = _run_streaming_job(
        spark, folder, run, correlation.start_regional_weather, streams, ["stores"]
    )
    return correlation.REGIONAL_WEATHER.read(spark, output)


def raw_event_archive_job(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Archive raw sales messages in hourly partitions and return a summary of each partition."""
    output = _run_streaming_job(spark, folder, run, landing.start_archive, _MESSAGES)
    return landing.summarize_archive_partitions(landing.read_archive(spark, output))


def weather_stream_store_job(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Clean the weather readings and store them."""
    output = _run_streaming_job(
        spark, folder, run, landing.start_weather_store, ["weather_events"]
    )
    return read_table(spark, output, landing.WEATHER_SCHEMA)


def stock_stream_store_job(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Clean the market ticks and store them."""
    output = _run_streaming_job(
        spark, folder, run, landing.start_tick_store, ["stock_events"]
    )
    return read_table(spark, output, landing.TICK_SCHEMA)


def stream_high_value_alerts(
    spark: SparkSession,
    folder: str,
    run: StreamRun | None = None,
    above: float = landing.HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Emit an alert for each sale whose value exceeds ``above``."""
    output = _run_streaming_job(
        spark, folder, run, landing.start_high_value_alerts, _MESSAGES, above=above
    )
    return landing.high_value_table(spark, output).read()


def stream_spike_dip_alerts(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Emit an alert for each sale in either tail of its store's recent sales distribution."""
    output = _run_streaming_job(
        spark, folder, run, anomalies.start_spike_dip_alerts, _MESSAGES
    )
    return anomalies.SPIKE_DIP_ALERTS.read(spark, output)


def stream_spectral_anomaly_scores(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute each sale's spectral residual score and anomaly flag at 95% confidence."""
    output = _run_streaming_job(
        spark, folder, run, anomalies.start_spectral_scores, _MESSAGES
    )
    return anomalies.SPECTRAL_SCORES.read(spark, output)


def stream_late_event_adjustment(
    spark: SparkSession,
    folder: str,
    run: StreamRun | None = None,
    late_limit: timedelta = lateness.LATE_ARRIVAL_TOLERANCE,
    disorder_limit: timedelta = lateness.OUT_OF_ORDER_TOLERANCE,
) -> DataFrame:
    """Adjust each message's event time according to the late-arrival and out-of-order policy."""
    tolerances = {"late_limit": late_limit, "disorder_limit": disorder_limit}
    output = _run_streaming_job(
        spark, folder, run, lateness.start_time_adjustment, _MESSAGES, **tolerances
    )
    return lateness.adjusted_table(spark, output).read()


def stream_sliding_average_alerts(
    spark: SparkSession,
    folder: str,
    run: StreamRun | None = None,
    threshold: float = sliding.AVERAGE_THRESHOLD,
) -> DataFrame:
    """Return the sliding 15-minute windows in which a store's average sale exceeds ``threshold``."""
    output = _run_streaming_job(
        spark,
        folder,
        run,
        sliding.start_average_alerts,
        _TRANSACTIONS,
        threshold=threshold,
    )
    return sliding.HIGH_AVERAGES.read(spark, output)


def stream_revenue_spikes(
    spark: SparkSession,
    folder: str,
    run: StreamRun | None = None,
    factor: float = sliding.SPIKE_FACTOR,
) -> DataFrame:
    """Return sliding five-minute windows where store revenue exceeds ``factor`` times that of the prior five minutes."""
    output = _run_streaming_job(
        spark, folder, run, sliding.start_revenue_spikes, _TRANSACTIONS, factor=factor
    )
    return sliding.REVENUE_SPIKES.read(spark, output)


def stream_purchase_sessions(
    spark: SparkSession,
    folder: str,
    run: StreamRun | None = None,
    gap: timedelta = sessions.SESSION_GAP,
) -> DataFrame:
    """Sessionize each customer's purchases. Inactivity longer than ``gap`` ends a session."""
    output = _run_streaming_job(
        spark, folder, run, sessions.start_sessions, _TRANSACTIONS, gap=gap
    )
    return sessions.session_table(spark, output).read()


def stream_active_counts_approx(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute approximate distinct counts of active stores, products and customers per hour."""
    output = _run_streaming_job(
        spark, folder, run, activity.start_active_counts, _TRANSACTIONS
    )
    return activity.active_count_table(spark, output).read()


def stream_arrival_health(
    spark: SparkSession, folder: str, run: StreamRun | None = None
) -> DataFrame:
    """Report volume, lateness and health per log partition and five-minute arrival window."""
    output = _run_streaming_job(
        spark, folder, run, activity.start_arrival_health, _MESSAGES
    )
    return activity.arrival_health_table(spark, output).read()


def compact_stream(spark: SparkSession, output: str) -> None:
    """Compact the append-only tables in a stopped job's ``output``, or in a warehouse."""
    upkeep.compact_tables(spark, output)


def _run_streaming_job(
    spark: SparkSession,
    folder: str,
    run: StreamRun | None,
    start: Callable[..., StreamingQuery],
    streams: Sequence[str],
    dimensions: Sequence[str] = (),
    **options,
) -> str:
    """Start a job on the named streams and dimension tables, await termination and return its output path."""
    tables, run = Tables(spark, folder), run or StreamRun.once(
        spark, start.__name__.removeprefix("start_")
    )
    inputs = [
        *(run.source(tables, name) for name in streams),
        *map(tables.read, dimensions),
    ]
    start(*inputs, run, **options).awaitTermination()
    return run.output
