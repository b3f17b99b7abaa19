"""Append-only streaming sinks for the raw archive, weather readings, market ticks and high-value alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    day,
    hour,
    lit,
    month,
    octet_length,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.session import ensure_parallelism
from tillwise.sources import schemas
from tillwise.sources.outputs import OutputTable
from tillwise.sources.tables import read_table
from tillwise.streaming.messages import parse_sales, parse_ticks, parse_weather
from tillwise.streaming.revisions import append_batch
from tillwise.streaming.runs import StreamRun

ARCHIVE_FLUSH_SECONDS = 300
HIGH_VALUE_THRESHOLD = 1000.0

WEATHER_SCHEMA = """
    weather_time timestamp, store_id string, region string, temperature double, precipitation_mm double,
    weather string, normal_condition string
"""
TICK_SCHEMA = "stock_time timestamp, stock_symbol string, sector string, stock_price double, volume bigint"
HIGH_VALUE_SCHEMA = """
    event_id bigint, alert_time timestamp, store_id string, product_id string, alert_type string,
    alert_value double
"""

_ARRIVAL_PARTS = {
    "archive_year": year,
    "archive_month": month,
    "archive_day": day,
    "archive_hour": hour,
}
_ARCHIVE_PARTITION_COLUMNS = ["partition_id", *_ARRIVAL_PARTS]


def start_archive(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Archive every message unchanged, partitioned by topic partition and arrival hour."""
    archive_rows = messages.withColumns(
        {name: extract("enqueued_time") for name, extract in _ARRIVAL_PARTS.items()}
    )
    return run.append_files(
        archive_rows, _ARCHIVE_PARTITION_COLUMNS, ARCHIVE_FLUSH_SECONDS
    )


def read_archive(spark: SparkSession, output_path: str) -> DataFrame:
    """Read archived messages with their partition columns. Filtering on those enables partition pruning."""
    return read_table(
        spark,
        output_path,
        ", ".join([schemas.SALES_EVENTS, *(f"{name} int" for name in _ARRIVAL_PARTS)]),
    )


def summarize_archive_partitions(archive: DataFrame) -> DataFrame:
    """Compute per-partition statistics for reconciling the archive with the source topic."""
    return archive.groupBy(*_ARCHIVE_PARTITION_COLUMNS).agg(
        count("*").alias("message_count"),
        count_if(col("payload").isNull()).alias("null_payloads"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
    )


def start_weather_store(weather_events: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append the cleaned readings to the weather table."""
    return run.append_files(parse_weather(weather_events))


def start_tick_store(stock_events: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append the cleaned ticks to the stock table."""
    return run.append_files(parse_ticks(stock_events))


def high_value_alerts(
    messages: DataFrame, above: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return an alert for each sale whose revenue exceeds ``above``."""
    return (
        parse_sales(messages)
        .filter(col("revenue") > above)
        .select(
            "event_id",
            col("event_time").alias("alert_time"),
            "store_id",
            "product_id",
            lit("high_value").alias("alert_type"),
            col("revenue").alias("alert_value"),
        )
    )


def high_value_table(spark: SparkSession, output_path: str) -> OutputTable:
    """Return the alerts table written by ``start_high_value_alerts``."""
    return OutputTable(spark, f"{output_path}/high_value_alerts", HIGH_VALUE_SCHEMA)


def start_high_value_alerts(
    messages: DataFrame, run: StreamRun, above: float = HIGH_VALUE_THRESHOLD
) -> StreamingQuery:
    """Append high-value alerts from the sales stream to the alerts table."""
    table = high_value_table(messages.sparkSession, run.output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(
            table, high_value_alerts(ensure_parallelism(batch), above), batch_id
        )

    return run.each_batch(messages.select("event_id", "payload"), process_batch)
