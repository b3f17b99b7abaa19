"""The main streaming job: derives transactions, five-minute totals, alerts and tiles from raw sales messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import clock
from tillwise.functions.arithmetic import coalesce_zero
from tillwise.functions.weather import normalise_weather
from tillwise.session import ensure_parallelism, run_concurrently
from tillwise.streaming.anomalies import SPIKE_DIP_ALERTS
from tillwise.streaming.messages import CONTEXT_FIELDS, parse_sales, with_category
from tillwise.streaming.revisions import BatchLog
from tillwise.streaming.runs import StreamRun
from tillwise.streaming.summaries import (
    SUMMARY,
    TILES,
    partial_totals_log,
    compute_partial_totals,
)

TRANSACTION_SCHEMA = """
    event_id bigint, event_time timestamp, store_id string, product_id string, units_sold bigint,
    unit_price double, revenue double, temperature double, weather string, holiday bigint, category string,
    enqueued_time timestamp, ingest_lag_seconds bigint
"""


def to_transactions(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Parse sales messages into typed transactions with product categories, dropping unparseable messages."""
    return parsed_sales_to_transactions(
        parse_sales(messages, optional=CONTEXT_FIELDS), products
    )


def parsed_sales_to_transactions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Convert parsed sales messages to the transaction schema."""
    return with_category(sales, products).select(
        *("event_id", "event_time", "store_id", "product_id"),
        col("quantity").alias("units_sold"),
        col("price").alias("unit_price"),
        (col("quantity") * col("price")).alias("revenue"),
        "temperature",
        normalise_weather(col("weather")).alias("weather"),
        coalesce_zero("holiday").alias("holiday"),
        "category",
        "enqueued_time",
        clock.lag_seconds("event_time", "enqueued_time").alias("ingest_lag_seconds"),
    )


def transaction_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the transactions table that the job appends to."""
    return BatchLog(spark, f"{output}/transactions", TRANSACTION_SCHEMA, "event_time")


def start_sales_stream(
    messages: DataFrame, products: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Write all four outputs from one query, so that each message is read and parsed once."""
    spark = messages.sparkSession
    tx_log = transaction_log(spark, run.output)
    totals_log = partial_totals_log(spark, run.output)

    def update_windows(new_transactions: DataFrame, batch_id: int) -> None:
        sales = new_transactions.withColumnsRenamed(
            {"units_sold": "quantity", "unit_price": "price"}
        )
        new_totals = totals_log.append(compute_partial_totals(sales), batch_id)
        refresh_tasks = [
            partial(
                view.refresh, run.output, totals_log, new_totals, batch_id, products
            )
            for view in (SUMMARY, TILES)
        ]
        run_concurrently(spark, refresh_tasks)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_transactions = tx_log.append(
            to_transactions(ensure_parallelism(batch_df), products), batch_id
        )
        update_alerts = partial(
            SPIKE_DIP_ALERTS.refresh, run.output, tx_log, new_transactions, batch_id
        )
        run_concurrently(
            spark, [partial(update_windows, new_transactions, batch_id), update_alerts]
        )

    return run.each_batch(messages, process_batch)
