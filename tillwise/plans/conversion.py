"""Convert CSV transaction exports to Parquet."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillwise.sources.outputs import OutputTable, column_names
from tillwise.sources.schemas import TRANSACTION_EXPORT
from tillwise.sources.tables import require_columns
from tillwise.sources.text_files import read_csv

logger = logging.getLogger(__name__)


class ConversionResult(NamedTuple):
    """The written Parquet table and its row count."""

    table: DataFrame
    rows_converted: int


def convert_export(spark: SparkSession, source: str, output: str) -> ConversionResult:
    """Convert the CSV files at ``source`` to Snappy-compressed Parquet, preserving all values."""
    export_df = read_csv(spark, source, TRANSACTION_EXPORT)
    require_columns(export_df, column_names(TRANSACTION_EXPORT))
    table = OutputTable(
        spark, output, TRANSACTION_EXPORT, options={"compression": "snappy"}
    ).replace(export_df)
    result = ConversionResult(table, table.count())
    logger.info("Converted %d rows from %s", result.rows_converted, source)
    return result


def control_totals(transactions: DataFrame) -> DataFrame:
    """Compute control totals by store, category and weather to reconcile a converted export with its source."""
    return transactions.groupBy("store_id", "category", "weather").agg(
        count("*").alias("tx_count"),
        F.sum("units_sold").alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
        count("temperature").alias("temperature_count"),
        F.max("event_time").alias("last_event_time"),
    )
