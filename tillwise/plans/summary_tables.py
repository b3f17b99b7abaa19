"""Summary tables built from the transactions by full refresh."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwise.functions import clock
from tillwise.ml.features import hourly_training_rows
from tillwise.operators.recency import AsOf
from tillwise.reports.sales import aggregate_product_windows, store_hours
from tillwise.sources.outputs import partition_by_month, replace_table

logger = logging.getLogger(__name__)


class TrainingTable(NamedTuple):
    """The stored training table and its row count."""

    table: DataFrame
    rows_prepared: int


def rebuild_training_table(
    transactions: DataFrame, output: str, as_of: AsOf = None
) -> TrainingTable:
    """Rebuild the hourly training table from the last 90 days of transactions."""
    table = replace_table(hourly_training_rows(transactions, as_of=as_of), output)
    result = TrainingTable(table, table.count())
    logger.info("Prepared %d training rows in %s", result.rows_prepared, output)
    return result


def rebuild_product_hours(transactions: DataFrame, output: str) -> DataFrame:
    """Rebuild the table of hourly totals per store and product."""
    return replace_table(
        aggregate_product_windows(transactions, clock.HOUR),
        output,
        partition_by_month("window_start"),
    )


def rebuild_store_hours(transactions: DataFrame, output: str) -> DataFrame:
    """Rebuild the table of hourly totals per store."""
    return replace_table(
        store_hours(transactions), output, partition_by_month("window_start")
    )
