"""Small-file compaction for append-only tables, to speed up downstream reads.

The jobs themselves do not need it to stay fast. It does not run automatically, because a stream reading from
such a table would reprocess the compacted files as new data.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillwise.session import prepare
from tillwise.sources import folders
from tillwise.sources.outputs import (
    DAY_PARTITION_COLUMN,
    OutputTable,
    list_day_partitions,
)

logger = logging.getLogger(__name__)


def compact_tables(spark: SparkSession, output: str) -> None:
    """Publish a compacted version of every versioned Parquet table under ``output``. Stop all writers first."""
    for name in folders.glob_paths(prepare(spark), output, "[!_]*"):
        path = f"{output}/{name}"
        version_path = folders.current_version_path(spark, path)
        partition_cols = (
            {DAY_PARTITION_COLUMN: col(DAY_PARTITION_COLUMN)}
            if list_day_partitions(spark, path)
            else {}
        )
        if version_path != path and folders.glob_paths(
            spark, version_path, "*/" * len(partition_cols) + "*.parquet"
        ):
            df = spark.read.parquet(version_path)
            OutputTable(
                spark,
                path,
                df.drop(*partition_cols).schema.toDDL(),
                partition_cols,
                rebalance=True,
            ).replace(df)
            logger.info("Compacted %s", path)
