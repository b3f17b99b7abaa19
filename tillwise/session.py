"""Spark session configuration, execution helpers and shared storage for intermediate data."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# The jobs depend on these, so they are also applied to caller-provided sessions.
REQUIRED_SETTINGS = {
    # Dates, hours and windows are UTC throughout.
    "spark.sql.session.timeZone": "UTC",
    # Accept JSON objects with duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The JVM does not JIT-compile larger methods, which makes long validation expressions several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default INT96 timestamps have no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # No job adds classes to its session. Isolation would cost a network request for every class lookup during
    # code generation, and would prevent streaming sessions from sharing compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # One micro-batch generates more classes than the default cache size of 100, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Cap the splits per input partition so that a small batch does not fan out to one task per cluster core.
_MAX_SPLITS = 16


def build_session(
    app_name: str = "tillwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to a running session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir and not urlparse(current_dir or "").path.startswith(
        f"{urlparse(configured_dir).path.rstrip('/')}/"
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so the planner has an accurate size for choosing broadcasts up front."""
    folder = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` ahead of expensive parsing if there are fewer partitions than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions = rows.rdd.getNumPartitions()
    return (
        rows.repartition(min(cores, partitions * _MAX_SPLITS))
        if 0 < partitions < cores
        else rows
    )


def estimate_num_partitions(rows: DataFrame, rows_per_task: int) -> int:
    """Estimate the partition count needed for at most about ``rows_per_task`` rows per task. Triggers a count.

    Spark sizes tasks by compressed bytes, a poor cost estimate for an aggregation with nearly one group per row.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(rows.count() / rows_per_task), min(cores, _MAX_SPLITS))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit. Lineage is preserved."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently, up to ``max_workers`` if set, and return their results in order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]
