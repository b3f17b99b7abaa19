"""Write to the monitoring event log, the source for retraining history, the model registry and health checks."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_format,
    desc,
    lit,
    struct,
    to_json,
    when,
)

from tillwise.functions import json_values
from tillwise.functions.arithmetic import coalesce_zero
from tillwise.monitoring.history import (
    MODEL_PROMOTED,
    MODEL_ROLLBACK,
    MONITOR_ERROR,
    RETRAIN_COMPLETED,
)
from tillwise.operators.ordering import with_new_ids
from tillwise.sources import schemas
from tillwise.sources.outputs import OutputTable, create_empty_df

logger = logging.getLogger(__name__)

MODEL_REJECTED = "model_rejected"


def get_log_table(spark: SparkSession, output: str) -> OutputTable:
    """Return the monitoring event log table under ``output``."""
    return OutputTable(spark, f"{output}/monitoring_events", schemas.MONITORING_EVENTS)


def log_event(log: OutputTable, event: DataFrame, details: Column) -> None:
    """Append one event with the next ID, serializing the ``details`` struct as JSON. Missing columns are null."""
    monitor_id = log.settled().select(coalesce_zero(F.max("monitor_id")) + 1).first()[0]
    event = event.withColumns(
        {"monitor_id": lit(monitor_id), "details": to_json(details)}
    )
    log.append_next(_align_to_log_schema(event, log))


def log_retraining(log: OutputTable, runs: DataFrame, now: Column) -> None:
    """Log the completion of the latest retraining run, followed by its promotion or rejection."""
    latest_run = (
        runs.orderBy(desc("run_time"))
        .limit(1)
        .withColumns({"event_time": now, "mae_value": col("revenue_mae")})
    )
    details = struct(
        date_format("run_time", "yyyyMMdd_HHmmss").alias("run_id"),
        col("run_time").alias("timestamp"),
        *("decision", "revenue_r2", "quantity_r2"),
    )
    outcome = when(col("decision") == "PROMOTE", MODEL_PROMOTED).otherwise(
        MODEL_REJECTED
    )
    for event_type in (lit(RETRAIN_COMPLETED), outcome):
        log_event(log, latest_run.withColumn("event_type", event_type), details)


def log_rollbacks(log: OutputTable, checks: DataFrame) -> None:
    """Log a rollback event for each unhealthy check not yet logged, recording the resulting live version."""
    logged_rollbacks = json_values.with_parsed_json(
        log.settled().filter(col("event_type") == MODEL_ROLLBACK), "details"
    )
    unlogged_checks = checks.join(
        logged_rollbacks.select(json_values.integer("monitor_id").alias("monitor_id")),
        "monitor_id",
        "anti",
    )
    if unlogged_checks.isEmpty():
        return
    events = unlogged_checks.orderBy("checked_at", "monitor_id").select(
        col("checked_at").alias("event_time"),
        lit(MODEL_ROLLBACK).alias("event_type"),
        col("live_version").alias("model_version"),
        to_json(
            struct("monitor_id", "checked_version", "reason", "action_taken")
        ).alias("details"),
    )
    log.append_next(
        _align_to_log_schema(with_new_ids(events, "monitor_id", log.read()), log)
    )


def log_version_revert(
    log: OutputTable, health_report: DataFrame, restored_version: str
) -> None:
    """Log a rollback from the health report's version to ``restored_version``, using the log's latest event time."""
    event = health_report.withColumnRenamed(
        "model_version", "checked_version"
    ).withColumns(
        {
            "event_time": log.read().select(F.max("event_time")).scalar(),
            "event_type": lit(MODEL_ROLLBACK),
            "model_version": lit(restored_version),
        }
    )
    log_event(log, event, struct("checked_version", "reason"))


@contextmanager
def logged_failures(log: OutputTable) -> Iterator[None]:
    """Log any exception raised in the block as a ``monitor_error`` event, then re-raise it."""
    try:
        yield
    except Exception as error:
        logger.exception("The monitor failed")
        details = struct(lit("error").alias("status"), lit(str(error)).alias("error"))
        event_columns = {
            "event_time": current_timestamp(),
            "event_type": lit(MONITOR_ERROR),
        }
        log_event(log, log.spark.range(1).withColumns(event_columns), details)
        raise


def _align_to_log_schema(events: DataFrame, log: OutputTable) -> DataFrame:
    return create_empty_df(log.spark, log.schema).unionByName(
        events, allowMissingColumns=True
    )
