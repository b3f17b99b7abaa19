"""Monitor recent forecast error to decide whether the models need retraining."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, struct, when

from tillwise.functions import errors
from tillwise.functions.arithmetic import coalesce_zero
from tillwise.monitoring.event_log import log_event, get_log_table, logged_failures
from tillwise.monitoring.history import DRIFT_DETECTED, DRIFT_OK
from tillwise.operators.recency import AsOf, resolve_as_of
from tillwise.reports.forecasts import forecast_time, compare_to_actuals
from tillwise.sources.outputs import OutputTable
from tillwise.sources.tables import Tables
from tillwise.sources.text_files import replace_json

MAE_THRESHOLD = 25.0


@dataclass(frozen=True)
class DriftPolicy:
    """Retraining trigger settings: MAE threshold, lookback window, minimum sample count and cooldown."""

    threshold: float = MAE_THRESHOLD
    window: timedelta = timedelta(hours=24)
    least_samples: int = 24
    cooldown: timedelta = timedelta(minutes=120)


def assess_drift(
    forecasts: DataFrame,
    transactions: DataFrame,
    events: DataFrame,
    policy: DriftPolicy = DriftPolicy(),
    as_of: AsOf = None,
) -> DataFrame:
    """Return one row with the recent forecast error and whether it triggers retraining."""
    now = resolve_as_of(transactions, as_of)
    recent_forecasts = forecasts.dropna(subset="predicted_revenue").filter(
        forecast_time() >= now - policy.window
    )
    recent_triggers = events.filter(
        col("retrain_triggered") & (col("event_time") > now - policy.cooldown)
    )
    actual = col("actual_revenue")
    predicted = col("predicted_revenue")
    metrics = compare_to_actuals(recent_forecasts, transactions).agg(
        now.alias("as_of"),
        count("*").alias("n_samples"),
        coalesce_zero(errors.mae(actual, predicted)).alias("mae"),
        errors.mape(actual, predicted, "nonzero").alias("mape"),
        coalesce_zero(avg(actual)).alias("mean_actual"),
    )
    has_drifted = (col("n_samples") >= policy.least_samples) & (
        col("mae") > policy.threshold
    )
    return (
        metrics.withColumn(
            "in_cooldown", recent_triggers.select(count("*") > 0).scalar()
        )
        .withColumn("triggered", has_drifted & ~col("in_cooldown"))
        .withColumn(
            "event_type", when(col("triggered"), DRIFT_DETECTED).otherwise(DRIFT_OK)
        )
    )


def monitor_drift(
    tables: Tables,
    output: str,
    policy: DriftPolicy = DriftPolicy(),
    dry_run: bool = False,
    as_of: AsOf = None,
) -> DataFrame:
    """Check for drift, write ``<output>/drift_report`` and log one event in ``<output>/monitoring_events``.

    That log starts as a copy of the monitoring table and is where later runs find the last trigger. A dry
    run logs its finding without asking for retraining, so it starts no cooldown. A failure is logged as a
    ``monitor_error`` and raised again.
    """
    log = open_log(tables, output)
    with logged_failures(log):
        report = replace_json(
            check_recent_drift(tables, log, policy, as_of), f"{output}/drift_report"
        )
    log_drift_result(log, report, policy, dry_run)
    return report


def open_log(tables: Tables, output: str) -> OutputTable:
    """Return the event log under ``output``, initializing it from the monitoring table on first use."""
    return get_log_table(tables.spark, output).start_as_copy_of(
        tables.read_or_empty("monitoring_events")
    )


def check_recent_drift(
    tables: Tables, log: OutputTable, policy: DriftPolicy, as_of: AsOf
) -> DataFrame:
    """Run ``assess_drift`` on the forecasts and recent sales in ``tables``."""
    transactions = tables.with_recent_sales(policy.window, as_of).transactions
    return assess_drift(tables.forecasts, transactions, log.settled(), policy, as_of)


def log_drift_result(
    log: OutputTable, report: DataFrame, policy: DriftPolicy, dry_run: bool
) -> None:
    """Log the result of ``assess_drift``. A retraining trigger starts the cooldown, except in a dry run."""
    event_columns = {
        "event_time": col("as_of"),
        "mae_value": col("mae"),
        "threshold": lit(float(policy.threshold)),
        "retrain_triggered": col("triggered") & lit(not dry_run),
    }
    metrics = struct("n_samples", "mae", "mape").alias("metrics")
    details = struct(
        col("threshold").alias("threshold_mae"), metrics, lit(dry_run).alias("dry_run")
    )
    log_event(log, report.withColumns(event_columns), details)
