"""Monitoring queries and jobs that run against a folder of tables.

Jobs write to ``output``, which defaults to a new scratch path in the shared folder. ``monitor`` is the output
path of a drift monitor; if set, its log is read instead of the folder's monitoring events.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.ml import model_store
from tillwise.ml.learners import Boosting, Ridge
from tillwise.ml.retraining import (
    RETRAINING_BOOSTING,
    get_history_table,
    retrain_and_promote,
)
from tillwise.monitoring import (
    data_drift,
    event_log,
    forecast_drift,
    health,
    history,
    model_upkeep,
    registry,
    shadow,
)
from tillwise.reports.forecasts import compute_product_accuracy
from tillwise.session import checkpoint, run_concurrently, new_scratch_path
from tillwise.sources.tables import Tables, read_table
from tillwise.sources.text_files import replace_json

logger = logging.getLogger(__name__)


def monitoring_summary_7d(
    spark: SparkSession,
    folder: str,
    as_of: datetime | None = None,
    monitor: str | None = None,
) -> DataFrame:
    """Summarize the last seven days of monitoring by event type, including errors near or above their threshold."""
    return history.summarize_events(
        _read_monitoring_events(spark, folder, monitor), as_of=as_of
    )


def retrain_history(
    spark: SparkSession,
    folder: str,
    run_file: str | None = None,
    monitor: str | None = None,
) -> DataFrame:
    """Return all retraining runs, each compared with the previous run.

    ``run_file`` is the path to a JSON array of run records to read instead of the monitoring log.
    """
    events = (
        history.read_run_file(spark, run_file)
        if run_file
        else _read_monitoring_events(spark, folder, monitor)
    )
    return history.build_run_history(events)


def retrain_status(
    spark: SparkSession, folder: str, monitor: str | None = None
) -> DataFrame:
    """Return a single-row summary of retraining to date."""
    return history.summarize_retrain_status(
        _read_monitoring_events(spark, folder, monitor)
    )


def model_version_comparison(
    spark: SparkSession, folder: str, monitor: str | None = None
) -> DataFrame:
    """Compare each model version with its predecessor and report the winner for each metric."""
    return history.compare_versions(_read_monitoring_events(spark, folder, monitor))


def model_registry_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    monitor: str | None = None,
) -> DataFrame:
    """Register retrained versions, promote any that ties or beats the best R2, and archive the one it replaces."""
    table = registry.get_registry_table(
        spark, output or new_scratch_path(spark, "registry")
    )
    return registry.register_versions(
        _read_monitoring_events(spark, folder, monitor), table
    ).drop("monitor_id")


def promote_version(spark: SparkSession, output: str, model_version: str) -> DataFrame:
    """Manually promote a version in the registry at ``output`` and archive the previous production version."""
    return registry.promote_to_production(
        registry.get_registry_table(spark, output), model_version
    ).drop("monitor_id")


def best_version(
    spark: SparkSession, output: str, metric: str = "r2_score"
) -> DataFrame:
    """Return the version with the best ``r2_score`` or ``mae`` in the registry at ``output``."""
    return registry.get_best_version(
        registry.get_registry_table(spark, output).read(), metric
    ).drop("monitor_id")


def best_model_versions(
    spark: SparkSession, folder: str, monitor: str | None = None
) -> DataFrame:
    """Return the logged versions with the highest R2 and the lowest MAE, as candidates for manual promotion."""
    return registry.get_best_version_per_metric(
        registry.get_logged_versions(_read_monitoring_events(spark, folder, monitor))
    )


def forecast_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the production model's metrics with total predicted revenue and average forecast accuracy."""
    tables = Tables(spark, folder)
    versions = registry.with_statuses(
        registry.get_logged_versions(tables.monitoring_events)
    )
    return registry.build_forecast_cards(
        versions, compute_product_accuracy(tables.forecasts, tables.transactions)
    )


def model_health_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    limits: health.HealthThresholds = health.HealthThresholds(),
    monitor: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Assess the live model and write the health report.

    If the saved ``models`` path is given, an unhealthy version is also rolled back to its predecessor. The
    rollback is recorded in the ``monitor`` log so that later checks and the registry use the restored version.
    """
    assessment = health.assess_health(
        _read_monitoring_events(spark, folder, monitor), limits
    )
    report = replace_json(
        assessment, output or new_scratch_path(spark, "health-report")
    )
    if models and not (status := report.first()).healthy:
        if restored := model_store.revert_version(spark, models, status.model_version):
            logger.warning(
                "Withdrew %s; %s is live again",
                status.model_version,
                restored.version_name,
            )
            if monitor:
                event_log.log_version_revert(
                    event_log.get_log_table(spark, monitor),
                    report,
                    restored.version_name,
                )
        else:
            logger.warning(
                "%s is unhealthy, but it is not current or has no predecessor",
                status.model_version,
            )
    return report


def model_rollback_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    limits: health.HealthThresholds = health.HealthThresholds(),
    models: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Replay the monitoring log, restoring the backup whenever a drift check finds the live model unhealthy.

    Rollbacks are added to the log at ``output``, which is initialized from the monitoring events. The final live
    version is marked as production in ``<output>/registry``. If the saved ``models`` path is given, its current
    version is also reverted when the log rolls it back. A dry run only returns the check results.
    """
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "rollbacks")
    log = event_log.get_log_table(spark, output)
    events = log.read() if log.exists() else tables.monitoring_events
    checks = checkpoint(health.replay_model_lifecycle(events, limits))
    if dry_run:
        return checks
    failed_checks = checks.filter(col("action_taken") != health.NO_ACTION)
    event_log.log_rollbacks(log.start_as_copy_of(events), failed_checks)
    registry_table = registry.get_registry_table(spark, f"{output}/registry")
    registry.register_versions(
        events.filter(col("event_type") != history.MODEL_ROLLBACK), registry_table
    )
    if live := health.get_final_live_version(events, checks).first():
        registry.record_live_version(registry_table, live.model_version)
    if live and models:
        current = model_store.ModelBundle.load(spark, models).version_name
        if (
            current != live.model_version
            and not failed_checks.filter(col("checked_version") == current).isEmpty()
        ):
            model_store.revert_version(spark, models, current)
    return checks


def drift_monitor_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    policy: forecast_drift.DriftPolicy = forecast_drift.DriftPolicy(),
    dry_run: bool = False,
    models: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Check recent forecasts for drift, then report and log the result.

    If the saved ``models`` path is given, drift also triggers retraining, except in a dry run. The retraining
    result is written to the same log for the registry and the health check to read.
    """
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "drift-monitor")
    report = forecast_drift.monitor_drift(tables, output, policy, dry_run, as_of)
    if models and not dry_run and report.first().triggered:
        retrain_and_promote(tables.transactions, models, f"{output}/retraining")
        runs = get_history_table(spark, f"{output}/retraining").read()
        event_log.log_retraining(
            event_log.get_log_table(spark, output),
            runs,
            report.select("as_of").scalar(),
        )
    return report


def category_price_drift(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Compare the last hour's prices with each category's historical prices to detect mispriced products."""
    return data_drift.compute_price_drift(
        Tables(spark, folder).transactions, as_of=as_of
    )


def feature_drift_tests(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Test the last seven days of price, quantity, revenue and temperature for distribution drift."""
    return data_drift.compute_distribution_drift(
        Tables(spark, folder).transactions, as_of=as_of
    )


def shadow_traffic_routing(
    spark: SparkSession, folder: str, percent: float = shadow.ROUTED_PERCENT
) -> DataFrame:
    """Flag the prediction requests that are also routed to the shadow model."""
    return shadow.route_requests(Tables(spark, folder).requests, percent)


def shadow_evaluation_job(
    spark: SparkSession, folder: str, output: str | None = None, log: str | None = None
) -> DataFrame:
    """Evaluate the shadow model on its logged predictions and write the result.

    ``log`` is the path to JSON Lines prediction files to read instead of the service's log.
    """
    evaluation = shadow.evaluate_shadow(
        shadow.read_prediction_log(spark, log)
        if log
        else Tables(spark, folder).requests
    )
    return replace_json(
        evaluation, output or new_scratch_path(spark, "shadow-evaluation")
    )


def _save_to_new_folder(bundle: model_store.ModelBundle) -> str:
    """Save ``bundle`` as the only version in a new scratch folder and return the path."""
    models_path = new_scratch_path(bundle.codebook.sparkSession, "models")
    bundle.save(models_path)
    return models_path


def _read_monitoring_events(
    spark: SparkSession, folder: str, monitor: str | None
) -> DataFrame:
    if monitor:
        log = event_log.get_log_table(spark, monitor)
        return read_table(spark, log.path, log.schema)
    return Tables(spark, folder).monitoring_events
