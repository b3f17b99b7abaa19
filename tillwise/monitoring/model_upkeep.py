"""Hourly demand model maintenance: check for drift and, if triggered, back up, retrain and promote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillwise.ml import demand
from tillwise.ml.features import TARGETS
from tillwise.ml.learners import Boosting
from tillwise.ml.model_store import ModelBundle
from tillwise.ml.retraining import RETRAINING_BOOSTING, retrain_and_promote
from tillwise.monitoring import forecast_drift
from tillwise.monitoring.event_log import logged_failures
from tillwise.monitoring.forecast_drift import DriftPolicy
from tillwise.operators.recency import AsOf
from tillwise.session import checkpoint
from tillwise.sources.outputs import create_literal_df
from tillwise.sources.tables import Tables
from tillwise.sources.text_files import replace_json

SKIPPED = "SKIPPED"


def retrain_on_drift(
    tables: Tables,
    models_path: str,
    output: str,
    policy: DriftPolicy = DriftPolicy(),
    boosting: Boosting = RETRAINING_BOOSTING,
    dry_run: bool = False,
    as_of: AsOf = None,
) -> DataFrame:
    """Retrain on drift and return the per-target drift and retraining report written to ``<output>/upkeep_report``.

    The live models are backed up to ``<models_path>/backup`` before retraining and change only on promotion. A
    single event is logged at the end of the run, so only a completed retraining starts the cooldown. A dry run
    skips retraining.
    """
    spark = tables.spark
    log = forecast_drift.open_log(tables, output)
    with logged_failures(log):
        drift_df = checkpoint(
            forecast_drift.check_recent_drift(tables, log, policy, as_of)
        )
        drift, transactions, live_bundle = (
            drift_df.first(),
            tables.transactions,
            ModelBundle.load(spark, models_path),
        )
        if drift.triggered and not dry_run:
            backup_version = live_bundle.save_copy(f"{models_path}/backup").version_name
            retraining_df = retrain_and_promote(
                transactions, models_path, f"{output}/retraining", boosting
            )
            live_bundle = ModelBundle.load(spark, models_path)
        else:
            backup_version, retraining_df = None, _build_skipped_retraining_report(
                transactions
            )
        summary = retraining_df.join(
            demand.held_out_errors(transactions, live_bundle), "target", "left"
        ).select(
            "target",
            lit(drift.n_samples).cast("bigint").alias("n_samples"),
            lit(drift.mae).alias("drift_mae"),
            lit(drift.triggered).alias("triggered"),
            "test_rows",
            when(col("decision") == SKIPPED, col("r2"))
            .otherwise(col("old_r2"))
            .alias("old_r2"),
            "new_r2",
            "decision",
            lit(live_bundle.version_name).alias("live_version"),
            lit(backup_version).cast("string").alias("backup_version"),
            col("rmse").alias("live_rmse"),
            col("r2").alias("live_r2"),
        )
        report = replace_json(summary, f"{output}/upkeep_report")
    forecast_drift.log_drift_result(
        log,
        drift_df.withColumn("model_version", lit(live_bundle.version_name)),
        policy,
        dry_run,
    )
    return report


def _build_skipped_retraining_report(transactions: DataFrame) -> DataFrame:
    test_rows = transactions.filter(demand.fold() == 0).count()
    schema = (
        "target string, test_rows bigint, old_r2 double, new_r2 double, decision string"
    )
    rows = [(target, test_rows, None, None, SKIPPED) for target in TARGETS]
    return create_literal_df(transactions.sparkSession, schema, rows)
