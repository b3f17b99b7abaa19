"""Health checks and rollback decisions for the live model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    when,
)

from tillwise.functions import json_values
from tillwise.functions.arithmetic import coalesce_zero
from tillwise.functions.json_values import number
from tillwise.monitoring.forecast_drift import MAE_THRESHOLD
from tillwise.monitoring.history import (
    DRIFT_DETECTED,
    DRIFT_OK,
    MODEL_PROMOTED,
    MODEL_ROLLBACK,
    RETRAIN_COMPLETED,
)
from tillwise.operators.joins import look_up
from tillwise.operators.ordering import with_preceding_totals
from tillwise.session import checkpoint

UNHEALTHY_REASONS = ("unstable", "mape_high", "mae_high")
NO_ACTION = "none"
ROLLED_BACK = "rolled_back"
ROLLBACK_FAILED = "rollback_failed"

_EVENT_ORDER = ["event_time", "monitor_id"]


@dataclass(frozen=True)
class HealthThresholds:
    """Minimum model age and prediction count for evaluation, and limits on consecutive rejections and error."""

    grace_period: timedelta = timedelta(hours=2)
    least_predictions: int = 10
    rejections_in_a_row: int = 2
    highest_mape: float = 50.0
    mae_factor: float = 2.0


def assess_health(
    events: DataFrame, thresholds: HealthThresholds = HealthThresholds()
) -> DataFrame:
    """Return one row with the live model version, latest drift report, health status and resulting action.

    The live model is determined by the latest promotion or rollback event.
    """
    events = events.filter(col("event_time").isNotNull())
    event_type = col("event_type")
    version_change = struct(
        "event_time",
        (event_type == MODEL_PROMOTED).alias("is_promotion"),
        "monitor_id",
        "model_version",
    )
    state = events.agg(
        F.max("event_time").alias("event_time"),
        F.max(when(event_type == MODEL_PROMOTED, col("event_time"))).alias(
            "promoted_at"
        ),
        F.max(
            when(event_type.isin(MODEL_PROMOTED, MODEL_ROLLBACK), version_change)
        ).alias("model"),
    )
    report = (
        _with_reports(_get_latest_events(_filter_drift_checks(events), 1))
        .select("report")
        .scalar()
    )
    is_healthy = ~col("reason").isin(*UNHEALTHY_REASONS)
    return (
        state.withColumns(
            {
                "report": report,
                "rejections": _count_recent_rejections(events, thresholds),
            }
        )
        .select(
            "model.model_version",
            "report.*",
            _health_reason(thresholds).alias("reason"),
        )
        .withColumns(
            {
                "healthy": is_healthy,
                "action_taken": when(is_healthy, NO_ACTION).otherwise("rollback"),
            }
        )
    )


def replay_model_lifecycle(
    events: DataFrame, thresholds: HealthThresholds = HealthThresholds()
) -> DataFrame:
    """Apply the ``assess_health`` rules as of each logged drift check, rolling back when the model is unhealthy.

    A promotion makes the previously live model the only backup. A rollback restores and retains that backup, which
    stays live until the next promotion. A promotion's backup is therefore the latest earlier promotion that was never
    rolled back; the first promotion cannot be rolled back. This is computed with running maxima over ranges of the log.
    """
    events = events.filter(col("event_time").isNotNull())
    checks = checkpoint(_evaluate_drift_checks(events, thresholds))
    failures = (
        checks.filter("is_unhealthy")
        .groupBy("promotion_id")
        .agg(F.min(struct(*_EVENT_ORDER)).alias("first_failure"))
    )
    promotions = (
        events.filter(col("event_type") == MODEL_PROMOTED)
        .select(*_EVENT_ORDER, "model_version", col("monitor_id").alias("promotion_id"))
        .join(failures, "promotion_id", "left")
    )
    promotion = struct(*_EVENT_ORDER, "model_version")
    is_first = promotion == promotions.select(F.min(promotion)).scalar()
    backup_candidate = when(col("first_failure").isNull() | is_first, promotion)
    deployments = with_preceding_totals(
        promotions.withColumn("lasting", backup_candidate),
        _EVENT_ORDER,
        maxima={"backup": col("lasting")},
    )

    def resolve_live_version(should_roll_back: Column) -> Column:
        use_backup = col("backup").isNotNull() & should_roll_back
        return when(use_backup, col("backup.model_version")).otherwise(
            col("model_version")
        )

    action = (
        when(~col("is_unhealthy"), NO_ACTION)
        .when(isnull("backup"), ROLLBACK_FAILED)
        .otherwise(ROLLED_BACK)
    )
    return look_up(checks, deployments.drop(*_EVENT_ORDER), ["promotion_id"]).select(
        "monitor_id",
        col("event_time").alias("checked_at"),
        resolve_live_version(col("first_failure") < struct(*_EVENT_ORDER)).alias(
            "checked_version"
        ),
        "reason",
        action.alias("action_taken"),
        resolve_live_version(col("first_failure") <= struct(*_EVENT_ORDER)).alias(
            "live_version"
        ),
    )


def get_final_live_version(events: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the live ``model_version`` after all promotions and checks, or no rows if no model is live."""
    promotions = events.filter(col("event_type") == MODEL_PROMOTED).dropna(
        subset="event_time"
    )
    checks_with_model = checks.filter(col("reason") != "no_model").select(
        "checked_at", "monitor_id", "live_version"
    )
    return _get_latest_events(
        promotions.select(*_EVENT_ORDER, "model_version").union(checks_with_model), 1
    )


def _health_reason(thresholds: HealthThresholds) -> Column:
    return (
        when(col("promoted_at").isNull(), "no_model")
        .when(
            col("promoted_at") > col("event_time") - thresholds.grace_period,
            "grace_period",
        )
        .when(col("report").isNull(), "no_report")
        .when(
            col("report.n_samples") < thresholds.least_predictions,
            "too_few_predictions",
        )
        .when(col("rejections") >= thresholds.rejections_in_a_row, "unstable")
        .when(col("report.mape") > thresholds.highest_mape, "mape_high")
        .when(
            col("report.mae") > thresholds.mae_factor * col("report.threshold"),
            "mae_high",
        )
        .otherwise("ok")
    )


def _evaluate_drift_checks(
    events: DataFrame, thresholds: HealthThresholds
) -> DataFrame:
    """Return each drift check with its health ``reason`` and the latest preceding promotion."""
    event_type = col("event_type")
    is_run = event_type == RETRAIN_COMPLETED
    lifecycle_events = json_values.with_parsed_json(
        events.filter(event_type.isin(MODEL_PROMOTED, RETRAIN_COMPLETED)), "details"
    )
    timeline = lifecycle_events.select(
        *_EVENT_ORDER, event_type, _was_rejected().alias("rejected")
    ).unionByName(
        _with_reports(_filter_drift_checks(events)).select(
            *_EVENT_ORDER, event_type, "report"
        ),
        allowMissingColumns=True,
    )
    promotion = when(event_type == MODEL_PROMOTED, struct(*_EVENT_ORDER))
    running_totals = with_preceding_totals(
        timeline,
        _EVENT_ORDER,
        sums={"runs": is_run.cast("int")},
        maxima={"promotion": promotion},
    )
    unrejected_run_number = when(is_run & ~col("rejected"), col("runs") + 1)
    reason = _health_reason(thresholds)
    return (
        with_preceding_totals(
            running_totals,
            _EVENT_ORDER,
            maxima={"last_unrejected": unrejected_run_number},
        )
        .filter(col("report").isNotNull())
        .withColumn("rejections", col("runs") - coalesce_zero("last_unrejected"))
        .withColumns(
            {
                "promoted_at": col("promotion.event_time"),
                "promotion_id": col("promotion.monitor_id"),
            }
        )
        .select(
            *_EVENT_ORDER,
            "promotion_id",
            reason.alias("reason"),
            reason.isin(*UNHEALTHY_REASONS).alias("is_unhealthy"),
        )
    )


def _get_latest_events(events: DataFrame, count: int) -> DataFrame:
    return events.orderBy(*map(desc, _EVENT_ORDER)).limit(count)


def _filter_drift_checks(events: DataFrame) -> DataFrame:
    checks = json_values.with_parsed_json(
        events.filter(col("event_type").isin(DRIFT_OK, DRIFT_DETECTED)), "details"
    )
    return checks.filter(json_values.is_object())


def _with_reports(checks: DataFrame) -> DataFrame:
    threshold = coalesce(number("threshold_mae"), lit(MAE_THRESHOLD))
    checks_with_metrics = checks.withColumns(
        {"threshold": threshold, "metrics": json_values.get_non_string_value("metrics")}
    )
    report = struct(
        coalesce_zero(json_values.integer("n_samples")).alias("n_samples"),
        coalesce_zero(number("mae")).alias("mae"),
        coalesce_zero(number("mape")).alias("mape"),
        "threshold",
    )
    return json_values.with_parsed_json(checks_with_metrics, "metrics").withColumn(
        "report", report
    )


def _was_rejected() -> Column:
    return json_values.text("decision").eqNullSafe("REJECT")


def _count_recent_rejections(events: DataFrame, thresholds: HealthThresholds) -> Column:
    runs = _get_latest_events(
        events.filter(col("event_type") == RETRAIN_COMPLETED),
        thresholds.rejections_in_a_row,
    )
    return (
        json_values.with_parsed_json(runs, "details")
        .select(count_if(_was_rejected()))
        .scalar()
    )
