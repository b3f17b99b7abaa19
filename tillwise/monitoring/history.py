"""Query the monitoring log for past drift checks and retraining runs.

Run records have two schema versions: legacy records have ``new_r2`` and ``promoted``, current ones ``revenue_r2``,
``quantity_r2`` and ``decision``. Missing metrics are null.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from tillwise.functions import clock, json_values
from tillwise.functions.arithmetic import coalesce_zero
from tillwise.functions.json_values import number
from tillwise.operators.ordering import with_lags
from tillwise.operators.recency import AsOf, recent
from tillwise.session import checkpoint, prepare

DRIFT_OK = "drift_check_ok"
DRIFT_DETECTED = "drift_detected"
RETRAIN_COMPLETED = "retrain_completed"
MODEL_PROMOTED = "model_promoted"
MONITOR_ERROR = "monitor_error"
MODEL_ROLLBACK = "model_rollback"

# An MAE above this fraction of its threshold is flagged as near the threshold.
WARNING_RATIO = 0.8

COMPARED_METRICS = ("new_r2", "revenue_r2", "quantity_r2", "new_mae")


def summarize_events(
    events: DataFrame, period: timedelta = clock.WEEK, as_of: AsOf = None
) -> DataFrame:
    """Aggregate event counts, MAE and retraining triggers by event type over the recent period."""
    mae = col("mae_value")
    threshold = col("threshold")
    return (
        recent(events, period, as_of)
        .groupBy("event_type")
        .agg(
            count("*").alias("event_count"),
            avg(mae).alias("avg_mae"),
            F.max(mae).alias("max_mae"),
            F.max("event_time").alias("last_event_time"),
            F.sum(col("retrain_triggered").cast("int")).alias("total_retrains"),
            count_if(mae > threshold).alias("over_threshold"),
            count_if((mae <= threshold) & (mae > WARNING_RATIO * threshold)).alias(
                "near_threshold"
            ),
        )
    )


def read_run_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file containing a JSON array of run records as events, using the array index as ``monitor_id``."""
    records = posexplode(json_values.parse_json_array("value")).alias(
        "monitor_id", "details"
    )
    return (
        prepare(spark)
        .read.text(path, wholetext=True)
        .select(records, lit(RETRAIN_COMPLETED).alias("event_type"))
    )


def get_completed_runs(events: DataFrame) -> DataFrame:
    """Return the ``retrain_completed`` events with ``details`` parsed as JSON."""
    return json_values.with_parsed_json(
        events.filter(col("event_type") == RETRAIN_COMPLETED), "details"
    )


def revenue_r2() -> Column:
    """Return a run record's revenue R2, falling back to the legacy ``new_r2`` field."""
    return coalesce(number("revenue_r2"), number("new_r2"))


def get_latest_run_per_version(
    runs: DataFrame, time_column: str = "event_time"
) -> DataFrame:
    """Return the latest run for each model version, dropping runs with a null version or timestamp."""
    other_columns = [
        name
        for name in runs.columns
        if name not in ("model_version", time_column, "monitor_id")
    ]
    return (
        runs.dropna(subset=["model_version", time_column])
        .groupBy("model_version")
        .agg(F.max(struct(time_column, "monitor_id", *other_columns)).alias("run"))
        .select("model_version", "run.*")
    )


def normalize_run_records(events: DataFrame) -> DataFrame:
    """Normalize legacy and current run records to one schema. Naive timestamps use the retail chain's local time."""
    decision = json_values.text("decision")
    legacy_decision = when(
        json_values.get_non_string_value("promoted") == "true", "PROMOTE"
    ).otherwise("HOLD")
    return (
        get_completed_runs(events)
        .filter(json_values.is_object())
        .select(
            "monitor_id",
            json_values.text("run_id").alias("run_id"),
            clock.parse_time(json_values.text("timestamp"), clock.LOCAL_OFFSET).alias(
                "run_time"
            ),
            when(decision != "", decision).otherwise(legacy_decision).alias("decision"),
            revenue_r2().alias("revenue_r2"),
            number("quantity_r2").alias("quantity_r2"),
            number("duration_sec").alias("duration_sec"),
        )
    )


def build_run_history(events: DataFrame) -> DataFrame:
    """Return run records ranked newest first, each with the previous run's revenue R2."""
    runs = checkpoint(normalize_run_records(events))
    lagged_runs = with_lags(
        runs, ["run_time", "monitor_id"], {"previous_revenue_r2": ("revenue_r2", 1)}
    )
    recency_rank = (runs.count() - col("position")).alias("recency_rank")
    return lagged_runs.select(*runs.columns, recency_rank, "previous_revenue_r2")


def summarize_retrain_status(events: DataFrame) -> DataFrame:
    """Return one row for the operations page with retraining statistics and the time of the last drift check."""
    last_check = events.filter(col("event_type").isin(DRIFT_OK, DRIFT_DETECTED)).select(
        F.max("event_time")
    )
    last_run = F.max(struct("run_time", "monitor_id", "decision", "revenue_r2"))
    summary = normalize_run_records(events).agg(
        count("*").alias("retrain_count"),
        count_if(col("decision") == "PROMOTE").alias("promoted_count"),
        avg("duration_sec").alias("avg_duration_sec"),
        F.max("revenue_r2").alias("best_revenue_r2"),
        *(
            last_run[name].alias(f"last_{name}")
            for name in ("run_time", "decision", "revenue_r2")
        ),
    )
    return summary.withColumn("last_drift_check", last_check.scalar())


def compare_versions(events: DataFrame) -> DataFrame:
    """Compare each model version with the previous version on each metric. Ties go to the previous version."""
    metrics = array(*(number(name) for name in COMPARED_METRICS)).alias("metrics")
    runs = get_completed_runs(events).filter(json_values.is_object())
    versions = get_latest_run_per_version(
        runs.select("model_version", "event_time", "monitor_id", metrics)
    )
    lags = {"version_a": ("model_version", 1), "earlier_metrics": ("metrics", 1)}
    version_pairs = (
        with_lags(versions, ["event_time", "monitor_id"], lags)
        .filter(col("position") > 0)
        .select("*", posexplode(lit(list(COMPARED_METRICS))).alias("at", "metric"))
    )
    previous_value = col("earlier_metrics")[col("at")]
    current_value = col("metrics")[col("at")]
    diff = F.round(coalesce_zero(current_value) - coalesce_zero(previous_value), 6)
    has_improved = when(col("metric").contains("r2"), diff > 0).otherwise(diff < 0)
    return version_pairs.filter(
        previous_value.isNotNull() | current_value.isNotNull()
    ).select(
        "version_a",
        col("model_version").alias("version_b"),
        "metric",
        coalesce_zero(previous_value).alias("value_a"),
        coalesce_zero(current_value).alias("value_b"),
        diff.alias("diff"),
        when(has_improved, col("model_version"))
        .otherwise(col("version_a"))
        .alias("winner"),
    )
