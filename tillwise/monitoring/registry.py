"""Model registry with one row per version and at most one version in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from tillwise.functions import json_values
from tillwise.monitoring.history import (
    MODEL_ROLLBACK,
    get_completed_runs,
    get_latest_run_per_version,
    revenue_r2,
)
from tillwise.operators.ordering import with_preceding_totals
from tillwise.session import checkpoint
from tillwise.sources.outputs import OutputTable, create_literal_df

PRODUCTION = "production"
ARCHIVED = "archived"
REGISTERED = "registered"

SCHEMA = """
    model_version string, registered_at timestamp, monitor_id bigint, r2_score double, mae double, status string,
    recency_rank int
"""


def get_registry_table(spark: SparkSession, path: str) -> OutputTable:
    """Return the registry table at ``path``."""
    return OutputTable(spark, path, SCHEMA)


def get_logged_versions(events: DataFrame) -> DataFrame:
    """Return each version in the monitoring log with the metrics from its latest retraining run."""
    runs = get_completed_runs(events).select(
        "model_version",
        col("event_time").alias("registered_at"),
        "monitor_id",
        revenue_r2().alias("r2_score"),
        col("mae_value").alias("mae"),
    )
    return get_latest_run_per_version(runs, "registered_at")


def with_statuses(versions: DataFrame) -> DataFrame:
    """Replay promotions: a version that ties or beats the best R2 so far is promoted, archiving the one it replaces."""
    ordered = with_preceding_totals(
        versions,
        ["registered_at", "monitor_id"],
        sums={"place": lit(1)},
        maxima={"to_beat": col("r2_score")},
    )
    index = col("place")
    replayed = checkpoint(
        ordered.withColumn(
            "promoted", col("r2_score") >= coalesce("to_beat", "r2_score")
        )
    )
    total, production_index = replayed.select(
        count("*"), F.max(when(col("promoted"), index))
    ).first()
    status = (
        when(index == lit(production_index), PRODUCTION)
        .when(col("promoted"), ARCHIVED)
        .otherwise(REGISTERED)
    )
    return replayed.select(
        *versions.columns,
        status.alias("status"),
        (total - index).cast("int").alias("recency_rank"),
    )


def register_versions(events: DataFrame, registry: OutputTable) -> DataFrame:
    """Upsert the logged versions and return the registry, skipping the write if nothing changed.

    Versions stay registered after their events are purged from the log. Regardless of how it was promoted, the
    production version is replaced only by a new run that ties or beats the best R2, or by a logged rollback.
    """
    versions = get_logged_versions(events)
    existing_entries = registry.read()
    existing_versions = existing_entries.select(*versions.columns)
    versions = checkpoint(
        get_latest_run_per_version(versions.union(existing_versions), "registered_at")
    )
    updates = versions.subtract(existing_versions)
    entries = existing_entries
    if not registry.exists() or not updates.isEmpty():
        entries = checkpoint(with_statuses(versions))
        if (
            production := _get_production_version(existing_entries).first()
        ) and _get_production_version(entries).join(
            updates, "model_version", "semi"
        ).isEmpty():
            entries = _with_production_version(entries, production.model_version)
    if restored := _get_restored_version(
        _get_production_version(entries), events
    ).first():
        entries = _with_production_version(entries, restored.model_version)
    return (
        existing_entries if entries is existing_entries else registry.replace(entries)
    )


def promote_to_production(registry: OutputTable, model_version: str) -> DataFrame:
    """Manually promote a registered version to production, e.g. for a rollback."""
    if registry.read().filter(col("model_version") == model_version).isEmpty():
        raise LookupError(f"Version {model_version} is not registered.")
    return record_live_version(registry, model_version)


def record_live_version(registry: OutputTable, model_version: str | None) -> DataFrame:
    """Mark a version as the only one in production, registering it with null metrics if it has no logged run."""
    entries = registry.read()
    if (
        production := _get_production_version(entries).first()
    ) and production.model_version == model_version:
        return entries
    return registry.replace(_with_production_version(entries, model_version))


def get_best_version(versions: DataFrame, metric: str = "r2_score") -> DataFrame:
    """Return the version with the highest R2 or lowest error metric, breaking ties by recency."""
    sort_order = desc(metric) if "r2" in metric else asc(metric)
    return versions.dropna(subset=metric).orderBy(sort_order, "recency_rank").limit(1)


def get_best_version_per_metric(versions: DataFrame) -> DataFrame:
    """Return the best version and the number of versions compared for R2 and for MAE, breaking ties by recency."""
    value = col("best_value")
    score = when(col("metric") == "r2_score", value).otherwise(-value)
    best = max_by(
        struct("model_version", "registered_at", value),
        struct(score, "registered_at", "monitor_id"),
    )
    return (
        versions.unpivot(
            ["model_version", "registered_at", "monitor_id"],
            ["r2_score", "mae"],
            "metric",
            "best_value",
        )
        .filter(value.isNotNull())
        .groupBy("metric")
        .agg(best.alias("best"), count("*").alias("versions_compared"))
        .select("metric", "best.*", "versions_compared")
    )


def build_forecast_cards(versions: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Build the forecast page's KPI cards: production model metrics, predicted revenue and forecast accuracy."""
    production = (
        versions.filter(col("status") == PRODUCTION)
        .select(struct("model_version", "r2_score", "mae"))
        .scalar()
    )
    return accuracy.agg(
        F.sum("predicted_revenue").cast("double").alias("predicted_revenue"),
        avg(when(col("actual_revenue") > 0, col("accuracy_score"))).alias(
            "avg_accuracy_score"
        ),
    ).select(
        *(
            production[name].alias(name)
            for name in ("model_version", "r2_score", "mae")
        ),
        "*",
    )


def _get_production_version(entries: DataFrame) -> DataFrame:
    return entries.filter(col("status") == PRODUCTION).select(
        "model_version", "registered_at"
    )


def _with_production_version(
    entries: DataFrame, model_version: str | None
) -> DataFrame:
    is_target = col("model_version").eqNullSafe(model_version)
    if entries.filter(is_target).isEmpty():
        new_entry = create_literal_df(
            entries.sparkSession, "model_version string", [[model_version]]
        )
        entries = entries.unionByName(new_entry, allowMissingColumns=True)
    status = (
        when(is_target, PRODUCTION)
        .when(col("status") == PRODUCTION, ARCHIVED)
        .otherwise(col("status"))
    )
    return entries.withColumn("status", status)


def _get_restored_version(production_df: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``model_version`` restored by the production version's latest rollback since its registration."""
    rollbacks = json_values.with_parsed_json(
        events.filter(col("event_type") == MODEL_ROLLBACK), "details"
    )
    join_condition = (json_values.text("checked_version") == col("held")) & (
        col("event_time") >= col("since")
    )
    sorted_rollbacks = rollbacks.join(
        production_df.toDF("held", "since"), join_condition
    ).orderBy(desc("event_time"))
    return (
        sorted_rollbacks.filter(~col("model_version").eqNullSafe(col("held")))
        .select("model_version")
        .limit(1)
    )
