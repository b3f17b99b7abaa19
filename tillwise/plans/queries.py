"""Entry points for the batch jobs, which run on a folder of tables.

Jobs write to ``output``, which defaults to a new path in the shared scratch folder. ``as_of`` is the
reference time and defaults to the latest timestamp in the data.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions import clock
from tillwise.ml.learners import Boosting
from tillwise.operators.recency import resolve_as_of
from tillwise.plans import (
    audit,
    conversion,
    facts,
    lookups,
    maintenance,
    nightly,
    replay,
    summary_tables,
    zscore_alerts,
)
from tillwise.reports import kpis
from tillwise.reports.forecasts import forecast_time
from tillwise.session import new_scratch_path
from tillwise.sources.outputs import OutputTable, list_day_partitions, replace_table
from tillwise.sources.tables import FACT_TABLE, Tables, read_table
from tillwise.sources.text_files import replace_json
from tillwise.streaming.correlation import FAN_OUT_CORRELATION


def nightly_run(
    spark: SparkSession,
    folder: str,
    staging: str,
    warehouse: str,
    run_id: str,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Load staged JSON sales, rebuild the training table, train the models and purge old forecasts.

    The warehouse is initialized from the tables in ``folder``. Reuse a ``run_id`` to resume a failed run.
    """
    tables = Tables(spark, folder)
    return nightly.run_nightly(
        tables.transactions, tables.forecasts, staging, warehouse, run_id, boosting
    )


def streamed_sales_load_job(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    load_options: facts.LoadOptions = facts.LoadOptions(),
) -> DataFrame:
    """Load valid point-of-sale events into the fact table used by reports and models, and quarantine the rest.

    The table is initialized from the transactions in ``folder``. Subsequent runs load incrementally.
    """
    tables = Tables(spark, folder)
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    table = facts.get_fact_table(spark, warehouse).start_as_copy_of(
        tables.read_or_empty("sales_transactions")
    )
    run = load_options.run(warehouse, facts.STREAMED)
    return facts.load_streamed_sales(
        run.source(tables, "sales_events"), tables.stores, tables.products, table, run
    )


def posted_sales_load_job(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    load_options: facts.LoadOptions = facts.LoadOptions(),
) -> DataFrame:
    """Load sales posted to the web service into the warehouse fact table.

    The table is initialized from the transactions in ``folder``. Subsequent runs load incrementally.
    """
    tables = Tables(spark, folder)
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    table = facts.get_fact_table(spark, warehouse).start_as_copy_of(
        tables.read_or_empty("sales_transactions")
    )
    run = load_options.run(warehouse, facts.POSTED)
    return facts.load_posted_sales(run.source(tables, "api_requests"), table, run)


def convert_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert a CSV export of transactions to Parquet, and return control totals of the converted files."""
    return conversion.control_totals(
        conversion.convert_export(spark, source, output).table
    )


def zscore_alert_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    lookback_hours: int = zscore_alerts.LOOKBACK_HOURS,
    threshold: float = zscore_alerts.Z_THRESHOLD,
    as_of: datetime | None = None,
) -> DataFrame:
    """Insert and return alerts for recent revenue spikes and dips, skipping alerts that already exist."""
    output = output or new_scratch_path(spark, "alerts")
    result = zscore_alerts.insert_alerts(
        Tables(spark, folder), output, lookback_hours, threshold, as_of
    )
    return result.alerts.drop("alert_id")


def event_replay_job(
    spark: SparkSession, folder: str, output: str | None = None, log: str | None = None
) -> DataFrame:
    """Prepare logged sales messages for replay and return their validation status against the producer schema.

    ``log`` is an optional path to JSON Lines files to read instead of the sales messages in ``folder``.
    """
    messages = _read_logged_messages(spark, folder, log)
    return (
        replay.ReplayLog(spark, output or new_scratch_path(spark, "replay"))
        .prepare(messages)
        .verdicts()
    )


def store_ordered_replay_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    log: str | None = None,
    partitions: int = replay.LOG_PARTITIONS,
) -> DataFrame:
    """Republish valid sales messages to ``<output>/log``, preserving per-store ordering for consumers.

    ``log`` is an optional path to JSON Lines files to read instead of the sales messages in ``folder``.
    Skipped lines are stored in ``<output>/lines``, partitioned by validation status.
    """
    output = output or new_scratch_path(spark, "ordered-replay")
    replay_log = replay.ReplayLog(spark, f"{output}/lines").prepare(
        _read_logged_messages(spark, folder, log)
    )
    return (
        replay.OrderedLog(spark, f"{output}/log")
        .publish(replay_log.events(), partitions)
        .deliveries()
    )


def reload_stores(
    spark: SparkSession, table: str, store_pattern: str, replacement_path: str
) -> DataFrame:
    """Overwrite the rows of matching stores in a versioned correlation ``table`` with those at ``replacement_path``.

    ``store_pattern`` uses SQL LIKE wildcards: an underscore matches one character and a percent sign zero or more.
    """
    replacement = read_table(
        spark,
        replacement_path,
        FAN_OUT_CORRELATION.schema,
        required=["window_end", "store_id"],
    )
    return maintenance.reload_stores(
        OutputTable(spark, table, FAN_OUT_CORRELATION.schema),
        store_pattern,
        replacement,
    )


def hourly_summary_refresh_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the hourly totals per store and product to reflect corrected transactions."""
    output = output or new_scratch_path(spark, "product-hours")
    return summary_tables.rebuild_product_hours(
        Tables(spark, folder).transactions, output
    )


def hourly_store_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the hourly totals per store, including the list of categories sold."""
    output = output or new_scratch_path(spark, "store-hours")
    return summary_tables.rebuild_store_hours(
        Tables(spark, folder).transactions, output
    )


def product_dimension_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the product dimension from transactions, so it includes products missing from the catalog."""
    tables = Tables(spark, folder)
    dimension = lookups.build_product_dimension(tables.transactions, tables.products)
    return replace_table(
        dimension, output or new_scratch_path(spark, "product-dimension")
    )


def reference_data_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the product, region, segment and payment lookups as JSON for downstream systems."""
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "lookups")
    return lookups.publish_lookups(
        tables.products, tables.stores, tables.transactions, output
    )


def dashboard_push_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish the 100 best sellers of the last five minutes as the live dashboard's JSON feed."""
    transactions = (
        Tables(spark, folder).with_recent_sales(clock.FIVE_MINUTES, as_of).transactions
    )
    feed = kpis.get_recent_best_sellers(transactions, clock.FIVE_MINUTES, as_of=as_of)
    return replace_json(feed, output or new_scratch_path(spark, "dashboard-feed"))


def kpi_verification_job(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the dashboard readiness KPIs. A missing table yields zeros or no rows instead of an error."""
    table_names = ("sales_transactions", "sales_alerts", "sales_forecasts")
    tables = Tables(spark, folder).with_recent_sales(kpis.FORECAST_PERIOD, as_of)
    return kpis.compute_readiness_kpis(*map(tables.read_or_empty, table_names), as_of)


def data_quality_audit_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    lenient: bool = False,
    must_pass: bool = False,
) -> DataFrame:
    """Run data quality checks on the loaded tables: volume, plausibility, orphaned records and emptiness.

    ``lenient`` runs only the checks that apply to tables of any age. With ``must_pass``, a failed check fails the job.
    """
    limits = audit.LENIENT_LIMITS if lenient else audit.LIMITS
    result = audit.run_audit(
        Tables(spark, folder), output or new_scratch_path(spark, "audit"), limits
    )
    if must_pass and not result.passed:
        raise audit.AuditFailedError(f"These checks failed: {', '.join(result.failed)}")
    return result.checks


def forecast_retention_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    days: int = maintenance.FORECAST_RETENTION_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Delete forecasts older than ``days`` and return the retained forecasts."""
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "forecasts")
    now = resolve_as_of(tables.with_recent_sales(timedelta()).transactions, as_of)
    result = maintenance.purge_forecasts(tables.forecasts, now, output, days)
    return result.kept.select(
        *("forecast_id", "forecast_date", "forecast_hour"),
        forecast_time().alias("forecast_datetime"),
        *("store_id", "product_id", "category", "predicted_revenue", "model_version"),
    )


def monitoring_retention_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    days: int = maintenance.MONITORING_RETENTION_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Delete monitoring events older than ``days`` and return the deleted and retained row counts."""
    output = output or new_scratch_path(spark, "monitoring-events")
    return maintenance.purge_monitoring_events(
        Tables(spark, folder).monitoring_events, output, days, as_of
    )


def outlier_purge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    min_revenue: float = maintenance.OUTLIER_REVENUE,
    max_base_price: float = maintenance.CHEAP_PRICE,
) -> DataFrame:
    """Delete and return single-unit sales whose revenue is too high for a low-priced or unlisted product."""
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "transactions")
    partitioned_by_day = bool(list_day_partitions(spark, tables.path(FACT_TABLE)))
    result = maintenance.purge_outliers(
        tables.transactions,
        tables.products,
        output,
        min_revenue,
        max_base_price,
        partitioned_by_day,
    )
    return result.deleted.select(
        "txn_id", "event_time", "store_id", "product_id", "revenue"
    )


def _read_logged_messages(
    spark: SparkSession, folder: str, log: str | None
) -> DataFrame:
    if log:
        return replay.read_log(spark, log)
    return Tables(spark, folder).read("sales_events").select("event_id", "payload")
