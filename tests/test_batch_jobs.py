"""Tests for batch job outputs and idempotency."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, run_sql
from tests.failures import power_cut
from tests.rows import (
    NOW,
    PRODUCTS,
    STORES,
    at,
    column,
    make_message,
    collect_records,
    sale,
    table,
    write_tables,
)
from tillwise.ml.learners import Boosting
from tillwise.ml.model_store import ModelBundle
from tillwise.plans import (
    audit,
    conversion,
    facts,
    maintenance,
    queries,
    replay,
    zscore_alerts,
)
from tillwise.sources import schemas, text_files
from tillwise.sources.outputs import OutputTable, column_names
from tillwise.sources.tables import (
    MissingColumnError,
    MissingTableError,
    Tables,
    read_table,
)
from tillwise.sql_definitions import load_sql


def test_csv_conversion_preserves_values(spark, odd_folder, tmp_path):
    export_df = Tables(spark, odd_folder).transactions.select(
        *column_names(schemas.TRANSACTION_EXPORT)
    )
    csv_path = text_files.replace_csv(export_df, str(tmp_path / "export"))
    result = conversion.convert_export(spark, csv_path, str(tmp_path / "converted"))
    assert_same_rows(result.table, export_df)
    assert_same_rows(
        conversion.control_totals(result.table),
        run_sql(load_sql("control_totals"), odd_folder),
    )
    assert result.rows_converted == export_df.count()
    parquet_file = next((tmp_path / "converted").rglob("*.parquet"))
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "SNAPPY"


def test_csv_conversion_raises_on_missing_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text("store_id\nS01\n")
    with pytest.raises(MissingColumnError, match="revenue"):
        conversion.convert_export(
            spark, str(tmp_path / "export.csv"), str(tmp_path / "converted")
        )


def test_zscore_alert_insert_is_idempotent(spark, tmp_path):
    revenues = [10.0, 12.0, 11.0, 100.0]
    sales = [
        sale(store_id=store_id, event_time=at(minutes=5 * i), revenue=revenue)
        for store_id in ("S01", "S02")
        for i, revenue in enumerate(revenues)
    ]
    existing_alert = {
        "alert_time": at(minutes=20),
        "store_id": "S02",
        "alert_type": "spike",
        "alert_value": 1.0,
    }
    tables = Tables(
        spark,
        write_tables(tmp_path, sales_transactions=sales, sales_alerts=[existing_alert]),
    )
    output_path = str(tmp_path / "alerts")
    assert zscore_alerts.insert_alerts(tables, output_path, threshold=90).inserted == 0
    inserted_df = zscore_alerts.insert_alerts(tables, output_path).alerts
    assert collect_records(inserted_df) == [
        existing_alert
        | {"alert_id": 2, "store_id": "S01", "alert_value": pytest.approx(89)}
    ]
    assert zscore_alerts.insert_alerts(tables, output_path).inserted == 0
    assert read_table(spark, output_path, schemas.SALES_ALERTS).count() == 2
    with pytest.raises(MissingTableError):
        zscore_alerts.insert_alerts(Tables(spark, output_path), output_path)


def test_replay_reads_json_lines_and_reports_skipped_records(spark, tmp_path):
    # The invalid lines are deliberate.
    lines = [
        make_message(store_id="S02")["payload"],
        " ",
        "{broken",
        "null",
        make_message(quantity="2")["payload"],
    ]
    (tmp_path / "log.jsonl").write_text("\n".join(lines))
    status_df = queries.event_replay_job(
        spark, "", str(tmp_path / "replay"), log=str(tmp_path / "log.jsonl")
    )
    assert column(status_df, "status", "event_id") == [
        "ok",
        "blank",
        "invalid_json",
        "invalid_schema",
        "invalid_schema",
    ]
    replay_log = replay.ReplayLog(spark, str(tmp_path / "replay"))
    assert replay_log.events().drop("event_id").collect() == [
        ("S02", lines[0], "2026-03-10T20:00:00Z|S02|P1|2|1.5")
    ]
    assert column(replay_log.skipped(), "payload", "event_id") == lines[1:]


def test_dashboard_feed_is_json(spark, tmp_path):
    queries.dashboard_push_job(
        spark,
        write_tables(tmp_path, sales_transactions=[sale()]),
        str(tmp_path / "feed"),
    )
    [row] = [
        json.loads(line)
        for path in tmp_path.rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert (row["store_id"], row["total_revenue"], row["avg_temperature"]) == (
        "S01",
        2,
        None,
    )


def test_purges_preserve_other_rows_and_are_idempotent(spark, odd_folder, tmp_path):
    tables = Tables(spark, odd_folder)
    purges = [
        (
            tables.transactions,
            lambda df: maintenance.purge_outliers(
                df, tables.products, f"{tmp_path}/sales"
            ),
        ),
        (
            tables.forecasts,
            lambda df: maintenance.purge_forecasts(
                df, lit(NOW), f"{tmp_path}/forecasts"
            ),
        ),
    ]
    for source_df, purge in purges:
        first_run = purge(source_df)
        assert first_run.rows_deleted > 0
        assert_same_rows(first_run.kept.union(first_run.deleted), source_df)
        assert purge(first_run.kept).rows_deleted == 0


def test_in_place_warehouse_purge_avoids_shuffle(spark, tmp_path):
    def count_shuffle_jobs(data_dir: str, output_path: str) -> int:
        sc = spark.sparkContext
        tracker = spark.sparkContext.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", output_path)
        try:
            queries.outlier_purge(spark, data_dir, output_path)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return sum(
            len(tracker.getJobInfo(job_id).stageIds) > 1
            for job_id in tracker.getJobIdsForGroup(output_path)
        )

    sales = [
        sale(event_time=at(days=-day), revenue=revenue)
        for day in range(3)
        for revenue in (2.0, 4.0 + day)
    ]
    for name in ("export", "warehouse"):
        (tmp_path / name).mkdir()
    export_dir = write_tables(
        tmp_path / "export", sales_transactions=sales, products=PRODUCTS
    )
    warehouse_dir = write_tables(tmp_path / "warehouse", products=PRODUCTS)
    fact_table = facts.get_fact_table(spark, warehouse_dir)
    original_df = fact_table.replace(Tables(spark, export_dir).transactions)

    # Counting the deleted rows adds one shuffle job, which exchanges only a partial count per task.
    assert (
        count_shuffle_jobs(export_dir, f"{tmp_path}/copy"),
        count_shuffle_jobs(warehouse_dir, fact_table.path),
    ) == (2, 1)
    assert_same_rows(fact_table.read(), original_df.filter("revenue < 5"))
    assert len(list(Path(fact_table.folder()).glob("day=*/*.parquet"))) == 3


def test_monitoring_retention_keeps_events_at_cutoff_or_with_null_timestamp(
    spark, tmp_path
):
    event_times = [NOW, at(days=-10), at(days=-10, microseconds=-1), None]
    data_dir = write_tables(
        tmp_path,
        monitoring_events=[
            {"event_time": event_time, "event_type": "x"} for event_time in event_times
        ],
    )
    result_df = queries.monitoring_retention_job(spark, data_dir, days=10)
    assert collect_records(result_df) == [
        {"rows_deleted": 1, "rows_kept": 3, "cutoff_date": at(days=-10)}
    ]


def test_reload_stores_atomically_replaces_only_matching_rows(spark, tmp_path):
    def make_sales_df(*store_ids: str):
        return table(
            spark,
            "sales_transactions",
            [sale(store_id=store_id) for store_id in store_ids],
        )

    target_table = OutputTable(spark, str(tmp_path), schemas.SALES_TRANSACTIONS)
    with pytest.raises(MissingTableError):
        maintenance.reload_stores(target_table, "DEMO%", make_sales_df("DEMO_2"))
    target_table.replace(make_sales_df("DEMO_1", "S01", "demo_1"))
    with pytest.raises(ValueError, match="S02"):
        maintenance.reload_stores(target_table, "DEMO%", make_sales_df("DEMO_2", "S02"))
    with power_cut():
        maintenance.reload_stores(target_table, "DEMO%", make_sales_df("DEMO_2"))
    assert column(target_table.read(), "store_id") == ["DEMO_1", "S01", "demo_1"]
    for _ in range(2):
        reloaded_df = maintenance.reload_stores(
            target_table, "DEMO%", make_sales_df("DEMO_2")
        )
        assert column(reloaded_df, "store_id") == ["DEMO_2", "S01", "demo_1"]


def test_ordered_replay_preserves_log_order_per_store(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store_ids = [["S01", "s01", "", "S01", "S02"][i % 5] for i in range(300)]
    lines = [
        make_message(at(seconds=-i), store_id=store_id, quantity=i + 1)["payload"]
        for i, store_id in enumerate(store_ids)
    ]
    # The last line is deliberately malformed.
    (tmp_path / "log.jsonl").write_text("\n".join([*lines, "{broken"]))
    result_df = queries.store_ordered_replay_job(
        spark, "", str(tmp_path), log=str(tmp_path / "log.jsonl")
    )
    expected_sequence = [
        store_ids[: i + 1].count(store_id) for i, store_id in enumerate(store_ids)
    ]
    assert column(result_df, "store_sequence", "quantity") == expected_sequence
    assert result_df.select("store_id", "log_partition").distinct().count() == 4
    files = sorted(
        Path(replay.OrderedLog(spark, f"{tmp_path}/log").folder()).glob(
            "log_partition=*/*.json"
        )
    )
    consumed_records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(files) > 4
    for store_id in set(store_ids):
        expected_lines = [
            line
            for line, line_store_id in zip(lines, store_ids)
            if line_store_id == store_id
        ]
        assert [
            record["value"] for record in consumed_records if record["key"] == store_id
        ] == expected_lines


def test_audit_fails_checks_on_missing_tables_and_runs_remaining_checks(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        sales_transactions=[sale(revenue=30.0)],
        stores=STORES,
        products=PRODUCTS,
    )
    result = audit.run_audit(Tables(spark, data_dir), str(tmp_path / "report"))
    assert not result.passed
    assert {"forecasts_rows", "alerts_rows", "dod_growth_pct"} <= set(result.failed)
    assert "avg_order_value" not in result.failed
    assert result.checks.count() == len(audit.LIMITS)
    assert audit.run_audit(
        Tables(spark, data_dir), str(tmp_path / "report"), audit.LENIENT_LIMITS
    ).passed


def test_kpi_verification_returns_zeros_for_missing_tables(spark, tmp_path):
    kpi_df = queries.kpi_verification_job(spark, str(tmp_path)).select(
        "kpi", "row_count", "total", "last_time"
    )
    assert sorted(kpi_df.collect()) == [
        ("forecast", 0, 0, None),
        ("snapshot", 0, 0, None),
    ]
