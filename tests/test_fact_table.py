"""Tests that the fact table ingests live sales exactly once and that partitioning by day preserves report results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tests.failures import power_cut
from tests.rows import (
    NOW,
    PRODUCTS,
    STORES,
    make_arrow_table,
    at,
    column,
    make_message,
    payload,
    collect_records,
    make_request,
    sale,
    write_tables,
)
from tillwise.cli import discover_commands
from tillwise.plans import facts, queries
from tillwise.reports import queries as reports
from tillwise.sources.tables import FACT_TABLE, Tables
from tillwise.sql_definitions import load_sql


@pytest.fixture(scope="module")
def filed_folder(spark, odd_rows, odd_folder, tmp_path_factory) -> str:
    """Return a directory containing the edge-case tables, with transactions partitioned by day."""
    other_tables = {name: rows for name, rows in odd_rows.items() if name != FACT_TABLE}
    warehouse_dir = write_tables(tmp_path_factory.mktemp("filed"), **other_tables)
    facts.get_fact_table(spark, warehouse_dir).start_as_copy_of(
        Tables(spark, odd_folder).transactions
    )
    return warehouse_dir


def test_recent_sales_reports_prune_old_partitions(spark, tmp_path):
    history_dir = write_tables(
        tmp_path / "history", sales_transactions=[sale(), sale(event_time=at(days=-30))]
    )
    forecast = {
        "forecast_date": NOW.date(),
        "forecast_hour": 20,
        "store_id": "S01",
        "category": "Beverage",
    }
    warehouse_dir = write_tables(tmp_path / "warehouse", sales_forecasts=[forecast])
    facts.get_fact_table(spark, warehouse_dir).start_as_copy_of(
        Tables(spark, history_dir).transactions
    )
    [old_file] = tmp_path.rglob(f"day={at(days=-30).date()}/*.parquet")
    # Corrupt the old partition's file so that any job that scans it fails.
    old_file.write_text("no longer a Parquet file")
    for as_of in (None, NOW):
        assert column(
            reports.product_performance_24h(spark, warehouse_dir, as_of),
            "total_transactions",
        ) == [1]
    assert column(
        reports.forecast_vs_actual(spark, warehouse_dir), "actual_revenue"
    ) == [2]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        reports.sales_totals(spark, warehouse_dir).collect()


def test_loads_valid_sales_exactly_once_and_quarantines_rejected_records(
    spark, tmp_path
):
    valid_event = {"store_id": "S01", "product_id": "P1", "quantity": 1, "revenue": 100}
    future_payload, stale_payload = (
        payload(valid_event, event_time=timestamp)
        for timestamp in ("2026-03-10T20:05:01Z", "0001-01-01T00:00:00Z")
    )
    requests = [
        make_request(
            "/api/ingest",
            f"[{payload(valid_event)}, 7, {payload(valid_event)}, {future_payload}, {stale_payload}]",
        )
    ]
    tables = {
        "sales_transactions": [sale()],
        "stores": STORES,
        "products": PRODUCTS,
        "api_requests": requests,
    }
    data_dir = write_tables(tmp_path / "tables", **tables)
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir = tmp_path / "tables/sales_events.parquet"
    cases = [
        (None, make_message()),
        ("duplicate", make_message()),
        ("duplicate", make_message(arrived=at(seconds=9))),
        ("quantity_range", make_message(quantity=2**63 - 1)),
        ("stale", make_message(timestamp="0001-01-01T00:00:00Z")),
        ("future_time", make_message(at(minutes=5, seconds=1), arrived=NOW)),
        (None, make_message(at(minutes=5), arrived=NOW)),
    ]
    messages = make_arrow_table("sales_events", [message for _, message in cases])

    assert queries.posted_sales_load_job(spark, data_dir, warehouse_dir).count() == 2
    landing_dir.mkdir()
    pq.write_table(messages.slice(0, 2), landing_dir / "first.parquet")
    with power_cut(after_moving=FACT_TABLE):
        queries.streamed_sales_load_job(spark, data_dir, warehouse_dir)
    pq.write_table(messages.slice(2), landing_dir / "second.parquet")
    loaded_rows = collect_records(
        queries.streamed_sales_load_job(spark, data_dir, warehouse_dir), "txn_id"
    )
    assert [(row["event_time"], row["ingest_lag_seconds"]) for row in loaded_rows] == [
        (NOW, 0),
        (at(minutes=5), -300),
    ]

    txn_ids = column(
        Tables(spark, warehouse_dir).transactions.select("txn_id"), "txn_id"
    )
    assert (
        len(txn_ids)
        == len(set(txn_ids))
        == reports.sales_totals(spark, warehouse_dir).first().tx_count
        == 5
    )
    totals_df = reports.product_performance_24h(spark, warehouse_dir).select(
        "category", "total_transactions", "total_revenue"
    )
    assert sorted(totals_df.collect()) == [("Beverage", 3, 8), ("Unknown", 2, 200)]
    streamed_run, posted_run = (
        facts.LoadOptions().run(warehouse_dir, source)
        for source in (facts.STREAMED, facts.POSTED)
    )
    quarantined_df = (
        facts.get_quarantine_table(spark, streamed_run, facts.STREAMED)
        .read()
        .orderBy("event_id")
    )
    assert quarantined_df.select("reason", "payload").collect() == [
        (reason, message["payload"]) for reason, message in cases if reason
    ]
    reasons = column(
        facts.get_quarantine_table(spark, posted_run, facts.POSTED)
        .read()
        .drop("event_time"),
        "reason",
        "event_index",
    )
    assert reasons == ["not_object", "future_time", "stale"]
    assert sorted(
        facts.get_load_counts_table(spark, streamed_run).read().collect()
    ) == [(0, 1, 1), (1, 1, 4)]
