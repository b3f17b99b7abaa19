"""Check that streaming output is unaffected by batch boundaries, crashes, restarts and compaction."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from tests.comparison import assert_same_rows, run_sql
from tests.failures import power_cut
from tests.rows import (
    NOW,
    PRODUCTS,
    STORES,
    make_arrow_table,
    at,
    column,
    make_message,
    collect_records,
    write_tables,
)
from tillwise.cli import discover_commands
from tillwise.sql_definitions import load_sql
from tillwise.streaming import (
    anomalies,
    correlation,
    queries,
    revisions,
    summaries,
    validation,
)
from tillwise.streaming.runs import StreamRun

STREAMS = (
    "sales_events",
    "weather_events",
    "stock_events",
    "sales_transactions",
    "api_requests",
)
NUM_BATCHES = 3


class StreamHarness:
    """A source folder that receives the edge-case rows in three batches, and the stream run that reads it."""

    def __init__(self, place: Path, rows_by_table: dict[str, list[dict]]) -> None:
        self.folder = write_tables(place / "tables", stores=STORES, products=PRODUCTS)
        self.run = StreamRun(
            str(place / "output"), str(place / "checkpoint"), drain=True
        )
        self._streams = {
            name: make_arrow_table(name, rows_by_table[name]) for name in STREAMS
        }

    def deliver(self, batch_id: int) -> None:
        for name, rows in self._streams.items():
            batch_size = rows.num_rows // NUM_BATCHES + 1
            self.put(name, rows.slice(batch_id * batch_size, batch_size), batch_id)

    def put(self, name: str, rows: pa.Table, batch_id: int) -> None:
        source_dir = Path(self.folder, f"{name}.parquet")
        source_dir.mkdir(exist_ok=True)
        pq.write_table(rows, source_dir / f"{batch_id}.parquet")


@pytest.fixture
def feed(spark, tmp_path, odd_rows) -> StreamHarness:
    return StreamHarness(tmp_path, odd_rows)


def run_with_failures(spark, name: str, feed: StreamHarness, after_moving: str = ""):
    """Run a job over three batches, crashing during the second and compacting the output before restarting."""
    job = discover_commands()[name]
    feed.deliver(0)
    job(spark, feed.folder, feed.run)
    feed.deliver(1)
    with power_cut(after_moving):
        job(spark, feed.folder, feed.run)
    queries.compact_stream(spark, feed.run.output)
    job(spark, feed.folder, feed.run)
    feed.deliver(2)
    return job(spark, feed.folder, feed.run)


@pytest.mark.parametrize(
    "name",
    [
        "stream_weather_correlation_once",
        "stream_regional_weather_join",
        "stream_high_value_alerts",
        "stream_late_event_adjustment",
        "stream_sliding_average_alerts",
        "stream_revenue_spikes",
        "stream_purchase_sessions",
        "stream_arrival_health",
        "api_ingest_job",
    ],
)
def test_recovered_output_matches_sql_definition(spark, feed, odd_folder, name):
    assert_same_rows(
        run_with_failures(spark, name, feed), run_sql(load_sql(name), odd_folder)
    )


@pytest.mark.parametrize(
    "name", ["stream_spectral_anomaly_scores", "stream_active_counts_approx"]
)
def test_recovered_output_matches_single_batch_run(spark, feed, odd_folder, name):
    assert_same_rows(
        run_with_failures(spark, name, feed),
        discover_commands()[name](spark, odd_folder),
    )


def test_sales_stream_job_recovers_all_four_outputs(spark, feed, odd_folder):
    stored_df = run_with_failures(
        spark, "sales_stream_job", feed, after_moving="/superseded/"
    )
    assert_same_rows(stored_df, run_sql(load_sql("sales_stream_job"), odd_folder))
    queries.compact_stream(spark, feed.run.output)
    views = {
        "sales_stream_5m_summary_job": summaries.SUMMARY,
        "stream_realtime_tiles": summaries.TILES,
        "stream_spike_dip_alerts": anomalies.SPIKE_DIP_ALERTS,
    }
    for name, view in views.items():
        expected = run_sql(load_sql(name), odd_folder)
        folder = f"{feed.run.output}/{view.name}"
        for actual in (
            view.read(spark, feed.run.output),
            spark.read.parquet(folder),
            pq.read_table(folder),
        ):
            assert_same_rows(actual, expected)


def test_correlation_is_readable_as_parquet_after_crash_during_revision(
    spark, feed, odd_folder
):
    name = "weather_stock_correlation_job"
    result = run_with_failures(spark, name, feed, "/superseded/")
    expected = run_sql(load_sql(name), odd_folder)
    assert_same_rows(result, expected)
    assert_same_rows(
        pq.read_table(f"{feed.run.output}/{correlation.FAN_OUT_CORRELATION.name}"),
        expected,
    )


@pytest.mark.parametrize(
    "batches",
    [[[5, 4], [3, 2], [1, 0]], [[1, 3, 5], [0, 2, 4]]],
    ids=["reversed", "interleaved"],
)
def test_deduplication_keeps_earliest_arrival_regardless_of_batch_order(
    spark, feed, batches
):
    messages = make_arrow_table(
        "sales_events",
        [make_message(arrived=at(seconds=n), quantity=1 + n // 5) for n in range(6)],
    )
    for batch_id, row_indices in enumerate(batches):
        feed.put("sales_events", messages.take(row_indices), batch_id)
        if batch_id == 1:
            with power_cut(after_moving="/superseded/"):
                queries.sales_validation_job(spark, feed.folder, feed.run)
        validated_df = queries.sales_validation_job(spark, feed.folder, feed.run)
    assert column(validated_df, "reason", "event_id") == [
        "ok",
        *["duplicate"] * 4,
        "ok",
    ]
    output = validation.ValidationOutput(spark, feed.run.output)
    assert (
        column(output.rejected.read(), "payload", "event_id")
        == messages["payload"].to_pylist()[1:5]
    )
    assert output.batch_counts.read().groupBy().sum(
        "total", "valid", "invalid"
    ).first() == (6, 2, 4)


def test_counts_all_messages_from_partition_lagging_by_days(spark, feed):
    late_message = make_message(at(days=-2)) | {"partition_id": 1}
    messages = make_arrow_table(
        "sales_events", [make_message(), make_message(), late_message, late_message]
    )
    for batch_id, row_indices in enumerate([[0], [1], [2, 3]]):
        feed.put("sales_events", messages.take(row_indices), batch_id)
        windows = queries.stream_arrival_health(spark, feed.folder, feed.run)
    assert column(windows, "messages", "partition_id") == [2, 2]


def test_batch_log_compacts_files_and_prunes_by_date(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(revisions, "MERGE_FAN_IN", 2)
    log = revisions.BatchLog(
        spark, str(tmp_path / "log"), "id bigint, moment timestamp", "moment"
    )
    for batch_id in [*range(9), 8]:
        facts = spark.range(batch_id, batch_id + 1, 1, 1).withColumn(
            "moment", explode(lit([NOW, at(days=-3)]))
        )
        assert column(log.append(facts, batch_id), "id") == [batch_id] * 2
    today_df = log.around(spark.range(1).select(lit(NOW)))
    assert (column(today_df, "id"), len(today_df.inputFiles())) == (list(range(9)), 2)
    assert log.read().count() == 18


def test_validation_detects_duplicates_across_restarts(spark, feed, odd_folder):
    validated_df = run_with_failures(spark, "sales_validation_job", feed)
    assert_same_rows(
        validated_df, run_sql(load_sql("sales_validation_job"), odd_folder)
    )
    output = validation.ValidationOutput(spark, feed.run.output)
    assert_same_rows(
        output.accepted_sales(), run_sql(load_sql("stream_accepted_sales"), odd_folder)
    )
    counts = collect_records(output.batch_counts.read(), "batch_id")
    assert [row["batch_id"] for row in counts] == [0, 1, 2]
    assert sum(row["total"] for row in counts) == validated_df.count()
    assert sum(row["invalid"] for row in counts) == output.rejected.read().count()


@pytest.mark.parametrize(
    "name",
    ["raw_event_archive_job", "weather_stream_store_job", "stock_stream_store_job"],
)
def test_file_sinks_resume_without_data_loss_or_duplicates(
    spark, feed, odd_folder, name
):
    for batch_id in range(NUM_BATCHES):
        feed.deliver(batch_id)
        discover_commands()[name](spark, feed.folder, feed.run)
    assert_same_rows(
        discover_commands()[name](spark, feed.folder, feed.run),
        run_sql(load_sql(name), odd_folder),
    )


def test_new_checkpoint_cannot_reuse_existing_output(spark, feed, tmp_path):
    feed.deliver(0)
    queries.stream_high_value_alerts(spark, feed.folder, feed.run)
    feed.deliver(1)
    conflicting_run = StreamRun(
        feed.run.output, str(tmp_path / "other-checkpoint"), drain=True
    )
    with pytest.raises(FileExistsError, match="checkpoint"):
        queries.stream_high_value_alerts(spark, feed.folder, conflicting_run)
