"""Tests for table reads and writes and for the shared storage folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, count_distinct, expr, spark_partition_id

from tests.comparison import assert_same_rows
from tests.failures import power_cut
from tests.rows import NOW, column, collect_records
from tillwise import session
from tillwise.sources import schemas, text_files, topics
from tillwise.sources.outputs import OutputTable, column_names
from tillwise.sources.tables import (
    MissingColumnError,
    MissingTableError,
    Tables,
    read_stream,
    read_table,
)
from tillwise.streaming.runs import StreamRun


def test_append_is_idempotent_per_load(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().count() == 0
    table.append(spark.range(2), "first")
    assert column(table.append(spark.range(7, 9), "first"), "id") == [0, 1]
    table.append(spark.range(2, 3), "second")
    assert column(table.read(), "id") == [0, 1, 2]


def test_replace_preserves_previous_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = OutputTable(spark, str(tmp_path), "id bigint")
    previous_df = table.replace(spark.range(4))
    assert column(table.replace(previous_df.filter("id > 1")), "id") == [2, 3]
    assert column(read_table(spark, str(tmp_path), "id bigint"), "id") == [2, 3]
    assert previous_df.count() == 4
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_write_commits_no_rows(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), "good")
    with pytest.raises(Exception, match="bad row"):
        table.append(
            spark.range(50).select(
                expr("if(id < 49, id, raise_error('bad row')) AS id")
            ),
            "bad",
        )
    assert column(table.read(), "id") == [0]


def test_retry_completes_partial_append_across_table_versions(spark, tmp_path):
    table = OutputTable(
        spark, str(tmp_path), "id bigint", {"part": (col("id") % 3).cast("string")}
    )
    with power_cut(after_moving="part="):
        table.append(spark.range(6), "first")
    assert 0 < table.replace(table.read()).count() < 6
    table.append(spark.range(6), "first")
    assert column(table.read(), "id") == list(range(6))


def test_uncommitted_version_is_ignored_then_overwritten(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    # Simulate a job crashing mid-commit on storage without atomic renames.
    spark.range(10, 12).write.parquet(f"{tmp_path}/version=2")
    assert column(read_table(spark, table.path, table.schema), "id") == [0]
    assert column(table.replace(spark.range(10, 14)), "id") == [10, 11, 12, 13]


def test_large_csv_is_split_unless_multiline(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    (tmp_path / "plain file.csv").write_text(
        "id,note\n" + "".join(f'{n},"a ""b"", c"\n' for n in range(2000))
    )
    (tmp_path / "wrapped file.csv").write_text(
        "id,note\n" + "".join(f'{n},"a\nb"\n' for n in range(2000))
    )
    df = text_files.read_csv(spark, str(tmp_path), "id bigint").withColumn(
        "task", spark_partition_id()
    )
    multiline, single_line = sorted(
        df.groupBy("note").agg(count("*"), count_distinct("task")).collect()
    )
    assert multiline == ("a\nb", 2000, 1)
    assert single_line[:2] == ('a "b", c', 2000) and single_line[2] > 5


def test_tables_round_trip_through_csv_and_json_lines(spark, odd_folder, tmp_path):
    original = Tables(spark, odd_folder).transactions
    text_files.replace_csv(
        original.select(*reversed(original.columns)),
        f"{tmp_path}/csv/sales_transactions.csv",
    )
    text_files.replace_json(original, f"{tmp_path}/json/sales_transactions.jsonl")
    for folder in ("csv", "json"):
        assert_same_rows(Tables(spark, f"{tmp_path}/{folder}").transactions, original)


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(MissingTableError, match="stores"):
        tables.read("stores")
    assert tables.read_or_empty("stores").columns == column_names(schemas.STORES)
    (tmp_path / "stores.csv").write_text("store_id,city\nS01,Ashby\n")
    assert collect_records(tables.stores.select("store_id", "region")) == [
        {"store_id": "S01", "region": None}
    ]
    with pytest.raises(MissingColumnError, match="province, region"):
        read_table(
            spark,
            tables.path("stores"),
            schemas.STORES,
            required=["store_id", "region", "province"],
        )


def test_broker_records_are_parsed_into_declared_schemas(spark):
    body = '{"timestamp": "2026-03-10T19:59:00Z", "symbol": "AAA", "price": 2.5, "volume": "lots"}'
    rows = [(body.encode(), 0, 1, NOW), (b"\xff", 1, 0, NOW), (None, 1, 1, NOW)]
    raw_df = spark.createDataFrame(
        rows, "value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = topics.parse_records(raw_df, "sales_events")
    assert messages.columns == column_names(schemas.SALES_EVENTS)
    assert len(set(column(messages.select("event_id"), "event_id"))) == 3
    ticks = topics.parse_records(raw_df, "stock_events")
    assert ticks.columns == column_names(schemas.STOCK_EVENTS)
    assert collect_records(
        ticks.dropna(subset="symbol").select(
            "enqueued_time", "event_ts", "price", "volume"
        )
    ) == [
        {
            "enqueued_time": NOW,
            "event_ts": "2026-03-10T19:59:00Z",
            "price": 2.5,
            "volume": None,
        }
    ]


def test_output_table_can_be_read_as_stream(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(5, 9))
    table.replace(spark.range(1))
    run = StreamRun.once(spark, "test")
    for load_id in (1, 2):
        table.append(spark.range(load_id, load_id + 1), load_id)
        run.append_files(
            read_stream(spark, table.path, table.schema)
        ).awaitTermination()
    assert column(read_table(spark, run.output, table.schema), "id") == [0, 1, 2]


def test_checkpoint_uses_configured_folder_over_existing_checkpoint_dir(
    spark, tmp_path
):
    shared_folder = spark.conf.get(session.SHARED_FOLDER_SETTING)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    df = session.checkpoint(spark.range(3))
    assert shared_folder in session.new_scratch_path(spark, "work")
    assert session.get_shared_folder(spark) == session.get_shared_folder(spark)
    assert list(Path(shared_folder).glob("*/rdd-*"))
    assert df.count() == 3


def test_shared_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_SETTING):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
