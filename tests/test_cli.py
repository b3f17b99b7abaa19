"""Tests for the CLI, run in-process with the shared SparkSession."""

from __future__ import annotations

import pytest

from tests.rows import at, column, sale, write_tables
from tillwise import cli
from tillwise.sources.tables import read_table
from tillwise.streaming import sessions


def test_every_command_supports_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.discover_commands())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--cooldown" in capsys.readouterr().out


def test_report_command_applies_filters_and_saves_result(
    spark, odd_folder, odd_rows, tmp_path
):
    filters = ["--categories", "Bakery", "Home", "--first-date", "2020-01-01"]
    assert (
        cli.main(
            ["filtered_measures", odd_folder, *filters, "--save-to", str(tmp_path)]
        )
        == 0
    )
    expected = sum(
        row["category"] in ("Bakery", "Home") for row in odd_rows["sales_transactions"]
    )
    assert column(
        read_table(spark, str(tmp_path), "order_total bigint"), "order_total"
    ) == [expected]


def test_streaming_command_requires_checkpoint_and_applies_options(spark, tmp_path):
    purchases = [
        sale(customer_id="C1", event_time=at(minutes=minute)) for minute in (0, 10)
    ]
    data_dir = write_tables(tmp_path, sales_transactions=purchases)
    command = ["stream_purchase_sessions", data_dir, "--gap", "5m", "--drain"]
    with pytest.raises(SystemExit, match="2"):
        cli.main([*command, "--output", f"{tmp_path}/out"])
    assert (
        cli.main(
            [
                *command,
                "--output",
                f"{tmp_path}/out",
                "--checkpoint",
                f"{tmp_path}/place",
            ]
        )
        == 0
    )
    assert sessions.session_table(spark, f"{tmp_path}/out").read().count() == 2


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert cli.main(["top_products", str(tmp_path)]) == 1
    assert cli.main(["data_quality_audit_job", str(tmp_path), "--must-pass"]) == 1
    stderr = capsys.readouterr().err
    assert "There is no table" in stderr and "These checks failed" in stderr
