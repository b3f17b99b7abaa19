"""Fixture for writing test rows as Parquet input for jobs that read from a directory."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import table


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a function that writes corpus tables, passed as ``name=rows``, and returns their directory."""

    def write_tables(**tables: list[tuple]) -> str:
        for name, rows in tables.items():
            pq.write_table(
                table(spark, name, rows).toArrow(), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables
