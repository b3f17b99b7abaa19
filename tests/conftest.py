"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from tests import odd_tables
from tests.rows import write_tables
from tillwise.session import SHARED_FOLDER_SETTING, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tillwise tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark, request):
    """Return a function that overrides a Spark config value for the rest of the test."""

    def set_conf(key: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, key, spark.conf.get(key)))
        spark.conf.set(key, value)

    return set_conf


@pytest.fixture(scope="session")
def small_folder() -> str:
    """Return the path to the sample dataset with 2,500 transactions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_folder() -> str:
    """Return the path to the sample dataset with 25,000 transactions, enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_tables.build_tables()


@pytest.fixture(scope="session")
def odd_folder(spark, odd_rows, tmp_path_factory) -> str:
    """Return the path to a small dataset with ties, nulls, duplicates, malformed messages and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)
