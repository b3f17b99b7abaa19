"""Check that every query with a SQL definition returns the same rows as that definition."""

from functools import partial

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.rows import write_tables
from tillwise import sql_definitions
from tillwise.cli import discover_commands
from tillwise.session import run_concurrently
from tillwise.sources import schemas

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_commands().items()
    if sql_definitions.is_defined(name)
}


def compare(spark, name: str, folder: str) -> int:
    """Assert that a query matches its SQL definition and return the row count."""
    expected = run_sql(sql_definitions.load_sql(name), folder)
    assert_same_rows(QUERIES_WITH_SQL[name](spark, folder), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, odd_folder, small_folder, name):
    row_count, _ = run_concurrently(
        spark,
        [
            partial(compare, spark, name, folder)
            for folder in (odd_folder, small_folder)
        ],
    )
    assert row_count, "the odd tables must give every query something to do"


@pytest.mark.parametrize(
    "name",
    [
        "access_rights_measures",
        "data_quality_audit_job",
        "drift_monitor_job",
        "ingest_lag_percentiles",
        "kpi_verification_job",
        "model_health_job",
        "monitoring_retention_job",
        "sales_stream_job",
        "shadow_evaluation_job",
        "top_customers",
    ],
)
def test_query_matches_sql_definition_on_empty_tables(spark, tmp_path, name):
    compare(
        spark,
        name,
        write_tables(tmp_path, **dict.fromkeys(schemas.SCHEMAS_BY_TABLE, [])),
    )
