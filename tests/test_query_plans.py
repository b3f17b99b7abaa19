"""Tests for physical plan properties that determine whether a query scales to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr

from tests.rows import STORES, sale, table
from tillwise.cli import discover_commands
from tillwise.operators.joins import look_up
from tillwise.reports import sales, selections


@pytest.fixture
def plan_of(spark, odd_folder, capsys):
    def explain(name: str) -> str:
        discover_commands()[name](spark, odd_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "product_performance_24h",
        "ingest_health_5m",
        "sales_trend_5m",
        "hot_holiday_revenue",
        "forecast_vs_actual",
        "latest_transactions",
    ],
)
def test_time_filters_are_pushed_down(plan_of, name):
    assert "GreaterThanOrEqual(event_time" in plan_of(name)


def test_scans_prune_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<store_id:string,units_sold:bigint,revenue:double>"
        in plan_of("sales_by_store")
    )


@pytest.mark.parametrize(
    "name", ["latest_transactions", "largest_transactions", "top_products"]
)
def test_top_n_queries_avoid_full_sort(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


@pytest.mark.parametrize(
    "name", ["promotion_tagging", "demand_multipliers", "shadow_traffic_routing"]
)
def test_row_level_rules_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "sales_by_region",
        "regional_scorecard",
        "rls_region_visibility",
        "forecast_accuracy",
    ],
)
def test_growing_tables_are_not_broadcast_above_threshold(configure, plan_of, name):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    plan = plan_of(name)
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_lookup_against_aggregate_uses_aqe_skew_join(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(20_000, numPartitions=8).withColumn(
        "key", expr("if(id % 10 = 0, id, 0)")
    )
    joined_df = look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_overview_cube_sizes_customer_partitions_by_row_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(selections, "PURCHASES_PER_TASK", 2)
    purchases_df = table(
        spark, "sales_transactions", [sale(customer_id=f"C{i}") for i in range(74)]
    )
    selections.build_overview_cube(
        purchases_df, table(spark, "stores", STORES)
    ).explain()
    assert re.findall(
        r"Exchange hashpartitioning\(.*customer_id.*, (\d+)\), ",
        capsys.readouterr().out,
    ) == ["37", "37"]


def test_store_comparison_sizes_partitions_by_row_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(sales, "SALES_PER_TASK", 2)
    sales.store_comparison(table(spark, "sales_transactions", [sale()] * 74)).explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan) == ["37"]
