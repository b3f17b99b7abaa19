"""Tests for report options and edge cases not covered by the SQL statements."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import collect_list

from tests.comparison import assert_same_rows
from tests.rows import (
    NOW,
    STORES,
    at,
    column,
    make_message,
    collect_records,
    sale,
    table,
    write_tables,
)
from tillwise.access import queries as access
from tillwise.access import row_security
from tillwise.reports import (
    alerts,
    calendar,
    customers,
    dashboard,
    queries,
    sales,
    selections,
)
from tillwise.sources.tables import Tables


def test_filtered_measures_match_cube_slice(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    cube_df = dashboard.compute_measures_cube(tables.transactions, tables.stores)
    actual_df = dashboard.compute_measures(
        tables.transactions, tables.stores, dashboard.Filters(["North"], ["Bakery"])
    )
    assert_same_rows(
        actual_df,
        cube_df.filter("region = 'North' AND category = 'Bakery'").drop(
            "region", "category"
        ),
    )


def test_date_filters_are_inclusive_and_empty_selection_returns_zeros(
    spark, odd_folder, odd_rows
):
    start = at(days=-3).date()
    end = at(days=-1).date()
    measures = queries.filtered_measures(
        spark, odd_folder, dashboard.Filters(first_date=start, last_date=end)
    ).first()
    days = [row["event_time"].date() for row in odd_rows["sales_transactions"]]
    assert (measures.order_total, measures.revenue_latest_day) == (
        sum(start <= day <= end for day in days),
        0,
    )
    empty_result = queries.filtered_measures(
        spark, odd_folder, dashboard.Filters(["Moon"])
    ).first()
    assert (
        empty_result.revenue_total,
        empty_result.avg_order_value,
        empty_result.dod_growth,
    ) == (0, 0, None)


def test_filters_apply_to_available_columns_of_each_table(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    filters = dashboard.Filters(["North"], ["Bakery"], first_date=NOW.date())
    assert column(filters.apply(tables.products, tables.stores), "product_id") == ["P3"]
    assert set(column(filters.apply(tables.grants, tables.stores), "region")) == {
        "North"
    }
    todays_alerts = collect_records(
        filters.apply(tables.alerts, tables.stores, "alert_time")
    )
    assert {row["store_id"] for row in todays_alerts} == {"S01", "S02"}
    assert {row["alert_time"].date() for row in todays_alerts} == {NOW.date()}


def test_report_accepts_custom_as_of_timestamp(spark):
    sales_df = table(
        spark,
        "sales_transactions",
        [sale(event_time=at(hours=-hours)) for hours in (0, 12, 24, 25)],
    )
    assert column(sales.product_performance(sales_df), "total_transactions") == [3]
    assert column(
        sales.product_performance(sales_df, as_of=at(hours=12)), "total_transactions"
    ) == [2]


def test_severity_thresholds_are_exclusive_and_configurable(spark):
    rows = [
        {"alert_time": NOW, "store_id": "S01", "alert_type": "dip", "alert_value": v}
        for v in (1.0, 2.0, 2.5)
    ]
    summary_df = alerts.build_hourly_summary(
        table(spark, "sales_alerts", rows), alerts.SeverityThresholds(medium=1, high=2)
    )
    assert column(summary_df, "severity", "max_alert_value") == [
        "low",
        "medium",
        "high",
    ]


@pytest.mark.parametrize(("count", "threshold"), [(18, None), (19, 19), (20, 19.95)])
def test_top_five_percent_threshold_requires_nineteen_customers(
    spark, count, threshold
):
    rows = [sale(customer_id=f"C{i}", revenue=float(i)) for i in range(1, count + 1)]
    top_spenders_df = customers.find_top_spenders(
        table(spark, "sales_transactions", rows)
    )
    assert column(top_spenders_df, "threshold") == [pytest.approx(threshold)] * 5


def test_prior_month_is_clamped_to_end_of_shorter_month(spark):
    revenues = {(2, 27): 1.0, (2, 28): 2.0, (3, 31): 6.0}
    rows = [
        sale(event_time=datetime(2026, *day, tzinfo=timezone.utc), revenue=amount)
        for day, amount in revenues.items()
    ]
    trends_df = calendar.compute_revenue_trends(
        table(spark, "sales_transactions", rows)
    )
    by_day = {row["calendar_date"]: row for row in collect_records(trends_df)}
    assert len(by_day) == 33
    assert [
        by_day[date(2026, 3, day)]["revenue_prior_month"] for day in (26, 27, 28, 31)
    ] == [0, 1, 3, 3]
    assert by_day[date(2026, 3, 31)]["mom_growth"] == 1


def test_approximate_percentiles_are_within_rank_tolerance(spark, medium_folder):
    lags_df = (
        Tables(spark, medium_folder)
        .transactions.groupBy("store_id")
        .agg(collect_list("ingest_lag_seconds"))
    )
    by_store = {
        store_id: sorted(values) for store_id, values in lags_df.collect() if values
    }
    actual = collect_records(
        queries.ingest_lag_percentiles_approx(spark, medium_folder)
    )
    assert {row["store_id"]: row["lag_rows"] for row in actual} == {
        key: len(values) for key, values in by_store.items()
    }
    for row in actual:
        values = by_store[row["store_id"]]
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}"]
            rank = percentile / 100 * len(values)
            tolerance = 0.001 * len(values) + 1
            assert value in values
            assert (
                bisect_left(values, value) - tolerance
                <= rank
                <= bisect_right(values, value) + tolerance
            )


def test_sample_contains_unmodified_transactions(spark, medium_folder):
    sample_df = queries.random_transaction_sample(spark, medium_folder)
    assert (
        sample_df.intersect(
            Tables(spark, medium_folder).transactions.select(*sample_df.columns)
        ).count()
        == 10_000
    )


@pytest.mark.parametrize(
    ("user", "by_region", "by_list", "grants_seen"),
    [
        ("NORTH@example.com", ["S01", "S02"], ["S03", "S99"], 3),
        ("admin@example.com", ["S01", "S02", "S03", "S99"], [], 5),
        ("rights@example.com", [], [], 5),
        ("stranger@example.com", [], [], 0),
    ],
)
def test_row_level_security_returns_authorized_rows_without_duplicates(
    spark, user, by_region, by_list, grants_seen
):
    # The email addresses are synthetic.
    keys = ("user_email", "user_role", "status", "region", "allowed_store_ids")
    rows = [
        ("north@example.com", "Manager", "Active", "North", " S03,S99,"),
        ("North@example.com", "Analyst", "Active", "North", "S03"),
        ("north@example.com", "Admin", "Revoked", "South", "S01"),
        ("admin@example.com", "Admin", "Active", None, None),
        ("rights@example.com", "AccessRightAdmin", "Active", "North", ""),
    ]
    grants_df = table(spark, "access_rights", [dict(zip(keys, row)) for row in rows])
    stores_df = table(spark, "stores", STORES)
    facts_df = table(
        spark,
        "sales_transactions",
        [sale(store_id=store_id) for store_id in ("S01", "S02", "S03", "S99")],
    )
    assert (
        column(
            row_security.filter_facts_by_user_regions(
                facts_df, stores_df, grants_df, user
            ),
            "store_id",
        )
        == by_region
    )
    assert (
        column(
            row_security.filter_facts_by_user_stores(facts_df, grants_df, user),
            "store_id",
        )
        == by_list
    )
    assert (
        row_security.filter_grants_by_user_regions(grants_df, user).count()
        == grants_seen
    )


def test_static_region_role_matches_control_totals(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    expected_df = row_security.compute_role_totals(
        tables.transactions, tables.stores
    ).filter("region = 'North'")
    visible_df = row_security.filter_facts_by_region(
        tables.transactions, tables.stores, "North"
    )
    assert visible_df.count() == sum(column(expected_df, "tx_count"))


def test_ad_hoc_filters_match_precomputed_slice(spark, odd_folder):
    filters = dashboard.Filters(
        ["North"], ["Bakery"], date(2026, 3, 1), date(2026, 3, 31)
    )
    predicate = "region = 'North' AND category = 'Bakery' AND period = '2026-03'"
    slice_df = (
        queries.dashboard_filtered_overview(spark, odd_folder)
        .filter(predicate)
        .drop("region", "category", "period")
    )
    assert_same_rows(queries.filtered_overview(spark, odd_folder, filters), slice_df)
    totals = (
        queries.dashboard_filter_propagation(spark, odd_folder)
        .filter(predicate)
        .first()
    )
    filtered = selections.propagate_filters(Tables(spark, odd_folder), filters)
    similarity_count = sum(column(filtered.similarity_bins, "txn_count"))
    counts = (
        filtered.products.count(),
        similarity_count,
        filtered.alerts.count(),
        filtered.grants.count(),
    )
    assert counts == (
        totals.product_count,
        totals.similarity_count,
        totals.alert_count,
        totals.grant_count,
    )


def test_manager_sees_customers_with_latest_purchase_in_their_region(spark, tmp_path):
    purchases = [
        sale(customer_id="moved", store_id="S03", event_time=at(days=-1)),
        sale(customer_id="moved", store_id="S01"),
        sale(customer_id="southern", store_id="S03"),
    ]
    grant = {"access_id": "A", "user_email": "M@shop.example", "user_role": "Manager"}
    grant |= {"status": "Active", "region": "North"}
    input_dir = write_tables(
        tmp_path, sales_transactions=purchases, stores=STORES, access_rights=[grant]
    )
    visible_df = access.visible_customers(spark, input_dir, "m@shop.example")
    assert visible_df.select("customer_id", "total_spent").collect() == [("moved", 4)]
    assert access.visible_customers(spark, input_dir, "stranger@shop.example").isEmpty()


def test_stale_fact_table_is_reported_unhealthy(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        sales_transactions=[sale(event_time=at(hours=-25))],
        sales_events=[make_message()],
    )
    health = {
        row.component: row.healthy
        for row in queries.component_health(spark, input_dir).collect()
    }
    assert (health["sales_events"], health["sales_transactions"]) == (True, False)


def test_throughput_cards_count_only_the_last_thirty_days(spark, tmp_path):
    history = [
        sale(event_time=at(days=-days), revenue=432.0) for days in (0, 29, 30, 90)
    ]
    card = queries.dashboard_cards(
        spark, write_tables(tmp_path, sales_transactions=history, stores=STORES)
    ).first()
    assert (card.revenue_per_minute, card.orders_per_minute) == pytest.approx(
        (0.02, 2 / 43_200)
    )
