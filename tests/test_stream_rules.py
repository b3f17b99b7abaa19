"""Test streaming and service job logic against hand-computed results. All messages are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from tests.comparison import assert_same_rows
from tests.rows import (
    ABSENT,
    NOW,
    PRODUCTS,
    STORES,
    at,
    column,
    make_message,
    payload,
    make_raw_message,
    collect_records,
    make_request,
    sale,
    table,
    format_timestamp,
    write_tables,
)
from tillwise.service import ingest, predictions
from tillwise.streaming import (
    activity,
    anomalies,
    correlation,
    queries,
    sessions,
    sliding,
    summaries,
    validation,
)
from tillwise.streaming.messages import parse_sales
from tillwise.streaming.runs import StreamRun


def test_validation_reports_first_failed_rule_and_quarantines_payload(spark, tmp_path):
    cases = [
        ("duplicate", make_message(arrived=at(seconds=5), quantity=3, price=1.005)),
        (
            "ok",
            make_message(
                quantity="3", price="1.0050", temperature="warm", weather=None
            ),
        ),
        ("bad_json", make_raw_message('{"store_id": "S0')),
        ("missing_fields", make_message(price=ABSENT, quantity="three")),
        ("type_error", make_message(quantity=None, store_id="S99")),
        ("quantity_range", make_message(quantity=101)),
        ("price_range", make_message(price=0.009)),
        ("unknown_store", make_message(store_id="s01")),
        ("unknown_product", make_message(product_id=None)),
        ("bad_timestamp", make_message(timestamp="2026-03-10T20:00:00")),
        ("stale", make_message(sent=at(hours=24, seconds=1), arrived=NOW)),
    ]
    folder = write_tables(
        tmp_path,
        sales_events=[message for _, message in cases],
        stores=STORES,
        products=PRODUCTS,
    )
    run = StreamRun.once(spark, "test")
    assert column(
        queries.sales_validation_job(spark, folder, run), "reason", "event_id"
    ) == [reason for reason, _ in cases]
    output = validation.ValidationOutput(spark, run.output)
    [accepted] = collect_records(
        output.accepted_sales().select("price", "revenue", "temperature", "weather")
    )
    assert accepted == {
        "price": 1.01,
        "revenue": 3.02,
        "temperature": 0,
        "weather": "unknown",
    }
    quarantined = column(output.rejected.read(), "payload", "event_id")
    assert quarantined == [
        message["payload"] for reason, message in cases if reason != "ok"
    ]


def test_late_and_out_of_order_timestamps_are_adjusted_forward(spark, tmp_path):
    messages = [
        make_message(at(seconds=-100), NOW),
        make_message(at(seconds=500), at(seconds=1)),
        make_message(at(seconds=2)),
    ]
    folder = write_tables(
        tmp_path, sales_events=[*messages, make_message(at(seconds=3), store_id="S02")]
    )
    limits = {
        "late_limit": timedelta(seconds=30),
        "disorder_limit": timedelta(seconds=5),
    }
    adjusted = collect_records(
        queries.stream_late_event_adjustment(spark, folder, **limits), "event_id"
    )
    assert [(row["adjusted_time"], row["adjustment"]) for row in adjusted] == [
        (at(seconds=-30), "late"),
        (at(seconds=500), "none"),
        (at(seconds=495), "out_of_order"),
        (at(seconds=3), "none"),
    ]


def test_previous_window_lookback_is_exactly_one_hour(spark):
    units_by_minute = {0: 1, 10: 2, 70: 4, 135: 8}
    messages = [
        make_message(at(minutes=minute), quantity=units, price=1)
        for minute, units in units_by_minute.items()
    ]
    partials = summaries.compute_partial_totals(
        parse_sales(table(spark, "sales_events", messages))
    )
    summary = summaries.product_summary(partials, table(spark, "products", PRODUCTS))
    assert column(summary, "prev_5m_revenue", "window_start") == [0, 1, 2, 0]
    assert column(summary, "rolling_15m_units", "window_start") == [1, 3, 4, 8]


def test_sales_stream_job_handles_extreme_values(spark, tmp_path):
    messages = [make_message(quantity=2**63 - 1, price=1e300)] * 15
    messages += [
        make_message(timestamp="9999-12-31T23:59:59Z"),
        make_message(timestamp="0001-01-01T00:00:00Z"),
    ]
    folder = write_tables(tmp_path, sales_events=messages, products=PRODUCTS)
    assert queries.sales_stream_job(spark, folder).count() == 17


def test_join_fan_out_affects_only_multiplied_correlation(spark):
    def make_event(minute: float, **fields) -> dict:
        return {
            "enqueued_time": NOW,
            "event_ts": format_timestamp(at(minutes=minute)),
        } | fields

    readings = [
        make_event(minute, store_id="S01", weather="Sunny", temperature=33.0)
        for minute in (0, 15, 15.01)
    ]
    ticks = [make_event(minute, symbol="AAA", price=100.0) for minute in (-1, 1, 2, 3)]
    context = correlation.build_market_context(
        table(spark, "weather_events", readings), table(spark, "stock_events", ticks)
    )
    facts = correlation.to_facts(
        correlation.union_with_context(
            table(spark, "sales_events", [make_message(price=500)]), context
        )
    )
    cols = ["tx_count", "total_revenue", "correlation_signal"]
    assert correlation.multiplied_correlation(facts).select(cols).collect() == [
        (6, 6000, "hot_weather_high_revenue")
    ]
    assert correlation.single_count_correlation(facts).select(cols).collect() == [
        (1, 1000, "normal")
    ]


def test_session_gap_is_inclusive(spark):
    gap = timedelta(minutes=7)
    event_times = [NOW, at(minutes=7), at(minutes=14), at(minutes=21, microseconds=1)]
    rows = [
        sale(event_time=ts, customer_id="C1", store_id=f"S0{i % 2}")
        for i, ts in enumerate(event_times)
    ]
    sessions_df = sessions.merge_partial_sessions(
        sessions.session_pieces(table(spark, "sales_transactions", rows), gap), gap
    )
    assert sessions_df.orderBy("session_start").select(
        "tx_count", "store_count"
    ).collect() == [(3, 2), (1, 1)]


def test_sliding_window_alerts_respect_thresholds(spark):
    rows = [
        sale(event_time=NOW, revenue=10.0),
        sale(event_time=at(minutes=5), revenue=25.0),
    ]
    minute_totals = sliding.minute_totals(table(spark, "sales_transactions", rows))
    assert column(sliding.high_averages(minute_totals, 17.5), "window_start") == [
        at(minutes=m) for m in range(1, 6)
    ]
    assert column(sliding.revenue_spikes(minute_totals, 2), "window_end") == [
        at(minutes=m) for m in range(6, 11)
    ]
    assert sliding.revenue_spikes(minute_totals, 2.5).isEmpty()


@pytest.fixture(scope="module")
def steady_sales(spark):
    """One sale every ten seconds with revenue around 100, except for a spike at event 400 and a dip at event 700."""
    rng = Random(3)
    revenues = [
        {400: 1000.0, 700: 1.0}.get(event_id, rng.gauss(100, 10))
        for event_id in range(1000)
    ]
    rows = [
        (event_id, at(seconds=10 * event_id), "S01", revenue)
        for event_id, revenue in enumerate(revenues)
    ]
    return spark.createDataFrame(
        rows, "event_id bigint, event_time timestamp, store_id string, revenue double"
    )


def test_spectral_detector_flags_injected_anomalies_at_expected_alert_rate(
    steady_sales,
):
    scored = collect_records(anomalies.spectral_scores(steady_sales), "event_id")
    assert all(row["score"] is None and not row["is_anomaly"] for row in scored[:12])
    assert {
        row["event_id"]
        for row in sorted(scored[12:], key=lambda row: -row["score"])[:2]
    } == {400, 700}
    assert scored[400]["is_anomaly"] and scored[700]["is_anomaly"]
    assert 20 <= sum(row["is_anomaly"] for row in scored) <= 80


@pytest.mark.parametrize("revenue, is_anomaly", [(70_000.0, True), (101.0, False)])
def test_spike_is_detected_after_only_fifteen_sales(steady_sales, revenue, is_anomaly):
    revenue_col = when(col("event_id") == 15, revenue).otherwise(col("revenue"))
    scored = anomalies.spectral_scores(
        steady_sales.filter("event_id <= 15").withColumn("revenue", revenue_col)
    )
    assert column(scored, "is_anomaly", "event_id") == [False] * 15 + [is_anomaly]


@pytest.mark.parametrize(
    "detect", [anomalies.spike_dip_alerts, anomalies.spectral_scores]
)
def test_anomaly_results_are_independent_of_block_size(steady_sales, detect):
    blockwise_df = detect(steady_sales, block_rows=128)
    assert_same_rows(blockwise_df, detect(steady_sales))
    assert {400, 700} <= set(column(blockwise_df, "event_id"))


def test_active_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(60_000).select(
        lit(NOW).alias("event_time"),
        repeat(lit("S"), (col("id") % 3).cast("int")).alias("store_id"),
        lit(None).cast("string").alias("product_id"),
        col("id").cast("string").alias("customer_id"),
    )
    baseline = activity.active_counts(df).first()
    duplicated = activity.active_counts(df.union(df)).first()
    assert (
        baseline.events_processed,
        baseline.active_stores,
        baseline.active_products,
    ) == (60_000, 3, 0)
    assert (
        baseline.active_customers
        == duplicated.active_customers
        == pytest.approx(60_000, rel=0.03)
    )


def test_posted_events_are_validated_individually(spark):
    valid = {"store_id": "S01", "product_id": "P1", "quantity": 2, "revenue": 2.01}
    batch = [
        valid,
        valid | {"quantity": 0},
        valid | {"event_time": "yesterday"},
        *[valid | {"revenue": -1}] * 25,
    ]
    bodies = [json.dumps(batch), json.dumps([valid] * 1001)]
    validated_df = ingest.validate_events(
        table(
            spark,
            "api_requests",
            [make_request(ingest.ENDPOINT, body) for body in bodies],
        )
    )
    assert column(
        validated_df.filter("status = 'stored'"), "unit_price", "event_index"
    ) == [1.01, 2.01]
    assert ingest.receipts(validated_df).orderBy("request_id").collect() == [
        (1, 28, 3, 2),
        (2, 0, 0, 0),
    ]
    assert column(ingest.get_first_errors(validated_df), "event_index") == [
        -1,
        *range(3, 23),
    ]


def test_prediction_request_validation_reports_all_errors(spark):
    valid = {"hour": 9, "month": 3, "store_id": None, "product_id": "P4"}
    cases = {
        payload(valid): None,
        "[]": "Request body must be a JSON object",
        payload(valid, hour=ABSENT, month=13): "Missing required field: hour",
        payload(valid, hour=24, holiday=None, temperature="warm", product_id=4): (
            "hour must be between 0 and 23; holiday must be an integer; temperature must be a number; "
            "product_id must be a string (max 50 chars)"
        ),
    }
    requests = table(
        spark,
        "api_requests",
        [make_request(predictions.ENDPOINT, body) for body in cases],
    )
    validated_df = predictions.check_requests(requests)
    assert column(validated_df, "errors", "request_id") == list(cases.values())
    [inputs] = collect_records(
        predictions.build_model_inputs(
            validated_df.filter("is_valid"), table(spark, "products", PRODUCTS)
        )
    )
    assert (inputs["day_of_month"], inputs["temperature"], inputs["category"]) == (
        10,
        28,
        "Electronics",
    )
