"""Small edge-case tables for the tests. All data is synthetic, including addresses and malformed messages.

Values are sampled from short lists around the rule thresholds, so ties and boundary cases are common.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.rows import (
    ABSENT,
    NOW,
    PRODUCTS,
    STORES,
    at,
    make_message,
    payload,
    make_raw_message,
    make_request,
    sale,
    format_timestamp,
)

_STORE_IDS = ["S01", "S01", "S01", "S02", "S02", "S03", "s01", "S99"]
_PRODUCT_IDS = ["P1", "P1", "P2", "P3", "P4", "p1", "P99"]
_CATEGORIES = [
    "Beverage",
    "Beverage",
    "Bakery",
    "Electronics",
    "Home",
    "Sports",
    "",
    None,
]
_WEATHER = [
    "sunny",
    "rainy",
    "Rain",
    "STORM",
    " rainy ",
    "",
    "  ",
    'a,"b"\nc',
    "MƯA",
    None,
]
_TEMPERATURES = [None, -3.5, 18.0, 20.0, 22.0, 30.0, 32.0, 35.5]
_MALFORMED_JSON = [
    None,
    "",
    "  ",
    "null",
    "ping",
    "[1, 2]",
    "{}",
    '"{}"',
    '{"store_id": "S0',
    '{"quantity": 1} x',
]


def build_tables() -> dict[str, list[dict]]:
    """Generate rows for all twelve tables. Streaming tables are sorted by arrival time."""
    rng = Random(7)
    return {
        "sales_transactions": _make_transactions(rng),
        "sales_events": _sort_by_arrival(_make_messages(rng)),
        "weather_events": _sort_by_arrival(_make_weather_events(rng)),
        "stock_events": _sort_by_arrival(_make_stock_events(rng)),
        "stores": _make_stores(),
        "products": PRODUCTS,
        "store_days": _make_store_days(rng),
        "sales_forecasts": _make_forecasts(rng),
        "sales_alerts": _make_alerts(rng),
        "monitoring_events": _make_monitoring_events(rng),
        "access_rights": _make_grants(rng),
        "api_requests": _make_requests(rng),
    }


def _sample_fields(rng: Random, **choices: list) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _sort_by_arrival(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: row["enqueued_time"])


def _random_past_time(rng: Random) -> datetime:
    step_minutes, max_steps = rng.choice([(1, 90), (5, 310), (60, 200), (1440, 130)])
    return at(
        minutes=-step_minutes * rng.randint(0, max_steps),
        microseconds=rng.choice([0, 0, 0, -1]),
    )


def _random_stream_times(rng: Random) -> tuple[datetime, datetime]:
    """Return a random event time around midnight and its arrival time."""
    event_time = at(hours=3, seconds=30 * rng.randint(0, 260))
    return event_time, event_time + timedelta(
        seconds=rng.choice([0, 1, 2, 3, 60, 61, 200, 3600, 7200, -900])
    )


def _make_transactions(rng: Random) -> list[dict]:
    rows = []
    for event_time in [
        *(at(days=-days) for days in (0, 1, 3, 7, 90)),
        *(_random_past_time(rng) for _ in range(700)),
    ]:
        row = _sample_fields(
            rng,
            store_id=_STORE_IDS,
            product_id=_PRODUCT_IDS,
            category=_CATEGORIES,
            weather=_WEATHER,
            temperature=_TEMPERATURES,
            units_sold=[1, 1, 2, 3, 0, -1],
            unit_price=[0.1, 2.5, 5.0, 10.0, 100.0, 200.0, 333.33],
            holiday=[0, 0, 1],
            ingest_lag_seconds=[None, -3, 0, 2, 5, 6, 15, 9000],
            customer_id=[None] * 10
            + ["busy"] * 15
            + ["", *(f"C{i}" for i in range(30))],
            customer_segment=["Regular", "Premium", "VIP", "vip", None],
            payment_method=["Cash", "Card", 'Pay, "now"', None],
            discount=[None, 0.0, 0.25, 1.0],
            similarity_score=[None, -0.1, 0.0, 0.3, 0.7, 0.99, 1.0, 1.1],
            is_viral=[True, False, None],
        )
        lag = row["ingest_lag_seconds"]
        row["enqueued_time"] = (
            None if lag is None else event_time + timedelta(seconds=lag)
        )
        rows.append(
            sale(
                event_time=event_time,
                revenue=row["units_sold"] * row["unit_price"],
                **row,
            )
        )
    return _with_duplicates(rng, rows)


def _make_messages(rng: Random) -> list[dict]:
    edge_cases = {
        "timestamp": [
            "2026-03-10T23:30:00",
            "2026-03-11T06:30:00+07:00",
            "2026-03-11T06:30:00.5+07:00",
        ]
        + [
            "2026-03-10T23:30:00.25Z",
            "2026-03-08T00:00:00Z",
            "2026-03-13T00:00:00Z",
            "2026-02-30T00:00:00Z",
        ]
        + ["2026-03-10 23:30:00", "10/03/2026", "", 5],
        "store_id": ["", " S01 ", 7],
        "product_id": ["", 1],
        "quantity": [0, -2, 100, 101, "3", "2.5", 2.0, "three", True],
        "price": [
            0,
            0.009,
            0.01,
            1.005,
            10_000,
            10_000.01,
            0.00001,
            "2.50",
            "1e2",
            "n/a",
            [1],
        ],
        "temperature": ["30.5", "warm", 30],
        "weather": ["", "  ", " RAINY ", 4],
        "holiday": [1, 2, "1", 0.0],
        "till": [{"price": "n/a", "tags": ["}"]}],
    }
    overrides = [
        {key: value}
        for key, values in edge_cases.items()
        for value in [*values, None, ABSENT]
    ]
    choices = {
        "store_id": _STORE_IDS,
        "product_id": _PRODUCT_IDS,
        "quantity": [1, 2, 3, 5, 8],
    }
    prices = [0.4, 1.5, 3.25, 7.0, 12.5, 19.99, 200.0, 900.0]
    samples = [_sample_fields(rng, **choices, price=prices) for _ in range(450)]
    rows = [
        make_message(*_random_stream_times(rng), **fields)
        for fields in samples + overrides
    ]
    return _with_duplicates(
        rng,
        rows
        + [
            make_raw_message(text, _random_stream_times(rng)[1])
            for text in _MALFORMED_JSON
        ],
    )


def _random_time_fields(rng: Random) -> dict:
    event_time, enqueued_time = _random_stream_times(rng)
    return {
        "enqueued_time": enqueued_time,
        "event_ts": rng.choice([format_timestamp(event_time)] * 8 + [None, "noon"]),
    }


def _make_weather_events(rng: Random) -> list[dict]:
    choices = {
        "store_id": ["S01", "S01", "S02", "North", "North", "South", "north", None],
        "region": ["North", None],
        "temperature": _TEMPERATURES,
        "precipitation_mm": [None, 0.0, 4.5],
        "weather": _WEATHER,
        "weather_condition": [
            "Clear",
            " clouds ",
            "DRIZZLE",
            "Thunderstorm",
            "Haze",
            "Snow",
            "",
            None,
        ],
    }
    return _with_duplicates(
        rng,
        [_random_time_fields(rng) | _sample_fields(rng, **choices) for _ in range(90)],
    )


def _make_stock_events(rng: Random) -> list[dict]:
    choices = {
        "symbol": ["AAA", "ZZZ", None],
        "price": [None, 100.0, 250.0, 400.0],
        "volume": [None, 10],
    }
    return _with_duplicates(
        rng,
        [_random_time_fields(rng) | _sample_fields(rng, **choices) for _ in range(20)],
    )


def _make_stores() -> list[dict]:
    profiles = [
        {
            "assortment": "a",
            "competition_distance": 50.0,
            "competition_since_year": 2020,
            "promo2": 1,
        }
        | {"competition_since_month": 6, "promo_interval": "Jan,Sept,Dec"},
        {
            "assortment": "c",
            "competition_since_year": 2030,
            "promo2": 0,
            "promo_interval": "Sep, Dec",
        },
        {"competition_since_month": 3},
        {},
    ]
    return [store | profile for store, profile in zip(STORES, profiles)]


def _make_store_days(rng: Random) -> list[dict]:
    choices = {
        "store_id": _STORE_IDS,
        "sale_date": [date(2025, 9, 1) + timedelta(days=days) for days in range(150)],
        "daily_sales": [None, 0, *range(1000, 9000, 750)],
        "is_open": [1, 1, 1, 1, 0, None],
        "promo": [0, 1, None],
        "school_holiday": ["0", "1", None],
    }
    return _with_duplicates(
        rng,
        [{"day_id": day_id} | _sample_fields(rng, **choices) for day_id in range(300)],
    )


def _make_forecasts(rng: Random) -> list[dict]:
    amounts = [None, *map(Decimal, ["-5.00", "0.00", "10.00", "100.00", "400.50"])]
    choices = {
        "forecast_date": [
            at(days=days).date() for days in (1, 0, 0, 0, -1, -2, -7, -8)
        ],
        "forecast_hour": [None, 0, 18, 19, 19, 20, 23],
        "store_id": [*_STORE_IDS, "North", None],
        "product_id": [*_PRODUCT_IDS, None],
        "category": _CATEGORIES,
        "predicted_quantity": [None, 3],
        "predicted_revenue": amounts,
        "confidence_lower": amounts,
        "confidence_upper": amounts,
        "model_version": ["v1.0", "v2.0", None],
    }
    return _with_duplicates(
        rng, [{"created_at": NOW} | _sample_fields(rng, **choices) for _ in range(400)]
    )


def _make_alerts(rng: Random) -> list[dict]:
    values = [2.5, 20.0, 20.5, 50.0, 100.0, 500.0, 1000.0, 1000.5]
    choices = {
        "store_id": _STORE_IDS,
        "alert_type": ["spike", "dip", "spike_or_dip"],
        "alert_value": values,
    }
    return _with_duplicates(
        rng,
        [
            {"alert_time": _random_past_time(rng)} | _sample_fields(rng, **choices)
            for _ in range(300)
        ],
    )


def _make_monitoring_events(rng: Random) -> list[dict]:
    scores = [ABSENT, None, 0.5, "0.7", 0.7, 0.9, "high"]
    rows = []
    for _ in range(160):
        row = _sample_fields(
            rng,
            event_time=[None, *(_random_past_time(rng) for _ in range(9))],
            event_type=[
                "drift_check_ok",
                "drift_detected",
                "retrain_completed",
                "retrain_completed",
                "model_promoted",
            ],
            mae_value=[None, 20.0, 22.0, 25.0, 26.0],
            threshold=[None, 25.0, 25.0],
            model_version=[None, *(f"v{i}.0" for i in range(12))],
            retrain_triggered=[True, False, None],
        )
        details = _sample_fields(
            rng,
            run_id=[ABSENT, "r1", "r2", 3],
            timestamp=[
                ABSENT,
                "soon",
                "2026-03-01T07:00:00",
                "2026-03-01T00:00:00Z",
                format_timestamp(_random_past_time(rng)),
            ],
            decision=[ABSENT, None, "", "PROMOTE", "REJECT"],
            promoted=[ABSENT, True, False, "true", 1],
            threshold_mae=[ABSENT, 10, "none"],
            metrics=[
                ABSENT,
                {"n_samples": 40, "mae": 30.5, "mape": "12"},
                {"n_samples": 4},
                "none",
            ],
            **dict.fromkeys(
                ("new_r2", "revenue_r2", "quantity_r2", "new_mae", "duration_sec"),
                scores,
            ),
        )
        rows.append(
            row | {"details": rng.choice([payload(details)] * 40 + _MALFORMED_JSON)}
        )
    return _with_duplicates(rng, rows)


def _make_grants(rng: Random) -> list[dict]:
    choices = {
        "user_email": [
            f"{prefix}{i}@example.com" for prefix in ("user", "USER") for i in range(25)
        ],
        "display_name": ["Kim", "Lee", None],
        "user_role": ["Manager"] * 4
        + ["Analyst", "admin", "Admin", "AccessRightAdmin"],
        "department": ["Sales", "IT", None],
        "resource_name": ["Overview", "Finance", None],
        "status": ["Active"] * 4 + ["active", "Pending", "Revoked", None],
        "region": ["North", "South", "West", "Moon", None],
        "granted_date": [
            date(2025, 11, 30),
            date(2025, 12, 1),
            date(2026, 1, 31),
            date(2026, 3, 1),
            None,
        ],
        "allowed_store_ids": [
            "S01",
            " S01 , S02,,S01,",
            "S99,s01",
            "S77",
            "",
            " ",
            None,
        ],
    }
    return [{"access_id": f"A{i}"} | _sample_fields(rng, **choices) for i in range(90)]


def _make_requests(rng: Random) -> list[dict]:
    valid_event = {
        "store_id": "S01",
        "product_id": "P1",
        "quantity": 2,
        "revenue": 2.01,
    }
    edge_cases = {
        "store_id": [5],
        "quantity": [0, 3, "4", 2.5, 2.0, -1, 100_000, 100_001],
        "revenue": [0, "9.99", -0.01, 10_000_000.0, 10_000_000.01, "much"],
        "category": ["Toys"],
        "event_time": [
            "2026-03-01T10:00:00",
            "2026-03-01T10:00:00.5+07:00",
            "yesterday",
        ],
    }
    events = [
        payload(valid_event, **{key: value})
        for key, values in edge_cases.items()
        for value in [*values, None, ABSENT]
    ]
    mixed_batch = (
        f"[{', '.join(events)}, null, 3, [], {json.dumps(payload(valid_event))}]"
    )
    ingest_bodies = [
        mixed_batch,
        mixed_batch,
        payload(valid_event),
        "[]",
        json.dumps([valid_event] * 1000),
        json.dumps([valid_event] * 1001),
    ]
    feature_choices = {
        **dict.fromkeys(("hour", "month"), [1] * 9 + [0, "12", 24, 1.5, None, ABSENT]),
        **dict.fromkeys(
            ("day_of_month", "is_weekend", "is_rainy", "holiday"),
            [ABSENT] * 9 + [1, 32, "x", True],
        ),
        **dict.fromkeys(
            ("store_id", "product_id"),
            ["S01", "P1"] * 4 + ["é" * 50, "x" * 51, 7, None, ABSENT],
        ),
        "temperature": [ABSENT, ABSENT, 30, "21.5", "warm", None],
    }
    predict_bodies = [
        payload(_sample_fields(rng, **feature_choices)) for _ in range(150)
    ]
    rows = [
        make_request("/api/ingest", body) for body in ingest_bodies + _MALFORMED_JSON
    ]
    rows += [
        make_request("/api/predict", body) for body in predict_bodies + _MALFORMED_JSON
    ]
    rows += [make_request(rng.choice(["/report/sales", "/reports"])) for _ in range(60)]
    predictions = [
        None,
        {"revenue": None},
        *({"revenue": float(amount)} for amount in range(10, 90, 9)),
    ]
    log_choices = {
        "user_email": ["a@example.com", "A@example.com", None],
        "outcome": ["SUCCESS", "DENIED"],
    }
    log_choices |= {"primary_pred": predictions, "shadow_pred": predictions}
    return [
        row
        | {"received_at": _random_past_time(rng)}
        | _sample_fields(rng, **log_choices)
        for row in rows
    ]
