"""Tests for column expressions using hand-picked values. Malformed JSON and timestamps are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit, struct

from tests.rows import NOW, at, column
from tillwise.functions import arithmetic, clock, display, errors, json_values, weather


def evaluate(spark, expression, cases: dict, data_type: str = "string") -> dict:
    """Evaluate ``expression`` with each key of ``cases`` as the ``value`` column; strings are also parsed as JSON."""
    df = spark.createDataFrame(list(enumerate(cases)), f"place int, value {data_type}")
    if data_type == "string":
        df = json_values.with_parsed_json(df, "value")
    return dict(
        zip(
            cases,
            column(df.select("place", expression.alias("result")), "result", "place"),
        )
    )


def test_is_object_accepts_only_a_single_complete_json_object(spark):
    objects = ["{}", ' {"a": 1}\n', '{"a": {"b": "}"}}', '{"a": 1, "a": 2}']
    other_json = ["null", "3", '""', '"{}"', '[{"a": 1}]']
    invalid = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1},"b": 2',
        "{} {}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    cases = dict.fromkeys(objects, [True, True]) | dict.fromkeys(
        other_json, [False, True]
    )
    cases |= dict.fromkeys(invalid, [False, False])
    assert (
        evaluate(
            spark, array(json_values.is_object(), json_values.is_json("value")), cases
        )
        == cases
    )


def test_corrupted_json_parsing_matches_python_parser(spark):
    def corrupt(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        noise = rng.choice(["", "", *'{}[]",:0.e-\\ \n', "null"])
        return text[:position] + noise + text[position + rng.randint(0, 2) :]

    def parse_with_python(text: str) -> dict:
        try:
            value = json.loads(text)
        except ValueError:
            return {"is_json": False, "is_object": False, "has_key": None}
        is_object = isinstance(value, dict)
        return {
            "is_json": True,
            "is_object": is_object,
            "has_key": "b" in value if is_object else None,
        }

    rng = Random(5)
    valid = [
        '{"a": 12, "b": "x y", "c": -1.5, "d": true}',
        '{"a": [1, {"b": 2}], "b": {"c": null}}',
        '[{"b": 1}]',
    ]
    corrupted = [corrupt(text) for text in valid * 1000]
    cases = {
        text: parse_with_python(text) for text in [*corrupted, *map(corrupt, corrupted)]
    }
    json_checks = struct(
        json_values.is_json("value").alias("is_json"),
        json_values.is_object().alias("is_object"),
        json_values.has_keys(["b"]).alias("has_key"),
    )
    actual = evaluate(spark, json_checks, cases)
    assert {text: actual[text] for text in cases if actual[text] != cases[text]} == {}


def test_numbers_may_be_quoted_only_as_plain_decimals(spark):
    literals = {
        "2.5": 2.5,
        '"2.50"': 2.5,
        "-3": -3.0,
        "1e2": 100.0,
        "0.00001": 1e-5,
        "12345678.9": 12345678.9,
    }
    literals |= dict.fromkeys(
        [
            '"1e2"',
            '"1.0E-5"',
            '" 2"',
            '"2d"',
            '"NaN"',
            '""',
            "true",
            "null",
            "[1]",
            "1e999",
        ]
    )
    cases = {f'{{"a": {text}}}': value for text, value in literals.items()}
    assert evaluate(spark, json_values.number("a"), cases) == cases


def test_integers_have_no_fraction_and_fit_64_bits(spark):
    literals = {"3": 3, '"-3"': -3, str(2**63 - 1): 2**63 - 1}
    literals |= dict.fromkeys(["3.0", '"3.0"', "1e2", '"3\\n"', str(2**63), "false"])
    cases = {f'{{"a": {text}}}': value for text, value in literals.items()}
    assert evaluate(spark, json_values.integer("a"), cases) == cases


def test_default_applies_to_missing_keys_but_not_nulls(spark):
    cases = {
        '{"a": null}': None,
        '{"A": "x"}': "default",
        '{"a": 7}': "7",
        '{"b": {"a": 1}}': "default",
    }
    assert (
        evaluate(
            spark,
            json_values.read_or_default("a", json_values.text, lit("default")),
            cases,
        )
        == cases
    )


def test_json_embedded_in_a_string_is_not_parsed(spark):
    cases = {
        '[{"a": 5.0}, "{}", null]': ['{"a":5.0}', None, None],
        "[]": [],
        "{}": None,
        "[1] 2": None,
    }
    assert evaluate(spark, json_values.parse_json_array("value"), cases) == cases
    cases = {'{"a": true}': "true", '{"a": "true"}': None}
    assert evaluate(spark, json_values.get_non_string_value("a"), cases) == cases


def test_parse_time_accepts_only_supported_iso_timestamps(spark):
    cases = dict.fromkeys(
        ["2026-03-10T20:00:00Z", "2026-03-10T20:00:00", "2026-03-11T03:00:00+07:00"],
        NOW,
    )
    cases["2026-03-10T19:30:00.25-00:30"] = at(seconds=0.25)
    cases |= dict.fromkeys(
        [
            "2026-02-30T00:00:00Z",
            "2026-03-10 20:00:00",
            "2026-03-10T24:00:00",
            "31/03/2026",
            "",
        ]
    )
    cases |= dict.fromkeys(
        ["2026-03-10", "2026-03-10T20:00:00.1234567Z", "2026-03-10T20:00:00Z\n", None]
    )
    assert evaluate(spark, clock.parse_time(col("value")), cases) == cases


def test_sender_time_requires_timezone_and_rejects_fractional_seconds_with_offset(
    spark,
):
    cases = dict.fromkeys(
        [
            "2026-03-10T20:00:00Z",
            "2026-03-10T20:00:00.000Z",
            "2026-03-10T20:00:00+00:00",
        ],
        NOW,
    )
    cases |= dict.fromkeys(["2026-03-10T20:00:00", "2026-03-10T20:00:00.0+00:00"])
    assert evaluate(spark, clock.parse_sender_time(col("value")), cases) == cases


def test_window_start_is_inclusive_and_handles_pre_epoch_timestamps(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc)
    cases = {
        NOW: NOW,
        at(microseconds=-1): at(minutes=-5),
        pre_epoch: pre_epoch.replace(minute=55),
    }
    assert (
        evaluate(
            spark, clock.window_start("value", clock.FIVE_MINUTES), cases, "timestamp"
        )
        == cases
    )


def test_lag_counts_second_boundaries(spark):
    cases = {at(seconds=-0.1): 1, at(seconds=0.9): 0, at(seconds=2): -2}
    assert (
        evaluate(
            spark,
            clock.lag_seconds("value", clock.timestamp_literal(NOW)),
            cases,
            "timestamp",
        )
        == cases
    )


def test_decimal_amounts_round_half_up(spark):
    cases = {1.005: 3.02, 0.335: 1.01, 2.5: 7.5}
    tripled = arithmetic.round_to_cents(
        arithmetic.to_exact_decimal(col("value")) * 3
    ).cast("double")
    assert evaluate(spark, tripled, cases, "double") == cases


def test_weighted_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = spark.createDataFrame(
        [(None, 9), ("sunny", 2), ("Rain", 2), ("Fog", 1)], "word string, n int"
    )
    assert counts_df.agg(arithmetic.weighted_mode("word", "n")).first()[0] == "Rain"


@pytest.mark.parametrize(
    ("variant", "expected"),
    [("nonzero", 75.0), ("floor", 1150 / 3), ("positive", 50.0), ("ratio", -0.25)],
)
def test_mape_variants_differ_on_non_positive_actuals(spark, variant, expected):
    df = spark.createDataFrame(
        [(10.0, 15.0), (0.0, 7.0), (-4.0, 0.0)], "actual double, predicted double"
    )
    mape = errors.mape(col("actual"), col("predicted"), variant)
    assert df.agg(mape).first()[0] == pytest.approx(expected)
    assert df.limit(0).agg(mape).first()[0] == 0


def test_provider_weather_conditions_are_normalized(spark):
    cases = {
        "Clear": "sunny",
        " DRIZZLE ": "rainy",
        "Smoke": "foggy",
        "Snow": "unknown",
        None: "unknown",
    }
    assert evaluate(spark, weather.normal_condition(col("value")), cases) == cases


def test_money_and_trend_formatting(spark):
    amounts = {
        1_250_000.0: "$1.25M",
        12_500.0: "$12.5K",
        125.0: "$125.00",
        -3.0: "-$3.00",
        None: None,
    }
    assert (
        evaluate(spark, display.format_money(col("value")), amounts, "double")
        == amounts
    )
    growth = {0.125: "▲ 12.5%", -0.5: "▼ -50.0%", 0.05: "► 5.0%", None: "--"}
    assert (
        evaluate(spark, display.format_trend(col("value")), growth, "double") == growth
    )
