"""Promotion rules and demand factors, applied to transactions row by row without a shuffle."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    hour,
    least,
    lit,
    lower,
    when,
)

from tillwise.functions import clock


class Promotion(NamedTuple):
    """A promotion rule. ``condition`` is a SQL predicate on a transaction; empty ``categories`` matches all."""

    name: str
    discount: float
    boost: float
    condition: str
    categories: tuple[str, ...] = ()


# The promotion calendar: each promotion's discount rate, expected quantity uplift and eligibility rules.
PROMOTIONS = (
    Promotion(
        "lunch_combo",
        0.12,
        1.30,
        "NOT is_weekend AND hour BETWEEN 11 AND 13",
        ("Beverage", "Bakery", "Dairy"),
    ),
    Promotion(
        "evening_impulse",
        0.08,
        1.20,
        "hour BETWEEN 18 AND 21",
        ("Snacks", "Beverage", "Toys", "Accessories"),
    ),
    Promotion(
        "weekend_lifestyle",
        0.10,
        1.16,
        "is_weekend",
        ("Electronics", "Sports", "Accessories", "Home"),
    ),
    Promotion(
        "payday_campaign",
        0.15,
        1.28,
        "day(event_time) >= 25",
        ("Electronics", "Clothing", "Home"),
    ),
    Promotion("holiday_special", 0.18, 1.35, "holiday = 1"),
    Promotion(
        "rainy_day_offer", 0.07, 1.14, "is_raining", ("Beverage", "Snacks", "Home")
    ),
    Promotion(
        "store_s01_prime",
        0.09,
        1.12,
        "store_id = 'S01' AND hour BETWEEN 17 AND 20",
        ("Electronics",),
    ),
)
MAX_DISCOUNT = 0.30
MAX_BOOST = 1.50

# Demand factors by condition and category. OTHER_CATEGORIES is the fallback key for unlisted categories.
OTHER_CATEGORIES = None
HOUR_FACTORS = {
    "hour BETWEEN 6 AND 9": {
        "Bakery": 1.45,
        "Beverage": 1.2,
        "Dairy": 1.12,
        "Electronics": 0.78,
        "Toys": 0.82,
    },
    "hour BETWEEN 10 AND 13": {
        "Beverage": 1.35,
        "Bakery": 1.18,
        "Snacks": 1.2,
        "Stationery": 1.1,
        "Home": 0.92,
    },
    "hour BETWEEN 17 AND 20": {
        "Snacks": 1.32,
        "Beverage": 1.25,
        "Accessories": 1.18,
        "Home": 1.1,
        "Electronics": 1.08,
        "Bakery": 0.86,
    },
    "hour >= 21 OR hour <= 5": {
        "Snacks": 1.2,
        "Beverage": 1.1,
        "Electronics": 0.82,
        "Home": 0.88,
        "Stationery": 0.8,
        OTHER_CATEGORIES: 0.95,
    },
}
WEEKEND_FACTORS = {
    "is_weekend": {
        "Sports": 1.28,
        "Toys": 1.26,
        "Accessories": 1.2,
        "Electronics": 1.15,
        "Beverage": 1.08,
        "Stationery": 0.84,
        OTHER_CATEGORIES: 1.05,
    },
}
WEATHER_FACTORS = {
    "temperature >= 32": {"Beverage": 1.2, "Dairy": 1.2},
    "temperature <= 22": {"Bakery": 1.1, "Beverage": 1.1, "Home": 1.1},
    "is_raining": {
        "Home": 1.15,
        "Snacks": 1.15,
        "Beverage": 1.15,
        "Sports": 0.85,
        "Accessories": 0.85,
    },
}


def tag_promotions(
    transactions: DataFrame, promotions: tuple[Promotion, ...] = PROMOTIONS
) -> DataFrame:
    """Tag each transaction with its matching promotions. They do not stack: the highest discount and boost apply."""
    conditions = {
        promotion: _promotion_applies(promotion) for promotion in sorted(promotions)
    }
    names = concat_ws(
        "+",
        *(
            when(condition, promotion.name)
            for promotion, condition in conditions.items()
        ),
    )
    discount = greatest(
        lit(0.0),
        *(
            when(condition, promotion.discount)
            for promotion, condition in conditions.items()
        ),
    )
    boost = greatest(
        lit(1.0),
        *(
            when(condition, promotion.boost)
            for promotion, condition in conditions.items()
        ),
    )
    return _with_condition_columns(transactions).select(
        "txn_id",
        when(names == "", "none").otherwise(names).alias("promotion"),
        least(discount, lit(MAX_DISCOUNT)).alias("promo_discount"),
        least(boost, lit(MAX_BOOST)).alias("qty_boost"),
    )


def compute_demand_factors(transactions: DataFrame) -> DataFrame:
    """Compute the time-of-day, weekend, weather and combined demand multipliers for each transaction."""
    factors = _with_condition_columns(transactions).select(
        "txn_id",
        _combined_factor(HOUR_FACTORS).alias("hour_factor"),
        _combined_factor(WEEKEND_FACTORS).alias("weekend_factor"),
        _combined_factor(WEATHER_FACTORS).alias("weather_factor"),
    )
    combined = col("hour_factor") * col("weekend_factor") * col("weather_factor")
    return factors.withColumn("demand_factor", combined)


def _with_condition_columns(transactions: DataFrame) -> DataFrame:
    """Add the derived columns referenced by the promotion and demand factor conditions."""
    return transactions.withColumns(
        {
            "hour": hour("event_time"),
            "is_weekend": clock.is_weekend("event_time"),
            "is_raining": lower("weather") == "rainy",
        }
    )


def _promotion_applies(promotion: Promotion) -> Column:
    is_active = expr(promotion.condition)
    return (
        is_active & col("category").isin(*promotion.categories)
        if promotion.categories
        else is_active
    )


def _combined_factor(rules: Mapping[str, Mapping[str | None, float]]) -> Column:
    """Multiply the factors for the row's category across all matching conditions."""
    terms = []
    for condition, factors in rules.items():
        category_cases = [
            when(col("category") == category, factor)
            for category, factor in factors.items()
            if category is not OTHER_CATEGORIES
        ]
        terms.append(
            when(
                expr(condition),
                coalesce(*category_cases, lit(factors.get(OTHER_CATEGORIES, 1.0))),
            ).otherwise(1.0)
        )
    return reduce(operator.mul, terms)
