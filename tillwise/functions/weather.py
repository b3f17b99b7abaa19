"""Normalisation and classification of weather conditions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, trim, when

UNKNOWN = "unknown"

# Maps each canonical weather condition to the external provider's equivalents.
PROVIDER_CONDITIONS = {
    "sunny": ("clear",),
    "cloudy": ("clouds",),
    "rainy": ("rain", "drizzle"),
    "stormy": ("thunderstorm",),
    "foggy": ("mist", "fog", "haze", "smoke"),
}

# Conditions that the demand models treat as rain.
RAIN_CONDITIONS = ("rain", "rainy", "storm", "stormy")


def normalise_weather(condition: Column) -> Column:
    """Lowercase a reported condition, mapping null or blank values to ``unknown``."""
    return when(trim(condition) != "", lower(condition)).otherwise(UNKNOWN)


def normal_condition(provider_condition: Column) -> Column:
    """Map a provider's weather condition to its canonical name."""
    condition = lower(trim(provider_condition))
    cases = [
        when(condition.isin(*aliases), canonical)
        for canonical, aliases in PROVIDER_CONDITIONS.items()
    ]
    return coalesce(*cases, lit(UNKNOWN))


def rain_flag(condition: Column) -> Column:
    """Return 1 for rain or storm conditions, otherwise 0."""
    return when(lower(condition).isin(*RAIN_CONDITIONS), 1).otherwise(0)


def temperature_band(celsius: Column) -> Column:
    """Bucket a temperature into one of the dashboard's three bands. Nulls fall through to the hot band."""
    return (
        when(celsius < 20, "Cold (<20C)")
        .when(celsius < 30, "Warm (20-30C)")
        .otherwise("Hot (>30C)")
    )
