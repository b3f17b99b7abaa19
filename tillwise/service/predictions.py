"""Validate prediction requests and build model inputs from the valid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    day,
    length,
    lit,
    when,
)

from tillwise.functions import json_values
from tillwise.functions.json_values import has_keys, read_or_default
from tillwise.session import ensure_parallelism

ENDPOINT = "/api/predict"

# Required request fields, validation limits and defaults for optional inputs.
REQUIRED_KEYS = ("hour", "month", "store_id", "product_id")
INTEGER_RANGES = {
    "hour": (0, 23),
    "day_of_month": (1, 31),
    "month": (1, 12),
    "is_weekend": (0, 1),
    "is_rainy": (0, 1),
    "holiday": (0, 1),
}
MAX_ID_LENGTH = 50
DEFAULT_TEMPERATURE = 28.0
DEFAULT_CATEGORY = "Unknown"


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate prediction requests, adding the parsed payload, ``is_valid`` and a concatenated ``errors`` string."""
    predict_requests = requests.filter(col("endpoint") == ENDPOINT).select(
        "request_id", "received_at", "payload"
    )
    documents = json_values.with_parsed_json(
        ensure_parallelism(predict_requests), "payload"
    )
    parsed = json_values.with_columns_evaluated_once(
        documents, quoted=json_values.string_valued_keys()
    )
    missing_field_errors = [
        when(~has_keys([key]), f"Missing required field: {key}")
        for key in REQUIRED_KEYS
    ]
    errors = (
        when(~json_values.is_object(), "Request body must be a JSON object")
        .when(~has_keys(REQUIRED_KEYS), concat_ws("; ", *missing_field_errors))
        .otherwise(concat_ws("; ", *_value_errors()))
    )
    is_valid = col("errors") == ""
    return json_values.with_columns_evaluated_once(parsed, errors=errors).withColumns(
        {"is_valid": is_valid, "errors": when(~is_valid, col("errors"))}
    )


def build_model_inputs(valid_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Extract model inputs from each valid request, using defaults for missing optional fields."""
    flags = ("is_weekend", "is_rainy", "holiday")
    catalog_category = coalesce("category", lit(DEFAULT_CATEGORY))
    return (
        valid_requests.withColumn("product_id", json_values.text("product_id"))
        .join(products.select("product_id", "category"), "product_id", "left")
        .select(
            "request_id",
            json_values.integer("hour").alias("sale_hour"),
            read_or_default(
                "day_of_month", json_values.integer, day("received_at")
            ).alias("day_of_month"),
            json_values.integer("month").alias("sale_month"),
            json_values.text("store_id").alias("store_id"),
            "product_id",
            read_or_default("category", json_values.text, catalog_category).alias(
                "category"
            ),
            read_or_default(
                "temperature", json_values.number, lit(DEFAULT_TEMPERATURE)
            ).alias("temperature"),
            *(
                read_or_default(key, json_values.integer, lit(0)).alias(key)
                for key in flags
            ),
        )
    )


def _value_errors() -> list[Column]:
    """Build one error message expression per field, which is null if the field is valid or absent."""
    errors = []
    for key, (low, high) in INTEGER_RANGES.items():
        value = read_or_default(key, json_values.integer, lit(low))
        range_error = when(
            ~value.between(low, high), f"{key} must be between {low} and {high}"
        )
        errors.append(
            when(value.isNull(), f"{key} must be an integer").otherwise(range_error)
        )
    temperature = read_or_default(
        "temperature", json_values.number, lit(DEFAULT_TEMPERATURE)
    )
    errors.append(when(temperature.isNull(), "temperature must be a number"))
    for key in ("store_id", "product_id"):
        text = json_values.text(key)
        is_invalid = text.isNotNull() & (
            ~array_contains("quoted", key) | (length(text) > MAX_ID_LENGTH)
        )
        errors.append(
            when(is_invalid, f"{key} must be a string (max {MAX_ID_LENGTH} chars)")
        )
    return errors
