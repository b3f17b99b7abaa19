"""Parse the three raw streams into typed rows. These transformations are stateless and also work in batch mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwise.functions import clock, json_values
from tillwise.functions.weather import normalise_weather, normal_condition
from tillwise.sources.schemas import DEFAULT_CATEGORY

SALE_FIELDS = ("event_time", "store_id", "product_id", "quantity", "price")
CONTEXT_FIELDS = ("temperature", "weather", "holiday")

# Parser for each JSON key in a sales message.
_FIELD_PARSERS = {
    "timestamp": json_values.text,
    "store_id": json_values.text,
    "product_id": json_values.text,
    "quantity": json_values.integer,
    "price": json_values.number,
    "temperature": json_values.number,
    "weather": json_values.text,
    "holiday": json_values.integer,
}


def with_fields(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the parsed JSON payload and the requested fields. Missing or unparseable fields are null.

    ``timestamp`` is the raw timestamp string, and ``event_time`` is its parsed value.
    """
    parsed = json_values.with_parsed_json(messages, "payload")
    return json_values.with_columns_evaluated_once(
        parsed, **{name: _parse_field(name) for name in field_names}
    )


def parse_sales(
    messages: DataFrame,
    required: Sequence[str] = SALE_FIELDS,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Parse sales, drop rows with null required fields and add ``revenue``. Values are not otherwise validated."""
    return (
        with_fields(messages, [*required, *optional])
        .dropna(subset=list(required))
        .withColumn("revenue", col("quantity") * col("price"))
        .drop("payload", *json_values.DOCUMENT_COLUMNS)
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's category from the catalog, falling back to ``DEFAULT_CATEGORY``."""
    joined = df.join(products.select("product_id", "category"), "product_id", "left")
    return joined.fillna({"category": DEFAULT_CATEGORY})


def parse_weather(weather_events: DataFrame) -> DataFrame:
    """Parse weather readings, normalise both weather labels and drop rows without a valid timestamp."""
    return weather_events.select(
        clock.parse_time(col("event_ts")).alias("weather_time"),
        *("store_id", "region", "temperature", "precipitation_mm"),
        normalise_weather(col("weather")).alias("weather"),
        normal_condition(col("weather_condition")).alias("normal_condition"),
    ).dropna(subset="weather_time")


def parse_ticks(stock_events: DataFrame) -> DataFrame:
    """Parse market ticks, dropping rows without a valid timestamp or a price."""
    return stock_events.select(
        clock.parse_time(col("event_ts")).alias("stock_time"),
        col("symbol").alias("stock_symbol"),
        "sector",
        col("price").alias("stock_price"),
        "volume",
    ).dropna(subset=["stock_time", "stock_price"])


def _parse_field(name: str) -> Column:
    if name == "event_time":
        return clock.parse_time(_parse_field("timestamp"))
    return _FIELD_PARSERS[name](name)
