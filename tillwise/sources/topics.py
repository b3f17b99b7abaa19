"""Streaming sources for Kafka and Kafka-compatible event hubs.

Spark's Kafka connector must be on the classpath. Topic names are table names with underscores replaced by dashes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.types import StructType

from tillwise.functions import json_values
from tillwise.session import prepare
from tillwise.sources import schemas

# Event IDs pack the offset into the high bits and the partition into the low bits, allowing 65,536 partitions.
_PARTITION_BITS = 16

# Maps column names to JSON payload keys where the two differ.
_RECORD_KEYS = {"event_ts": "timestamp"}


def read_topic(
    spark: SparkSession,
    brokers: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the stream ``name`` from the earliest offset. ``options`` are passed to the Kafka connector."""
    defaults = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": name.replace("_", "-"),
        "startingOffsets": "earliest",
    }
    return parse_records(
        prepare(spark).readStream.load(
            format="kafka", **{**defaults, **(options or {})}
        ),
        name,
    )


def parse_records(records: DataFrame, name: str) -> DataFrame:
    """Parse Kafka records into the schema of the stream ``name``, using the broker timestamp as arrival time.

    Sales payloads stay unparsed because downstream jobs validate the raw text. In other streams, invalid
    values become null.
    """
    messages = records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("event_id"),
        col("partition").alias("partition_id"),
        col("timestamp").alias("enqueued_time"),
        col("value").cast("string").alias("payload"),
    )
    if name == "sales_events":
        return messages
    columns = {
        field.name: json_values.text(_RECORD_KEYS.get(field.name, field.name)).try_cast(
            field.dataType
        )
        for field in StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[name])
    }
    columns["enqueued_time"] = col("enqueued_time")
    return json_values.with_parsed_json(messages, "payload").select(
        *(value.alias(key) for key, value in columns.items())
    )
