"""Validation of the sales stream: every message is either accepted in cleaned form or quarantined."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    lower,
    struct,
    trim,
    upper,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import clock, json_values
from tillwise.functions.arithmetic import (
    round_to_cents,
    to_exact_decimal,
    coalesce_zero,
)
from tillwise.functions.weather import UNKNOWN
from tillwise.session import ensure_parallelism, cached, run_concurrently
from tillwise.sources.outputs import OutputTable
from tillwise.streaming.messages import CONTEXT_FIELDS, with_fields
from tillwise.streaming.revisions import BatchLog, append_batch
from tillwise.streaming.runs import StreamRun

# Validation rules: required fields, allowed ranges, and the maximum gap between event time and arrival time.
REQUIRED_KEYS = ("timestamp", "store_id", "product_id", "quantity", "price")
QUANTITY_RANGE = (1, 100)
PRICE_RANGE = (0.01, 10_000)
MAX_EVENT_AGE = clock.DAY

SALE_KEY = "sale_key struct<timestamp: string, store_id: string, product_id: string, quantity: bigint, price: double>"

_MESSAGE_COLUMNS = ("enqueued_time", "event_id", "payload")
_ACCEPTED_SCHEMA = f"""
    event_id bigint, event_time timestamp, store_id string, product_id string, quantity bigint, price double,
    revenue double, temperature double, weather string, holiday bigint, enqueued_time timestamp, payload string,
    {SALE_KEY}
"""
_REJECTED_SCHEMA = (
    "event_id bigint, enqueued_time timestamp, payload string, reason string"
)
_COUNTS_SCHEMA = "batch_id bigint, total bigint, valid bigint, invalid bigint"


class ValidationOutput:
    """The job's three tables: ``accepted`` events, ``rejected`` messages and ``batch_counts``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.accepted = BatchLog(
            spark, f"{output}/accepted", _ACCEPTED_SCHEMA, "event_time"
        )
        self.rejected = OutputTable(spark, f"{output}/rejected", _REJECTED_SCHEMA)
        self.batch_counts = OutputTable(spark, f"{output}/batch_counts", _COUNTS_SCHEMA)

    def accepted_sales(self) -> DataFrame:
        """Return the cleaned, deduplicated sales events."""
        return self.accepted.read().drop("sale_key", "enqueued_time", "payload")

    def verdicts(self) -> DataFrame:
        """Return each message's validation result with its rejection reason, or ``ok`` if it was accepted."""
        valid_df = self.accepted.read().select(
            "event_id", lit(True).alias("is_valid"), lit("ok").alias("reason")
        )
        return valid_df.unionByName(
            self.rejected.read().select(
                "event_id", lit(False).alias("is_valid"), "reason"
            )
        )


def validate_messages(
    messages: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Parse each message's fields and add ``reason``: the first row-level rule it fails, or null if it is valid."""
    known_stores = stores.select("store_id", lit(True).alias("is_known_store"))
    known_products = products.select("product_id", lit(True).alias("is_known_product"))
    fields_df = with_fields(messages, [*REQUIRED_KEYS, *CONTEXT_FIELDS])
    parsed_df = json_values.with_columns_evaluated_once(
        fields_df, event_time=clock.parse_sender_time(col("timestamp"))
    )
    arrival_time = col("enqueued_time")
    reason = (
        when(~json_values.is_object(), "bad_json")
        .when(~json_values.has_keys(REQUIRED_KEYS), "missing_fields")
        .when(col("quantity").isNull() | col("price").isNull(), "type_error")
        .when(~col("quantity").between(*QUANTITY_RANGE), "quantity_range")
        .when(~col("price").between(*PRICE_RANGE), "price_range")
        .when(col("is_known_store").isNull(), "unknown_store")
        .when(col("is_known_product").isNull(), "unknown_product")
        .when(col("event_time").isNull(), "bad_timestamp")
        .when(
            ~col("event_time").between(
                arrival_time - MAX_EVENT_AGE, arrival_time + MAX_EVENT_AGE
            ),
            "stale",
        )
    )
    return (
        parsed_df.join(known_stores, "store_id", "left")
        .join(known_products, "product_id", "left")
        .withColumn("reason", reason)
        .drop(*json_values.DOCUMENT_COLUMNS, "is_known_store", "is_known_product")
    )


def deduplicate_valid_sales(validated_df: DataFrame) -> DataFrame:
    """Return the earliest-arriving message for each valid sale, with its fields cleaned.

    Uses an aggregate rather than a window so that partial aggregation reduces duplicates before the shuffle.
    """
    earliest_message = F.min(struct(*_MESSAGE_COLUMNS, "event_time", *CONTEXT_FIELDS))
    sales = (
        validated_df.filter(col("reason").isNull())
        .groupBy(*REQUIRED_KEYS)
        .agg(earliest_message.alias("first"))
    )
    price = to_exact_decimal(col("price"))
    return sales.select(
        "first.event_id",
        "first.event_time",
        _normalize_id("store_id"),
        _normalize_id("product_id"),
        "quantity",
        round_to_cents(price).cast("double").alias("price"),
        round_to_cents(price * col("quantity").cast("int"))
        .cast("double")
        .alias("revenue"),
        coalesce_zero("first.temperature").alias("temperature"),
        coalesce(lower("first.weather"), lit(UNKNOWN)).alias("weather"),
        coalesce_zero("first.holiday").alias("holiday"),
        "first.enqueued_time",
        "first.payload",
        struct(*REQUIRED_KEYS).alias("sale_key"),
    )


def start_validation(
    messages: DataFrame, stores: DataFrame, products: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Route every message to the accepted or the rejected table, and count both per batch.

    The accepted table also serves as the deduplication state: a duplicate has the same event time as the
    original, so only the time range around the batch's event times is scanned. If a later batch contains a
    duplicate with an earlier arrival time, it replaces the accepted row, which is then quarantined and
    counted as invalid instead. Validation results are therefore independent of batch order.
    """
    output = ValidationOutput(messages.sparkSession, run.output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_messages(ensure_parallelism(batch_df), stores, products)
        ) as validated_df:
            with cached(deduplicate_valid_sales(validated_df)) as candidates:
                _route_messages(validated_df, candidates, output, batch_id)
        output.accepted.merge_before(batch_id)

    return run.each_batch(messages, process_batch)


def count_rejections_by_hour(rejected_df: DataFrame) -> DataFrame:
    """Count rejections by arrival hour and reason, with each group's lowest event ID and share of the hourly total."""
    hour = clock.window_start("enqueued_time", clock.HOUR).alias("arrival_hour")
    count = col("rejected_messages")
    reason_counts = rejected_df.groupBy(hour, "reason").agg(
        F.count("*").alias("rejected_messages"),
        F.min("event_id").alias("first_event_id"),
    )
    return reason_counts.withColumn(
        "share_of_hour", count / F.sum(count).over(Window.partitionBy("arrival_hour"))
    )


def _normalize_id(column_name: str) -> Column:
    return upper(trim(column_name)).alias(column_name)


def _route_messages(
    validated_df: DataFrame,
    candidates: DataFrame,
    output: ValidationOutput,
    batch_id: int,
) -> None:
    """Deduplicate the batch against accepted sales and write its rejected rows, accepted rows and counts.

    The rejected table is written first, while the accepted table still holds the rows that this batch supersedes.
    """
    messages = validated_df.select(*_MESSAGE_COLUMNS, "reason")
    superseded_df = None
    if batch_id > 0:
        existing_df = output.accepted.around(candidates.select("event_time"))
        superseded_df = _join_earlier_duplicates(existing_df, candidates, "semi")
        candidates = _join_earlier_duplicates(candidates, existing_df, "anti")
        messages = messages.unionByName(
            superseded_df.select(*_MESSAGE_COLUMNS), allowMissingColumns=True
        )
        superseded_df = superseded_df.select("event_id", "event_time")
    rejected_df = messages.join(
        candidates.select("event_id"), "event_id", "anti"
    ).fillna({"reason": "duplicate"})
    counts = _compute_batch_counts(
        validated_df, append_batch(output.rejected, rejected_df, batch_id), batch_id
    )
    writes = [
        partial(output.accepted.revise, candidates, superseded_df, batch_id),
        partial(append_batch, output.batch_counts, counts, batch_id),
    ]
    run_concurrently(validated_df.sparkSession, writes)


def _join_earlier_duplicates(
    sales: DataFrame, other_sales: DataFrame, how: str
) -> DataFrame:
    """Join ``sales`` to their earlier-arriving duplicates in ``other_sales``, breaking ties by event ID."""
    arrival_order = struct("enqueued_time", "event_id")
    other_sales = other_sales.select(
        col("sale_key").alias("rival_key"), arrival_order.alias("rival_arrival")
    )
    return sales.join(
        other_sales,
        (col("sale_key") == col("rival_key")) & (col("rival_arrival") < arrival_order),
        how,
    )


def _compute_batch_counts(
    validated_df: DataFrame, rejected_df: DataFrame, batch_id: int
) -> DataFrame:
    flags_df = validated_df.select(lit(True).alias("has_arrived")).union(
        rejected_df.select(lit(False))
    )
    total = count_if("has_arrived")
    invalid = count_if(~col("has_arrived"))
    return flags_df.agg(
        lit(batch_id).cast("bigint").alias("batch_id"),
        total.alias("total"),
        (total - invalid).alias("valid"),
        invalid.alias("invalid"),
    )
