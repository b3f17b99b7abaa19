"""Parse, validate and store sales events posted to the web service."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    isnull,
    lit,
    posexplode_outer,
    row_number,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import clock, json_values
from tillwise.functions.arithmetic import round_to_cents, to_exact_decimal
from tillwise.session import ensure_parallelism, run_concurrently
from tillwise.sources.outputs import OutputTable, partition_by_day
from tillwise.streaming.revisions import append_batch
from tillwise.streaming.runs import StreamRun

ENDPOINT = "/api/ingest"

# Required event fields, valid value ranges and per-request limits.
REQUIRED_KEYS = ("store_id", "product_id", "quantity", "revenue")
QUANTITY_RANGE = (0, 100_000)
REVENUE_RANGE = (0, 10_000_000)
MAX_EVENTS = 1000
MAX_REPORTED_ERRORS = 20

STORED = "stored"
NOT_STORED = "not_stored"
BAD_REQUEST = "bad_request"

_EVENT_KEY_SCHEMA = "request_id bigint, event_index int"
_SALE_SCHEMA = """
    event_time timestamp, store_id string, product_id string, category string, units_sold bigint,
    unit_price double, revenue double
"""


class IngestOutput:
    """Output tables of the ingest job: per-event ``verdicts``, ``transactions``, ``receipts`` and ``errors``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        receipt_schema = (
            "request_id bigint, received bigint, validated bigint, stored bigint"
        )
        self.verdicts = OutputTable(
            spark,
            f"{output}/verdicts",
            f"{_EVENT_KEY_SCHEMA}, status string, {_SALE_SCHEMA}",
        )
        self.transactions = OutputTable(
            spark,
            f"{output}/transactions",
            f"{_EVENT_KEY_SCHEMA}, {_SALE_SCHEMA}",
            partition_by_day("event_time"),
        )
        self.receipts = OutputTable(spark, f"{output}/receipts", receipt_schema)
        self.errors = OutputTable(
            spark, f"{output}/errors", f"{_EVENT_KEY_SCHEMA}, status string"
        )


def validate_events(requests: DataFrame) -> DataFrame:
    """Return one row per posted event with its validation status and, if it can be stored, its transaction fields.

    A request with a malformed, empty or oversized batch yields a single row with ``event_index`` -1.
    """
    events = json_values.with_columns_evaluated_once(
        _explode_events(requests),
        store_id=json_values.text("store_id"),
        product_id=json_values.text("product_id"),
        units_sold=json_values.integer("quantity"),
        revenue=json_values.number("revenue"),
        event_time=json_values.read_or_default(
            "event_time",
            lambda key: clock.parse_time(json_values.text(key)),
            col("received_at"),
        ),
        category=json_values.read_or_default(
            "category", json_values.text, lit("Unknown")
        ),
    )
    units = col("units_sold")
    revenue = col("revenue")
    status = (
        when(col("event_index") < 0, BAD_REQUEST)
        .when(~json_values.is_object(), "not_object")
        .when(~json_values.has_keys(REQUIRED_KEYS), "missing_fields")
        .when(units.isNull() | revenue.isNull(), "bad_number")
        .when(
            ~units.between(*QUANTITY_RANGE) | ~revenue.between(*REVENUE_RANGE),
            "out_of_range",
        )
        .when(
            isnull("store_id") | isnull("product_id") | isnull("event_time"), NOT_STORED
        )
        .otherwise(STORED)
    )
    unit_price = when(units == 0, revenue).otherwise(
        round_to_cents(to_exact_decimal(revenue) / units.try_cast("int")).cast("double")
    )
    sale_columns = [
        "event_time",
        "store_id",
        "product_id",
        "category",
        "units_sold",
        "unit_price",
        "revenue",
    ]
    return events.withColumns({"status": status, "unit_price": unit_price}).select(
        "request_id",
        "event_index",
        "received_at",
        "status",
        *(
            when(col("status") == STORED, col(name)).alias(name)
            for name in sale_columns
        ),
    )


def receipts(verdicts: DataFrame) -> DataFrame:
    """Count the received, validated and stored events per request."""
    status = col("status")
    return verdicts.groupBy("request_id").agg(
        count_if(status != BAD_REQUEST).alias("received"),
        count_if(status.isin(STORED, NOT_STORED)).alias("validated"),
        count_if(status == STORED).alias("stored"),
    )


def get_first_errors(verdicts: DataFrame) -> DataFrame:
    """Return the first ``MAX_REPORTED_ERRORS`` validation errors per request, as reported to the client."""
    error_rank = row_number().over(
        Window.partitionBy("request_id").orderBy("event_index")
    )
    errors = verdicts.filter(~col("status").isin(STORED, NOT_STORED)).select(
        "request_id", "event_index", "status"
    )
    return (
        errors.withColumn("place", error_rank)
        .filter(col("place") <= MAX_REPORTED_ERRORS)
        .drop("place")
    )


def start_ingest(requests: DataFrame, run: StreamRun) -> StreamingQuery:
    """Start a streaming query over the request log that stores each request's valid events exactly once."""
    spark = requests.sparkSession
    output = IngestOutput(spark, run.output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        verdicts = append_batch(
            output.verdicts, validate_events(ensure_parallelism(batch)), batch_id
        )
        writes = [
            (output.transactions, verdicts.filter(col("status") == STORED)),
            (output.receipts, receipts(verdicts)),
            (output.errors, get_first_errors(verdicts)),
        ]
        run_concurrently(
            spark, [partial(append_batch, table, df, batch_id) for table, df in writes]
        )

    return run.each_batch(_filter_ingest_requests(requests), process_batch)


def _filter_ingest_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("endpoint") == ENDPOINT).select(
        "request_id", "received_at", "endpoint", "payload"
    )


def _explode_events(requests: DataFrame) -> DataFrame:
    is_single_event = col("payload").rlike(r"\A\s*\{") & json_values.is_json("payload")
    event_array = when(is_single_event, array("payload")).otherwise(
        json_values.parse_json_array("payload")
    )
    events_within_limit = when(array_size("events") <= MAX_EVENTS, col("events"))
    events = json_values.with_columns_evaluated_once(
        _filter_ingest_requests(requests), events=event_array
    ).select(
        "request_id",
        "received_at",
        posexplode_outer(events_within_limit).alias("event_index", "event"),
    )
    return json_values.with_parsed_json(events.fillna({"event_index": -1}), "event")
