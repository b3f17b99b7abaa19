"""Validate logged sales messages against the strict producer schema and prepare them for replay."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tillwise.functions import json_values
from tillwise.operators.ordering import with_global_position, with_preceding_totals
from tillwise.session import ensure_parallelism, prepare
from tillwise.sources.outputs import OutputTable
from tillwise.sources.text_files import JSON_WRITE_OPTIONS
from tillwise.streaming.messages import with_fields

# The producer schema: keys that must hold JSON strings, and keys that must hold unquoted numbers.
TEXT_KEYS = ("timestamp", "store_id", "product_id", "weather")
NUMBER_KEYS = ("quantity", "price", "temperature", "holiday")

LOG_PARTITIONS = 4

_SALE_COLUMNS = ("event_ts", "store_id", "product_id", "quantity", "price")
_LINE_SCHEMA = """
    event_id bigint, payload string, event_ts string, store_id string, product_id string, quantity bigint,
    price double
"""


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as messages, with a zero-based ``event_id`` ordered by file path and line."""
    lines = (
        prepare(spark)
        .read.text(path, recursiveFileLookup=True)
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("line"),
            "value",
        )
    )
    lines_with_ids = with_global_position(
        lines, ["file_path", "file_block_start", "line"], "event_id"
    )
    return lines_with_ids.select("event_id", col("value").alias("payload"))


def validate_lines(messages: DataFrame) -> DataFrame:
    """Add a ``status`` (``blank``, ``invalid_json``, ``invalid_schema`` or ``ok``) and the fields of valid lines."""
    rules = [
        *(array_contains("quoted", key) for key in TEXT_KEYS),
        *(col(key).isNotNull() & ~array_contains("quoted", key) for key in NUMBER_KEYS),
        col("holiday").isin(0, 1),
        col("quantity") > 0,
        col("price") > 0,
    ]
    is_blank = col("payload").isNull() | ~col("payload").rlike(r"(?U)\S")
    status = (
        when(reduce(operator.and_, rules), "ok")
        .when(is_blank, "blank")
        .when(json_values.is_json("payload"), "invalid_schema")
        .otherwise("invalid_json")
    )
    fields = with_fields(messages, [*TEXT_KEYS, *NUMBER_KEYS]).withColumnRenamed(
        "timestamp", "event_ts"
    )
    parsed = json_values.with_columns_evaluated_once(
        fields, quoted=json_values.string_valued_keys()
    )
    valid_fields = [
        when(col("status") == "ok", col(name)).alias(name) for name in _SALE_COLUMNS
    ]
    return parsed.withColumn("status", status).select(
        *messages.columns, "status", *valid_fields
    )


class ReplayLog:
    """Validated lines at ``path``, partitioned by status so valid and invalid lines are written in one pass."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = OutputTable(spark, path, _LINE_SCHEMA, {"status": col("status")})

    def prepare(self, messages: DataFrame) -> ReplayLog:
        """Validate ``messages`` and overwrite the log. Each file is sorted by store and event ID."""
        lines = validate_lines(ensure_parallelism(messages))
        self._table.replace(
            lines.sortWithinPartitions("status", "store_id", "event_id")
        )
        return self

    def events(self) -> DataFrame:
        """Return valid lines for a message broker sink, with the store ID as ``key`` and the payload as ``value``.

        ``event_id`` gives the original order, and consumers can deduplicate on ``dedupe_key``.
        """
        valid_lines = self._table.scan().filter(col("status") == "ok")
        return valid_lines.select(
            "event_id",
            col("store_id").alias("key"),
            col("payload").alias("value"),
            concat_ws("|", *_SALE_COLUMNS).alias("dedupe_key"),
        )

    def skipped(self) -> DataFrame:
        """Return the lines excluded from replay, with the reason in ``status``."""
        return (
            self._table.scan()
            .filter(col("status") != "ok")
            .select("event_id", "status", "payload")
        )

    def verdicts(self) -> DataFrame:
        """Return each line's validation status, with parsed fields for valid lines."""
        return self._table.scan().select("event_id", "status", *_SALE_COLUMNS)


class OrderedLog:
    """A partitioned log of JSON messages at ``path`` that preserves per-store ordering for consumers.

    Messages are hash-partitioned by store. Within a partition, reading files in name order yields messages
    in order of their contiguous ``offset``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "offset bigint, event_id bigint, key string, value string"
        partition_column = col("log_partition")
        self._table = OutputTable(
            spark,
            path,
            schema,
            {"log_partition": partition_column},
            "json",
            JSON_WRITE_OPTIONS,
        )

    def publish(
        self, events: DataFrame, partitions: int = LOG_PARTITIONS
    ) -> OrderedLog:
        """Overwrite the log with ``ReplayLog.events``. Multiple tasks assign offsets and write each log partition."""
        sort_columns = ["log_partition", "offset"]
        with_partition = events.withColumn(
            "log_partition", pmod(xxhash64("key"), lit(partitions))
        )
        with_offsets = with_preceding_totals(
            with_partition, ["event_id"], ["log_partition"], sums={"offset": lit(1)}
        )
        self._table.replace(
            with_offsets.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        )
        return self

    def folder(self) -> str:
        """Return the directory from which consumers read the partitions."""
        return self._table.folder()

    def deliveries(self) -> DataFrame:
        """Return the stored events with ``store_sequence``, their one-based delivery order within each store."""
        fields = with_fields(
            self._table.scan().withColumnRenamed("value", "payload"),
            ["timestamp", *_SALE_COLUMNS[1:]],
        )
        events = fields.withColumnRenamed("timestamp", "event_ts").select(
            "event_id", "log_partition", "offset", *_SALE_COLUMNS
        )
        return with_preceding_totals(
            events, ["offset"], ["store_id"], sums={"earlier": lit(1)}
        ).select(
            "event_id",
            "store_id",
            col("log_partition").cast("int"),
            (col("earlier") + 1).alias("store_sequence"),
            *("event_ts", "product_id", "quantity", "price"),
        )
