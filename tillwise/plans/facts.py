"""The warehouse fact table and the jobs that load streamed and posted sales into it.

The table is partitioned by day, so reports on recent hours scan one or two partitions regardless of table size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from tillwise.functions import clock
from tillwise.service import ingest
from tillwise.session import ensure_parallelism, cached, run_concurrently
from tillwise.sources import schemas
from tillwise.sources.outputs import (
    OutputTable,
    partition_by_day,
    column_names,
    create_empty_df,
)
from tillwise.sources.tables import FACT_TABLE, Tables
from tillwise.streaming import validation
from tillwise.streaming.revisions import BatchLog, append_batch
from tillwise.streaming.runs import StreamRun
from tillwise.streaming.sales import TRANSACTION_SCHEMA, parsed_sales_to_transactions

STREAMED, POSTED = "streamed", "posted"

# Each origin has its own transaction ID range, above the IDs used by staged files. IDs are derived from the
# sale's log offset, so loads never scan the table for an unused ID and retries produce the same IDs.
FIRST_IDS = {POSTED: 2**61, STREAMED: 2**62}
_IDS_PER_ORIGIN = 2**61

# How far event time may be ahead of or behind arrival time. Reports, calendars and retention treat the table's
# time range as the chain's history, so a single badly skewed clock would distort all of them.
EARLY_LIMIT = clock.FIVE_MINUTES
AGE_LIMIT = 366 * clock.DAY

_POSTED_SALE_SCHEMA = """
    event_time timestamp, store_id string, product_id string, category string, units_sold bigint, unit_price double,
    revenue double
"""
_QUARANTINE_SCHEMAS = {
    STREAMED: "event_id bigint, enqueued_time timestamp, payload string, reason string",
    POSTED: f"request_id bigint, event_index int, received_at timestamp, {_POSTED_SALE_SCHEMA}, reason string",
}


@dataclass(frozen=True)
class LoadOptions:
    """Trigger and source options for a load job. By default, the job processes the available data and stops.

    With ``follow``, it runs a micro-batch every ``trigger_seconds``. It reads at most ``files_per_batch`` files
    per batch, or reads from Kafka if ``brokers`` is set.
    """

    follow: bool = False
    trigger_seconds: int = 300
    files_per_batch: int | None = None
    brokers: str | None = None

    def run(self, warehouse: str, origin: str) -> StreamRun:
        """Build the stream run for an origin. The checkpoint is stored in the warehouse so the two always match."""
        paths = f"{warehouse}/{origin}_log", f"{warehouse}/{origin}_checkpoint"
        return StreamRun(
            *paths,
            not self.follow,
            self.trigger_seconds,
            self.files_per_batch,
            self.brokers,
        )


def get_fact_table(spark: SparkSession, warehouse: str) -> OutputTable:
    """Return the transactions fact table at its standard path in the warehouse."""
    path = Tables(spark, warehouse).path(FACT_TABLE)
    return OutputTable(
        spark,
        path,
        schemas.SALES_TRANSACTIONS,
        partition_by_day("event_time"),
        rebalance=True,
    )


def get_quarantine_table(
    spark: SparkSession, run: StreamRun, origin: str
) -> OutputTable:
    """Return the table of an origin's rejected records, stored unchanged with their rejection ``reason``."""
    return OutputTable(spark, f"{run.output}/quarantine", _QUARANTINE_SCHEMAS[origin])


def get_load_counts_table(spark: SparkSession, run: StreamRun) -> OutputTable:
    """Return the table of loaded and quarantined row counts for each batch of a run."""
    return OutputTable(
        spark,
        f"{run.output}/counts",
        "batch_id bigint, loaded bigint, quarantined bigint",
    )


def load_streamed_sales(
    messages: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    fact_table: OutputTable,
    run: StreamRun,
) -> DataFrame:
    """Deduplicate and load valid sales, quarantine all other messages, and return all streamed sales.

    Loaded sales are never retracted, so for duplicates across batches the first one loaded is kept.
    """
    seen_schema = f"event_id bigint, event_time timestamp, {validation.SALE_KEY}"
    seen_log = BatchLog(
        fact_table.spark, f"{run.output}/sales_seen", seen_schema, "event_time"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = validation.validate_messages(
            ensure_parallelism(batch), stores, products
        )
        with cached(
            parsed.withColumn(
                "reason",
                coalesce("reason", _timestamp_rejection_reason("enqueued_time")),
            )
        ) as validated:
            new_sales = validation.deduplicate_valid_sales(validated)
            if batch_id > 0:
                seen_sales = seen_log.around(
                    validated.filter(col("reason").isNull()).select("event_time")
                )
                new_sales = new_sales.join(
                    seen_sales.select("sale_key"), "sale_key", "anti"
                )
            accepted_ids = seen_log.append(new_sales, batch_id).select("event_id")
            sales = parsed_sales_to_transactions(
                validated.join(accepted_ids, "event_id", "semi"), products
            )
            rejected = validated.join(accepted_ids, "event_id", "anti").fillna(
                {"reason": "duplicate"}
            )
            _write_batch(
                sales.withColumnRenamed("event_id", "place"),
                rejected,
                STREAMED,
                fact_table,
                run,
                batch_id,
            )

    run.each_batch(messages, process_batch).awaitTermination()
    return _read_facts_by_origin(fact_table, STREAMED).select(
        "txn_id", *column_names(TRANSACTION_SCHEMA)[1:]
    )


def load_posted_sales(
    requests: DataFrame, fact_table: OutputTable, run: StreamRun
) -> DataFrame:
    """Load each valid event posted to the web service once, quarantine the rest, and return all posted sales.

    The service has no holiday data, so ``holiday`` is always 0.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        reason = coalesce(
            nullif("status", lit(ingest.STORED)),
            _timestamp_rejection_reason("received_at"),
        )
        offset = col("request_id") * ingest.MAX_EVENTS + col("event_index")
        with cached(
            ingest.validate_events(ensure_parallelism(batch)).withColumn(
                "reason", reason
            )
        ) as validated:
            sales = validated.filter(col("reason").isNull())
            sales = sales.withColumns(
                {"place": offset, "holiday": lit(0).cast("bigint")}
            )
            _write_batch(
                sales,
                validated.dropna(subset="reason"),
                POSTED,
                fact_table,
                run,
                batch_id,
            )

    run.each_batch(requests, process_batch).awaitTermination()
    return _read_facts_by_origin(fact_table, POSTED).select(
        "txn_id", *column_names(_POSTED_SALE_SCHEMA), "holiday"
    )


def _write_batch(
    sales: DataFrame,
    rejected: DataFrame,
    origin: str,
    fact_table: OutputTable,
    run: StreamRun,
    batch_id: int,
) -> None:
    """Write sales, rejected rows and counts. Load IDs include the origin, so origins can append concurrently."""
    spark = fact_table.spark
    sales_with_ids = sales.withColumn("txn_id", col("place") + FIRST_IDS[origin])
    fact_rows = sales_with_ids.unionByName(
        create_empty_df(spark, fact_table.schema), allowMissingColumns=True
    )
    writes = [
        partial(fact_table.append, fact_rows, f"{origin}-{batch_id}"),
        partial(
            append_batch, get_quarantine_table(spark, run, origin), rejected, batch_id
        ),
    ]
    loaded, quarantined = run_concurrently(spark, writes)
    counts = loaded.agg(
        lit(batch_id).cast("bigint").alias("batch_id"), count("*").alias("loaded")
    )
    counts = counts.withColumn("quarantined", quarantined.select(count("*")).scalar())
    append_batch(get_load_counts_table(spark, run), counts, batch_id)


def _read_facts_by_origin(fact_table: OutputTable, origin: str) -> DataFrame:
    return fact_table.read().filter(
        col("txn_id").between(
            FIRST_IDS[origin], FIRST_IDS[origin] + _IDS_PER_ORIGIN - 1
        )
    )


def _timestamp_rejection_reason(arrival_column: str) -> Column:
    event_time = col("event_time")
    arrival_time = col(arrival_column)
    return when(event_time > arrival_time + EARLY_LIMIT, "future_time").when(
        event_time < arrival_time - AGE_LIMIT, "stale"
    )
