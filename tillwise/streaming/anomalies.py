"""Revenue anomaly detection against each store's preceding 30 minutes of sales.

Sales are sorted by store and time and split into fixed-size overlapping blocks, so scoring a high-volume
store is spread over multiple tasks. Late sales are inserted in event-time order and the affected results
are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import clock
from tillwise.operators.ordering import BLOCK_ROWS, split_into_overlapping_blocks
from tillwise.session import ensure_parallelism
from tillwise.streaming import detectors
from tillwise.streaming.messages import parse_sales
from tillwise.streaming.revisions import BatchLog, IncrementalView
from tillwise.streaming.runs import StreamRun

cloudpickle.register_pickle_by_value(detectors)

CONFIDENCE_PERCENT = 95
# Threshold from the spectral residual paper, used when the history is too short for a significant p-value.
SCORE_THRESHOLD = 3.0

_SALE_SCHEMA = "event_id bigint, event_time timestamp, store_id string, revenue double"


def spike_dip_alerts(sales: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return an alert for each sale whose integer-truncated revenue is in either 2.5% tail of its history."""
    history_size = col("history_size")
    return (
        _score(sales, detectors.tail_counts, "history_size int, tail int", block_rows)
        .where(
            (history_size >= detectors.MIN_HISTORY_SIZE)
            & (200 * col("tail") < (100 - CONFIDENCE_PERCENT) * history_size)
        )
        .select(
            "event_id",
            col("event_time").alias("alert_time"),
            "store_id",
            lit("spike_or_dip").alias("alert_type"),
            col("revenue").alias("alert_value"),
            "history_size",
        )
    )


def spectral_scores(sales: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute each sale's spectral residual score. Sales with insufficient history are neither scored nor flagged.

    A sale is anomalous if its saliency ranks in the top 5% of its series. A series of fewer than 20 sales
    is too short for that test, so the score must exceed ``SCORE_THRESHOLD`` instead.
    """
    tail_percent = 100 - CONFIDENCE_PERCENT
    can_rank = tail_percent * (col("history_size") + 1) >= 100
    is_outlier = when(can_rank, col("p_value") <= tail_percent / 100).otherwise(
        col("score") > SCORE_THRESHOLD
    )
    is_anomaly = coalesce(is_outlier, lit(False))
    scored = _score(
        sales,
        detectors.spectral_scores,
        "history_size int, score double, p_value double",
        block_rows,
    )
    return scored.select(
        *(
            "event_id",
            "event_time",
            "store_id",
            "revenue",
            "history_size",
            "score",
            "p_value",
        ),
        is_anomaly.alias("is_anomaly"),
    )


SPIKE_DIP_ALERTS = IncrementalView(
    name="alerts",
    schema="""
        event_id bigint, alert_time timestamp, store_id string, alert_type string, alert_value double,
        history_size int
    """,
    time_column="alert_time",
    compute=spike_dip_alerts,
    look_back=timedelta(minutes=detectors.HISTORY_MINUTES),
    span=clock.DAY,
)

SPECTRAL_SCORES = IncrementalView(
    name="anomaly_scores",
    schema=f"{_SALE_SCHEMA}, history_size int, score double, p_value double, is_anomaly boolean",
    time_column="event_time",
    compute=spectral_scores,
    look_back=timedelta(minutes=detectors.HISTORY_MINUTES),
)


def start_spike_dip_alerts(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Start a query that maintains ``SPIKE_DIP_ALERTS`` from the sales stream."""
    return _start_view_query(SPIKE_DIP_ALERTS, messages, run)


def start_spectral_scores(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Start a query that maintains ``SPECTRAL_SCORES`` from the sales stream."""
    return _start_view_query(SPECTRAL_SCORES, messages, run)


def _start_view_query(
    view: IncrementalView, messages: DataFrame, run: StreamRun
) -> StreamingQuery:
    log = BatchLog(
        messages.sparkSession, f"{run.output}/sales_history", _SALE_SCHEMA, "event_time"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        view.refresh(
            run.output,
            log,
            log.append(parse_sales(ensure_parallelism(batch)), batch_id),
            batch_id,
        )

    return run.each_batch(messages, process_batch)


def _score(
    sales: DataFrame,
    detector: Callable[[pd.DataFrame], pd.DataFrame],
    added_columns_ddl: str,
    block_rows: int,
) -> DataFrame:
    projected = sales.select(
        "event_id", "store_id", unix_micros("event_time").alias("micros"), "revenue"
    )
    blocks = split_into_overlapping_blocks(
        projected,
        ["store_id", "micros", "event_id"],
        detectors.MAX_HISTORY_SIZE,
        block_rows,
    )
    return (
        blocks.groupBy("block")
        .applyInPandas(detector, f"{blocks.schema.toDDL()}, {added_columns_ddl}")
        .where(~col("is_context"))
        .withColumn("event_time", timestamp_micros("micros"))
    )
