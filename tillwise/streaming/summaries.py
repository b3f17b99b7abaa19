"""Five-minute totals per store and product, and the dashboard tiles that roll them up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import clock
from tillwise.functions.arithmetic import overflow_safe_sum
from tillwise.session import ensure_parallelism
from tillwise.streaming.lateness import floor_time
from tillwise.streaming.messages import parse_sales, with_category
from tillwise.streaming.revisions import BatchLog, IncrementalView
from tillwise.streaming.runs import StreamRun

WINDOW = clock.FIVE_MINUTES

_KEYS = ["window_start", "store_id", "product_id"]
_PARTIAL_SCHEMA = """
    window_start timestamp, store_id string, product_id string, units decimal(38,0), revenue double,
    price_total double, tx_count bigint
"""


def compute_partial_totals(sales: DataFrame) -> DataFrame:
    """Compute partial aggregates per window, store and product that can be merged across batches.

    A sale that exceeds the late-arrival tolerance is assigned to the window of its adjusted event time.
    """
    return (
        sales.withColumn("window_start", clock.window_start(floor_time(), WINDOW))
        .groupBy(*_KEYS)
        .agg(
            overflow_safe_sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum("price").alias("price_total"),
            count("*").alias("tx_count"),
        )
    )


def product_summary(partials: DataFrame, products: DataFrame) -> DataFrame:
    """Compute window totals, revenue change from the previous window within an hour, and rolling 15-minute sums."""
    # Each store and product has at most 288 windows per day; the aggregation and window functions share one shuffle.
    window_totals = _merge_partial_totals(
        partials.repartition("store_id", "product_id")
    )
    series_window = Window.partitionBy("store_id", "product_id").orderBy(
        unix_seconds("window_start")
    )
    rolling_window = series_window.rangeBetween(
        -(clock.QUARTER_HOUR - WINDOW).seconds, 0
    )
    is_recent = (
        lag("window_start").over(series_window) >= col("window_start") - clock.HOUR
    )
    previous_revenue = when(is_recent, lag("revenue").over(series_window)).otherwise(
        0.0
    )
    metrics = {
        "window_end": col("window_start") + WINDOW,
        "units_sold": col("units").try_cast("bigint"),
        "prev_5m_revenue": previous_revenue,
        "revenue_delta_5m": F.round(col("revenue") - previous_revenue, 6),
        "rolling_15m_units": F.sum("units").over(rolling_window).try_cast("bigint"),
        "rolling_15m_revenue": F.sum("revenue").over(rolling_window),
    }
    return with_category(window_totals.withColumns(metrics).drop("units"), products)


def tiles(partials: DataFrame, products: DataFrame) -> DataFrame:
    """Build one tile per window, store and category. Unit price is the unweighted mean of per-product mean prices."""
    return (
        with_category(_merge_partial_totals(partials), products)
        .groupBy(
            (col("window_start") + WINDOW).alias("tile_time"), "store_id", "category"
        )
        .agg(
            F.sum("tx_count").alias("transaction_count"),
            F.sum("units").try_cast("bigint").alias("total_quantity"),
            F.sum("revenue").alias("total_revenue"),
            (F.sum("revenue") / F.sum("tx_count")).alias("avg_order_value"),
            avg("avg_price").alias("avg_unit_price"),
        )
    )


SUMMARY = IncrementalView(
    name="summary_5m",
    schema="""
        window_start timestamp, window_end timestamp, store_id string, product_id string, category string,
        units_sold bigint, revenue double, avg_price double, tx_count bigint, prev_5m_revenue double,
        revenue_delta_5m double, rolling_15m_units bigint, rolling_15m_revenue double
    """,
    time_column="window_start",
    compute=product_summary,
    look_back=clock.HOUR,
)

TILES = IncrementalView(
    name="tiles",
    schema="""
        tile_time timestamp, store_id string, category string, transaction_count bigint, total_quantity bigint,
        total_revenue double, avg_order_value double, avg_unit_price double
    """,
    time_column="tile_time",
    compute=tiles,
    look_back=WINDOW,
)


def partial_totals_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log that stores each batch's partial totals."""
    return BatchLog(spark, f"{output}/window_totals", _PARTIAL_SCHEMA, "window_start")


def start_summary(
    messages: DataFrame, products: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Start a query that maintains ``SUMMARY`` from the sales stream."""
    return _start_view_query(SUMMARY, messages, products, run)


def start_tiles(
    messages: DataFrame, products: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Start a query that maintains ``TILES`` from the sales stream."""
    return _start_view_query(TILES, messages, products, run)


def _start_view_query(
    view: IncrementalView, messages: DataFrame, products: DataFrame, run: StreamRun
) -> StreamingQuery:
    log = partial_totals_log(messages.sparkSession, run.output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_totals = log.append(
            compute_partial_totals(parse_sales(ensure_parallelism(batch_df))), batch_id
        )
        view.refresh(run.output, log, new_totals, batch_id, products)

    return run.each_batch(messages, process_batch)


def _merge_partial_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("units", "revenue", "tx_count")),
        (F.sum("price_total") / F.sum("tx_count")).alias("avg_price"),
    )
