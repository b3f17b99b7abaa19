"""Correlate sales with weather and market data by joining two or three streams on event time.

The streams are unioned into one query, so a single checkpoint holds consistent offsets for all of them.
All rows share one fact log: ``kind`` identifies sales, readings and ticks, and ``moment`` is the event time.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.functions import clock
from tillwise.functions.arithmetic import weighted_mode, pooled_mean, overflow_safe_sum
from tillwise.operators.joins import (
    join_forward_range,
    look_up,
    with_forward_range_totals,
)
from tillwise.session import ensure_parallelism
from tillwise.streaming.messages import parse_ticks, parse_weather, with_fields
from tillwise.streaming.revisions import BatchLog, IncrementalView
from tillwise.streaming.runs import StreamRun

JOIN_WINDOW = clock.QUARTER_HOUR
SALE, READING, TICK = "sale", "reading", "tick"

# Row roles on a store's timeline. This order breaks timestamp ties so a reading's join range includes both bounds.
_EARLY, _SOLD, _LATE = range(3)

_SALE_FIELDS = ("event_time", "store_id", "quantity", "price")
_FACT_SCHEMA = """
    kind string, moment timestamp, event_id bigint, store_id string, region string, quantity bigint, price double,
    temperature double, weather string, symbol string
"""


def classify_signal() -> Column:
    """Classify a window by temperature, revenue and stock price, rounded to remove floating-point noise."""
    temperature, revenue, price = (
        F.round(name, 6)
        for name in ("avg_temperature", "total_revenue", "avg_stock_price")
    )
    return (
        when((temperature >= 32) & (revenue > 5000), "hot_weather_high_revenue")
        .when((temperature <= 18) & (revenue < 3000), "cold_weather_low_revenue")
        .when(price > 250, "stock_bullish_sales_watch")
        .otherwise("normal")
    )


def build_market_context(
    weather_events: DataFrame, stock_events: DataFrame
) -> DataFrame:
    """Convert store weather readings and ticks to facts. Ticks apply to all stores, so they have no store ID."""
    readings = parse_weather(weather_events).dropna(subset="store_id")
    ticks = parse_ticks(stock_events).withColumnsRenamed(
        {"stock_price": "price", "stock_symbol": "symbol"}
    )
    return readings.select(
        *_fact_base_columns(READING, "weather_time"),
        "store_id",
        "temperature",
        "weather",
    ).unionByName(
        ticks.select(*_fact_base_columns(TICK, "stock_time"), "price", "symbol"),
        allowMissingColumns=True,
    )


def build_regional_context(weather_events: DataFrame, stores: DataFrame) -> DataFrame:
    """Convert readings whose station ID is a region name to facts with no store ID."""
    readings = parse_weather(weather_events).withColumn("region", col("store_id"))
    regional = look_up(readings, stores.select("region").distinct(), ["region"], "semi")
    return regional.select(
        *_fact_base_columns(READING, "weather_time"), "region", "temperature", "weather"
    )


def union_with_context(messages: DataFrame, context: DataFrame) -> DataFrame:
    """Union raw sales messages with already parsed context facts, as input to ``to_facts``."""
    fact_structs = context.select(
        _to_fact_struct({name: col(name) for name in context.columns}).alias("ready")
    )
    return messages.select("event_id", "payload").unionByName(
        fact_structs, allowMissingColumns=True
    )


def to_facts(unioned: DataFrame) -> DataFrame:
    """Convert parseable sales messages to facts and pass context facts through, in a single scan."""
    sale_columns = {"kind": lit(SALE), "moment": col("event_time")}
    sale_columns |= {
        name: col(name) for name in ("event_id", "store_id", "quantity", "price")
    }
    is_sale = reduce(operator.and_, (col(name).isNotNull() for name in _SALE_FIELDS))
    valid_rows = with_fields(unioned, _SALE_FIELDS).filter(
        is_sale | col("ready").isNotNull()
    )
    return valid_rows.select(
        coalesce("ready", _to_fact_struct(sale_columns)).alias("fact")
    ).select("fact.*")


def multiplied_correlation(facts: DataFrame) -> DataFrame:
    """Aggregate the fan-out join of sales, readings and ticks by window, store and weather.

    A sale matches each reading for its store and each tick in the following 15 minutes, so its revenue is
    counted multiple times. The join is never materialised: sales are weighted by tick count and
    pre-aggregated between readings, then each reading gets the totals of the preceding sales.
    """
    readings = _expand_reading_boundaries(_filter_by_kind(facts, READING))
    sales = _preaggregate_sales(
        _weight_sales_by_ticks(
            _filter_by_kind(facts, SALE), _filter_by_kind(facts, TICK)
        ),
        readings,
    )

    def weighted_sum(value_column: str, weight_column: str = "readings") -> Column:
        return F.sum(col(value_column) * col(weight_column))

    return (
        _aggregate_sales_per_reading(sales, readings)
        .groupBy("window_end", "store_id", "weather")
        .agg(
            try_divide(
                weighted_sum("pairs", "degrees"), weighted_sum("pairs", "temperatures")
            ).alias("avg_temperature"),
            try_divide(weighted_sum("tick_total"), weighted_sum("ticks")).alias(
                "avg_stock_price"
            ),
            F.max("symbol").alias("stock_symbol"),
            weighted_sum("revenue").alias("total_revenue"),
            weighted_sum("units").try_cast("bigint").alias("total_units"),
            weighted_sum("pairs").alias("tx_count"),
            (weighted_sum("price_total") / weighted_sum("pairs")).alias(
                "avg_unit_price"
            ),
        )
        .withColumn("correlation_signal", classify_signal())
    )


def single_count_correlation(facts: DataFrame) -> DataFrame:
    """Aggregate sales per store and window, counting each once, and join the weather and average stock price."""
    facts = facts.withColumn("window_end", _window_end())
    keys = ["window_end", "store_id"]
    sales = _filter_by_kind(facts, SALE).groupBy(*keys).agg(*_sale_aggregates())
    weather = (
        _filter_by_kind(facts, READING)
        .groupBy(*keys, "weather")
        .agg(*_reading_aggregates())
        .groupBy(*keys)
        .agg(
            weighted_mode("weather", "readings").alias("weather"),
            pooled_mean("degrees", "temperatures").alias("avg_temperature"),
        )
    )
    market = (
        _filter_by_kind(facts, TICK)
        .groupBy("window_end")
        .agg(avg("price").alias("avg_stock_price"))
    )
    return (
        sales.join(weather, keys, "left")
        .transform(look_up, market, ["window_end"])
        .select(
            *(*keys, "weather", "avg_temperature", "avg_stock_price"),
            col("revenue").alias("total_revenue"),
            col("units").try_cast("bigint").alias("total_units"),
            col("sales").alias("tx_count"),
        )
        .withColumn("correlation_signal", classify_signal())
    )


def regional_weather(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join each sale to its region's weather readings in the following 15 minutes."""
    facts = facts.withColumns(
        {"sales_time": col("moment"), "weather_time": col("moment")}
    )
    sales = (
        _filter_by_kind(facts, SALE)
        .select(
            "event_id",
            "store_id",
            "sales_time",
            (col("quantity") * col("price")).alias("revenue"),
        )
        .join(stores.select("store_id", "region"), "store_id", "left")
    )
    readings = _filter_by_kind(facts, READING).select(
        "region", "weather_time", "temperature", "weather"
    )
    return join_forward_range(
        sales, readings, ["region"], "sales_time", "weather_time", JOIN_WINDOW
    )


FAN_OUT_CORRELATION = IncrementalView(
    name="correlation",
    schema="""
        window_end timestamp, store_id string, weather string, avg_temperature double, avg_stock_price double,
        stock_symbol string, total_revenue double, total_units bigint, tx_count bigint, avg_unit_price double,
        correlation_signal string
    """,
    time_column="window_end",
    compute=multiplied_correlation,
    look_back=JOIN_WINDOW,
    look_ahead=JOIN_WINDOW,
    shared_facts=True,
    span=clock.DAY,
)

SINGLE_COUNT_CORRELATION = IncrementalView(
    name="correlation_once",
    schema="""
        window_end timestamp, store_id string, weather string, avg_temperature double, avg_stock_price double,
        total_revenue double, total_units bigint, tx_count bigint, correlation_signal string
    """,
    time_column="window_end",
    compute=single_count_correlation,
    look_back=JOIN_WINDOW,
    shared_facts=True,
    span=clock.DAY,
)

REGIONAL_WEATHER = IncrementalView(
    name="sales_with_weather",
    schema="""
        event_id bigint, store_id string, region string, sales_time timestamp, revenue double,
        weather_time timestamp, temperature double, weather string
    """,
    time_column="sales_time",
    compute=regional_weather,
    look_ahead=JOIN_WINDOW,
    shared_facts=True,
)


def start_correlation(
    messages: DataFrame,
    weather_events: DataFrame,
    stock_events: DataFrame,
    run: StreamRun,
    view: IncrementalView = FAN_OUT_CORRELATION,
) -> StreamingQuery:
    """Start a query that maintains ``FAN_OUT_CORRELATION`` or ``SINGLE_COUNT_CORRELATION`` from the three streams."""
    return _start_view_query(
        view,
        union_with_context(
            messages, build_market_context(weather_events, stock_events)
        ),
        run,
    )


def start_regional_weather(
    messages: DataFrame, weather_events: DataFrame, stores: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Start a query that maintains ``REGIONAL_WEATHER`` from the sales and weather streams."""
    return _start_view_query(
        REGIONAL_WEATHER,
        union_with_context(messages, build_regional_context(weather_events, stores)),
        run,
        stores,
    )


def _start_view_query(
    view: IncrementalView, unioned: DataFrame, run: StreamRun, *dimensions: DataFrame
) -> StreamingQuery:
    log = BatchLog(unioned.sparkSession, f"{run.output}/facts", _FACT_SCHEMA, "moment")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        view.refresh(
            run.output,
            log,
            log.append(to_facts(ensure_parallelism(batch)), batch_id),
            batch_id,
            *dimensions,
        )

    return run.each_batch(unioned, process_batch)


def _aggregate_tick_intervals(ticks: DataFrame) -> DataFrame:
    """Compute 15-minute look-ahead tick totals for each interval ``[since, until)`` where they are constant.

    Totals change only when a tick enters or exits the look-ahead window. Intervals are also split at minute
    boundaries, so sales can be matched to them with an equi-join.
    """
    entry_time = col("moment") - JOIN_WINDOW
    exit_time = col("moment") + timedelta(microseconds=1)
    minute_starts = sequence(
        clock.window_start(entry_time, clock.MINUTE), exit_time, lit(clock.MINUTE)
    )
    boundaries = ticks.select(
        explode(concat(array(entry_time, exit_time), minute_starts)).alias("moment")
    ).distinct()
    tick_measures = ticks.select(
        "moment", lit(1).alias("ticks"), col("price").alias("tick_total"), "symbol"
    )
    next_boundary = lead("since").over(Window.partitionBy("minute").orderBy("since"))
    return (
        with_forward_range_totals(
            boundaries,
            tick_measures,
            [],
            "moment",
            JOIN_WINDOW,
            ["ticks", "tick_total"],
            ["symbol"],
        )
        .withColumnRenamed("moment", "since")
        .withColumn("minute", clock.window_start("since", clock.MINUTE))
        .withColumn("until", coalesce(next_boundary, col("minute") + clock.MINUTE))
    )


def _weight_sales_by_ticks(sales: DataFrame, ticks: DataFrame) -> DataFrame:
    """Weight each sale's measures by its number of matching ticks. Unmatched sales have a weight of 1."""
    event_time = col("moment")
    weight = greatest("ticks", lit(1))
    join_conditions = [
        clock.window_start(event_time, clock.MINUTE) == col("minute"),
        event_time >= col("since"),
        event_time < col("until"),
    ]
    return (
        sales.select("store_id", "moment", "quantity", "price")
        .join(_aggregate_tick_intervals(ticks), join_conditions, "left")
        .select(
            *("store_id", "moment", "symbol", "ticks", "tick_total"),
            weight.alias("pairs"),
            (col("quantity") * col("price") * weight).alias("revenue"),
            (col("quantity").cast("decimal(19,0)") * weight).alias("units"),
            (col("price") * weight).alias("price_total"),
        )
    )


def _expand_reading_boundaries(readings: DataFrame) -> DataFrame:
    """Expand each reading into two boundary rows, at the earliest and latest sale times it can match."""
    event_time = col("moment")
    return (
        readings.groupBy("store_id", event_time, "weather")
        .agg(*_reading_aggregates())
        .withColumn("role", explode(lit([_EARLY, _LATE])))
        .withColumn(
            "moment",
            when(col("role") == _EARLY, event_time - JOIN_WINDOW).otherwise(event_time),
        )
    )


def _preaggregate_sales(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Pre-aggregate sales per store and minute between reading boundaries, as they match the same readings.

    Partial aggregation leaves only a few rows per minute to sort, even for the highest-volume store.
    """
    minute = clock.window_start("moment", clock.MINUTE)
    boundaries = readings.groupBy("store_id", minute.alias("minute")).agg(
        collect_set(struct("moment", "role")).alias("cuts")
    )
    sort_key = struct("moment", lit(_SOLD).alias("role"))
    interval_index = size(F.filter("cuts", lambda boundary: boundary < sort_key)).alias(
        "stretch"
    )
    totals = [
        F.sum(name).alias(name)
        for name in sales.drop("store_id", "moment", "symbol").columns
    ]
    return (
        look_up(sales.withColumn("minute", minute), boundaries, ["store_id", "minute"])
        .groupBy("store_id", "minute", interval_index, "symbol")
        .agg(F.min("moment").alias("moment"), *totals)
        .drop("minute", "stretch")
    )


def _aggregate_sales_per_reading(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the totals of matching sales per reading and window, plus the sales that match no reading.

    A reading matches sales in its own window up to its event time, and sales in the previous window at most
    15 minutes before it. Its two boundary rows are sorted among the sales and take a forward and a backward
    running total, respectively.
    """
    role, event_time = col("role"), col("moment")
    timeline = sales.withColumn("role", lit(_SOLD)).unionByName(
        readings, allowMissingColumns=True
    )
    running_window = Window.partitionBy("store_id", "window_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = running_window.orderBy(event_time, role)
    desc_window = running_window.orderBy(event_time.desc(), role.desc())
    totals = {
        "is_followed": (F.min(role).over(asc_window) == _EARLY)
        | (F.max(role).over(desc_window) == _LATE)
    }
    for name in sales.drop("store_id", "moment").columns:
        aggregate = F.max(name) if name == "symbol" else F.sum(name)
        running_total = when(role == _LATE, aggregate.over(asc_window)).when(
            role == _EARLY, aggregate.over(desc_window)
        )
        totals[name] = running_total.otherwise(col(name))
    return (
        timeline.withColumn("window_end", _window_end())
        .withColumns(totals)
        .filter(
            when(role == _SOLD, ~col("is_followed")).otherwise(col("pairs").isNotNull())
        )
        .fillna({"readings": 1})
    )


def _sale_aggregates() -> list[Column]:
    return [
        count("*").alias("sales"),
        overflow_safe_sum("quantity").alias("units"),
        F.sum(col("quantity") * col("price")).alias("revenue"),
    ]


def _reading_aggregates() -> list[Column]:
    return [
        count("*").alias("readings"),
        F.sum("temperature").alias("degrees"),
        count("temperature").alias("temperatures"),
    ]


def _window_end() -> Column:
    return clock.window_start("moment", JOIN_WINDOW) + JOIN_WINDOW


def _fact_base_columns(kind: str, time_column: str) -> list[Column]:
    return [lit(kind).alias("kind"), col(time_column).alias("moment")]


def _to_fact_struct(values: Mapping[str, Column]) -> Column:
    schema = StructType.fromDDL(_FACT_SCHEMA)
    return struct(*(values.get(name, lit(None)) for name in schema.names)).cast(schema)


def _filter_by_kind(facts: DataFrame, kind: str) -> DataFrame:
    return facts.filter(col("kind") == kind)
