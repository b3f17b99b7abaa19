"""Reporting tables per hour, product and similarity bin."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    floor,
    to_date,
    try_divide,
)

from tillwise.functions import clock
from tillwise.functions.arithmetic import (
    round_to_cents,
    weighted_mode,
    coalesce_zero,
    pooled_mean,
)
from tillwise.operators.joins import join_null_safe
from tillwise.operators.ordering import with_rank
from tillwise.session import checkpoint
from tillwise.sources.schemas import DEFAULT_CATEGORY

_HOUR_KEYS = ("hour_timestamp", "store_id", "category")


def aggregate_hourly_totals(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, weather and discounts per hour, store and category, with the store's region."""
    per_weather = (
        _with_hour_timestamp(transactions)
        .groupBy(*_HOUR_KEYS, "weather")
        .agg(
            F.count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units"),
            F.sum("temperature").alias("degrees"),
            F.count("temperature").alias("readings"),
            F.max("holiday").alias("holiday"),
            F.sum("discount").alias("coupon_rates"),
            F.count("discount").alias("coupons"),
            F.sum(col("revenue") * coalesce_zero("discount")).alias("discounted"),
        )
    )
    totals = per_weather.groupBy(*_HOUR_KEYS).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("orders").alias("order_count"),
        pooled_mean("revenue", "orders").alias("avg_order_value"),
        F.sum("units").alias("total_quantity"),
        pooled_mean("degrees", "readings").alias("avg_temperature"),
        weighted_mode("weather", "orders").alias("dominant_weather"),
        F.max("holiday").alias("is_holiday"),
        pooled_mean("coupon_rates", "coupons").alias("avg_discount"),
        F.sum("discounted").alias("total_discount_amount"),
    )
    return totals.join(stores.select("store_id", "region"), "store_id", "left")


def build_hourly_summary(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """The hourly totals with the numbers of different products and customers behind them."""
    # Counted apart, since each distinct count copies every row together with all the totals beside it.
    variety = (
        _with_hour_timestamp(transactions)
        .groupBy(*_HOUR_KEYS)
        .agg(
            count_distinct("product_id").alias("unique_products"),
            count_distinct("customer_id").alias("unique_customers"),
        )
    )
    return join_null_safe(
        aggregate_hourly_totals(transactions, stores), variety, _HOUR_KEYS
    ).select(
        *(
            "hour_timestamp",
            "store_id",
            "region",
            "category",
            "total_revenue",
            "order_count",
        ),
        *(
            "avg_order_value",
            "total_quantity",
            "unique_products",
            "unique_customers",
            "avg_temperature",
        ),
        *("dominant_weather", "is_holiday", "avg_discount", "total_discount_amount"),
        try_divide("total_revenue", "unique_customers").alias("revenue_per_customer"),
    )


def build_product_summary(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Lifetime performance of every product sold, with its share of revenue and its rank in its category."""
    sold = transactions.groupBy("product_id").agg(
        round_to_cents(F.sum("revenue")).alias("total_revenue"),
        F.count("*").alias("total_orders"),
        F.sum("units_sold").alias("total_quantity"),
        avg("unit_price").alias("avg_price"),
        avg("revenue").alias("avg_order_value"),
        count_distinct("customer_id").alias("unique_buyers"),
        count_distinct("store_id").alias("stores_sold"),
        to_date(F.min("event_time")).alias("first_sale_date"),
        to_date(F.max("event_time")).alias("last_sale_date"),
        avg(col("is_viral").cast("int")).alias("viral_rate"),
    )
    named = checkpoint(
        sold.join(products, "product_id", "left")
        .withColumn("product_name", coalesce("product_name", "product_id"))
        .fillna({"category": DEFAULT_CATEGORY})
    )
    all_revenue = named.select(round_to_cents(F.sum("total_revenue"))).scalar()
    days_active = datediff("last_sale_date", "first_sale_date") + 1
    return with_rank(named, "total_revenue", "category_rank", ["category"]).select(
        *("product_id", "product_name", "category", "total_revenue"),
        coalesce_zero(try_divide("total_revenue", all_revenue)).alias("revenue_share"),
        *(
            "total_orders",
            "total_quantity",
            "avg_price",
            "avg_order_value",
            "unique_buyers",
            "stores_sold",
        ),
        *("first_sale_date", "last_sale_date"),
        days_active.alias("days_active"),
        (col("total_orders") / days_active).alias("orders_per_day"),
        col("category_rank").cast("int"),
        "viral_rate",
    )


def compute_category_metrics(product_table: DataFrame) -> DataFrame:
    """The product page's measures per category. ``product_buyers`` counts a person once per product."""
    return product_table.groupBy("category").agg(
        F.count("*").alias("product_count"),
        round_to_cents(F.sum("total_revenue")).alias("product_revenue"),
        F.sum("revenue_share").alias("revenue_share"),
        avg("viral_rate").alias("avg_viral_rate"),
        F.sum("unique_buyers").alias("product_buyers"),
    )


def similarity_bins(transactions: DataFrame) -> DataFrame:
    """Transactions per category and tenth of the similarity score, with the share that went viral."""
    score = col("similarity_score")
    bins = (
        transactions.filter(score.between(0, 1))
        .groupBy("category", (floor(score * 10) / 10).alias("similarity_bin"))
        .agg(
            F.count("*").alias("txn_count"),
            avg("revenue").alias("avg_amount"),
            count_if("is_viral").alias("viral_count"),
        )
    )
    return _with_bin_shares(bins, "category")


def compute_similarity_distribution(bin_table: DataFrame) -> DataFrame:
    """The eleven similarity bins over all categories, with amounts weighted by transactions."""
    bins = bin_table.groupBy("similarity_bin").agg(
        F.sum("txn_count").alias("txn_count"),
        (F.sum(col("avg_amount") * col("txn_count")) / F.sum("txn_count")).alias(
            "avg_amount"
        ),
        F.sum("viral_count").alias("viral_count"),
    )
    return _with_bin_shares(bins)


def _with_hour_timestamp(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn(
        "hour_timestamp", clock.window_start("event_time", clock.HOUR)
    )


def _with_bin_shares(bins: DataFrame, *within: str) -> DataFrame:
    count = col("txn_count")
    all_bins = F.sum(count).over(Window.partitionBy(*within))
    return bins.withColumns(
        {"viral_share": col("viral_count") / count, "bin_share": count / all_bins}
    )
