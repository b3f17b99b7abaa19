"""Gold customer summary table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    flatten,
    lit,
    max_by,
    size,
    struct,
    to_date,
    when,
)

from tillwise.functions.arithmetic import round_to_cents, weighted_mode, pooled_mean
from tillwise.operators.joins import join_null_safe
from tillwise.operators.ordering import build_cumulative_frequencies
from tillwise.session import checkpoint

# Minimum lifetime spend for each value tier; anything lower is Bronze. Thresholds are fixed so that
# a customer's tier does not depend on other customers' purchases.
TIER_THRESHOLDS = {"Platinum": 2000.0, "Gold": 750.0, "Silver": 200.0}


def build_customer_summary(
    transactions: DataFrame,
    stores: DataFrame,
    tier_thresholds: Mapping[str, float] = TIER_THRESHOLDS,
) -> DataFrame:
    """Summarise spend, purchase behaviour, value tier and revenue ranks for each identified customer.

    Segment and region come from the customer's latest purchase.
    """
    customers = checkpoint(
        _aggregate_purchase_behaviour(transactions).join(
            stores.select("store_id", "region"), "store_id", "left"
        )
    )
    tiers_descending = sorted(tier_thresholds.items(), key=lambda tier: -tier[1])
    tier_cases = [
        when(col("total_spent") >= threshold, tier)
        for tier, threshold in tiers_descending
    ]
    tenure = datediff("last_purchase_date", "first_purchase_date")
    return _with_ranks(customers).select(
        *(
            "customer_id",
            "customer_segment",
            "region",
            "total_spent",
            "total_orders",
            "avg_order_value",
        ),
        *("total_items", "first_purchase_date", "last_purchase_date"),
        tenure.alias("tenure_days"),
        (col("total_orders") / (tenure + 1)).alias("purchase_frequency"),
        *(
            "unique_products_bought",
            "unique_categories",
            "stores_visited",
            "preferred_payment",
        ),
        *("revenue_rank", "region_revenue_rank"),
        coalesce(*tier_cases, lit("Bronze")).alias("clv_tier"),
    )


def aggregate_customer_totals(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute only the region, spend and order count from ``build_customer_summary``, in a single aggregation."""
    totals = (
        transactions.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            max_by("store_id", struct("event_time", "txn_id")).alias("store_id"),
            round_to_cents(F.sum("revenue")).alias("total_spent"),
            count("*").alias("total_orders"),
        )
    )
    return totals.join(stores, "store_id", "left").select(
        "customer_id", "region", "total_spent", "total_orders"
    )


def _aggregate_purchase_behaviour(transactions: DataFrame) -> DataFrame:
    """Aggregate to one row per customer in a single pass. Distinct-count sets are bounded by dimension cardinality."""
    distinct_count_columns = {
        "unique_products_bought": "product_id",
        "unique_categories": "category",
        "stores_visited": "store_id",
    }
    purchases = transactions.filter(col("customer_id").isNotNull())
    totals_by_payment = purchases.groupBy("customer_id", "payment_method").agg(
        count("*").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("units_sold").alias("units"),
        F.min("event_time").alias("first_time"),
        F.max(struct("event_time", "txn_id", "customer_segment", "store_id")).alias(
            "latest"
        ),
        *(
            collect_set(column).alias(name)
            for name, column in distinct_count_columns.items()
        ),
    )
    latest_purchase = F.max("latest")
    return totals_by_payment.groupBy("customer_id").agg(
        latest_purchase["customer_segment"].alias("customer_segment"),
        latest_purchase["store_id"].alias("store_id"),
        round_to_cents(F.sum("revenue")).alias("total_spent"),
        F.sum("orders").alias("total_orders"),
        pooled_mean("revenue", "orders").alias("avg_order_value"),
        F.sum("units").alias("total_items"),
        to_date(F.min("first_time")).alias("first_purchase_date"),
        to_date(latest_purchase["event_time"]).alias("last_purchase_date"),
        weighted_mode("payment_method", "orders").alias("preferred_payment"),
        *(
            size(array_distinct(flatten(collect_list(name)))).cast("bigint").alias(name)
            for name in distinct_count_columns
        ),
    )


def _with_ranks(customers: DataFrame) -> DataFrame:
    """Add global and regional dense ranks by spend, both derived from one cumulative frequency table."""
    is_regional = col("is_regional")
    amounts = customers.withColumn("is_regional", explode(lit([False, True]))).select(
        is_regional, when(is_regional, col("region")).alias("region"), "total_spent"
    )
    cumulative_frequencies = build_cumulative_frequencies(
        amounts, "total_spent", ["is_regional", "region"]
    )
    rank = col("values_above") + 1
    global_ranks = cumulative_frequencies.filter(~is_regional).select(
        "total_spent", rank.alias("revenue_rank")
    )
    regional_ranks = cumulative_frequencies.filter(is_regional).select(
        "region", "total_spent", rank.alias("region_revenue_rank")
    )
    return join_null_safe(
        customers,
        regional_ranks.join(global_ranks, "total_spent"),
        ["region", "total_spent"],
    )
