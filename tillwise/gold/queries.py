"""Commands that rebuild the gold tables from a folder of source tables and compute metrics on them.

Each builder overwrites the table at ``output``, or writes to a new path in the shared folder if it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.access import grants
from tillwise.gold import customers, sales
from tillwise.session import new_scratch_path
from tillwise.sources.outputs import partition_by_month, replace_table
from tillwise.sources.tables import Tables


def gold_hourly_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the table of revenue, customers, weather and discounts per hour, store and category."""
    tables = Tables(spark, folder)
    df = sales.build_hourly_summary(tables.transactions, tables.stores)
    return replace_table(
        df,
        output or new_scratch_path(spark, "gold-hourly"),
        partition_by_month("hour_timestamp"),
    )


def gold_product_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the table of lifetime performance per product."""
    tables = Tables(spark, folder)
    df = sales.build_product_summary(tables.transactions, tables.products)
    return replace_table(df, output or new_scratch_path(spark, "gold-products"))


def gold_customer_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the table of spend, purchase behaviour, value tier and revenue ranks per customer."""
    tables = Tables(spark, folder)
    df = customers.build_customer_summary(tables.transactions, tables.stores)
    return replace_table(df, output or new_scratch_path(spark, "gold-customers"))


def gold_similarity_bins(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the table of transactions per category and similarity bin."""
    df = sales.similarity_bins(Tables(spark, folder).transactions)
    return replace_table(df, output or new_scratch_path(spark, "gold-similarity"))


def gold_access_monthly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the table of access grants per month, role, department and status."""
    df = grants.aggregate_monthly_grants(Tables(spark, folder).grants)
    return replace_table(df, output or new_scratch_path(spark, "gold-access"))


def product_category_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue share, viral rate and buyer counts per product category."""
    tables = Tables(spark, folder)
    return sales.compute_category_metrics(
        sales.build_product_summary(tables.transactions, tables.products)
    )


def similarity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute transaction count, average amount and viral share per similarity bin across all categories."""
    return sales.compute_similarity_distribution(
        sales.similarity_bins(Tables(spark, folder).transactions)
    )
