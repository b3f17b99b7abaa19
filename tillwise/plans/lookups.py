"""Dimension tables and lookup files derived from master data and sales transactions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from tillwise.functions.arithmetic import weighted_mode, pooled_mean
from tillwise.session import run_concurrently
from tillwise.sources.schemas import DEFAULT_CATEGORY
from tillwise.sources.text_files import replace_json

DISCOUNT_SEGMENTS = ("Premium", "VIP")
CASH = "Cash"

# Maps lookup-specific column names to the shared names in the combined listing.
_LISTING_NAMES = {
    **dict.fromkeys(
        ("product_id", "region", "customer_segment", "payment_method"), "item"
    ),
    **dict.fromkeys(("discount_eligible", "is_digital"), "flag"),
    "product_name": "label",
}


def build_product_dimension(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per product sold, with its most frequent category and mean price."""
    category_totals = transactions.groupBy("product_id", "category").agg(
        count("*").alias("orders"), F.sum("unit_price").alias("price_total")
    )
    sold_products = category_totals.groupBy("product_id").agg(
        coalesce(weighted_mode("category", "orders"), lit(DEFAULT_CATEGORY)).alias(
            "category"
        ),
        pooled_mean("price_total", "orders").alias("base_price"),
    )
    return sold_products.join(
        products.select("product_id", "product_name"), "product_id", "left"
    ).select(
        "product_id",
        coalesce("product_name", concat(lit("Product "), "product_id")).alias(
            "product_name"
        ),
        "category",
        "base_price",
        col("product_name").isNotNull().alias("is_listed"),
    )


def publish_lookups(
    products: DataFrame, stores: DataFrame, transactions: DataFrame, output: str
) -> DataFrame:
    """Overwrite the four JSON lookups under ``output``, read them back and return their union."""

    def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
        return df.select(column).dropna().distinct()

    is_eligible = col("customer_segment").isin(*DISCOUNT_SEGMENTS)
    lookups = {
        "products": products.select(
            "product_id", "product_name", "category", "base_price"
        ),
        "regions": get_distinct_values(stores, "region"),
        "segments": get_distinct_values(transactions, "customer_segment").withColumn(
            "discount_eligible", is_eligible
        ),
        "payments": get_distinct_values(transactions, "payment_method").withColumn(
            "is_digital", col("payment_method") != CASH
        ),
    }

    def publish_lookup(name: str) -> DataFrame:
        published = replace_json(lookups[name], f"{output}/{name}")
        return published.select(lit(name).alias("lookup"), "*").withColumnsRenamed(
            _LISTING_NAMES
        )

    listings = run_concurrently(
        products.sparkSession, [partial(publish_lookup, name) for name in lookups]
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), listings)
