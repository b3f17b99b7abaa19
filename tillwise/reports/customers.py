"""Top customers by total spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillwise.functions.arithmetic import round_to_cents
from tillwise.operators.ordering import (
    interpolate_value_at_rank,
    build_cumulative_frequencies,
)
from tillwise.session import checkpoint


def find_top_spenders(transactions: DataFrame) -> DataFrame:
    """Return customers whose total spend is in the top five (including ties) or at or above the 95th percentile.

    Uses the exclusive percentile, at rank ``0.95 * (n + 1)``, which is undefined for fewer than 19 customers.
    """
    customer_totals = checkpoint(
        transactions.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(round_to_cents(F.sum("revenue")).alias("total_spent"))
    )
    frequencies = build_cumulative_frequencies(customer_totals, "total_spent")
    threshold_rank = (customer_totals.count() - 19) / 20
    percentile = interpolate_value_at_rank("total_spent", threshold_rank)
    threshold = lit(
        frequencies.agg(percentile).first()[0] if threshold_rank >= 0 else None
    ).cast("double")

    top_amounts = frequencies.select(
        "total_spent",
        (col("values_above") + 1).alias("revenue_rank"),
        (col("rows_above") < 5).alias("is_top5"),
        coalesce(col("total_spent") >= threshold, lit(False)).alias("is_top5pct"),
        threshold.alias("threshold"),
    ).filter(col("is_top5") | col("is_top5pct"))
    return customer_totals.join(top_amounts, "total_spent").select(
        "customer_id", *top_amounts.columns
    )
