"""Detect data drift by comparing recent sales with a historical baseline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from tillwise.functions import clock
from tillwise.functions.arithmetic import relative_change, sample_stddev
from tillwise.operators.ordering import with_preceding_totals
from tillwise.operators.recency import AsOf, resolve_as_of

FEATURES = ("unit_price", "units_sold", "revenue", "temperature")

# Kolmogorov-Smirnov (KS) coefficient at the 1% significance level, and population stability index (PSI) settings.
KS_COEFFICIENT = 1.628
PSI_THRESHOLD = 0.2
PSI_BINS = 10
PSI_MIN_PROPORTION = 0.0001


def compute_price_drift(
    transactions: DataFrame,
    period: timedelta = clock.HOUR,
    z_threshold: float = 2.0,
    as_of: AsOf = None,
) -> DataFrame:
    """Compare each category's mean price in the recent period with a baseline of its prices before today."""
    now = resolve_as_of(transactions, as_of)
    baseline_price = when(
        col("event_time") < clock.window_start(now, clock.DAY), col("unit_price")
    )
    recent_price = when(col("event_time") >= now - period, col("unit_price"))
    z_score = try_divide(
        avg(recent_price) - avg(baseline_price), sample_stddev(baseline_price)
    )
    return (
        transactions.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(
            count(baseline_price).alias("baseline_count"),
            count(recent_price).alias("recent_count"),
            avg(baseline_price).alias("baseline_price"),
            sample_stddev(baseline_price).alias("baseline_std"),
            avg(recent_price).alias("recent_price"),
            z_score.alias("z_score"),
            (relative_change(avg(recent_price), avg(baseline_price)) * 100).alias(
                "pct_change"
            ),
            when(F.abs(z_score) > z_threshold, "DRIFT").otherwise("OK").alias("status"),
        )
        .filter((col("baseline_count") > 0) & (col("recent_count") > 0))
    )


def compute_distribution_drift(
    transactions: DataFrame,
    features: Sequence[str] = FEATURES,
    period: timedelta = clock.WEEK,
    as_of: AsOf = None,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic and population stability index for each feature.

    Both are derived from cumulative counts over the distinct values. A value's decile comes from the number of
    baseline rows below it, which avoids a separate pass to compute the bin edges.
    """
    cumulative_counts = _compute_cumulative_counts(
        transactions, features, resolve_as_of(transactions, as_of) - period
    )
    sample_sizes = cumulative_counts.groupBy("feature").agg(
        F.sum("baseline").alias("baseline_rows"), F.sum("recent").alias("recent_rows")
    )
    n = col("baseline_rows")
    m = col("recent_rows")
    cdf_diff = try_divide(col("baseline_below") + col("baseline"), n) - try_divide(
        col("recent_below") + col("recent"), m
    )
    decile = least(
        expr(f"baseline_below * {PSI_BINS} div greatest(baseline_rows, 1)"),
        lit(PSI_BINS - 1),
    )
    bins = (
        cumulative_counts.join(broadcast(sample_sizes), "feature")
        .groupBy("feature", n, m, decile)
        .agg(
            F.max(F.abs(cdf_diff)).alias("widest_gap"),
            greatest(try_divide(F.sum("baseline"), n), lit(PSI_MIN_PROPORTION)).alias(
                "before"
            ),
            greatest(try_divide(F.sum("recent"), m), lit(PSI_MIN_PROPORTION)).alias(
                "after"
            ),
        )
    )
    expected, actual = col("before"), col("after")
    ks = F.max("widest_gap")
    psi = when((n > 0) & (m > 0), F.sum((actual - expected) * log(actual / expected)))
    return bins.groupBy("feature", n, m).agg(
        ks.alias("ks_statistic"),
        (ks > KS_COEFFICIENT * sqrt(try_divide(n + m, n.cast("double") * m))).alias(
            "ks_drift"
        ),
        psi.alias("psi"),
        (psi > PSI_THRESHOLD).alias("psi_drift"),
    )


def _compute_cumulative_counts(
    transactions: DataFrame, features: Sequence[str], cutoff: Column
) -> DataFrame:
    """Count the baseline and recent rows equal to, and strictly below, each distinct value of each feature."""
    is_recent = col("is_recent")
    has_value = col("value").isNotNull()
    feature_columns = [col(feature).cast("double") for feature in features]
    counts = (
        transactions.select(
            (col("event_time") >= cutoff).alias("is_recent"), *feature_columns
        )
        .unpivot("is_recent", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            count_if(has_value & ~is_recent).alias("baseline"),
            count_if(has_value & is_recent).alias("recent"),
        )
    )
    running_sums = {"baseline_below": col("baseline"), "recent_below": col("recent")}
    return with_preceding_totals(counts, ["value"], ["feature"], running_sums)
