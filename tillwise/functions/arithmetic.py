"""Monetary, ratio and statistical expressions that handle nulls, zero divisors and other edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount half up to cents, which also removes floating-point error from summed doubles."""
    return F.round(amount, 2)


def to_exact_decimal(amount: Column) -> Column:
    """Cast a double to the decimal value it was written as, for arithmetic that needs exact half-up rounding."""
    return amount.try_cast("decimal(24,14)")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(
        F.sum(when(condition, col(value) if isinstance(value, str) else value))
    )


def overflow_safe_sum(value: Column | str) -> Column:
    """Sum unvalidated 64-bit integers as decimals so that extreme values cannot cause an overflow."""
    return F.sum(
        (col(value) if isinstance(value, str) else value).cast("decimal(38,0)")
    )


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base``, or null if ``base`` is 0 or null."""
    return try_divide(value - base, base)


def is_constant(value: Column | str) -> Column:
    """Check whether all values in a group are equal. Floating-point error makes a zero-variance check unreliable."""
    return F.min(value) == F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Return a group's sample standard deviation: exactly 0 for equal values, null for a single value."""
    return when(is_constant(value) & (count(value) > 1), 0.0).otherwise(
        stddev_samp(value)
    )


def pooled_mean(sum_column: str, count_column: str) -> Column:
    """Aggregate partial sums and counts into an overall mean, or null if there are no values."""
    return try_divide(F.sum(sum_column), F.sum(count_column))


def weighted_mode(value_column: str, count_column: str) -> Column:
    """Return a group's most frequent non-null value, given one count row per value. Ties go to the smallest value.

    Spark's ``mode`` needs no precomputed counts, but builds and shuffles a hash table per group, which is far slower.
    """
    return F.min(
        when(col(value_column).isNotNull(), struct(-col(count_column), value_column))
    )[value_column]
