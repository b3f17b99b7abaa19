"""Deterministic sampling by key hash, independent of row order, file layout and task retries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillwise.operators.ordering import with_global_position


def is_sampled(key: Column | str, fraction: float, seed: int = 0) -> Column:
    """Return a predicate that selects about ``fraction`` of all keys. Increasing the fraction only adds keys."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {fraction}.")
    if fraction == 1:
        return lit(True)
    return _sampling_hash(key, seed) < int(fraction * 2**64) - 2**63


def sample_exact(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly by their unique ``key``, or return all rows if there are fewer.

    The sample consists of the rows with the lowest hashes. To avoid a full sort, only a prefiltered candidate set
    slightly larger than ``size`` is range-partitioned and sorted. If that set is too small, all rows are sorted.
    """
    row_count = df.count()
    if row_count <= size:
        return df
    candidates = df.filter(
        is_sampled(key, min((size + 8 * math.sqrt(size) + 32) / row_count, 1), seed)
    )
    if candidates.count() < size:
        candidates = df
    return (
        with_global_position(candidates, [_sampling_hash(key, seed), key], "_place")
        .filter(col("_place") < size)
        .drop("_place")
    )


def _sampling_hash(key: Column | str, seed: int) -> Column:
    return xxhash64(key, lit(seed))
