"""Helpers for null-safe joins, skewed joins and time range joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, greatest, lit, when

from tillwise.functions import clock
from tillwise.functions.arithmetic import coalesce_zero


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping only the left side's join key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def look_up(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join potentially skewed rows to an aggregate grouped by the join keys. Null keys never match.

    A plain join would reuse the aggregate's partitioning, and adaptive query execution only handles skew when
    the join itself shuffles both sides. Null-safe equality forces that shuffle, unless Spark can broadcast.
    """
    return join_null_safe(rows, totals.dropna(subset=list(keys)), keys, how)


def join_forward_range(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    horizon: timedelta,
) -> DataFrame:
    """Left-join on ``keys`` where ``right_time`` is between ``left_time`` and ``left_time + horizon``, inclusive.

    Timestamps are bucketed into windows of length ``horizon`` that become part of the join key. Each right row is
    replicated to its own window and the previous one, so every pair matches exactly once and hot keys are spread
    across windows.
    """
    right_window = clock.window_start(right_time, horizon)
    right_aliases = {key: f"_right_{key}" for key in keys}
    replicated_right = right.withColumnsRenamed(right_aliases).withColumn(
        "_window", explode(array(right_window, right_window - horizon))
    )
    conditions = [
        *(col(key) == col(right_key) for key, right_key in right_aliases.items()),
        clock.window_start(left_time, horizon) == col("_window"),
        col(right_time).between(col(left_time), col(left_time) + horizon),
    ]
    return left.join(replicated_right, conditions, "left").drop(
        "_window", *right_aliases.values()
    )


def with_forward_range_totals(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    horizon: timedelta,
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """For each probe row, aggregate the facts with matching keys that occur 0 to ``horizon`` after it.

    Equivalent to ``join_forward_range`` followed by a per-probe aggregation, without materializing the pairs.
    With windows of length ``horizon``, a probe's interval spans the rest of its own window and the start of the
    next, so it can be computed from one forward and one backward running total. Facts are pre-aggregated per
    timestamp; callers should do the same for probes, so that window size is bounded by the number of distinct
    timestamps. Empty sums are 0.
    """
    agg_funcs = {**dict.fromkeys(sum_cols, F.sum), **dict.fromkeys(max_cols, F.max)}
    next_window, probe, same_window = (
        0,
        1,
        2,
    )  # This tie-break order on equal timestamps makes both bounds inclusive.
    role = col("_role")
    replicated_facts = (
        facts.groupBy(*keys, time_col)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumn("_role", explode(array(lit(next_window), lit(same_window))))
        .withColumn(
            time_col,
            when(role == next_window, col(time_col) - horizon).otherwise(col(time_col)),
        )
    )
    timeline = (
        probes.withColumn("_role", lit(probe))
        .unionByName(replicated_facts, allowMissingColumns=True)
        .withColumn("_window", clock.window_start(time_col, horizon))
    )
    running_window = Window.partitionBy(*keys, "_window").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = running_window.orderBy(time_col, role)
    desc_window = running_window.orderBy(desc(time_col), role.desc())
    totals = {}
    for name, agg_func in agg_funcs.items():
        next_agg = agg_func(when(role == next_window, col(name))).over(asc_window)
        current_agg = agg_func(when(role == same_window, col(name))).over(desc_window)
        totals[name] = (
            greatest(current_agg, next_agg)
            if name in max_cols
            else coalesce_zero(current_agg) + coalesce_zero(next_agg)
        )
    return timeline.withColumns(totals).filter(role == probe).drop("_role", "_window")
