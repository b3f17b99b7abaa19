"""Row numbers, running totals and ranks without shuffling an entire group to one task.

A window function sorts each window partition in a single task. These operators instead range-partition the
rows into similarly sized ranges regardless of key skew, compute within each range, and propagate one summary
row per range to later ranges. Range boundaries are sampled, so the partitioned data is checkpointed to ensure
that both passes and any task retries see the same boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillwise.functions.arithmetic import coalesce_zero
from tillwise.operators.joins import join_null_safe
from tillwise.session import checkpoint

Order = Sequence[Column | str]
_Measure = tuple[str, Callable[[Column], Column], Column]

BLOCK_ROWS = 16_384
_RANGE, _CARRIED = "_range", "_carried"


def _preceding_window(partition_by: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def get_top_rows(
    df: DataFrame, order_by: Order, limit: int, position_col: str = "list_position"
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task keeps only its local top ``limit``."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(position_col), "*"
    )


def with_global_position(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a zero-based global row index in the given order, using one shuffle."""
    return with_row_index(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), output_col
    )


def with_new_ids(df: DataFrame, id_col: str, existing_df: DataFrame) -> DataFrame:
    """Assign consecutive IDs starting after the maximum ID in ``existing_df``, without shuffling the rows."""
    next_id = existing_df.select(coalesce_zero(F.max(id_col)) + 1).scalar()
    return with_row_index(df, id_col).withColumn(id_col, col(id_col) + next_id)


def with_row_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a consecutive zero-based row index that follows the current partition and row order."""
    partitioned_df = checkpoint(
        df.withColumns(
            {_RANGE: spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    # One row per partition, regardless of data size.
    offsets = (
        partitioned_df.groupBy(_RANGE)
        .agg(count("*").alias("_rows"), F.min(output_col).alias("_first"))
        .select(
            _RANGE,
            (
                coalesce_zero(F.sum("_rows").over(_preceding_window([], [_RANGE])))
                - col("_first")
            ).alias("_shift"),
        )
    )
    joined_df = partitioned_df.join(broadcast(offsets), _RANGE)
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        _RANGE, "_shift"
    )


def with_preceding_totals(
    df: DataFrame,
    order_by: Order,
    partition_by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each partition, excluding the current row.

    The first row of a partition gets sums of 0 and null maxima. ``order_by`` must be unique within a partition.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = [(name, F.sum, expr) for name, expr in sums.items()]
    measures += [(name, F.max, expr) for name, expr in maxima.items()]
    partitioned_df = checkpoint(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            _RANGE, spark_partition_id()
        )
    )
    has_multiple_ranges = partitioned_df.rdd.getNumPartitions() > 1
    if has_multiple_ranges:
        partitioned_df = _with_prior_range_totals(
            partitioned_df, partition_by, measures
        )
    totals = {}
    for name, agg_func, expr in measures:
        local_agg = agg_func(expr).over(
            _preceding_window([_RANGE, *partition_by], order_by)
        )
        prior_agg = col(_CARRIED)[name] if has_multiple_ranges else lit(None)
        totals[name] = (
            greatest(local_agg, prior_agg)
            if name in maxima
            else coalesce_zero(local_agg) + coalesce_zero(prior_agg)
        )
    return partitioned_df.withColumns(totals).drop(_RANGE, _CARRIED)


def _with_prior_range_totals(
    df: DataFrame, partition_by: Sequence[str], measures: Sequence[_Measure]
) -> DataFrame:
    """Add the aggregates of each row's ``partition_by`` group over all preceding ranges."""
    group_keys = [_RANGE, *partition_by]
    prior_ranges = _preceding_window(partition_by, [_RANGE])
    totals = struct(
        *(
            agg_func(name).over(prior_ranges).alias(name)
            for name, agg_func, _ in measures
        )
    )
    # Only the first group in a range can start in an earlier range, so at most one row per range remains.
    prior_totals = (
        df.groupBy(*group_keys)
        .agg(*(agg_func(expr).alias(name) for name, agg_func, expr in measures))
        .select(
            *group_keys, when(count("*").over(prior_ranges) > 0, totals).alias(_CARRIED)
        )
        .filter(col(_CARRIED).isNotNull())
    )
    return join_null_safe(df, broadcast(prior_totals), group_keys, "left")


def build_cumulative_frequencies(
    df: DataFrame, value_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Build a descending cumulative frequency table with one row per distinct value in each partition.

    ``tied_rows`` counts rows with that value, ``rows_above`` counts rows with a higher value, and ``values_above``
    counts distinct higher values. Ranks and exact percentiles can be derived from these without sorting the input.
    """
    counts = df.groupBy(*partition_by, value_col).agg(count("*").alias("tied_rows"))
    sums = {"rows_above": col("tied_rows"), "values_above": lit(1)}
    return with_preceding_totals(counts, [desc(value_col)], partition_by, sums)


def interpolate_value_at_rank(value_col: str, rank: float) -> Column:
    """Aggregate cumulative frequencies to the value at a zero-based descending ``rank``, interpolated if fractional."""
    higher, lower = (
        F.min(when(col("rows_above") <= index, col(value_col))).cast("double")
        for index in (math.floor(rank), math.ceil(rank))
    )
    return higher + (lower - higher) * (rank % 1)


def with_rank(
    df: DataFrame,
    value_col: str,
    output_col: str,
    partition_by: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Add each row's rank by descending ``value_col`` within its partition, starting at 1.

    ``df`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    keys = [*partition_by, value_col]
    rank = col("values_above" if dense else "rows_above") + 1
    return join_null_safe(
        df,
        build_cumulative_frequencies(df, value_col, partition_by).select(
            *keys, rank.alias(output_col)
        ),
        keys,
    )


def split_into_overlapping_blocks(
    df: DataFrame, order_by: Order, overlap: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Split the ordered rows into fixed-size blocks, each prefixed with the preceding ``overlap`` rows.

    Adds ``position``, ``block`` and ``is_context``, which flags the replicated rows. Operations with a lookback
    of at most ``overlap`` rows can then run per block, even if a single key spans many blocks.
    """
    if overlap > block_rows:
        raise ValueError("The overlap cannot be longer than a block.")
    primary_block = F.expr(f"position div {block_rows}")
    last_block = F.expr(f"(position + {overlap}) div {block_rows}")
    return (
        with_global_position(df, order_by)
        .withColumn("block", explode(sequence(primary_block, last_block)))
        .withColumn("is_context", col("block") != primary_block)
    )


def with_lags(
    df: DataFrame,
    order_by: Order,
    lags: Mapping[str, tuple[str, int]],
    partition_by: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each ``name: (column, offset)`` entry, add ``column`` lagged by ``offset`` rows within its partition.

    Also adds ``position``, the zero-based global row index.
    """
    overlap = max(offset for _, offset in lags.values())
    blocks = split_into_overlapping_blocks(
        df, [*partition_by, *order_by], overlap, block_rows
    )
    block_window = Window.partitionBy("block", *partition_by).orderBy("position")
    lag_exprs = {
        name: lag(column, offset).over(block_window)
        for name, (column, offset) in lags.items()
    }
    return (
        blocks.withColumns(lag_exprs)
        .filter(~col("is_context"))
        .drop("block", "is_context")
    )
