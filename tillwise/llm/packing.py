"""Best-fit packing of token pieces into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, so best-fit-decreasing needs only their counts (Krell et al., 2021).
The histogram has at most ``capacity`` rows regardless of corpus size. The plan maps rank ranges to sequence
ranges, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.llm import corpus
from tillwise.llm.tokens import SEQUENCE_TOKENS

# Allow at most one salt bucket per length plus this many, to bound the broadcast bucket offsets and slot ranges.
_MAX_EXTRA_SALT_BUCKETS = 1 << 18
_MIN_SALT_BUCKET_ROWS = 128


class SlotRange(NamedTuple):
    """Assignment of equal-length ``pieces``, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int

    def stretches(self, bucket_size: int) -> range:
        """Return the indices of the rank buckets that this range overlaps, with ``bucket_size`` ranks per bucket."""
        return range(
            self.first_rank // bucket_size,
            (self.first_rank + self.pieces - 1) // bucket_size + 1,
        )


class _SequenceRange(NamedTuple):
    """Consecutive sequences that have been assigned the same piece lengths so far."""

    room: int
    first: int
    count: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute the best-fit-decreasing packing plan from the piece counts per length.

    Each length adds at most three sequence ranges, and a sequence contains fewer than √(2 capacity) distinct
    lengths, so the size of the plan is bounded by the capacity alone.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    plan = []
    ranges = [_SequenceRange(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit = ranges.pop(bisect_left(ranges, (length,)))
            per_sequence = min(best_fit.room // length, count - rank)
            n_sequences = min(best_fit.count, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    n_sequences * per_sequence,
                    best_fit.first,
                    per_sequence,
                    capacity - best_fit.room,
                )
            )
            insort(
                ranges,
                _SequenceRange(
                    best_fit.room - per_sequence * length, best_fit.first, n_sequences
                ),
            )
            if n_sequences < best_fit.count:
                insort(
                    ranges,
                    _SequenceRange(
                        best_fit.room,
                        best_fit.first + n_sequences,
                        best_fit.count - n_sequences,
                    ),
                )
            rank += n_sequences * per_sequence
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to pieces with a ``doc_id``, ``piece`` number and ``length``.

    Pieces of equal length are ranked in an order determined by ``doc_id`` and ``piece``, which may be null. Ties
    on both get adjacent ranks in arbitrary order. Other columns are preserved and shuffled once, except that
    existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    pieces = corpus.materialise(pieces.drop("sequence_id", "offset"), "token-pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    bucket_size = max(
        math.ceil(sum(histogram.values()) / _MAX_EXTRA_SALT_BUCKETS),
        _MIN_SALT_BUCKET_ROWS,
    )
    # A short length can have thousands of slot ranges. Adding the rank bucket to the join key limits the fan-out.
    plan = [
        (bucket, *slots)
        for slots in plan_best_fit(histogram, capacity)
        for bucket in slots.stretches(bucket_size)
    ]
    return (
        _rank_within_length(pieces, histogram, bucket_size)
        .withColumn("stretch", expr(f"rank div {bucket_size}"))
        .join(
            _create_broadcast_table(
                pieces.sparkSession, ["stretch", *SlotRange._fields], plan
            ),
            ["length", "stretch"],
        )
        .withColumn("slot", col("rank") - col("first_rank"))
        .filter(col("slot").between(0, col("pieces") - 1))
        .select(
            "row.*",
            expr("first_sequence + slot div per_sequence").alias("sequence_id"),
            expr("first_offset + slot % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], bucket_size: int
) -> DataFrame:
    """Return each piece as a ``row`` struct with its ``length`` and zero-based ``rank`` within that length.

    To avoid skew, frequent lengths are hashed into salt buckets. Each bucket is ranked independently and offset
    by the row count of the preceding buckets, so no single task ranks all pieces of a frequent length.
    """
    bucket_counts = [
        (length, math.ceil(count / bucket_size)) for length, count in histogram.items()
    ]
    salted = (
        pieces.select(
            struct("*").alias("row"), "length", xxhash64("doc_id", "piece").alias("lot")
        )
        .join(
            _create_broadcast_table(
                pieces.sparkSession, ["length", "shares"], bucket_counts
            ),
            "length",
        )
        .select("row", "length", pmod("lot", "shares").alias("share"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", preceding_count.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "share").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    with_offsets = salted.join(broadcast(bucket_offsets), ["length", "share"])
    return with_offsets.select(
        "row", "length", (col("earlier") + rank_in_bucket).alias("rank")
    )


def _create_broadcast_table(
    spark: SparkSession, column_names: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame of integer rows with a broadcast hint. The sequence capacity bounds the row count."""
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(column_names)
    }
    return broadcast(spark.createDataFrame(pa.table(columns)))
