"""Exact substring deduplication using a sharded suffix array (based on Lee et al., 2022).

A *window* is the first ``min_bytes`` bytes of a suffix. Only suffixes with equal windows need to be adjacent,
so the array is not sorted globally, which would shuffle about twenty bytes per byte of text at each
recursion level. Instead, suffixes are partitioned into shards by an anchor derived from their
window:

1. Consecutive suffixes usually share an anchor and are shuffled together as one *chunk* of text. Chunks whose
   anchor occurs only once cannot contain a duplicate window and are filtered out before the shuffle.
2. Identical chunks are counted and sorted once, so a very frequent passage costs no more to sort than a single pair.
3. Each shard is sorted with the difference-cover algorithm, and adjacent suffixes are compared byte by byte.
4. Skewed anchors, whose chunks exceed the shard size, are repartitioned by the full window.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    zip_with,
)

from tillwise.llm import batches, corpus, difference_cover
from tillwise.llm.anchors import anchor_runs
from tillwise.llm.batches import Columns
from tillwise.operators.joins import look_up

MIN_BYTES = 200
SHARD_BYTES = 1 << 19

_MAX_WINDOW_BYTES = 1 << 16
# Anchors with few chunks are combined into shards of this size, which fit in the CPU cache.
_SHARED_SHARD_BYTES = 1 << 16


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once, within or across documents.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (maximal removed ranges, as ``start`` and
    exclusive ``end`` UTF-8 byte offsets) and ``kept``, the remaining bytes, which may begin or end mid-character.
    All occurrences are removed, including the first. Null text is treated as empty, and texts shorter than
    ``min_bytes`` are unchanged. Duplicate rows count as separate occurrences; null or duplicate ids have no effect.
    Empty input gives empty output, and extra columns are ignored. ``shard_bytes`` bounds per-task memory and does
    not affect the result.
    """
    if not (
        0 < min_bytes <= _MAX_WINDOW_BYTES
        and shard_bytes <= difference_cover.MAX_SYMBOLS
    ):
        raise ValueError(
            f"Allowed are 1 to {_MAX_WINDOW_BYTES} min_bytes and shards under 2 MiB."
        )
    text = coalesce("text", lit("")).cast("binary")
    texts_df = docs.select(corpus.row_key(docs).alias("key"), text.alias("text"))
    runs_df = _find_duplicate_runs(
        texts_df.withColumn("copies", lit(1)),
        min_bytes,
        max(min_bytes // 3, 1),
        shard_bytes,
    )
    joined_df = texts_df.join(
        corpus.materialise(runs_df, "repeats"), "key", "left"
    ).select("key.doc_id", "text", "runs")
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return batches.map_slices(
        joined_df, lambda rows: _remove_duplicate_spans(rows, min_bytes), schema
    )


def _find_duplicate_runs(
    texts_df: DataFrame, min_bytes: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the maximal ``runs`` of offsets where a duplicate window starts, counting each text ``copies`` times."""
    chunks_df = corpus.materialise(
        _find_candidate_chunks(texts_df, min_bytes, anchor_bytes), "pieces"
    )
    distinct_chunks_df = chunks_df.groupBy(
        "anchor", col("piece").alias("key"), "text"
    ).agg(F.sum("copies").alias("copies"))
    if anchor_bytes == min_bytes:
        duplicates_df = _find_duplicate_windows(distinct_chunks_df, min_bytes)
    else:
        distinct_chunks_df = corpus.materialise(
            distinct_chunks_df.withColumn("bytes", length("text")), "distinct-pieces"
        )
        anchor_sizes_df = distinct_chunks_df.groupBy("anchor").agg(
            F.sum("bytes").alias("total")
        )
        skewed_anchors_df = corpus.materialise(
            anchor_sizes_df.filter(col("total") > shard_bytes), "crowded-anchors"
        )
        duplicates_df = _find_duplicate_windows(
            distinct_chunks_df.join(skewed_anchors_df, "anchor", "left_anti"), min_bytes
        )
        if not skewed_anchors_df.isEmpty():
            skewed_chunks_df = distinct_chunks_df.join(
                skewed_anchors_df, "anchor", "left_semi"
            ).select("key", "text", "copies")
            skewed_runs_df = _find_duplicate_runs(
                skewed_chunks_df, min_bytes, min_bytes, shard_bytes
            )
            duplicates_df = duplicates_df.union(
                skewed_runs_df.select("key", inline("runs"))
            )
    chunk_runs_df = corpus.materialise(
        duplicates_df.toDF("piece", "first", "end"), "repeats-in-pieces"
    )
    starts, ends = (
        collect_set(col("start") + col(offset_col)) for offset_col in ("first", "end")
    )
    # Merge adjacent runs by dropping offsets that are both a start and an end.
    boundaries = [
        sort_array(array_except(*operands))
        for operands in ((starts, ends), (ends, starts))
    ]
    runs = zip_with(
        *boundaries, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return chunks_df.join(chunk_runs_df, "piece").groupBy("key").agg(runs.alias("runs"))


def _find_candidate_chunks(
    texts_df: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the chunks whose anchor occurs more than once, with their start offset and SHA-256 digest (``piece``)."""

    def find_anchor_runs(rows: pa.RecordBatch) -> Columns:
        runs = anchor_runs(*batches.to_raw_bytes(rows["text"]), min_bytes, anchor_bytes)
        hits = runs.hits * rows["copies"].to_numpy()[runs.text]
        return [
            rows["key"].take(runs.text),
            runs.start,
            runs.windows,
            runs.anchor,
            hits,
        ]

    key_type = texts_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, windows int, anchor bigint, hits bigint"
    runs_df = corpus.materialise(
        batches.map_slices(texts_df, find_anchor_runs, schema), "anchor-runs"
    )
    repeated_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(F.sum("hits").alias("hits"))
        .filter(col("hits") > 1)
        .select("anchor")
    )
    candidate_runs_df = (
        look_up(runs_df, repeated_anchors_df, ["anchor"], "left_semi")
        .groupBy("key")
        .agg(collect_set(struct("start", "windows", "anchor")).alias("runs"))
    )
    chunk_text = substring("text", col("start") + 1, col("windows") + (min_bytes - 1))
    return (
        texts_df.join(corpus.materialise(candidate_runs_df, "wanted-runs"), "key")
        .select("key", "text", "copies", inline("runs"))
        .select("key", "start", "anchor", "copies", chunk_text.alias("text"))
        .withColumn("piece", unhex(sha2("text", 256)))
    )


def _find_duplicate_windows(chunks_df: DataFrame, min_bytes: int) -> DataFrame:
    def process_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in batches.rebatch_by_group(
            rows, "anchor", _get_text_byte_lengths, _SHARED_SHARD_BYTES
        ):
            yield _find_duplicates_in_shard(shard, min_bytes)

    sharded_df = (
        chunks_df.select("anchor", "key", "text", "copies")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return batches.map_partitions(
        sharded_df, process_partition, "key binary, start int, end int"
    )


def _get_text_byte_lengths(rows: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["text"]).to_numpy()


def _find_duplicates_in_shard(shard: pa.RecordBatch, min_bytes: int) -> Columns:
    data, bounds = batches.to_raw_bytes(shard["text"])
    chunk_indices, offsets = batches.expand_group_indices(np.diff(bounds))
    has_full_window = np.arange(len(data)) + min_bytes <= bounds[chunk_indices + 1]
    suffixes = difference_cover.build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[has_full_window[suffixes]]
    has_multiple_copies = shard["copies"].to_numpy()[chunk_indices[suffixes]] > 1
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = (
        difference_cover.shares_prefix_with_neighbour(data, suffixes, min_bytes)
        | has_multiple_copies
    )
    starts = batches.run_starts(is_duplicate, chunk_indices)
    starts, run_lengths = (
        starts[is_duplicate[starts]],
        np.diff(starts, append=len(data))[is_duplicate[starts]],
    )
    return [
        shard["key"].take(chunk_indices[starts]),
        offsets[starts],
        offsets[starts] + run_lengths,
    ]


def _remove_duplicate_spans(rows: pa.RecordBatch, min_bytes: int) -> Columns:
    data, bounds = batches.to_raw_bytes(rows["text"])
    runs = rows["runs"].flatten()
    text_offsets = np.repeat(
        bounds[:-1], rows["runs"].value_lengths().fill_null(0).to_numpy()
    )
    starts = text_offsets + runs.field("start").to_numpy()
    running_max_end = np.maximum.accumulate(
        text_offsets + runs.field("end").to_numpy() + (min_bytes - 1)
    )
    span_group_ids = np.cumsum(starts > np.concatenate([[0], running_max_end])[:-1])
    group_starts = batches.run_starts(text_offsets, span_group_ids)
    text_offsets = text_offsets[group_starts]
    starts = starts[group_starts]
    ends = np.maximum.reduceat(running_max_end, group_starts)

    segment_bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    span_offsets = np.searchsorted(starts, bounds)
    deduplicated_texts = batches.from_raw_bytes(
        data[keep_mask], bounds - batches.sizes_to_offsets(ends - starts)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return [
        rows["doc_id"],
        np.diff(bounds),
        batches.to_list_array(spans, np.diff(span_offsets)),
        deduplicated_texts,
    ]
