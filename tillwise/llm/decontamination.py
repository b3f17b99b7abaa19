"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Items and documents are converted to templates, whose token windows are joined on their hash. A size-bounded
Bloom filter drops nearly all clean windows before the join, with no false negatives. Windows that match at the
same relative offset form an alignment, which counts only if its slot substitutions are consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    expr,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)

from tillwise.llm import batches, corpus, templates

_WINDOW_SCHEMA = (
    f"{corpus.KEY_FIELD}, reading int, hash bigint, place int, length int, tokens int,"
    " slots array<struct<kind: int, value: bigint>>"
)
# Offsets of the six-bit hash fields that select which bits a window sets in its 64-bit Bloom filter block.
_PROBE_SHIFTS = (40, 46, 52, 58)
_MAX_BLOOM_BLOCKS = 1 << 22


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item in a document.

    A window has ``window_tokens`` tokens, at least ``min_words`` of them outside slots. A shorter item forms a
    single window, and items under ``min_item_tokens`` are skipped as too common. An alignment is consistent if
    the ratio of distinct item values to distinct (item value, document value) bindings is at least
    ``min_consistency``, and likewise for distinct document names to name bindings. Consistent windows must
    cover at least ``min_tokens`` tokens or ``min_share`` of the item.
    """

    window_tokens: int = 8
    min_words: int = 3
    min_item_tokens: int = 5
    min_consistency: float = 0.8
    min_tokens: int = 13
    min_share: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per distinct pair of document and matching benchmark item (``item_id``, ``text``).

    The columns are the document's ``key``, ``item_id``, ``matched_tokens``, ``coverage`` (fraction of the item
    matched) and ``reparameterised`` (whether the best match has changed slot values). Ties prefer unchanged matches.
    """
    items = corpus.select_keyed_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    candidates = _extract_windows(
        items, range(config.min_item_tokens, config.window_tokens + 1), config.min_words
    )
    is_full_length = col("length") == least("tokens", lit(config.window_tokens))
    item_windows = corpus.materialise(candidates.filter(is_full_length), "item-windows")
    num_windows, lengths = item_windows.select(
        count("*"), collect_set("length")
    ).first()
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, num_windows)
    )
    doc_windows = _extract_windows(
        corpus.select_keyed_texts(docs),
        lengths,
        config.min_words,
        lambda hashes: _bloom_might_contain(bloom_broadcast.value, hashes),
    )

    bindings = zip_with(
        "slots",
        "seen_slots",
        lambda item_slot, doc_slot: struct(
            item_slot.kind.alias("kind"),
            item_slot.value.alias("asked"),
            doc_slot.value.alias("found"),
        ),
    )
    alignments = (
        doc_windows.select(
            "key",
            "reading",
            "hash",
            col("place").alias("seen_at"),
            col("slots").alias("seen_slots"),
        )
        .join(item_windows.withColumnRenamed("key", "item"), ["reading", "hash"])
        .groupBy(
            "key",
            "item",
            "reading",
            "tokens",
            (col("seen_at") - col("place")).alias("shift"),
        )
        .agg(
            _union_arrays(sequence("place", col("place") + col("length") - 1)).alias(
                "covered"
            ),
            _union_arrays(bindings).alias("bindings"),
        )
    )
    has_changed_slots = exists(
        "bindings", lambda binding: binding.asked != binding.found
    )
    matched_tokens = col("matched_tokens")
    return (
        alignments.filter(_is_consistent(col("bindings"), config.min_consistency))
        .groupBy("key", "item", "reading", "tokens")
        .agg(
            size(_union_arrays(col("covered"))).cast("bigint").alias("matched_tokens"),
            F.max(has_changed_slots).alias("changed"),
        )
        .withColumn("coverage", matched_tokens / col("tokens"))
        .filter(
            (matched_tokens >= config.min_tokens)
            | (col("coverage") >= config.min_share)
        )
        .groupBy("key", "item")
        .agg(
            F.max(
                struct(
                    "coverage", (~col("changed")).alias("unchanged"), "matched_tokens"
                )
            ).alias("best")
        )
        .select(
            "key",
            col("item.doc_id").alias("item_id"),
            "best.matched_tokens",
            "best.coverage",
            (~col("best.unchanged")).alias("reparameterised"),
        )
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Check the full text of every document against every benchmark item.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``contaminated``, the sorted
    non-null ``item_ids``, the maximum ``matched_tokens`` across items, and whether any was ``reparameterised``.
    Null and empty texts never match on either side, and duplicate items count once. An empty benchmark marks all
    documents clean. Empty input returns no rows, and other columns are ignored.
    """
    leaks_by_doc = (
        find_leaks(docs, benchmark, config)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    keys = docs.select(corpus.row_key(docs).alias("key"))
    return keys.join(corpus.materialise(leaks_by_doc, "leaks"), "key", "left").select(
        "key.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("matched_tokens", lit(0)).alias("matched_tokens"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that ``detect_contamination`` would flag, keeping all columns."""
    return corpus.anti_join_by_key(docs, find_leaks(docs, benchmark, config))


def _extract_windows(
    texts: DataFrame,
    lengths: Sequence[int],
    min_words: int,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    def process_partition(
        partition_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for batch in batches.slice_by_text_size(partition_batches):
            for variant_id, template in enumerate(templates.readings(batch["text"])):
                for length in lengths:
                    starts, hashes = template.windows(length, min_words)
                    selection = hash_filter(hashes) if hash_filter else slice(None)
                    yield _window_columns(
                        batch["key"],
                        variant_id,
                        template,
                        starts[selection],
                        hashes[selection],
                        length,
                    )

    return batches.map_partitions(texts, process_partition, _WINDOW_SCHEMA)


def _window_columns(
    keys: pa.Array,
    variant_id: int,
    template: templates.Template,
    starts: np.ndarray,
    hashes: np.ndarray,
    length: int,
) -> batches.Columns:
    doc_indices = template.owners[starts]
    doc_starts, doc_ends = (
        np.searchsorted(template.owners, doc_indices, side)
        for side in ("left", "right")
    )
    token_indices = starts[:, None] + np.arange(length)
    is_slot = template.kinds[token_indices] != templates.WORD
    slot_fields = [
        template.kinds[token_indices[is_slot]],
        template.values[token_indices[is_slot]].view(np.int64),
    ]
    slots = batches.to_list_array(
        pa.StructArray.from_arrays(slot_fields, ["kind", "value"]), is_slot.sum(axis=1)
    )
    variant_ids = np.full(len(starts), variant_id)
    lengths = np.full(len(starts), length)
    return [
        keys.take(doc_indices),
        variant_ids,
        hashes.view(np.int64),
        starts - doc_starts,
        lengths,
        doc_ends - doc_starts,
        slots,
    ]


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MiB. An oversized benchmark only raises the false positive rate."""
    blocks = np.zeros(min(1 << num_windows.bit_length(), _MAX_BLOOM_BLOCKS), np.uint64)
    probe_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
    )
    block_masks = (
        windows.groupBy(col("hash").bitwiseAND(len(blocks) - 1))
        .agg(bit_or(probe_mask))
        .toArrow()
    )
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy().view(np.uint64)
    return blocks


def _bloom_might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    block = blocks[hashes & np.uint64(len(blocks) - 1)]
    probes = [
        block >> (hashes >> np.uint64(shift) & np.uint64(63)) for shift in _PROBE_SHIFTS
    ]
    return np.bitwise_and.reduce(probes) & np.uint64(1) == 1


def _union_arrays(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _is_consistent(bindings: Column, min_consistency: float) -> Column:
    name_bindings = F.filter(bindings, lambda binding: binding.kind == templates.NAME)
    has_consistent_values = size(
        array_distinct(bindings.asked)
    ) >= min_consistency * size(bindings)
    has_distinct_names = size(
        array_distinct(name_bindings.found)
    ) >= min_consistency * size(name_bindings)
    return has_consistent_values & has_distinct_names
