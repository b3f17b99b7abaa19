"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated, then bucketed so that every pair within the Hamming radius shares a bucket.
Oversized buckets are split into bounded-size tiles that together cover all of the bucket's pairs. Comparisons
within a tile are bit-sliced, and each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillwise.llm import bit_slices, corpus
from tillwise.llm.batches import Columns, map_partitions, map_slices, rebatch_by_group
from tillwise.llm.components import connected_components, union_sets
from tillwise.operators.joins import look_up

SHINGLE_WORDS, RADIUS = 4, 4
TILE_ROWS = 16_384

_BITS, _SEED = 64, 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``key`` and 64-bit ``fingerprint``: the bits set in more than half of its shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` words forms
    a single shingle. A text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        simhash_bits = np.array(
            [_compute_simhash_bits(text, shingle_words) for text in texts]
        )
        return [batch["key"], bit_slices.pack_bits(simhash_bits).view(np.int64)]

    return map_slices(
        corpus.select_keyed_texts(docs),
        fingerprint_batch,
        f"{corpus.KEY_FIELD}, fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row, including duplicates: ``key``, ``doc_id``, ``fingerprint``, ``component_id`` (the
    group's smallest id, or null if all its ids are null) and ``is_first``, which marks the group's representative.
    If different texts share that id, the smaller hash breaks the tie. Null and empty texts have fingerprint 0
    and are matched like any other. Empty input gives empty output, and extra columns are ignored. ``tile_rows``
    bounds per-task memory and does not affect the result.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"The radius must lie between 0 and {_BITS - 1}.")
    fingerprints_df = corpus.materialise(
        fingerprints(docs, shingle_words), "fingerprints"
    )
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct_df = corpus.materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), radius, tile_rows)
    )
    labelled_df = distinct_df.join(
        components_df.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    members_df = corpus.materialise(
        labelled_df.withColumn("label", coalesce("label", "fingerprint")), "members"
    )
    representatives_df = members_df.groupBy("label").agg(F.min("first").alias("first"))
    groups_df = look_up(members_df.drop("first"), representatives_df, ["label"])
    return fingerprints_df.join(groups_df, "fingerprint").select(
        "key",
        "key.doc_id",
        "fingerprint",
        col("first.key.doc_id").alias("component_id"),
        (col("first.key") == col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one representative row, with all its columns, for each group from ``find_near_duplicate_groups``."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, radius)
    join_key = corpus.unique_column_name(docs, "key")
    representatives_df = corpus.materialise(
        groups_df.filter("is_first").select(col("key").alias(join_key)), "firsts"
    )
    return (
        docs.withColumn(join_key, corpus.row_key(docs))
        .dropDuplicates([join_key])
        .join(representatives_df, join_key, "left_semi")
        .drop(join_key)
    )


def find_spanning_edges(
    distinct_df: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connectivity as all distinct fingerprint pairs within ``radius``."""

    def find_partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(
            batches, "tile", lambda batch: np.ones(len(batch), np.int64), tile_rows
        ):
            tiles = batch["tile"].to_numpy()
            simhashes = batch["fingerprint"].to_numpy()
            nodes, node_indices = np.unique(simhashes, return_inverse=True)
            roots = np.arange(len(nodes))
            tile_ends = np.searchsorted(tiles, tiles, "right")
            for left, right in bit_slices.find_close_pairs(
                simhashes.view(np.uint64), tile_ends, radius
            ):
                roots = union_sets(roots, node_indices[left], node_indices[right])
            is_non_root = nodes[roots] != nodes
            yield [nodes[roots[is_non_root]], nodes[is_non_root]]

    masks = build_bucket_masks(distinct_df.count(), radius, tile_rows // 16)
    tiled_df = (
        _assign_tiles(distinct_df, masks, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
    )
    return map_partitions(tiled_df, find_partition_edges, "left bigint, right bigint")


def build_bucket_masks(
    num_fingerprints: int, radius: int, bucket_rows: int
) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Bits are assigned to blocks round-robin. At most ``radius`` blocks can differ, so there is one mask per combination
    of remaining blocks. Larger inputs use more blocks to keep each bucket at about ``bucket_rows`` rows.
    """
    blocks_per_mask = 1
    while blocks_per_mask < min(
        radius, _BITS - radius
    ) and num_fingerprints > bucket_rows * 2 ** (
        _BITS * blocks_per_mask // (blocks_per_mask + radius)
    ):
        blocks_per_mask += 1
    block_ids = np.arange(_BITS) % (blocks_per_mask + radius)
    mask_bits = np.array(
        [
            np.isin(block_ids, blocks)
            for blocks in combinations(range(blocks_per_mask + radius), blocks_per_mask)
        ]
    )
    return bit_slices.pack_bits(mask_bits).view(np.int64).tolist()


def _assign_tiles(
    distinct_df: DataFrame, masks: list[int], tile_rows: int
) -> DataFrame:
    """Assign one tile per bucket, salting oversized buckets into sub-buckets with one tile per sub-bucket pair."""
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask))) for mask in masks
    ]
    bucketed_df = distinct_df.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    oversized_df = (
        bucketed_df.groupBy("bucket").count().filter(col("count") > tile_rows)
    )
    salt_counts_df = oversized_df.select(
        "bucket", ceil(2 * col("count") / tile_rows).alias("shares")
    )
    salt = pmod(xxhash64("fingerprint"), "shares")
    other_salts = array_remove(sequence(lit(0).cast("bigint"), col("shares") - 1), salt)
    return (
        bucketed_df.join(
            corpus.materialise(salt_counts_df, "crowded-buckets"), "bucket", "left"
        )
        .withColumn("other", explode_outer(other_salts))
        .select(
            xxhash64("bucket", least(salt, "other"), greatest(salt, "other")).alias(
                "tile"
            ),
            "fingerprint",
        )
    )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += bit_slices.unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hash_batch)
    return 2 * bit_counts > num_shingles
