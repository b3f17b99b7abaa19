"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    bag,
    make_table_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tillwise.llm import bit_slices, queries, simhash
from tillwise.llm.components import connected_components


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def reference_close_pairs(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(count: int) -> np.ndarray:
    rng = Random(count)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(count)
    )
    return np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 31])
def test_bit_sliced_comparison_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(300)
    bucket_ends = np.repeat([1, 64, 130, 300], [1, 63, 66, 170])
    actual = [
        pair
        for pairs in bit_slices.find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(*pairs)
    ]
    candidates = ((i, j) for i in range(300) for j in range(i + 1, bucket_ends[i]))
    assert sorted(actual) == [
        (i, j)
        for i, j in candidates
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count, tables", [(10**5, 5), (10**8, 15), (10**11, 35)])
def test_fingerprints_at_hamming_distance_four_share_a_bucket(count, tables):
    masks = simhash.build_bucket_masks(count, 4, 1024)
    rng = Random(1)
    assert len(masks) == tables
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    fingerprints = np.unique(make_clustered_fingerprints(400)).view(np.int64).tolist()
    edges = simhash.find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), tile_rows=16
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_close_pairs(fingerprints, 4)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(40)] + [
        (999, node) for node in range(100, 400)
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "left bigint, right bigint")
        ).collect()
    )
    assert sorted(Counter(labels.values()).values()) == [41, 301]
    assert all(labels[left] == labels[right] for left, right in edges)


def test_near_duplicate_groups_match_brute_force(spark, folder_of):
    truncated_rows = [
        (10 * seed + variant, prose(seed, 400 - 3 * variant).upper())
        for seed in range(6)
        for variant in range(6)
    ]
    rows = [
        *truncated_rows,
        (70, "One Two"),
        (71, "one\ttwo"),
        (72, "a b c d e"),
        *make_edge_case_documents(),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = Counter()
    for group in reference_components(
        fingerprints, reference_close_pairs(set(fingerprints), 4)
    ):
        members = [
            (doc_id, fingerprint)
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        )
    assert reference_close_pairs(set(fingerprints), 4)
    assert bag(queries.simhash_groups(spark, folder_of(documents=rows))) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = prose(1, 80)
    text_b = prose(2, 80)
    text_c = prose(3, 80)
    docs = make_table_with_conflicting_columns(
        spark,
        [
            (5, text_a),
            (3, text_a),
            (3, text_a),
            (None, text_a),
            (3, text_b),
            (None, text_c),
            (7, None),
        ],
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert bag(deduplicated, "doc_id", "text") == Counter(
        [(3, text_a), (3, text_b), (None, text_c), (7, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(
        make_table_with_conflicting_columns(spark, [])
    ).isEmpty()
