"""Tests for substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import compress
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    bag,
    make_table_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tillwise.llm import difference_cover, queries, substrings


def reference_substring_dedup(rows, window_size: int):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[start : start + window_size]
        for _, text in texts
        for start in range(len(text) - window_size + 1)
    )
    for doc_id, text in texts:
        keep_mask = bytearray([1]) * len(text)
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                keep_mask[start : start + window_size] = bytes(window_size)
        yield doc_id, len(text), tuple(
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ), bytes(compress(text, keep_mask))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_is_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert (
        difference_cover.build_suffix_array(np.array(symbols, np.int64)).tolist()
        == expected
    )


def test_substring_deduplication_matches_brute_force(spark, folder_of):
    passage = prose(0, 90, ["ka", "lo", "mi", "nu"])
    rows = [
        *(
            (seed, f"{prose(seed, 50)} {passage} {prose(-seed - 99, 50)}")
            for seed in range(1, 6)
        ),
        *(
            (10 + delimiter, f"{delimiter}{passage[::-1][:200]}{delimiter}")
            for delimiter in range(2)
        ),
        *(
            (20 + delimiter, f"{delimiter}{passage.upper()[:199]}{delimiter}")
            for delimiter in range(2)
        ),
        (30, prose(30, 60) + "|" + prose(30, 60)),
        (31, "y" * 200),
        (32, "z" * 201),
        (33, "ab" * 101),
        (34, prose(34, 40)[:150]),
        (35, prose(34, 40)[150:]),
        (36, prose(34, 40)),
        *make_edge_case_documents(),
    ]
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_substring_dedup(rows, 200)
    )
    assert bag(queries.repeated_passages(spark, folder_of(documents=rows))) == expected


@pytest.mark.parametrize("shard_bytes", [substrings.SHARD_BYTES, 1500])
def test_resharding_skewed_anchors_preserves_results(spark, shard_bytes):
    rng = Random(5)
    rows = [
        (n % 50, "".join(rng.choices("ab\0", [5, 5, 1], k=rng.randint(0, 150))))
        for n in range(60)
    ]
    results = substrings.remove_duplicate_substrings(
        make_table_with_conflicting_columns(spark, rows), 12, shard_bytes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )
    assert actual == Counter(reference_substring_dedup(rows, 12))


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_duplicate_substrings(
        make_table_with_conflicting_columns(spark, [])
    ).isEmpty()
