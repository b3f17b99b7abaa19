"""Tests that batch slicing and word splitting are lossless."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm import batches
from tillwise.llm.words import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é漢😀\n\t ", max_size=12), min_size=1, max_size=6))
def test_words_and_spans_match_reference_regex(texts):
    words = split_words(pa.array(["cut off", *texts]).slice(1))
    indices = np.arange(len(words.codes))
    actual = zip(
        words.owners,
        words.vocabulary.take(words.codes).to_pylist(),
        *words.character_spans(indices, indices),
    )
    matches = [
        (i, match)
        for i, text in enumerate(texts)
        for match in re.finditer(r"[^ \t-\r]+", text)
    ]
    assert list(actual) == [(i, match[0], *match.span()) for i, match in matches]


def test_slices_are_size_bounded_without_splitting_texts():
    slices = batches.slice_by_text_size(
        [pa.record_batch({"text": ["aa", "bb", "c" * 9, "", "d"]})], 4
    )
    assert [batch["text"].to_pylist() for batch in slices] == [
        ["aa", "bb"],
        ["c" * 9],
        ["", "d"],
    ]


def test_rebatching_keeps_each_group_in_one_batch():
    input_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2, 3, 3], [3], [3, 4], [5, 5])
    ]
    rebatched = batches.rebatch_by_group(
        input_batches, "key", lambda batch: np.ones(len(batch), int), 2
    )
    assert [batch["key"].to_pylist() for batch in rebatched] == [
        [1, 2],
        [3, 3, 3, 3],
        [4],
        [5, 5],
    ]
