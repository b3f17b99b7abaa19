"""Tests comparing token ids with the underlying tokenizer and packing plans with a naive best-fit reference."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    bag,
    make_table_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tillwise.llm import packing, queries, tokens


def reference_best_fit(lengths, capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 15)))
def test_histogram_plan_matches_reference_best_fit(histogram):
    sequence_lengths = Counter()
    for slots in packing.plan_best_fit(histogram, 20):
        for slot in range(slots.pieces):
            sequence, position = divmod(slot, slots.per_sequence)
            assert (
                sequence_lengths[slots.first_sequence + sequence]
                == slots.first_offset + position * slots.length
            )
            sequence_lengths[slots.first_sequence + sequence] += slots.length
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        Counter(histogram).elements(), 20
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            packing.plan_best_fit(
                {length: 10**12 // length for length in range(1, 4097)}, 4096
            )
        )
        < 30_000
    )


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_caching_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(name))
    texts = [
        "",
        "It's  x<|endoftext|>y 'S",
        "e ́ J̌ ΟΔΟΣ a\x1cb\v\f😀 1234",
        prose(1, 300),
        prose(1, 200),
    ]
    caching_tokenizer = tokens.CachingTokenizer(tokenizer.to_str())
    for _ in range(2):
        ids, offsets = caching_tokenizer.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_packs_each_token_once_and_matches_reference_best_fit(spark, folder_of):
    rows = [(n, prose(n, 37 * n)) for n in range(60)] + [
        (60, "a " * 4095),
        (61, "a " * 4096),
        *make_edge_case_documents(),
    ]
    rows += [(100 + n, "a frequent length") for n in range(700)]
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, token_ids in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected[
                doc_id,
                piece_index,
                4096 * piece_index,
                len(token_ids),
                zlib.crc32(token_ids),
            ] += 1
    packed = queries.best_fit_packing(spark, folder_of(documents=rows))
    assert bag(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected

    sequence_lengths = []
    for _, pieces in groupby(
        packed.orderBy("sequence_id", "offset").collect(), lambda row: row.sequence_id
    ):
        offsets, lengths = zip(*((row.offset, row.length) for row in pieces))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        sequence_lengths.append(sum(lengths))
    assert sorted(sequence_lengths) == reference_best_fit(
        (row[3] for row in expected.elements()), 4096
    )


def test_assembled_sequences_concatenate_piece_token_ids(spark):
    pieces = tokens.token_pieces(
        make_table_with_conflicting_columns(spark, [(1, "a a a a a"), (2, "a")]),
        tokens.get_tokenizer_path(),
        4,
    )
    packed = packing.pack(
        pieces.withColumns(
            dict.fromkeys({"offset", *CONFLICTING_COLUMN_NAMES} - {"piece"}, lit("x"))
        ),
        4,
    )
    token_id = Tokenizer.from_file(tokens.get_tokenizer_path()).token_to_id("a</w>")
    rows = packing.assemble_sequences(packed).orderBy("sequence_id").collect()
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids, row.offsets)
        for row in rows
    ] == [
        ([token_id] * 4, [1], [0]),
        ([token_id, 1, token_id, 1], [1, 2], [0, 2]),
    ]


def test_empty_input_returns_no_pieces(spark, folder_of):
    assert queries.best_fit_packing(spark, folder_of(documents=[])).isEmpty()
