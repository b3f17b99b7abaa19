"""Tokenize batches of texts into dictionary-encoded arrays, so each distinct word is processed only once."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillwise.llm.batches import sizes_to_offsets, from_raw_bytes, to_raw_bytes

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Word ``i`` is ``vocabulary[codes[i]]``; text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.bounds])


@dataclass(frozen=True)
class WordsWithOffsets(Words):
    """Words with start and end byte offsets into the concatenated ``texts``."""

    texts: pa.Array
    starts: np.ndarray
    ends: np.ndarray

    def only(self, mask: np.ndarray) -> WordsWithOffsets:
        """Filter the words by a boolean ``mask``."""
        bounds = sizes_to_offsets(self.sum_by_text(mask))
        return WordsWithOffsets(
            self.vocabulary,
            self.codes[mask],
            bounds,
            self.texts,
            self.starts[mask],
            self.ends[mask],
        )

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges ``first`` through ``last`` to half-open code point spans within their texts."""
        data, text_offsets = to_raw_bytes(self.texts)
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts = text_offsets[np.searchsorted(self.bounds, first, "right") - 1]
        origin, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (text_starts, self.starts[first], self.ends[last])
        )
        return start - origin, end - origin


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordsWithOffsets:
    """Split texts into words on ASCII ``separators``. ``texts`` must not contain nulls."""
    data, text_offsets = to_raw_bytes(texts)
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = from_raw_bytes(
        data[in_word], sizes_to_offsets(ends - starts), pa.large_string()
    ).dictionary_encode()
    return WordsWithOffsets(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        texts,
        starts,
        ends,
    )


def find_words(texts: pa.Array, pattern: re.Pattern) -> Words:
    """Extract the words matching ``pattern``. ``texts`` must not contain nulls."""
    matches = [pattern.findall(text) for text in texts.to_pylist()]
    encoded = pa.array(
        list(chain.from_iterable(matches)), pa.large_string()
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets([len(words) for words in matches]),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    return np.fromiter(
        map(xxh3_64_intdigest, values(strings.cast(pa.large_binary()))),
        np.uint64,
        len(strings),
    )


def values(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column of any type to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)
