"""Per-shard suffix arrays using the DC3 difference cover algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three symbols or ranks are compared as one 63-bit integer.
_FIELD_BITS = 21
MAX_SYMBOLS = 2**_FIELD_BITS - 1

_COMPARISON_CHUNK_BYTES = 40


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes. Symbols must be integers from 1 to ``MAX_SYMBOLS``."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A shard may hold at most {MAX_SYMBOLS} symbols.")
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    return _merge_nonsample_suffixes(text, size, _sort_sample_suffixes(text, size))


def shares_prefix_with_neighbour(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes that share their first ``length`` bytes with an adjacent suffix.

    The suffixes must be sorted and at least ``length`` bytes long.
    """
    match_indices = np.arange(len(suffixes) - 1)
    for offset in range(0, length, _COMPARISON_CHUNK_BYTES):
        width = min(_COMPARISON_CHUNK_BYTES, length - offset)
        chunks = sliding_window_view(data[offset:], width).view(f"S{width}")[:, 0]
        match_indices = match_indices[
            chunks[suffixes[match_indices]] == chunks[suffixes[match_indices + 1]]
        ]
    shares_prefix = np.zeros(len(suffixes), bool)
    shares_prefix[match_indices] = shares_prefix[match_indices + 1] = True
    return shares_prefix


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at offsets 1 and 2 mod 3 by leading triple, recursing on the triple ranks to break ties."""
    # Where needed, a padding triple separates the ranks at offsets 1 mod 3 from those at 2 mod 3.
    sample = np.concatenate(
        [np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)]
    )
    triples = _pack_fields(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(sample):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    return sample[sample < size]


def _merge_nonsample_suffixes(
    text: np.ndarray, size: int, sample: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at offsets 0 mod 3 and merge them with the sorted sample.

    Any two suffixes both reach sampled offsets after a shift of at most two, where their ranks can be compared.
    """
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def build_pair_keys(starts: np.ndarray) -> np.ndarray:
        return _pack_fields(text[starts], rank[starts + 1])

    def build_triple_keys(starts: np.ndarray) -> np.ndarray:
        return _pack_fields(text[starts], text[starts + 1], rank[starts + 2])

    nonsample = 3 * np.argsort(build_pair_keys(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    positions = (
        np.arange(len(nonsample))
        + np.searchsorted(build_pair_keys(sample[is_mod1]), build_pair_keys(nonsample))
        + np.searchsorted(
            build_triple_keys(sample[~is_mod1]), build_triple_keys(nonsample)
        )
    )
    merged = np.full(size, -1)
    merged[positions] = nonsample
    merged[merged < 0] = sample
    return merged


def _pack_fields(*fields: np.ndarray) -> np.ndarray:
    packed = fields[0]
    for field in fields[1:]:
        packed = packed << _FIELD_BITS | field
    return packed
