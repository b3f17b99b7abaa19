"""Bit-sliced Hamming distance search that compares 64 fingerprints per bitwise operation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillwise.llm.batches import expand_group_indices, chunk_by_weight

LANES = 64

_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 16_384


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words. Inverse of ``unpack_bits``."""
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``i`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 k + i``."""
    blocks = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).reshape(
        -1, LANES, LANES
    )
    return pack_bits(blocks.transpose(2, 0, 1)).reshape(LANES, -1)


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs ``i < j < ends[i]`` with Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    rows = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    first_blocks = (rows + 1) // LANES
    block_counts = (ends[rows] - 1) // LANES - first_blocks + 1
    for start, end in chunk_by_weight(block_counts, _COMPARISON_BATCH_SIZE):
        row_offsets, block_offsets = expand_group_indices(block_counts[start:end])
        row = rows[start + row_offsets]
        block = first_blocks[start + row_offsets] + block_offsets
        lane_masks = _lane_mask_below(ends[row] - block * LANES) & ~_lane_mask_below(
            row + 1 - block * LANES
        )
        matched_indices, lane_masks = _filter_lanes_within_radius(
            planes, fingerprints[row], block, lane_masks, radius
        )
        hit, lane = np.nonzero(unpack_bits(lane_masks))
        yield row[matched_indices][hit], block[matched_indices][hit] * LANES + lane


def _lane_mask_below(limits: np.ndarray) -> np.ndarray:
    return np.where(
        limits > 0,
        _ALL_LANES_MASK >> (LANES - limits.clip(1, LANES)).astype(np.uint64),
        np.uint64(0),
    )


def _filter_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's ``active_lanes`` and return the matching query indices and lane masks.

    Each lane has a bit-sliced counter in ``counters``, initialised to overflow exactly when the distance
    exceeds the radius. Planes are added two at a time with a carry-save adder, and a block is pruned once
    all of its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES_MASK * np.uint64(initial_count >> digit & 1))
        for digit in range(counter_bits)
    ]
    active_indices = np.arange(len(queries))
    for bit in range(0, LANES, 2):
        low_diff, high_diff = (
            planes[b][blocks]
            ^ (queries >> np.uint64(b) & np.uint64(1)) * _ALL_LANES_MASK
            for b in (bit, bit + 1)
        )
        partial_sum = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active_lanes = active_lanes & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(active_lanes)
            active_indices, queries, blocks, active_lanes, *counters = (
                x[remaining]
                for x in (active_indices, queries, blocks, active_lanes, *counters)
            )
            if not len(remaining):
                break
    return active_indices, active_lanes
