"""Minimisers: sliding-window keys that depend only on the window's content and are often shared by adjacent windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillwise.llm.batches import run_starts, mix64

_POSITION_BITS = np.uint64(20)
_WINDOW_BATCH_SIZE = 32_768
_MAX_RUN_LENGTH = 1_024


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``hits`` exceeds 1 if the anchor may repeat within a run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    hits: np.ndarray


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> AnchorRuns:
    """Assign each window to exactly one run by its anchor, the minimum hash of its ``anchor_bytes``-long substrings."""
    if len(data) < window_bytes:
        return AnchorRuns(*np.empty((5, 0), np.int64))
    change_positions, anchors = [], []
    for batch_start in range(0, len(data) - window_bytes + 1, _WINDOW_BATCH_SIZE):
        hashes = _substring_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_bytes - 1],
            anchor_bytes,
        )
        min_indices = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)
        change_indices = run_starts(min_indices)
        change_positions.append(batch_start + change_indices)
        anchors.append(hashes[min_indices[change_indices]].view(np.int64))
    change_positions = np.concatenate(change_positions)
    anchors = np.concatenate(anchors)

    window_ends = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_positions, offsets, window_ends]))
    boundaries = boundaries[run_starts(boundaries)]
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_indices]
    text_indices = text_indices[in_bounds]
    positions = boundaries[:-1][in_bounds]
    window_counts = np.diff(boundaries)[in_bounds]
    run_anchors = anchors[np.searchsorted(change_positions, positions, "right") - 1]
    starts = positions - offsets[text_indices]

    # Periodic text selects the same anchor in every period; merge those runs to keep the run count low.
    merge_indices = run_starts(text_indices, run_anchors, starts // _MAX_RUN_LENGTH)
    hits = np.diff(merge_indices, append=len(text_indices))
    return AnchorRuns(
        text_indices[merge_indices],
        starts[merge_indices],
        np.add.reduceat(window_counts, merge_indices),
        run_anchors[merge_indices],
        hits,
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64) + np.uint64(1)
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_length += step
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the high bits."""
    packed_minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & (np.uint64(1) << _POSITION_BITS) - np.uint64(1)).view(
        np.int64
    )
