"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

from tillwise.llm.batches import sizes_to_offsets, expand_group_indices


def decode_labels(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best label path for each of the concatenated sequences, given ``scores[label, item]``.

    Maximises each sequence's total score minus ``switch_penalty`` per label change. Ties prefer the next item's
    label, then the lowest label. Each time step is vectorized across sequences, ordered longest first.
    """
    sequence_indices, time_steps = expand_group_indices(lengths)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = np.bincount(time_steps)
    packed_indices = (
        sizes_to_offsets(batch_sizes)[time_steps] + length_ranks[sequence_indices]
    )
    step_ranges = list(
        zip(sizes_to_offsets(batch_sizes).tolist(), batch_sizes.tolist())
    )

    # Forward pass: compute the best path score ending in each label, normalized by subtracting the column maximum.
    path_scores = np.empty(scores.shape, scores.dtype)
    path_scores[:, packed_indices] = scores
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, batch_size in step_ranges:
        step_scores = path_scores[:, start : start + batch_size]
        step_scores += np.maximum(prev_scores[:, :batch_size], -switch_penalty)
        step_scores -= step_scores.max(axis=0)
        prev_scores = step_scores

    # Backtrack: keep the next item's label unless the best label beats it by more than the penalty.
    labels = path_scores.argmax(axis=0)
    keep_label = path_scores >= -switch_penalty
    column_indices = np.arange(len(packed_indices))
    next_labels = labels[:0]
    for start, batch_size in reversed(step_ranges):
        active_slice = slice(start, start + len(next_labels))
        np.copyto(
            labels[active_slice],
            next_labels,
            where=keep_label[next_labels, column_indices[active_slice]],
        )
        next_labels = labels[start : start + batch_size]
    return labels[packed_indices]
