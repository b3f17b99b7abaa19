"""Vectorised anomaly detectors that score each sale in a block of consecutive sales against its recent history.

This module is pickled by value for the executors, so it must not import anything else from the package.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# A sale's history is up to 120 preceding sales from its store within 30 minutes. Reliable scoring needs at least 12.
MAX_HISTORY_SIZE = 120
HISTORY_MINUTES = 30
MIN_HISTORY_SIZE = 12

_PADDING_POINTS = 5
_EPSILON = 1e-8


def tail_counts(block: pd.DataFrame) -> pd.DataFrame:
    """Add ``history_size`` and ``tail``, the number of history values at least as extreme in the smaller tail."""
    block = block.sort_values("position")
    revenue = np.trunc(block["revenue"].to_numpy())
    history_size, upper_tail, lower_tail = np.zeros((3, len(block)), dtype=np.int32)
    for lag, in_history in _iter_lag_masks(block):
        history_size[lag:] += in_history
        upper_tail[lag:] += in_history & (revenue[:-lag] >= revenue[lag:])
        lower_tail[lag:] += in_history & (revenue[:-lag] <= revenue[lag:])
    return block.assign(
        history_size=history_size, tail=np.minimum(upper_tail, lower_tail)
    )


def spectral_scores(block: pd.DataFrame) -> pd.DataFrame:
    """Add ``history_size``, ``score`` and ``p_value`` using the spectral residual method (Ren et al., KDD 2019).

    ``score`` is the relative deviation of the sale's saliency from the mean saliency of the series.
    ``p_value`` is the fraction of the series, including the sale, with equal or greater saliency.
    """
    block = block.sort_values("position")
    revenue = np.trunc(block["revenue"].to_numpy()).clip(-(2.0**63), 2.0**63)
    history_size = np.zeros(len(block), dtype=np.int32)
    for lag, in_history in _iter_lag_masks(block):
        history_size[lag:] += in_history

    score, p_value = np.full((2, len(block)), np.nan)
    for length in np.unique(history_size[history_size >= MIN_HISTORY_SIZE]):
        indices = np.flatnonzero(history_size == length)
        saliency = _compute_saliency(revenue[indices[:, None] + np.arange(-length, 1)])
        current_saliency = saliency[:, -1]
        mean_saliency = saliency.mean(axis=1)
        score[indices] = (current_saliency - mean_saliency) / np.maximum(
            mean_saliency, _EPSILON
        )
        p_value[indices] = (saliency >= current_saliency[:, None] - _EPSILON).mean(
            axis=1
        )
    return block.assign(history_size=history_size, score=score, p_value=p_value)


def _iter_lag_masks(block: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each lag with a mask of the sales whose history includes the row at that lag."""
    store_codes = pd.factorize(block["store_id"])[0]
    micros = block["micros"].to_numpy()
    for lag in range(1, MAX_HISTORY_SIZE + 1):
        in_history = (store_codes[lag:] == store_codes[:-lag]) & (
            micros[lag:] - micros[:-lag] <= HISTORY_MINUTES * 60e6
        )
        if not in_history.any():
            return
        yield lag, in_history


def _compute_saliency(series: np.ndarray) -> np.ndarray:
    """Compute each row's saliency map by removing the smoothed component of its log-amplitude spectrum.

    Rows are padded with their median to reduce edge effects. Consecutive sales have no trend that could
    be extrapolated instead.
    """
    centred = series - np.median(series, axis=1, keepdims=True)
    spectrum = np.fft.fft(centred, n=series.shape[1] + _PADDING_POINTS)
    log_amplitude = np.log(np.maximum(np.abs(spectrum), 1.0))
    smoothed = sum(np.roll(log_amplitude, shift, axis=1) for shift in (-1, 0, 1)) / 3
    return np.abs(np.fft.ifft(spectrum * np.exp(-smoothed)))[:, : series.shape[1]]
