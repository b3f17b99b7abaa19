"""Check that training and scoring optimisations for large tables take effect without changing results."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tests.rows import table
from tests.test_ensembles import reference_histograms
from tillwise.ml import histograms
from tillwise.ml.model_store import ModelBundle

WIDTHS, ROWS = [200, 150, 20, 20], 5000
FEATURE_OFFSETS = np.cumsum([0, *WIDTHS])


@pytest.fixture(scope="module")
def piece() -> tuple[int, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return (
        3,
        np.array([rng.integers(width, size=ROWS) for width in WIDTHS], np.uint8),
        rng.normal(size=(2, ROWS)),
    )


@pytest.fixture
def blocks(piece, monkeypatch) -> list[histograms.Block]:
    monkeypatch.setattr(histograms, "_ROWS_IN_CACHE", 1001)
    return list(histograms.build_bundled_blocks([piece], 4096))


def test_row_sampling_is_independent_of_block_size(blocks):
    assert [len(block.codes[0]) for block in blocks] == [1001] * 4 + [996]
    boosted = histograms.apply_boosting_steps(blocks, [], 0.8, [7, 1])
    sample_mask = np.hstack(
        [np.unpackbits(block.drawn[0], count=len(block.codes[0])) for block in boosted]
    )
    assert np.array_equal(
        sample_mask, np.random.default_rng([7, 1, 3]).random(ROWS, np.float32) < 0.8
    )
    bootstrap_counts = np.hstack(
        [
            block.times_drawn[0]
            for block in histograms.bootstrap_blocks(blocks, [(7, 1)])
        ]
    )
    assert np.array_equal(
        bootstrap_counts, np.random.default_rng([7, 1, 3]).poisson(size=ROWS)
    )


def test_models_share_one_lookup_per_block(piece, blocks, monkeypatch):
    (_, bins, targets), sampled_blocks = piece, list(
        histograms.apply_boosting_steps(blocks, [], 1.0, [0])
    )
    lookups = []
    original_box_bits = histograms._box_bits
    monkeypatch.setattr(
        histograms,
        "_box_bits",
        lambda *args: lookups.append(1) or original_box_bits(*args),
    )
    boxes = [
        np.array(
            [
                [[lower, 0, 5, 0], [lower + 9, upper, 255, 255]]
                for lower in range(0, 160, 10)
            ],
            np.uint8,
        )
        for upper in (99, 40)
    ]
    [actual] = histograms.compute_histograms(sampled_blocks, boxes, FEATURE_OFFSETS)
    assert len(lookups) == len(blocks)
    for model_histograms, target, model_boxes in zip(
        actual, targets, boxes, strict=True
    ):
        assert np.allclose(
            model_histograms,
            reference_histograms(bins, target, model_boxes),
            rtol=0,
            atol=1e-9,
        )


def test_histograms_are_computed_before_waiting_for_end_of_input(blocks, monkeypatch):
    sampled_blocks = list(histograms.apply_boosting_steps(blocks, [], 1.0, [0]))
    events = []
    original_at = histograms._at
    monkeypatch.setattr(
        histograms, "_at", lambda *args: events.append("work") or original_at(*args)
    )

    def iter_blocks():
        for block in sampled_blocks:
            events.append("block")
            yield block
        events.append("end")

    list(
        histograms.compute_histograms(
            iter_blocks(),
            [np.array([[[0, 0, 0, 0], [99, 255, 255, 255]]], np.uint8)],
            FEATURE_OFFSETS,
        )
    )
    assert "work" in events and events == sorted(
        events, key=["block", "work", "end"].index
    )
