"""Executor-side routines for histogram-based tree training and prediction.

A *bin* is a feature value's index among that feature's split points. A tree node is a *box*: an inclusive bin range
for every feature. A *block* stores each row's residual and weight per tree in training, plus the rows' bins in
*bundles*: features with low joint cardinality, such as the hour and its sine, share one code and are aggregated
together. A *layout* maps codes back to bins. It is stored on the first block of a group and applies to the whole group.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice, pairwise
from operator import iand
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

Block = Layout = Finder = SimpleNamespace
Codes = Sequence[np.ndarray]

MAX_BINS = 256
_BLOCKS_PER_LAYOUT = 32
_BOX_BATCH_SIZE = 64
_MAX_PREDICTION_CODES = 4096
_ROWS_IN_CACHE, _ROWS_TO_SUGGEST = 26_000, 16_384
_MAX_TRACKED_OBJECTS = 20_000


def matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one column per list. Nulls become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).T


def bin_batch(
    batch: pa.RecordBatch, split_points: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Bin a batch's ``inputs`` and return them with its ``targets``."""
    inputs = matrix(batch["inputs"])
    if not np.isfinite(inputs).all():
        raise ValueError("Trees cannot learn from inputs that are NaN or infinite.")
    return _bin_features(inputs, split_points), matrix(batch["targets"]).copy()


def build_bundled_blocks(
    chunks: Iterable[tuple[int, np.ndarray, np.ndarray]], max_codes: int
) -> Iterator[Block]:
    """Split (ID, bins, targets) chunks into blocks, with at most ``max_codes`` codes per feature bundle.

    Blocks are small enough to stay in the CPU cache while they are copied and aggregated.
    """
    _prepare_worker()
    chunks = iter(chunks)
    while group := list(islice(chunks, _BLOCKS_PER_LAYOUT)):
        (layout, codes), blocks = (
            _bundle_features(np.hstack([bins for _, bins, _ in group]), max_codes),
            [],
        )
        for chunk_id, bins, targets in group:
            chunk_codes, codes = zip(
                *(np.split(code, [bins.shape[1]]) for code in codes)
            )
            blocks += [
                _build_block(chunk_id, chunk_codes, targets, part)
                for part in _split_row_range(bins.shape[1])
            ]
        blocks[0].layout, layout.blocks = layout, len(blocks)
        yield from blocks


def apply_boosting_steps(
    blocks: Iterable[Block],
    steps: Sequence[tuple[int, np.ndarray, np.ndarray]],
    fraction: float,
    seed: Sequence[int],
) -> Iterator[Block]:
    """Update residuals with ``steps`` (model, leaf boxes, leaf values) and subsample rows for the next trees."""
    _prepare_worker()
    for layout, group in _group_by_layout(blocks):
        trees_by_model = {}
        for model, boxes, values in steps:
            trees_by_model.setdefault(model, []).append(
                _build_leaf_finders(layout, boxes, values)
            )
        for block in group:
            residuals = list(block.residuals)
            indices = [code.astype(np.intp) for code in block.codes]
            for model, trees in trees_by_model.items():
                residuals[model] = _update_residuals(trees, indices, residuals[model])
            sample_mask = _draw_sample_mask(
                [*seed, block.number], block.start, len(block.codes[0]), fraction
            )
            yield Block(
                **{
                    **vars(block),
                    "residuals": residuals,
                    "drawn": block.known & np.packbits(sample_mask),
                }
            )


def bootstrap_blocks(
    blocks: Iterable[Block], seeds: Sequence[Sequence[int]]
) -> Iterator[Block]:
    """Sample rows with replacement (Poisson bootstrap), once per seed."""
    for block in blocks:
        if not block.start:
            rngs = [np.random.default_rng([*seed, block.number]) for seed in seeds]
        sample_counts = [rng.poisson(size=len(block.codes[0])) for rng in rngs]
        yield Block(**vars(block), times_drawn=np.array(sample_counts, np.uint8))


def compute_histograms(
    blocks: Iterable[Block], boxes: Sequence[np.ndarray], offsets: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Compute histograms for each tree's disjoint ``boxes``. ``offsets`` marks where each feature's bins start.

    Totals are complex numbers, so one addition accumulates both the residual (real) and the weight (imaginary).
    Box lookups are batched across all trees.
    """
    _prepare_worker()
    sizes = [len(tree_boxes) for tree_boxes in boxes]
    all_boxes = np.array([box for tree_boxes in boxes for box in tree_boxes])
    tree_ids = np.arange(len(boxes)).repeat(sizes)
    histograms = np.zeros((len(all_boxes), offsets[-1]), complex)
    for layout, group in _group_by_layout(blocks):
        finders = _build_finders(layout, all_boxes)
        masks = [
            _build_tree_masks(finder, tree_ids[finder.boxes]) for finder in finders
        ]
        sums = np.zeros((len(all_boxes), layout.firsts[-1]), complex)
        for block in group:
            weights = _get_sample_weights(block)
            for finder, tree_masks in zip(finders, masks):
                if finder.words:
                    _accumulate_rows_in_boxes(
                        sums[finder.boxes],
                        layout.firsts,
                        block,
                        weights,
                        finder,
                        tree_masks,
                    )
                else:
                    _accumulate_all_rows(
                        sums[finder.boxes],
                        layout.firsts,
                        block,
                        weights,
                        list(tree_masks),
                    )
        bin_indices = offsets[layout.bins // MAX_BINS] + layout.bins % MAX_BINS
        for bin_sums, code_sums in zip(histograms, sums):
            bin_sums[bin_indices] += np.add.reduceat(
                _at(code_sums, layout.codes_by_bin), layout.bin_starts
            )
    yield [histograms[start:end] for start, end in pairwise(np.cumsum([0, *sizes]))]


def predicted(
    inputs: np.ndarray,
    split_points: Sequence[np.ndarray],
    trees: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Sum each row's leaf values over ``trees``, given as (leaf boxes, leaf values). ``inputs`` is features x rows."""
    layout, codes = _bundle_features(
        _bin_features(inputs, split_points), _MAX_PREDICTION_CODES
    )
    sums, trees = np.zeros(inputs.shape[1]), [
        _build_leaf_finders(layout, *tree) for tree in trees
    ]
    for part in _split_row_range(len(sums)):
        indices = [code[part].astype(np.intp) for code in codes]
        for leaf_finders in trees:
            sums[part] += _get_leaf_values(leaf_finders, indices)
    return sums


def _bin_features(inputs: np.ndarray, split_points: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(list(map(np.searchsorted, split_points, inputs)), np.uint8)


def _bundle_features(bins: np.ndarray, max_codes: int) -> tuple[Layout, np.ndarray]:
    """Losslessly bundle ``bins`` (features x rows). A bundle maps each code to a bin for each of its features.

    Candidate bundles are ranked on a sample of rows. The final cardinality check and the codes use all rows.
    """
    codes = []
    bundles = []
    sample = slice(None, None, bins.shape[1] // _ROWS_TO_SUGGEST + 1)
    for feature in np.argsort(-bins.max(axis=1).astype(int), kind="stable").tolist():
        row_bins, n_bins = bins[feature], int(bins[feature].max()) + 1
        sizes = [
            np.count_nonzero(
                np.bincount(code[sample].astype(np.intp) * n_bins + row_bins[sample])
            )
            for code in codes
        ]
        candidates = [i for i, size in enumerate(sizes) if size <= max_codes]
        for i in sorted(
            candidates,
            key=lambda i: sizes[i] / np.count_nonzero(np.bincount(codes[i][sample])),
        ):
            joint_codes = codes[i].astype(np.intp) * n_bins + row_bins
            is_present = np.bincount(joint_codes) > 0
            if is_present.sum() <= max_codes:
                old_codes, new_bins = np.divmod(np.flatnonzero(is_present), n_bins)
                codes[i] = _at((is_present.cumsum() - 1).astype(np.uint16), joint_codes)
                bundles[i] = {
                    other: code_to_bin[old_codes]
                    for other, code_to_bin in bundles[i].items()
                }
                bundles[i][feature] = new_bins.astype(np.uint8)
                break
        else:
            codes.append(row_bins)
            bundles.append({feature: np.arange(n_bins, dtype=np.uint8)})
    offsets = np.cumsum([0, *(int(code.max()) + 1 for code in codes)]).tolist()
    return _build_layout(bundles, offsets), [
        code.astype(np.min_scalar_type(code.max())) for code in codes
    ]


def _build_layout(
    bundles: Sequence[dict[int, np.ndarray]], firsts: Sequence[int]
) -> Layout:
    """Build the layout used to reduce per-code totals to per-bin totals. ``firsts`` holds each bundle's code offset.

    The layout stores the distinct bins, all codes sorted by bin, and each bin's start offset in that order.
    """
    members = [
        (offset, *member)
        for offset, bundle in zip(firsts, bundles)
        for member in bundle.items()
    ]
    bins = np.concatenate(
        [
            feature * MAX_BINS + code_to_bin.astype(np.int32)
            for _, feature, code_to_bin in members
        ]
    )
    codes = np.concatenate(
        [
            offset + np.arange(len(code_to_bin), dtype=np.int32)
            for offset, _, code_to_bin in members
        ]
    )
    order = np.argsort(bins, kind="stable")
    unique_bins, bin_starts = np.unique(bins[order], return_index=True)
    return Layout(
        bundles=bundles,
        firsts=firsts,
        bins=unique_bins,
        codes_by_bin=codes[order],
        bin_starts=bin_starts,
    )


def _build_block(number: int, codes: Codes, targets: np.ndarray, part: slice) -> Block:
    """Build a block from the row slice ``part`` of the chunk with ID ``number``."""
    codes, targets = [code[part] for code in codes], np.ascontiguousarray(
        targets[:, part]
    )
    residuals = np.nan_to_num(targets)
    has_target = np.packbits(~np.isnan(targets), 1)
    return Block(
        number=number,
        start=part.start,
        layout=None,
        codes=codes,
        residuals=residuals,
        known=has_target,
    )


def _group_by_layout(blocks: Iterable[Block]) -> Iterator[tuple[Layout, list[Block]]]:
    """Yield each layout with the blocks that use it.

    A task's end-of-input signal can arrive well after its last block, so each group is read eagerly and
    processed without waiting for it.
    """
    blocks = iter(blocks)
    for first_block in blocks:
        yield first_block.layout, [
            first_block,
            *islice(blocks, first_block.layout.blocks - 1),
        ]


def _draw_sample_mask(
    seed: Sequence[int], start: int, n_rows: int, fraction: float
) -> np.ndarray:
    """Return a mask over ``n_rows`` rows from ``start``, true where a 24-bit uniform draw is below ``fraction``."""
    skip, offset = divmod(start, 2)
    draws = (
        np.random.PCG64(seed)
        .advance(skip)
        .random_raw(n_rows // 2 + 1)
        .astype("<u8", copy=False)
        .view("<u4")
    )
    return (
        draws[offset : offset + n_rows]
        < math.ceil(float(np.float32(fraction)) * 2**24) << 8
    )


def _get_sample_weights(block: Block) -> np.ndarray:
    """Return per-tree row weights: bootstrap counts, or a boolean mask when sampling without replacement."""
    if hasattr(block, "times_drawn"):
        return block.times_drawn
    return np.unpackbits(block.drawn, 1, len(block.codes[0])).view(bool)


def _update_residuals(
    trees: Sequence[list[tuple[Finder, np.ndarray]]],
    places: Codes,
    residuals: np.ndarray,
) -> np.ndarray:
    """Return the residuals after subtracting each tree's predictions."""
    for leaf_finders in trees:
        # Use float32 because residuals are read on every pass. Targets and all sums keep double precision.
        residuals = (residuals - _get_leaf_values(leaf_finders, places)).astype(
            np.float32
        )
    return residuals


def _build_leaf_finders(
    layout: Layout, boxes: np.ndarray, values: np.ndarray
) -> list[tuple[Finder, np.ndarray]]:
    """Build a tree's (finder, leaf values) pairs. Values are indexed by bit, with a trailing 0 for unmatched rows."""
    return [
        (finder, np.append(values[finder.boxes], 0.0))
        for finder in _build_finders(layout, boxes)
    ]


def _get_leaf_values(
    leaf_finders: Sequence[tuple[Finder, np.ndarray]], codes: Codes
) -> np.ndarray:
    """Return the leaf value for each row."""
    partials = (
        values.take(_get_bit_index(_box_bits(finder, codes)), mode="clip")
        for finder, values in leaf_finders
    )
    return reduce(np.add, partials)


def _accumulate_all_rows(
    sums: np.ndarray,
    firsts: Sequence[int],
    block: Block,
    weights: np.ndarray,
    trees: Sequence[int],
) -> None:
    """Add the whole block to each tree's row of ``sums``. Consecutive trees with identical weights reuse the counts."""
    tree_weights = []
    for prev_tree, tree in pairwise([None, *trees]):
        same_weights = tree_weights and np.array_equal(
            weights[prev_tree], weights[tree]
        )
        tree_weights.append(
            tree_weights[-1] if same_weights else weights[tree].astype(float)
        )
    weighted_residuals = [
        block.residuals[tree % len(block.residuals)] * w
        for tree, w in zip(trees, tree_weights)
    ]
    for (start, end), code in zip(pairwise(firsts), block.codes):
        indices = code.astype(np.intp)
        cached_weights = None
        for histogram, row_weights, row_residuals in zip(
            sums[:, start:end], tree_weights, weighted_residuals
        ):
            if row_weights is not cached_weights:
                counts = np.bincount(indices, row_weights, end - start)
                cached_weights = row_weights
            histogram.real += np.bincount(indices, row_residuals, end - start)
            histogram.imag += counts


def _accumulate_rows_in_boxes(
    sums: np.ndarray,
    firsts: Sequence[int],
    block: Block,
    weights: np.ndarray,
    finder: Finder,
    masks: dict[int, int],
) -> None:
    """Add each sampled row that falls in one of a tree's boxes to that box's histogram in ``sums``, once per bundle."""
    flat_sums = sums.reshape(-1)
    box_bits = _box_bits(finder, block.codes)
    for tree, mask in masks.items():
        bits = box_bits & mask
        [rows] = ((bits != 0) & weights[tree].astype(bool, copy=False)).nonzero()
        box_offsets = _get_bit_index(_at(bits, rows)) * finder.stride
        updates = np.empty(len(rows), complex)
        updates.real, updates.imag = (
            _at(block.residuals[tree % len(block.residuals)], rows),
            1.0,
        )
        if weights.dtype != bool:
            updates *= _at(weights[tree], rows)
        for offset, code in zip(firsts, block.codes):
            np.add.at(
                flat_sums[offset:],
                (_at(code, rows) + box_offsets).astype(np.intp),
                updates,
            )


def _build_finders(layout: Layout, boxes: np.ndarray) -> list[Finder]:
    """Build a finder per batch of ``boxes``: lookup tables from each bundle's codes to bitmasks of matching boxes.

    Bundles whose codes all match every box are omitted.
    """
    finders, n_codes = [], layout.firsts[-1]
    for start in range(0, len(boxes), _BOX_BATCH_SIZE):
        batch = slice(start, start + _BOX_BATCH_SIZE)
        n_boxes, _, n_features = boxes[batch].shape
        bits = np.array(
            [1 << bit for bit in range(n_boxes)], np.min_scalar_type((1 << n_boxes) - 1)
        )
        # For each feature, a prefix XOR sets a box's bit at its first bin and clears it after its last.
        edges = boxes[batch] + np.array([[0], [1]]) + np.arange(n_features) * MAX_BINS
        toggles = np.zeros(n_features * MAX_BINS + 1, bits.dtype)
        np.bitwise_xor.at(toggles, edges.ravel(), bits.repeat(2 * n_features))
        bin_masks = np.bitwise_xor.accumulate(toggles[:-1]).reshape(
            n_features, MAX_BINS
        )
        full_mask = np.bitwise_or.reduce(bits)
        bundle_masks = {}
        for i, bundle in enumerate(layout.bundles):
            code_masks = reduce(
                np.bitwise_and,
                (_at(bin_masks[feature], bins) for feature, bins in bundle.items()),
            )
            if (code_masks != full_mask).any():
                bundle_masks[i] = code_masks
        stride = np.min_scalar_type(n_boxes * n_codes).type(n_codes)
        finders.append(
            Finder(
                boxes=batch,
                bits=bits,
                every_box=full_mask,
                words=bundle_masks,
                stride=stride,
            )
        )
    return finders


def _build_tree_masks(finder: Finder, tree_ids: np.ndarray) -> dict[int, int]:
    """Map each tree that has boxes in the finder to a bitmask of those boxes."""
    return {
        tree: np.bitwise_or.reduce(finder.bits[tree_ids == tree])
        for tree in dict.fromkeys(tree_ids.tolist())
    }


def _box_bits(finder: Finder, codes: Codes) -> np.ndarray:
    """Return a bitmask per row of the boxes that contain it."""
    if not finder.words:
        return np.full(len(codes[0]), finder.every_box)
    return reduce(
        iand,
        (
            _lookup_bitmasks(code_masks, codes[i])
            for i, code_masks in finder.words.items()
        ),
    )


def _split_row_range(n_rows: int) -> list[slice]:
    """Split ``n_rows`` rows into slices whose intermediate results fit in the CPU cache."""
    return [
        slice(start, start + _ROWS_IN_CACHE)
        for start in range(0, n_rows, _ROWS_IN_CACHE)
    ]


def _lookup_bitmasks(words: np.ndarray, codes: np.ndarray) -> np.ndarray:
    if words.itemsize > 1 or codes.itemsize > 1:
        return _at(words, codes)
    return np.frombuffer(
        bytearray(codes).translate(words.tobytes().ljust(MAX_BINS)), np.uint8
    )


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Index the last axis without NumPy's slower bounds-checked loop. The indices in ``places`` must be valid."""
    return values.take(places, axis=-1, mode="wrap")


def _get_bit_index(bits: np.ndarray) -> np.ndarray:
    """Return the index of each bitmask's single set bit, or the bit width if none is set."""
    return np.bitwise_count(bits - 1)


def _prepare_worker() -> None:
    """Reduce per-task allocation and GC overhead in a Python worker that runs thousands of short tasks."""
    # Freeing one large array makes glibc reuse memory for smaller ones instead of calling mmap each time.
    np.empty(30 << 20, np.uint8)
    # GC runs after every task, and traversing the imported modules takes longer than a small pass over the data.
    if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()
