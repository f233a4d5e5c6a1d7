"""Executor-side random forest training: bootstrap sampling, histogram aggregation and split selection.

A block is ``(block_no, labels, bins, counts)``, with one row of ``bins`` per cell (rows with the same label and bins).
A slot is the zero-based index of an active node within its tree level. A route holds ``(feature, last_bin,
child_slots)`` for each level so far, indexed by slot. ``child_slots`` has the left and right slots, or -1 for a leaf.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_DRAWS, _FEATURE_DRAWS = 1, 2


def as_block(block_no: int, packed: Iterable[tuple]) -> Iterator[tuple]:
    """Unpack a partition's cells into a single block. An empty partition yields nothing."""
    if rows := list(packed):
        labels, bins, counts, num_cells = zip(*rows)
        bins = np.frombuffer(b"".join(bins), np.uint8).reshape(sum(num_cells), -1)
        yield block_no, np.array(labels, np.uint8).repeat(
            num_cells
        ), bins, np.frombuffer(b"".join(counts), np.int64)


def bootstrap(counts: np.ndarray, seed: int, tree_no: int, block_no: int) -> np.ndarray:
    """Sample a tree's bootstrap weight for each cell. The sum of n Poisson(1) draws is one Poisson(n) draw."""
    return _create_rng(seed, _ROW_DRAWS, tree_no, block_no).poisson(counts)


def candidates(
    features: int, tried: int, seed: int, tree_no: int, route: Sequence[tuple]
) -> np.ndarray:
    """Sample ``tried`` candidate split features for each active node at the end of the route."""
    num_nodes = route[-1][2].max() + 1 if route else 1
    random_keys = _create_rng(seed, _FEATURE_DRAWS, tree_no, len(route)).random(
        (num_nodes, features)
    )
    return np.sort(random_keys.argsort(axis=1)[:, :tried], axis=1)


def tally(
    block: tuple, growing: Mapping[int, tuple], width: int, seed: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's histogram by slot, candidate, label and bin. ``growing`` maps trees to (route, candidates)."""
    block_no, labels, bins, counts = block

    def get_bins(cells: np.ndarray, features: np.ndarray) -> np.ndarray:
        return bins.take(cells * bins.shape[1] + features)

    for tree_no, (route, subsets) in growing.items():
        all_weights = bootstrap(counts, seed, tree_no, block_no)
        cells = all_weights.nonzero()[0]
        slots = np.zeros_like(cells)
        for feature, last_bin, child_slots in route:
            slots = child_slots.take(
                2 * slots
                + (get_bins(cells, feature.take(slots)) > last_bin.take(slots))
            )
            is_active = slots >= 0
            cells, slots = cells[is_active], slots[is_active]
        offsets, weights, size = (
            (2 * slots + labels.take(cells)) * width,
            all_weights.take(cells),
            len(subsets) * 2 * width,
        )
        totals = (
            np.bincount(offsets + get_bins(cells, feature.take(slots)), weights, size)
            for feature in subsets.T
        )
        yield tree_no, np.stack(
            [total.reshape(-1, 2, width) for total in totals], axis=1, dtype=float
        )


def best_splits(histogram: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each slot's best Gini split: the candidate, last left bin, gain, and row counts by side and label.

    The histogram holds integer counts, so the result does not depend on summation order.
    """
    left = histogram.cumsum(axis=-1)
    right = left[..., -1:] - left
    left_totals = left.sum(axis=2)
    right_totals = right.sum(axis=2)
    cross_diff = left[:, :, 1] * right[:, :, 0] - left[:, :, 0] * right[:, :, 1]
    gains = (
        2
        * cross_diff**2
        / np.maximum(left_totals * right_totals * (left_totals + right_totals), 1)
    )
    slots = np.arange(len(gains))
    candidate, last_bin = np.divmod(
        gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[-1]
    )
    child_counts = np.stack(
        [side[slots, candidate, :, last_bin] for side in (left, right)], axis=1
    )
    return candidate, last_bin, gains[slots, candidate, last_bin], child_counts


def get_child_slots(gains: np.ndarray, child_counts: np.ndarray) -> np.ndarray:
    """Assign slots to active children and -1 to leaves. A child is active if its parent split and it is impure."""
    is_active = (gains > 0)[:, None] & (child_counts.min(axis=2) > 0)
    return np.where(is_active, is_active.cumsum().reshape(-1, 2) - 1, -1)


def _create_rng(seed: int, *keys: int) -> np.random.Generator:
    return np.random.default_rng([*keys, seed % 2**64])
