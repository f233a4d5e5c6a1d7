"""Executor-side gradient boosting: feature binning, histogram aggregation and margin updates.

A cell aggregates all rows with the same label and bins, since no tree can distinguish them. A block is
``(label, bins, counts, margins)``, with one byte per feature and cell in ``bins``. ``splits`` maps a node id to
``(feature, bin)``, parents first. Cells at or below that bin go from node n to 2n, and the rest to 2n + 1.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 256
BINNED_SCHEMA = "label int, bins binary"
PACKED_SCHEMA = "label int, bins binary, counts binary, cells int"

# Sized so that a block's node masks fit in the CPU cache.
_BLOCK_CELLS = 60_000
_MAX_UNFROZEN_OBJECTS = 10_000


def binned(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Convert batches of ``is_fraud`` and ``point`` to labels and binned features."""
    for batch in batches:
        points = batch["point"].flatten().to_numpy().reshape(-1, len(edges))
        bins = np.column_stack(
            [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, points.T)]
        )
        keys = pa.Array.from_buffers(
            pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins.tobytes())]
        )
        yield pa.record_batch(
            {
                "label": batch["is_fraud"].cast(pa.int32()),
                "bins": keys.cast(pa.binary()),
            }
        )


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of ``label``, ``bins`` and ``count`` into one binary row per label."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        counts = batch["count"].to_numpy()
        bins = np.frombuffer(
            b"".join(batch["bins"].to_numpy(zero_copy_only=False)), np.uint8
        ).reshape(len(batch), -1)
        for label in np.unique(labels):
            mask = labels == label
            row = (
                label,
                bins[mask].tobytes(),
                counts[mask].tobytes(),
                mask.sum(dtype=np.int32),
            )
            yield pa.record_batch(
                [[value] for value in row], ["label", "bins", "counts", "cells"]
            )


def unpack_blocks(packed: Iterable[tuple]) -> Iterator[tuple]:
    """Deserialize packed cells into blocks with margins initialized to 0."""

    def build_block(label: int, bins: bytes, counts: bytes, num_cells: int) -> tuple:
        by_feature = np.frombuffer(bins, np.uint8).reshape(num_cells, -1).T.copy()
        weights = np.frombuffer(counts, np.int64)
        return (
            label,
            by_feature,
            weights.astype(np.min_scalar_type(weights.max())),
            np.zeros(num_cells),
        )

    buffers = {}
    for label, *parts in packed:
        buffers[label] = [
            old + new for old, new in zip(buffers.get(label, (b"", b"", 0)), parts)
        ]
        if buffers[label][-1] >= _BLOCK_CELLS:
            yield build_block(label, *buffers.pop(label))
    for label, parts in buffers.items():
        yield build_block(label, *parts)


def bundles(widths: Sequence[int], max_joint_bins: int) -> list[list[int]]:
    """Group features, fewest bins first within a group. Multi-feature groups have at most ``max_joint_bins`` bins."""
    groups = []
    for feature in sorted(range(len(widths)), key=lambda feature: -widths[feature]):
        for group in groups:
            if (
                widths[feature] * math.prod(widths[other] for other in group)
                <= max_joint_bins
            ):
                group.insert(0, feature)
                break
        else:
            groups.append([feature])
    return groups


def tally(
    blocks: Iterable[tuple],
    splits: Mapping,
    nodes: Sequence[int],
    widths: Sequence[int],
    room: int,
    is_first: bool,
) -> Iterator[np.ndarray]:
    """Aggregate row counts and residual sums by node, feature, label and bin. The first tree fits the labels.

    Features are bundled into one pass over the cells as long as their joint histograms across all nodes fit in
    ``room`` bins. Counts and sums are accumulated together as the real and imaginary parts of a complex number.
    """
    _freeze_imports()
    groups = bundles(widths, room // len(nodes))
    joint_hists = [
        np.zeros((2, len(nodes), *(widths[feature] for feature in group)), complex)
        for group in groups
    ]
    node_slots = np.arange(
        len(nodes), dtype=np.min_scalar_type(max(hist[0].size for hist in joint_hists))
    )
    for label, bins, counts, margins in blocks:
        sizes = len(counts)
        if splits:
            cells_by_node = _get_node_indices(bins, splits, nodes)
            cells = np.concatenate(cells_by_node)
            sizes = list(map(len, cells_by_node))
            bins = bins.take(cells, axis=1)
            counts = counts.take(cells)
            margins = margins.take(cells)
        sign = 2.0 * label - 1
        slots = node_slots.repeat(sizes)
        values = counts.astype(complex)
        values.imag = counts * (
            sign if is_first else 4 * sign / (1 + np.exp(2 * sign * margins))
        )
        for group, hist in zip(groups, joint_hists):
            flat_indices = slots
            for feature in group:
                flat_indices = flat_indices * widths[feature] + bins[feature]
            np.add.at(hist[label].reshape(-1), flat_indices.astype(np.intp), values)
    totals = np.zeros((len(nodes), len(widths), 2, max(widths)), complex)
    for group, hist in zip(groups, joint_hists):
        for feature in group:
            hist = hist.reshape(2, len(nodes), widths[feature], -1)
            totals[:, feature, :, : widths[feature]] = hist.sum(axis=3).swapaxes(0, 1)
            hist = hist.sum(axis=2)
    yield np.stack([totals.real, totals.imag], axis=1)


def add_tree_margins(
    block: tuple, splits: Mapping, leaves: Mapping[int, float]
) -> tuple:
    """Return the block with each cell's leaf value added to its margin."""
    label, bins, counts, margins = block
    deltas = np.empty(len(margins))
    for cells, value in zip(_get_node_indices(bins, splits, leaves), leaves.values()):
        deltas[cells] = value
    return label, bins, counts, margins + deltas


def blocks_by_fit(packed: Iterable[tuple]) -> Iterator[tuple]:
    """Yield ``(fit_id, block)`` pairs. The packed rows must start with their fit id and be sorted by it."""
    for fit_id, rows in groupby(packed, itemgetter(0)):
        yield from ((fit_id, block) for block in unpack_blocks(row[1:] for row in rows))


def tally_by_fit(
    blocks: Iterable[tuple], tallies: Mapping[int, Callable]
) -> Iterator[dict]:
    """Apply each fit's histogram function to its blocks and yield the results keyed by fit id."""
    groups = groupby(blocks, itemgetter(0))
    yield {
        fit_id: next(tallies[fit_id](block for _, block in group))
        for fit_id, group in groups
        if fit_id in tallies
    }


def add_by_fit(some: Mapping, others: Mapping) -> dict:
    return {
        fit_id: some.get(fit_id, 0) + others.get(fit_id, 0)
        for fit_id in some.keys() | others.keys()
    }


def with_own_tree(numbered: tuple, trees: Mapping[int, tuple]) -> tuple:
    fit_id, block = numbered
    splits, _, leaves = trees[fit_id]
    return fit_id, add_tree_margins(block, splits, leaves)


def _get_node_indices(
    bins: np.ndarray, splits: Mapping, nodes: Iterable[int]
) -> list[np.ndarray]:
    masks = {1: np.ones(bins.shape[1], bool)}
    for node, (feature, last_bin) in splits.items():
        left = bins[feature] <= last_bin
        right = masks.pop(node)
        left &= right
        right ^= left
        masks[2 * node], masks[2 * node + 1] = left, right
    return [masks[node].nonzero()[0] for node in nodes]


def _freeze_imports() -> None:
    """Exclude imports from the GC run after each task, as scanning them takes longer than building a histogram."""
    if len(gc.get_objects()) > _MAX_UNFROZEN_OBJECTS:
        gc.collect()
        gc.freeze()
