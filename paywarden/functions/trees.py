"""Vectorized tree ensemble scoring that sums leaf values one Arrow batch at a time.

An ensemble has up to 100,000 nodes, far more than a generated JVM method can hold as a CASE
expression. Instead of traversing each tree, every leaf is treated as a bounding box. A per-feature
lookup table gives a bitmask of the boxes containing a value, and ANDing a row's bitmasks leaves one
bit set per tree (based on Lucchese et al., "QuickScorer", SIGIR 2015).
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 16
# Process leaves and rows in blocks so the lookup tables and bitmasks fit in the CPU cache.
_BLOCK_LEAVES = 4096
_BLOCK_ROWS = 256


class TreeLeaves(NamedTuple):
    """Leaf bounds and values for one tree. A row reaches the leaf where ``low <= row < high`` for every feature."""

    low: np.ndarray
    high: np.ndarray
    value: np.ndarray


class _LeafBlock:
    """Lookup tables for a contiguous block of leaves in which no two trees share a bitmask word."""

    def __init__(self, low: np.ndarray, high: np.ndarray, value: np.ndarray):
        self.edges, self.admitted = [], []
        for lower_bounds, upper_bounds in zip(low.T, high.T):
            edges = np.unique(
                np.concatenate(
                    [[-np.inf], lower_bounds, upper_bounds[np.isfinite(upper_bounds)]]
                )
            )
            in_bounds = (lower_bounds <= edges[:, None]) & (
                edges[:, None] < upper_bounds
            )
            self.edges.append(edges)
            self.admitted.append(
                np.packbits(in_bounds, axis=1, bitorder="little").view("<u2")
            )
        # Pad each word with a zero-valued slot for rows that reach none of its leaves.
        self.values = np.pad(value.reshape(-1, _WORD_BITS), ((0, 0), (0, 1))).ravel()
        self.first_slots = np.arange(0, len(self.values), _WORD_BITS + 1)

    def sums(self, columns: list[np.ndarray]) -> np.ndarray:
        sums = np.empty(len(columns[0]))
        bins = [
            np.searchsorted(edges, column, side="right") - 1
            for edges, column in zip(self.edges, columns)
        ]
        for start in range(0, len(sums), _BLOCK_ROWS):
            rows = slice(start, start + _BLOCK_ROWS)
            leaf_mask = self.admitted[0].take(bins[0][rows], axis=0)
            for feature_masks, feature_bins in zip(self.admitted[1:], bins[1:]):
                leaf_mask &= feature_masks.take(feature_bins[rows], axis=0)
            sums[rows] = self.values.take(
                np.bitwise_count(leaf_mask - 1) + self.first_slots
            ).sum(axis=1)
        return sums


def _build_leaf_blocks(trees: Sequence[TreeLeaves]) -> list[_LeafBlock]:
    padded = []
    for low, high, value in trees:
        empty_boxes = np.full((-len(value) % _WORD_BITS, low.shape[1]), -np.inf)
        padded += [
            (low, high, value),
            (empty_boxes, empty_boxes, np.zeros(len(empty_boxes))),
        ]
    low, high, value = map(np.concatenate, zip(*padded))
    spans = (
        slice(start, start + _BLOCK_LEAVES)
        for start in range(0, len(value), _BLOCK_LEAVES)
    )
    return [_LeafBlock(low[span], high[span], value[span]) for span in spans]


def sum_leaf_values(trees: Sequence[TreeLeaves], inputs: Sequence[Column]) -> Column:
    """Sum each row's leaf values across all trees. Return null if any input is null."""
    # Built lazily on a task's first batch. The lookup tables are far larger than the trees, so they are not serialized.
    blocks: list[_LeafBlock] = []

    @arrow_udf("double")
    def sum_of_leaves(batch: pa.Array) -> pa.Array:
        if not blocks:
            blocks.extend(_build_leaf_blocks(trees))
        columns = [field.to_numpy(zero_copy_only=False) for field in batch.flatten()]
        has_missing = np.isnan(columns).any(axis=0)
        columns = [column[~has_missing] for column in columns]
        sums = np.zeros(len(batch))
        sums[~has_missing] = sum(block.sums(columns) for block in blocks)
        return pa.array(sums, mask=has_missing)

    return sum_of_leaves(
        struct(*(column.alias(f"x{index}") for index, column in enumerate(inputs)))
    )
