"""Random forests (Breiman, 2001) on large tables, with the bins, sampling and splits of ``RandomForestClassifier``.

Rows with the same label and bins are aggregated into one cell, and cells are cached on the executors in blocks.
Each level is one Spark job for all trees: tasks compute per-block histograms, a shuffle sums them per tree, and
the driver collects only the best splits. Sampling depends only on the seed and the cells, so a fit is reproducible
on a cluster of any size. The random numbers differ from those MLlib generates for the same seed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from paywarden.functions import bagging, histograms
from paywarden.model import Node
from paywarden.operators.binning import compute_bin_edges, count_cells
from paywarden.session import materialize

_MIN_BLOCK_CELLS = 25_000
_MAX_BLOCK_CELLS = 100_000
_PREFERRED_BLOCKS = 8


@dataclass(frozen=True)
class Forest:
    """A random forest that samples ``tried`` candidate features per node and weights all rows equally."""

    features: Sequence[str]
    trees: int
    tried: int
    depth: int
    bins: int
    seed: int

    def grow(self, points: DataFrame, class_counts: Sequence[int]) -> list[Node]:
        """Train on materialized ``(is_fraud, point)`` rows with the given class counts and return all tree nodes."""
        points = points.select("is_fraud", "point")
        edges = compute_bin_edges(
            points, class_counts, (1.0, 1.0), self.bins, self.seed
        )
        blocks = _build_blocks(points, edges).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            trees = self._levels(blocks, max(map(len, edges)) + 1)
        finally:
            blocks.unpersist()
        return [
            node
            for tree_no, levels in enumerate(trees)
            for node in self._nodes(edges, tree_no, levels)
        ]

    def _levels(self, blocks: RDD, width: int) -> list[list[tuple]]:
        """Return the active nodes' ``(feature, last_bin, child_slots, gains, child_counts)`` per tree and level."""
        sample_features = partial(
            bagging.candidates, len(self.features), self.tried, self.seed
        )
        trees = [[] for _ in range(self.trees)]
        active_trees = {
            tree_no: ([], sample_features(tree_no, [])) for tree_no in range(self.trees)
        }
        while active_trees:
            block_hists = blocks.flatMap(
                partial(
                    bagging.tally, growing=active_trees, width=width, seed=self.seed
                )
            )
            hists = block_hists.reduceByKey(
                add, min(blocks.getNumPartitions(), len(active_trees))
            )
            next_active_trees = {}
            for tree_no, (candidate, last_bin, gains, child_counts) in hists.mapValues(
                bagging.best_splits
            ).collect():
                splits, candidates = active_trees[tree_no]
                child_slots = bagging.get_child_slots(gains, child_counts)
                splits = [
                    *splits,
                    (
                        candidates[np.arange(len(candidates)), candidate],
                        last_bin,
                        child_slots,
                    ),
                ]
                trees[tree_no].append((*splits[-1], gains, child_counts))
                if len(splits) < self.depth and child_slots.max() >= 0:
                    next_active_trees[tree_no] = splits, sample_features(
                        tree_no, splits
                    )
            active_trees = next_active_trees
        return trees

    def _nodes(
        self, edges: Sequence[np.ndarray], tree_no: int, levels: Sequence[tuple]
    ) -> list[Node]:
        """Return a tree's nodes in preorder. As in MLlib, sibling leaves that predict the same class are merged."""
        splits = [list(zip(*(array.tolist() for array in level))) for level in levels]

        def build_subtree(
            node_no: int, slot: int, counts: Sequence[float]
        ) -> list[Node]:
            leaf = Node(tree_no, node_no, leaf_value=counts[1] / max(sum(counts), 1))
            depth = node_no.bit_length() - 1
            if slot < 0 or depth == self.depth:
                return [leaf]
            feature, last_bin, child_slots, gain, child_counts = splits[depth][slot]
            left, right = map(
                build_subtree, (2 * node_no, 2 * node_no + 1), child_slots, child_counts
            )
            same_prediction = len(left) == len(right) == 1 and (
                left[0].leaf_value > 0.5
            ) == (right[0].leaf_value > 0.5)
            if same_prediction or not gain:
                return [leaf]
            # Upper bin edges are inclusive, but rows are routed left only if strictly below the split value.
            split_value = math.nextafter(edges[feature][last_bin], math.inf)
            return [
                Node(tree_no, node_no, self.features[feature], split_value, gain),
                *left,
                *right,
            ]

        *_, root_child_counts = levels[0]
        return build_subtree(1, 0, root_child_counts[0].sum(axis=0).tolist())


def _build_blocks(points: DataFrame, edges: Sequence[np.ndarray]) -> RDD:
    """Aggregate rows into blocks of cells. The blocks' count, contents and order depend only on the cells."""
    cells = materialize(count_cells(points, edges))
    cell_count = cells.count()
    preferred_partitions = min(
        math.ceil(cell_count / _MIN_BLOCK_CELLS), _PREFERRED_BLOCKS
    )
    repartitioned = cells.repartition(
        max(preferred_partitions, math.ceil(cell_count / _MAX_BLOCK_CELLS), 2), "bins"
    )
    packed = repartitioned.sortWithinPartitions("label", "bins").mapInArrow(
        histograms.pack, histograms.PACKED_SCHEMA
    )
    return packed.rdd.mapPartitionsWithIndex(bagging.as_block)
