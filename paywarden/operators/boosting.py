"""Gradient-boosted trees (Friedman, 2001) on large tables, with the bins, loss and splits of ``GBTClassifier``.

Rows with the same label and bins are aggregated into one cell, so the bin combinations bound the work per round.
Cells are cached on the executors in blocks, at one byte per feature, and each tree level is one Spark job that sums
their histograms. Only the smaller child's histogram is computed; its sibling's is derived by histogram subtraction.
Several fits can share these jobs, since on small tables the driver's scheduling overhead exceeds the task time.
The driver collects only the histograms and a sample for the bin edges. Neither grows with the table.
"""

import math
from collections.abc import Generator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from paywarden.functions import histograms
from paywarden.model import Node
from paywarden.operators.binning import compute_bin_edges, count_cells
from paywarden.session import run_in_parallel, materialize

_MIN_TASK_CELLS = 400_000
_MAX_TASK_CELLS = 4_000_000
# A joint histogram of several features saves time only if it has far fewer bins than a task has cells.
_CELLS_PER_JOINT_BIN = 25
_MAX_JOINT_BINS = 40_000
_HISTOGRAMS_TO_DRIVER = 64
_CHECKPOINT_ROUNDS = 25
_EPSILON = np.finfo(float).eps
# Gains within this relative tolerance tie, and the first feature wins, so summation order cannot affect a split.
_TIE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Booster:
    """Training data and hyperparameters for one fit. ``points`` holds materialized ``(is_fraud, point)`` rows.

    ``sizes`` and ``weights`` hold the row count and per-row weight for labels 0 and 1.
    """

    points: DataFrame
    features: Sequence[str]
    sizes: Sequence[int]
    weights: Sequence[float]
    depth: int
    bins: int
    leaf_rows: int
    rate: float
    seed: int

    def _nodes(
        self,
        edges: Sequence[np.ndarray],
        tree_no: int,
        splits: dict,
        gains: dict,
        leaves: dict,
    ) -> list[Node]:
        # Upper bin edges are inclusive, but a node routes rows left only if they are strictly below its split value.
        tree = [
            Node(
                tree_no,
                node,
                self.features[feature],
                math.nextafter(edges[feature][last_bin], math.inf),
                gains[node],
            )
            for node, (feature, last_bin) in splits.items()
        ]
        tree += [
            Node(tree_no, node, leaf_value=2 * value) for node, value in leaves.items()
        ]
        return sorted(tree, key=lambda node: bin(node.node_no))

    def _binned(self) -> tuple[list[np.ndarray], DataFrame]:
        points = self.points.select("is_fraud", "point")
        edges = compute_bin_edges(
            points, self.sizes, self.weights, self.bins, self.seed
        )
        return edges, _build_packed_cells(points, edges)

    def _grow(
        self, hist_fn: partial, is_first: bool
    ) -> Generator[partial, np.ndarray, tuple[dict, dict, dict]]:
        """Grow the next tree and return its splits, gains and leaf values. Shrinkage is skipped for the first tree.

        At each level, the generator yields a histogram function and receives its result summed over all blocks.
        """
        hist_fn = partial(hist_fn, is_first=is_first)
        level = {1: (yield partial(hist_fn, splits={}, nodes=[1]))[0]}
        splits = {}
        gains = {}
        leaves = {1: level[1][:, 0].sum(axis=-1)}
        for depth in range(1, self.depth + 1):
            smaller_nodes = []
            for node, feature, last_bin, gain in self._best_splits(level):
                splits[node], gains[node] = (feature, last_bin), gain
                del leaves[node]
                for child, bin_range in enumerate(
                    (slice(last_bin + 1), slice(last_bin + 1, None)), 2 * node
                ):
                    leaves[child] = level[node][:, feature, :, bin_range].sum(axis=-1)
                smaller_nodes.append(
                    min(
                        2 * node, 2 * node + 1, key=lambda child: leaves[child][0].sum()
                    )
                )
            if not smaller_nodes or depth == self.depth:
                break
            parents, level = level, dict(
                zip(
                    smaller_nodes,
                    (yield partial(hist_fn, splits=splits, nodes=smaller_nodes)),
                )
            )
            for node in smaller_nodes:
                sibling_hist = parents[node // 2] - level[node]
                level[node ^ 1] = sibling_hist * (sibling_hist[0] > 0)
        learning_rate = 1.0 if is_first else self.rate
        means = {
            node: float(sums @ self.weights / (counts @ self.weights))
            for node, (counts, sums) in leaves.items()
        }
        return (
            splits,
            gains,
            {node: learning_rate * mean for node, mean in means.items()},
        )

    def _best_splits(
        self, level: Mapping[int, np.ndarray]
    ) -> list[tuple[int, int, int, float]]:
        """Return each splittable node's best split by squared error, as ``(node, feature, last left bin, gain)``."""
        left = np.stack(list(level.values()), axis=1).cumsum(axis=-1)
        counts, sums = np.stack([left, left[..., -1:] - left], axis=1)
        weights = self.weights @ counts
        means = self.weights @ sums / np.where(weights > 0, weights, 1)
        node_weights = weights[0, :, 0, -1]
        gains = (
            weights[0]
            * weights[1]
            / node_weights[:, None, None]
            * (means[0] - means[1]) ** 2
        )
        gains[counts.sum(axis=-2).min(axis=0) < self.leaf_rows] = 0
        gains = gains.reshape(len(level), -1)
        max_gains = gains.max(axis=1)
        best_indices = (
            (gains >= max_gains[:, None] * (1 - _TIE_TOLERANCE)).argmax(axis=1).tolist()
        )
        return [
            (
                node,
                *divmod(best_indices[slot], left.shape[-1]),
                float(gains[slot, best_indices[slot]]),
            )
            for slot, node in enumerate(level)
            if max_gains[slot] > _EPSILON * node_weights[slot]
        ]


def fit_boosters(boosters: Sequence[Booster], rounds: int) -> list[list[Node]]:
    """Train all boosters in shared Spark jobs and return each one's tree nodes. Leaf values are in log-odds."""
    edges, packed_dfs = zip(
        *run_in_parallel(boosters[0].points.sparkSession, Booster._binned, boosters)
    )
    blocks, cell_count = _build_block_rdd(packed_dfs)
    bin_limit = min(
        cell_count
        // len(boosters)
        // blocks.getNumPartitions()
        // _CELLS_PER_JOINT_BIN,
        _MAX_JOINT_BINS,
    )
    hist_fns = [
        partial(
            histograms.tally, widths=[len(e) + 1 for e in fit_edges], room=bin_limit
        )
        for fit_edges in edges
    ]
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    nodes = [[] for _ in boosters]
    try:
        for tree_no in range(rounds):
            blocks = cached_rdds[-1]
            if tree_no and tree_no % _CHECKPOINT_ROUNDS == 0:
                blocks.checkpoint()
            trees = _trees(
                blocks,
                [
                    booster._grow(fn, tree_no == 0)
                    for booster, fn in zip(boosters, hist_fns)
                ],
            )
            for fit_no, tree in trees.items():
                nodes[fit_no] += boosters[fit_no]._nodes(edges[fit_no], tree_no, *tree)
            updated_blocks = blocks.map(partial(histograms.with_own_tree, trees=trees))
            cached_rdds.append(
                updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            )
            if len(cached_rdds) > 2:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return nodes


def _build_packed_cells(points: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
    """Count the rows in each cell, then pack and materialize the result."""
    return materialize(
        count_cells(points, edges).mapInArrow(histograms.pack, histograms.PACKED_SCHEMA)
    )


def _build_block_rdd(packed_dfs: Sequence[DataFrame]) -> tuple[RDD, int]:
    """Return the cells of all fits as an RDD of ``(fit, block)`` pairs, along with the total cell count."""
    union_df = reduce(
        DataFrame.union,
        (df.select(lit(i).alias("fit"), "*") for i, df in enumerate(packed_dfs)),
    )
    cell_count = union_df.agg(F.sum("cells")).first()[0]
    cores = union_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        math.ceil(cell_count / _MIN_TASK_CELLS),
        cores * math.ceil(cell_count / _MAX_TASK_CELLS / cores),
    )
    repartitioned = union_df.repartition(max(num_tasks, 2)).sortWithinPartitions("fit")
    return repartitioned.rdd.mapPartitions(histograms.blocks_by_fit), cell_count


def _trees(blocks: RDD, growing: Sequence[Generator]) -> dict[int, tuple]:
    """Grow one tree per fit to completion, running one shared Spark job per level."""
    trees = {}
    hists_by_fit = dict.fromkeys(range(len(growing)))
    while hists_by_fit:
        hist_fns = {}
        for fit_no, hist in hists_by_fit.items():
            try:
                hist_fns[fit_no] = growing[fit_no].send(hist)
            except StopIteration as stop:
                trees[fit_no] = stop.value
        hists_by_fit = _totals(blocks, hist_fns) if hist_fns else {}
    return trees


def _totals(blocks: RDD, wanted: Mapping[int, partial]) -> dict[int, np.ndarray]:
    hists = blocks.mapPartitions(partial(histograms.tally_by_fit, tallies=wanted))
    merge = histograms.add_by_fit
    return (
        hists.reduce(merge)
        if blocks.getNumPartitions() <= _HISTOGRAMS_TO_DRIVER
        else hists.treeReduce(merge)
    )
