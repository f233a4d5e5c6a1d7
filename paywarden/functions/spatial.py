"""Executor-side k-nearest-neighbour search: assign points to k-d tree cells and search within a cell.

Point tables have the columns ``tx_id``, ``point`` (a list of doubles) and ``lot``, a uniform random
tiebreaker used only to distribute duplicate points across cells.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_POINTS = 64
_QUERY_BLOCK = 8192


class KDTreePartitioner:
    """A k-d tree that partitions the whole space into cells containing ``least`` to ``most`` of the given points."""

    def __init__(
        self, points: np.ndarray, tiebreakers: np.ndarray, least: int, most: int
    ):
        keys = np.column_stack([points, tiebreakers])
        dimensions = points.shape[1]
        nodes = [
            (
                np.arange(len(keys)),
                np.full(dimensions + 1, -np.inf),
                np.full(dimensions + 1, np.inf),
            )
        ]
        splits = []
        for members, low, high in nodes:
            split = (
                _find_median_split(keys[members], least)
                if len(members) > max(most, 2 * least)
                else None
            )
            if split is None:
                splits.append((0, 0.0, 0))
                continue
            axis, threshold = split
            splits.append((axis, threshold, len(nodes)))
            is_left = keys[members, axis] < threshold
            axis_mask = np.arange(dimensions + 1) == axis
            nodes.append((members[is_left], low, np.where(axis_mask, threshold, high)))
            nodes.append((members[~is_left], np.where(axis_mask, threshold, low), high))
        self.axis, self.cut, self.first_child = map(np.array, zip(*splits))
        self.low = np.array([low[:dimensions] for _, low, _ in nodes])
        self.high = np.array([high[:dimensions] for _, _, high in nodes])

    def home(self, points: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        keys = np.column_stack([points, tiebreakers])
        cell = np.zeros(len(keys), dtype=np.int64)
        while len(active := np.flatnonzero(self.first_child[cell])):
            node = cell[active]
            cell[active] = self.first_child[node] + (
                keys[active, self.axis[node]] >= self.cut[node]
            )
        return cell

    def within(
        self, points: np.ndarray, radii: np.ndarray, own_cells: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the point index, cell and distance for every other cell strictly within a point's radius."""
        index = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        matches = []
        while len(index):
            deltas = np.maximum(
                np.maximum(
                    self.low[node] - points[index], points[index] - self.high[node]
                ),
                0,
            )
            distance = np.linalg.norm(deltas, axis=1)
            in_radius = distance < radii[index]
            child = self.first_child[node]
            is_match = in_radius & (child == 0) & (node != own_cells[index])
            matches.append((index[is_match], node[is_match], distance[is_match]))
            to_expand = in_radius & (child > 0)
            index = np.tile(index[to_expand], 2)
            node = np.concatenate([child[to_expand], child[to_expand] + 1])
        return tuple(map(np.concatenate, zip(*matches)))


def _find_median_split(keys: np.ndarray, least: int) -> tuple[int, float] | None:
    """Find the split nearest the median of the widest axis. Split on the tiebreaker only where points coincide."""
    sorted_keys = np.sort(keys, axis=0)[least - 1 : len(keys) - least + 1]
    spread = sorted_keys[-1] - sorted_keys[0]
    if not spread.any():
        return None
    axis = int(spread[:-1].argmax()) if spread[:-1].any() else len(spread) - 1
    values = sorted_keys[:, axis]
    candidates = np.flatnonzero(values[:-1] < values[1:])
    split_index = candidates[np.abs(2 * (candidates + 1) - len(values)).argmin()]
    return axis, np.nextafter(
        (values[split_index] + values[split_index + 1]) / 2, values[split_index + 1]
    )


def _group_by_cell(indices: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells, np.split(indices[order], starts[1:])))


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    lists = points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    return lists.flatten().to_numpy().reshape(len(lists), -1)


class _KnnSearch:
    """Tracks the ``k`` nearest neighbours found so far within one cell for each query point."""

    def __init__(self, cell_table: pa.Table, queries: np.ndarray, k: int):
        self.ids = cell_table["tx_id"].to_numpy()
        self.points = to_matrix(cell_table["point"])
        tiebreakers = cell_table["lot"].to_numpy()
        self.leaves = KDTreePartitioner(self.points, tiebreakers, k + 1, _LEAF_POINTS)
        self.home = self.leaves.home(self.points, tiebreakers)
        self.members = _group_by_cell(np.arange(len(tiebreakers)), self.home)
        self.queries, self.k = queries, k
        self.nearest = np.zeros((len(queries), k), dtype=np.int64)
        self.distances = np.full((len(queries), k), np.inf)

    def visit(
        self, query_indices: np.ndarray, leaves: np.ndarray, skip_self: bool = False
    ) -> None:
        """Update each query's nearest neighbours with the points in its paired leaf."""
        for leaf, leaf_queries in _group_by_cell(query_indices, leaves).items():
            members = self.members[leaf]
            for start in range(0, len(leaf_queries), _QUERY_BLOCK):
                rows = leaf_queries[start : start + _QUERY_BLOCK]
                distances = np.linalg.norm(
                    self.queries[rows, None] - self.points[members], axis=2
                )
                if skip_self:
                    distances[rows[:, None] == members] = np.inf
                candidates = np.hstack(
                    [self.nearest[rows], np.broadcast_to(members, distances.shape)]
                )
                distances = np.hstack([self.distances[rows], distances])
                top_k = np.argsort(distances, axis=1, kind="stable")[:, : self.k]
                self.nearest[rows] = np.take_along_axis(candidates, top_k, axis=1)
                self.distances[rows] = np.take_along_axis(distances, top_k, axis=1)

    def neighbours(self, radii: np.ndarray) -> pa.Array:
        """Return the list of neighbours found within each query's radius."""
        in_radius = self.distances < radii[:, None]
        matches = pa.StructArray.from_arrays(
            [self.ids[self.nearest[in_radius]], self.distances[in_radius]],
            ["neighbour_tx_id", "distance"],
        )
        return _to_list_array(in_radius.sum(axis=1), matches)


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], lengths.cumsum()]).astype(np.int32), values
    )


def assign_cell(partitioner: KDTreePartitioner) -> Column:
    """Return the id of the cell containing the row's point."""

    @arrow_udf("bigint")
    def home_cell(point: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        return pa.array(partitioner.home(to_matrix(point), tiebreaker.to_numpy()))

    return home_cell("point", "lot")


def find_local_neighbours(
    partitioner: KDTreePartitioner, k: int, cell_table: pa.Table
) -> pa.Table:
    """Find each point's nearest neighbours in its own cell, and the other cells that could contain a closer point.

    ``proven`` counts the neighbours that are final because they are no farther away than any other cell.
    """
    cell_table = cell_table.sort_by("tx_id")
    points = to_matrix(cell_table["point"])
    count = len(cell_table)
    search = _KnnSearch(cell_table, points, k)
    search.visit(np.arange(count), search.home, skip_self=True)
    search.visit(
        *search.leaves.within(points, search.distances[:, -1], search.home)[:2]
    )

    radii = search.distances[:, -1].copy()
    index, cell, cell_distance = partitioner.within(
        points, radii, cell_table["cell"].to_numpy()
    )
    min_cell_distance = np.full(count, np.inf)
    np.minimum.at(min_cell_distance, index, cell_distance)
    is_final = np.isfinite(search.distances) & (
        search.distances <= min_cell_distance[:, None]
    )
    return pa.table(
        {
            **{name: cell_table[name] for name in ("tx_id", "point", "lot", "cell")},
            "neighbours": search.neighbours(np.full(count, np.inf)),
            "proven": is_final.sum(axis=1),
            "radius": radii,
            "other_cells": _to_list_array(
                np.bincount(index, minlength=count), pa.array(cell[np.argsort(index)])
            ),
        }
    )


def find_cross_cell_neighbours(
    k: int, query_table: pa.Table, cell_table: pa.Table
) -> pa.Table:
    """Find the nearest neighbours in this cell for query points from other cells, within each query's ``radius``."""
    if not len(query_table) or not len(cell_table):
        return pa.table({})
    points = to_matrix(query_table["point"])
    radii = query_table["radius"].to_numpy()
    search = _KnnSearch(cell_table.sort_by("tx_id"), points, k)
    search.visit(*search.leaves.within(points, radii, np.full(len(points), -1))[:2])
    return pa.table(
        {"tx_id": query_table["tx_id"], "neighbours": search.neighbours(radii)}
    )
