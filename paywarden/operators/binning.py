"""Feature binning that matches MLlib's trees, and row counts per label and bin combination."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from paywarden.functions import histograms

_EDGE_SAMPLE_ROWS = 10_000


def compute_bin_edges(
    points: DataFrame,
    class_counts: Sequence[int],
    class_weights: Sequence[float],
    max_bins: int,
    seed: int,
) -> list[np.ndarray]:
    """Compute each feature's bin edges from ``(is_fraud, point)`` rows, using the same sample as MLlib for this seed.

    ``class_counts`` and ``class_weights`` hold the row count and per-row weight for labels 0 and 1.
    """
    spark = points.sparkSession
    row_count = sum(class_counts)
    fraction = min(max(max_bins**2, _EDGE_SAMPLE_ROWS) / row_count, 1.0)
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = points._jdf.javaRDD().sample(False, fraction, seed)
    sample = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, points._jdf.schema()), spark
    ).collect()
    labels, values = map(np.array, zip(*sample))
    row_weights = np.take(class_weights, labels)
    total_weight = fraction * np.dot(class_counts, class_weights)
    return [
        _quantile_edges(column, row_weights, total_weight, min(max_bins, row_count))
        for column in values.T
    ]


def count_cells(points: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
    """Return the row ``count`` of each cell, a distinct combination of ``label`` and ``bins``."""
    binned = points.mapInArrow(
        partial(histograms.binned, edges=edges), histograms.BINNED_SCHEMA
    )
    return binned.groupBy("label", "bins").count()


def _quantile_edges(
    values: np.ndarray, weights: np.ndarray, total_weight: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into bins of roughly equal weight.

    Any part of ``total_weight`` not accounted for by nonzero values is assigned to the value zero.
    """
    values, weights = values[values != 0], weights[values != 0]
    if total_weight - weights.sum() > 1e-9 * total_weight:
        values = np.append(values, 0.0)
        weights = np.append(weights, total_weight - weights.sum())
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    edges = []
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    target = total_weight / max_bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            edges.append(midpoint)
            target += total_weight / max_bins
    return np.array(edges)
