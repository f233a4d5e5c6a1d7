"""Group near-duplicate rows by the connected components of their links.

Identical rows are first collapsed into one equivalence class, so any number of exact duplicates is a single graph node.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from paywarden.llm.lookups import materialize_lookup, materialize_parquet
from paywarden.session import materialize


def group_exact_duplicates(
    df: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Materialize one row per distinct key, with a new ``class_id``, count (``copies``) and min id (``first_id``)."""
    classes = df.groupBy(*key_columns).agg(
        count("*").alias("copies"), F.min(id_column).alias("first_id")
    )
    return materialize(classes.withColumn("class_id", monotonically_increasing_id()))


def with_duplicate_groups(
    df: DataFrame,
    id_column: str,
    classes: DataFrame,
    degrees: DataFrame,
    edges: DataFrame,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` by joining rows to their class on ``fingerprint``.

    ``degrees`` holds the number of ``links`` from each ``class_id`` to rows of other classes. ``edges`` holds pairs
    of class ids with the same connectivity as those links. A row without a class forms a singleton group.
    """
    duplicate_classes = materialize(
        classes.join(degrees, "class_id", "left")
        .filter((col("copies") > 1) | col("links").isNotNull())
        .join(
            find_connected_components(edges).toDF("class_id", "label"),
            "class_id",
            "left",
        )
        .select(
            "fingerprint",
            "first_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("label", "class_id").alias("label"),
        )
    )
    component_lookup = materialize_lookup(
        duplicate_classes.groupBy("label").agg(F.min("first_id").alias("component_id"))
    )
    component_id = coalesce("component_id", id_column)
    return df.join(
        duplicate_classes.join(component_lookup, "label"), "fingerprint", "left"
    ).select(
        *(name for name in df.columns if name != "fingerprint"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col(id_column)).alias("kept"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for every non-isolated node. Nodes share a label if and only if they are connected.

    Each iteration contracts every node into the member of its neighbourhood with the smallest hash, which shrinks the
    graph by a constant factor (Lacki et al., 2018). Fully contracted components drop out. To handle skew, neighbours
    of high-degree nodes are aggregated before the shuffle, and adaptive query execution splits the skewed edge joins.
    """
    edges = _deduplicate_edges(edges.toDF("left", "right"))
    contractions = []
    while not edges.isEmpty():
        priorities = [
            xxhash64(lit(len(contractions)), endpoint) for endpoint in ("left", "right")
        ]
        min_hash_endpoint = when(priorities[0] < priorities[1], col("left")).otherwise(
            col("right")
        )
        contraction = materialize(
            edges.withColumn("node", explode(array("left", "right")))
            .groupBy("node")
            .agg(min_by(min_hash_endpoint, least(*priorities)).alias("label"))
        )
        contractions.append(contraction)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "left", contraction), "right", contraction)
        )
    labels = contractions.pop() if contractions else edges.toDF("node", "label")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "label", labels)
    return labels


def find_local_roots(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component of an in-memory graph. Tasks emit these instead of all pairs."""
    roots = np.arange(nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return materialize_parquet(
        canonical_edges.filter(col("left") != col("right")).distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF("old", "new"), col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).drop("old", "new")
