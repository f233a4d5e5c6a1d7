"""Portable fitted models, serialized as plain values in one table row and scored as a Spark column."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import exp, when

from paywarden.functions.features import model_inputs
from paywarden.functions.trees import TreeLeaves, sum_leaf_values
from paywarden.schema import (
    ALGORITHMS,
    DEFAULT_THRESHOLD,
    FOREST,
    FULL_FEATURES,
    LOGISTIC,
    MODEL_BUNDLES_SCHEMA,
)
from paywarden.session import create_small_dataframe

# Model size depends on hyperparameters rather than data volume: about 20 MB for the largest forest.
MAX_CONCURRENT_MODELS = 8


class MalformedModelError(ValueError):
    """Raised when a saved model cannot be used for scoring."""


class Node(NamedTuple):
    """A decision tree node: a split if ``feature`` is set, otherwise a leaf.

    The root is node 1. At node n, rows with a feature value below ``split_value`` go to 2n and the rest to 2n + 1.
    """

    tree_no: int
    node_no: int
    feature: str | None = None
    split_value: float | None = None
    gain: float | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class Model:
    """A fitted model with its ordered features, type encoding, parameters and optional tuned threshold."""

    model_version: str
    algorithm: str
    features: Sequence[str]
    type_classes: Sequence[str]
    threshold: float | None = None
    intercept: float = 0.0
    weights: Sequence[float] = ()
    nodes: Sequence[Node] = field(default=(), repr=False)

    def __post_init__(self) -> None:
        self._require(
            self.algorithm in ALGORITHMS, f"unknown algorithm {self.algorithm!r}"
        )
        self._require(
            self.features and set(self.features) <= set(FULL_FEATURES),
            "no features or unknown ones",
        )
        self._require(_is_finite(self.intercept), "no intercept")
        if self.algorithm == LOGISTIC:
            has_valid_weights = len(self.weights) == len(self.features) and all(
                map(_is_finite, self.weights)
            )
            self._require(has_valid_weights, "not one weight per feature")
        else:
            self._require(self._trees, "no trees")

    @classmethod
    def from_bundle(cls, bundle: Row) -> Self:
        """Deserialize a model from a row of the bundle table."""
        values = {
            model_field.name: bundle[model_field.name] for model_field in fields(cls)
        }
        return cls(**values | {"nodes": [Node(*node) for node in bundle.nodes]})

    def to_bundle(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row of the bundle table."""
        return create_small_dataframe(
            spark,
            [vars(self) | {"nodes": [node._asdict() for node in self.nodes]}],
            MODEL_BUNDLES_SCHEMA,
        )

    @property
    def decision_threshold(self) -> float:
        return DEFAULT_THRESHOLD if self.threshold is None else self.threshold

    def probability(self, condition: Column | None = None) -> Column:
        """Compute the fraud probability from each row's feature columns.

        The result is null if any model feature is null. Rows that do not satisfy ``condition`` are not scored.
        """
        inputs = model_inputs(self.features, self.type_classes)
        if condition is not None:
            inputs = [when(condition, column) for column in inputs]
        if self.algorithm == LOGISTIC:
            return _sigmoid(
                self.intercept
                + sum(column * weight for column, weight in zip(inputs, self.weights))
            )
        leaf_sum = sum_leaf_values(list(self._trees.values()), inputs)
        return (
            leaf_sum / len(self._trees)
            if self.algorithm == FOREST
            else _sigmoid(self.intercept + leaf_sum)
        )

    def staged_probabilities(self, interval: int) -> dict[int, Column]:
        """Return a boosted model's probability at each tree number divisible by ``interval`` and at the last tree."""
        inputs = model_inputs(self.features, self.type_classes)
        stage_ends = sorted(
            {tree_no for tree_no in self._trees if tree_no % interval == 0}
            | {max(self._trees)}
        )
        stage_sums = (
            sum_leaf_values(
                [
                    tree
                    for tree_no, tree in self._trees.items()
                    if prev_end < tree_no <= end
                ],
                inputs,
            )
            for prev_end, end in zip([-math.inf, *stage_ends], stage_ends)
        )
        return {
            end: _sigmoid(self.intercept + leaf_sum)
            for end, leaf_sum in zip(stage_ends, accumulate(stage_sums))
        }

    @cached_property
    def _trees(self) -> dict[int, TreeLeaves]:
        trees = defaultdict(dict)
        for node in self.nodes:
            self._require(
                node.tree_no is not None and node.node_no not in trees[node.tree_no],
                "misnumbered nodes",
            )
            trees[node.tree_no][node.node_no] = node
        return {tree_no: self._leaves(trees[tree_no]) for tree_no in sorted(trees)}

    def _leaves(self, tree: dict[int, Node]) -> TreeLeaves:
        leaves = []
        stack = [(1, [-math.inf] * len(self.features), [math.inf] * len(self.features))]
        while stack:
            node_no, low, high = stack.pop()
            self._require(node_no in tree, "a missing node")
            node = tree[node_no]
            if node.feature is None:
                self._require(_is_finite(node.leaf_value), "a leaf without a value")
                leaves.append((low, high, node.leaf_value))
                continue
            self._require(
                node.feature in self.features and _is_finite(node.split_value),
                "an unusable split",
            )
            feature_index = self.features.index(node.feature)
            left_high, right_low = high.copy(), low.copy()
            left_high[feature_index] = min(high[feature_index], node.split_value)
            right_low[feature_index] = max(low[feature_index], node.split_value)
            stack += [(2 * node_no, low, left_high), (2 * node_no + 1, right_low, high)]
        return TreeLeaves(*map(np.array, zip(*leaves)))

    def _require(self, condition: object, reason: str) -> None:
        if not condition:
            raise MalformedModelError(f"Model {self.model_version} has {reason}")


def format_model_version(algorithm: str, run_id: str) -> str:
    """Build a model version string. It includes the full run id so that runs cannot overwrite each other's models."""
    return f"{algorithm}_{run_id}"


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
