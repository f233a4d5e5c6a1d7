"""Train the three classifier types and convert the results to portable models."""

import math
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, try_divide, xxhash64

from paywarden.functions.features import model_inputs
from paywarden.functions.histograms import MAX_BINS
from paywarden.model import Model, Node
from paywarden.operators import sampling
from paywarden.operators.boosting import Booster, fit_boosters
from paywarden.operators.forest import Forest
from paywarden.operators.neighbours import NEIGHBOURS
from paywarden.operators.oversampling import oversample
from paywarden.schema import (
    BOOSTED,
    DEFAULT_SEED,
    ELIGIBLE_TYPES,
    FOREST,
    FRAUD,
    LEGITIMATE,
    LOGISTIC,
    SERVING_FEATURES,
)
from paywarden.session import JobLimiter, run_in_parallel, materialize, compute_once
from paywarden.sources.files import temporary_folder

# Boosting makes 1,200 cheap passes dominated by task overhead; a forest makes ten expensive ones that use every core.
_MIN_WEIGHTED_PARTITION_ROWS = 32_000
_MIN_OVERSAMPLED_PARTITION_ROWS = 8_000
_MAX_PARTITION_ROWS = 250_000
_PREFERRED_PARTITIONS = 8
# MLlib has lower job startup latency than Python tasks, but a much higher per-row cost.
_MAX_MLLIB_BOOSTING_ROWS = 100_000
_MAX_MLLIB_FOREST_ROWS = 120_000
# Fractions of the roughly 250 bytes MLlib caches per row. A forest adds a bootstrap count and two node IDs per tree.
_BLOCK_ROW_SHARE = 0.2
_FOREST_TREE_SHARE = 0.05
# Boosted fits share Spark jobs in small groups, so one group's tasks run while the driver splits another's nodes.
_FITS_PER_GROUP = 3


@dataclass(frozen=True)
class Settings:
    """Sampling settings and hyperparameters for each model type.

    ``features`` and ``decision_threshold`` accept the results of the two studies. ``features`` is used by the
    training job's candidates. ``decision_threshold`` was tuned on a boosted model, so only boosted models store it.

    MLlib caches a copy of the rows for each running fit. At most ``parallel_fits`` run concurrently, and fewer if
    their combined rows would exceed ``parallel_rows``. Rows are weighted by memory footprint: 6x for an MLlib
    forest of 100 trees, and 0.2x for block-based training. Neither limit affects the fitted models.
    """

    features: Sequence[str] = SERVING_FEATURES
    decision_threshold: float | None = None
    seed: int = DEFAULT_SEED
    max_legitimate_rows: int = sampling.MAX_LEGITIMATE_ROWS
    test_share: Fraction = sampling.TEST_SHARE
    folds: int = sampling.FOLDS
    neighbours: int = NEIGHBOURS
    logistic_iterations: int = 1_000
    forest_trees: int = 100
    forest_depth: int = 10
    forest_bins: int = 32
    boosting_rounds: int = 200
    boosting_depth: int = 6
    boosting_bins: int = 64
    # MLlib does not regularize leaf values, so without a minimum leaf size it overfits individual weighted fraud rows.
    boosting_leaf_rows: int = 20
    learning_rate: float = 0.1
    parallel_fits: int = 9
    parallel_rows: int = 20_000_000


class TrainingSet:
    """Labelled training data with no missing features.

    Fits may run in parallel threads. The data is lazily repartitioned and materialized once for MLlib, then shared
    by all subsets. Only oversampling runs per subset, because synthetic rows must derive from that subset alone.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        type_classes: Sequence[str] = ELIGIBLE_TYPES,
        settings: Settings = Settings(),
    ):
        self.features = list(features)
        self.type_classes = list(type_classes)
        self.settings = settings
        self.points = df.select(
            "tx_id",
            "is_fraud",
            array(*model_inputs(features, type_classes)).alias("point"),
        )
        self.sizes = sampling.class_sizes(df)
        count = sum(self.sizes.values())
        self._allowance = JobLimiter(settings.parallel_fits, settings.parallel_rows)
        self._laid_out = compute_once(
            lambda: _lay_out(self.points, count, _MIN_WEIGHTED_PARTITION_ROWS)
        )
        self._balanced = compute_once(self._oversample)

    def subset(
        self, condition: Column | None = None, features: Sequence[str] | None = None
    ) -> Self:
        """Return a subset filtered by a condition on ``tx_id`` and the label, and limited to the given features."""

        def filter_and_project(points: DataFrame) -> DataFrame:
            feature_array = array(
                *(col("point")[self.features.index(name)] for name in subset.features)
            )
            return (
                points if condition is None else points.filter(condition)
            ).withColumn("point", feature_array)

        subset = copy(self)
        subset.features = list(features or self.features)
        subset.points = filter_and_project(self.points)
        subset.sizes = (
            self.sizes if condition is None else sampling.class_sizes(subset.points)
        )
        subset._laid_out = lambda: filter_and_project(self._laid_out())
        subset._balanced = compute_once(subset._oversample)
        return subset

    def fitted_sizes(self, algorithm: str) -> dict[int, int]:
        """Return the per-class row counts the algorithm trains on, after any oversampling."""
        return (
            self.sizes
            if algorithm == BOOSTED
            else sampling.class_sizes(self._balanced())
        )

    def fit(self, algorithm: str, version: str) -> Model:
        """Fit a candidate model. Boosted trees use class weights; the other two algorithms use oversampling."""
        self._require_both_classes()
        if algorithm == BOOSTED:
            return self._fit_boosted(version)
        if algorithm == FOREST:
            return self._fit_forest(
                self._balanced(), 2 * max(self.sizes.values()), version
            )
        if algorithm == LOGISTIC:
            return self._fit_logistic(
                self._balanced(), 2 * max(self.sizes.values()), version
            )
        raise ValueError(f"Unknown algorithm {algorithm!r}")

    def fit_weighted_logistic(self, version: str) -> Model:
        """Fit logistic regression with balanced class weights instead of oversampling."""
        return self._fit_logistic(
            self._weighted(sampling.balanced_weight(self.sizes)),
            sum(self.sizes.values()),
            version,
        )

    def _require_both_classes(self) -> None:
        if min(self.sizes.values()) < 2:
            raise ValueError(
                f"Training needs two rows of each class, and the rows per label are {self.sizes}"
            )

    def _weighted(self, weight: Column) -> DataFrame:
        return self._laid_out().withColumn("weight", weight)

    def _oversample(self) -> DataFrame:
        oversampled_df = oversample(
            self.points, self.settings.neighbours, self.settings.seed
        )
        partitioned_df = _lay_out(
            oversampled_df,
            2 * max(self.sizes.values()),
            _MIN_OVERSAMPLED_PARTITION_ROWS,
        )
        return partitioned_df.withColumn("weight", lit(1.0))

    def _fit_logistic(
        self, points: DataFrame, total_weight: float, version: str
    ) -> Model:
        # MLlib minimises the mean loss, so this regParam equals an L2 penalty of 0.5 * ||w||^2 on the summed loss.
        estimator = LogisticRegression(
            maxIter=self.settings.logistic_iterations,
            regParam=1 / total_weight,
            standardization=False,
            weightCol="weight",
        )
        fitted = self._run(estimator, points, total_weight)
        return self._model(
            version,
            LOGISTIC,
            intercept=fitted.intercept,
            weights=fitted.coefficients.toArray().tolist(),
        )

    def _fit_forest(self, points: DataFrame, count: int, version: str) -> Model:
        forest = Forest(
            features=self.features,
            trees=self.settings.forest_trees,
            tried=math.isqrt(len(self.features)),
            depth=self.settings.forest_depth,
            bins=self.settings.forest_bins,
            seed=self.settings.seed,
        )
        if count > _MAX_MLLIB_FOREST_ROWS and forest.bins <= MAX_BINS:
            with self._allowance.holding(_BLOCK_ROW_SHARE * count):
                return self._model(
                    version, FOREST, nodes=forest.grow(points, (count // 2, count // 2))
                )
        estimator = RandomForestClassifier(
            numTrees=forest.trees,
            maxDepth=forest.depth,
            maxBins=forest.bins,
            featureSubsetStrategy=str(forest.tried),
            cacheNodeIds=True,
            seed=forest.seed,
        )
        fitted = self._run(
            estimator, points, count * (1 + _FOREST_TREE_SHARE * forest.trees)
        )
        return self._model(
            version,
            FOREST,
            nodes=tree_nodes(points.sparkSession, fitted, self.features),
        )

    def _fit_boosted(self, version: str) -> Model:
        if self._boosts_in_blocks():
            return _fit_boosted_group({version: self})[version]
        return self._boosted_model(version, self._boost_with_mllib())

    def _boosted_model(self, version: str, nodes: Sequence[Node]) -> Model:
        return self._model(
            version, BOOSTED, threshold=self.settings.decision_threshold, nodes=nodes
        )

    def _boosts_in_blocks(self) -> bool:
        return (
            sum(self.sizes.values()) > _MAX_MLLIB_BOOSTING_ROWS
            and self.settings.boosting_bins <= MAX_BINS
        )

    def _block_rows(self) -> float:
        return _BLOCK_ROW_SHARE * sum(self.sizes.values())

    def _booster(self) -> Booster:
        self._require_both_classes()
        return Booster(
            points=self._laid_out(),
            features=self.features,
            sizes=(self.sizes[LEGITIMATE], self.sizes[FRAUD]),
            weights=(1.0, self.sizes[LEGITIMATE] / self.sizes[FRAUD]),
            depth=self.settings.boosting_depth,
            bins=self.settings.boosting_bins,
            leaf_rows=self.settings.boosting_leaf_rows,
            rate=self.settings.learning_rate,
            seed=self.settings.seed,
        )

    def _boost_with_mllib(self) -> list[Node]:
        points = self._weighted(sampling.boost_weight(self.sizes))
        estimator = GBTClassifier(
            maxIter=self.settings.boosting_rounds,
            maxDepth=self.settings.boosting_depth,
            maxBins=self.settings.boosting_bins,
            minInstancesPerNode=self.settings.boosting_leaf_rows,
            stepSize=self.settings.learning_rate,
            weightCol="weight",
            seed=self.settings.seed,
        )
        return tree_nodes(
            points.sparkSession,
            self._run(estimator, points, sum(self.sizes.values())),
            self.features,
        )

    def _run(self, estimator: Estimator, points: DataFrame, cached_rows: float):
        label = col("is_fraud").cast("double")
        feature_vector = array_to_vector("point")
        with self._allowance.holding(cached_rows):
            return estimator.fit(
                points.select(
                    label.alias("label"), "weight", feature_vector.alias("features")
                )
            )

    def _model(self, version: str, algorithm: str, **parameters) -> Model:
        return Model(version, algorithm, self.features, self.type_classes, **parameters)


def can_share_jobs(algorithm: str, subsets: Collection[TrainingSet]) -> bool:
    """Return whether fits on these subsets can share Spark jobs, which requires block-based boosting for all of them."""
    return (
        algorithm == BOOSTED
        and bool(subsets)
        and all(subset._boosts_in_blocks() for subset in subsets)
    )


def fit_each(
    spark: SparkSession,
    algorithm: str,
    subsets: Mapping[str, TrainingSet],
    team_fits: int = _FITS_PER_GROUP,
) -> dict[str, Model]:
    """Fit one model per version on its subset of a shared training set. Up to ``team_fits`` fits share Spark jobs."""
    if not can_share_jobs(algorithm, subsets.values()):
        return dict(
            zip(
                subsets,
                run_in_parallel(
                    spark,
                    lambda version: subsets[version].fit(algorithm, version),
                    subsets,
                ),
            )
        )
    largest_subset = max(subsets.values(), key=TrainingSet._block_rows)
    group_size = team_fits
    while group_size > 1 and not largest_subset._allowance.covers(
        *[largest_subset._block_rows()] * group_size
    ):
        group_size -= 1
    num_groups = math.ceil(len(subsets) / group_size)
    groups = [
        dict(list(subsets.items())[offset::num_groups]) for offset in range(num_groups)
    ]
    models = {
        version: model
        for group_models in run_in_parallel(spark, _fit_boosted_group, groups)
        for version, model in group_models.items()
    }
    return {version: models[version] for version in subsets}


def _fit_boosted_group(team: Mapping[str, TrainingSet]) -> dict[str, Model]:
    first_subset = next(iter(team.values()))
    boosters = [subset._booster() for subset in team.values()]
    with first_subset._allowance.holding(
        *(subset._block_rows() for subset in team.values())
    ):
        ensembles = fit_boosters(boosters, first_subset.settings.boosting_rounds)
    return {
        version: subset._boosted_model(version, nodes)
        for (version, subset), nodes in zip(team.items(), ensembles)
    }


def _lay_out(points: DataFrame, count: int, min_partition_rows: int) -> DataFrame:
    """Repartition and materialize the points so partition count, contents and row order depend only on the data.

    MLlib generates random numbers per partition, so this is required for reproducible fits across cluster sizes.
    """
    preferred_partitions = min(
        math.ceil(count / min_partition_rows), _PREFERRED_PARTITIONS
    )
    num_partitions = max(preferred_partitions, math.ceil(count / _MAX_PARTITION_ROWS))
    hashed_df = points.select(
        xxhash64("tx_id", "point").alias("place"), "tx_id", "is_fraud", "point"
    )
    return materialize(
        hashed_df.repartition(num_partitions, "place")
        .sortWithinPartitions("place")
        .drop("place")
    )


def tree_nodes(
    spark: SparkSession,
    fitted: GBTClassificationModel | RandomForestClassificationModel,
    features: Sequence[str],
) -> list[Node]:
    """Extract the nodes of a fitted ensemble. MLlib exposes them to Python only through the saved model."""
    is_boosted = isinstance(fitted, GBTClassificationModel)
    impurity_stats = col("impurityStats")
    # Boosted nodes store weight, sum and sum of squares. Forest nodes store the weight of each class.
    weight = impurity_stats[0] if is_boosted else impurity_stats[0] + impurity_stats[1]
    value = col("prediction") if is_boosted else try_divide(impurity_stats[1], weight)
    with temporary_folder(spark, "fitted-trees") as folder:
        fitted.save(f"{folder}/model")
        nodes_df = spark.read.parquet(f"{folder}/model/data").select(
            "treeID", "nodeData.*"
        )
        threshold = get("split.leftCategoriesOrThreshold", 0)
        rows = nodes_df.select(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "split.featureIndex",
            threshold,
            col("gain") * weight,
            value,
        ).collect()

    # MLlib's boosted margin is half the log-odds.
    scales = [
        2 * tree_weight if is_boosted else 1.0 for tree_weight in fitted.treeWeights
    ]
    nodes, node_numbers = [], {}
    for tree_no, node_id, left, right, feature_index, threshold, gain, value in sorted(
        rows
    ):
        node_no = node_numbers.pop((tree_no, node_id), 1)
        if left < 0:
            nodes.append(
                Node(tree_no, node_no, leaf_value=scales[tree_no] * (value or 0.0))
            )
        else:
            # MLlib branches left on <= threshold, whereas a model bundle uses a strict < on its split value.
            nodes.append(
                Node(
                    tree_no,
                    node_no,
                    features[feature_index],
                    math.nextafter(threshold, math.inf),
                    gain,
                )
            )
            node_numbers[tree_no, left], node_numbers[tree_no, right] = (
                2 * node_no,
                2 * node_no + 1,
            )
    return nodes
