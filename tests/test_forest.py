from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from paywarden.functions import bagging
from paywarden.operators import training
from paywarden.operators.forest import Forest
from paywarden.operators.training import Settings, TrainingSet, tree_nodes
from paywarden.plans.end_to_end import load_train_and_score
from paywarden.schema import FOREST
from paywarden.session import materialize
from tests.building import HEADER, make_deliveries
from tests.test_boosting import FEATURES, make_payments

SMALL_FOREST = Forest(FEATURES, trees=3, tried=2, depth=4, bins=32, seed=42)


@pytest.fixture(scope="module")
def points_and_sizes(spark):
    training_set = TrainingSet(make_payments(spark, 12_000), FEATURES)
    return materialize(training_set.points), (
        training_set.sizes[0],
        training_set.sizes[1],
    )


def test_large_forest_uses_block_training_and_matches_mllib_scores(spark, monkeypatch):
    label = (col("tx_id") % 2).cast("int")
    df = make_payments(spark, 130_000).withColumns(
        {"is_fraud": label, "amount": col("amount") * (1 + 2 * label)}
    )
    training_set = TrainingSet(
        df, ["amount"], settings=Settings(forest_trees=10, forest_depth=2)
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestClassifier,
            "fit",
            lambda *_: pytest.fail("The forest did not grow from blocks"),
        )
        actual = training_set.fit(FOREST, "blocks")
    monkeypatch.setattr(training, "_MAX_MLLIB_FOREST_ROWS", 10**9)
    expected = training_set.fit(FOREST, "mllib")
    assert {node.tree_no for node in actual.nodes} == set(range(10))
    assert max(node.node_no for node in actual.nodes) < 2**3
    assert (
        df.agg(avg(F.abs(actual.probability() - expected.probability()))).first()[0]
        < 0.01
    )


def test_trees_match_mllib_without_random_sampling(
    spark, points_and_sizes, monkeypatch
):
    points, sizes = points_and_sizes
    monkeypatch.setattr(bagging, "bootstrap", lambda counts, *_: counts)
    actual = replace(SMALL_FOREST, tried=len(FEATURES), depth=6).grow(points, sizes)
    estimator = RandomForestClassifier(
        labelCol="is_fraud",
        numTrees=3,
        maxDepth=6,
        maxBins=32,
        featureSubsetStrategy="all",
        bootstrap=False,
        seed=42,
    )
    expected = tree_nodes(
        spark,
        estimator.fit(points.withColumn("features", array_to_vector("point"))),
        FEATURES,
    )
    assert len(actual) > 3 * 6 and [node[:4] for node in actual] == [
        node[:4] for node in expected
    ]
    node_values = (
        np.array([node[4:] for node in nodes], float) for nodes in (actual, expected)
    )
    np.testing.assert_allclose(*node_values, rtol=1e-7, atol=1e-9)


def test_forest_depends_on_seed_but_not_partitions_or_batch_size(
    points_and_sizes, set_conf
):
    baseline = SMALL_FOREST.grow(*points_and_sizes)
    set_conf("spark.sql.shuffle.partitions", "3")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    assert (
        SMALL_FOREST.grow(*points_and_sizes)
        == baseline
        != replace(SMALL_FOREST, seed=-1).grow(*points_and_sizes)
    )


@pytest.mark.parametrize("rows", [1, 1_000])
def test_bootstrap_counts_have_poisson_moments_and_are_uncorrelated(rows):
    counts = np.full(100_000, rows)
    draws, other_tree, other_block = (
        bagging.bootstrap(counts, 42, *indices) for indices in [(0, 0), (1, 0), (0, 1)]
    )
    assert (draws.mean(), draws.var()) == pytest.approx((rows, rows), rel=0.02)
    assert (
        np.abs(np.corrcoef([draws, other_tree, other_block]) - np.eye(3)).max() < 0.02
    )


def test_each_node_samples_features_uniformly_without_replacement():
    route = [(None, None, np.arange(9_000).reshape(-1, 2))]
    feature_subsets = bagging.candidates(9, 3, 42, 0, route)
    assert feature_subsets.shape == (9_000, 3) and (np.diff(feature_subsets) > 0).all()
    assert np.bincount(feature_subsets.ravel()) == pytest.approx([3_000] * 9, rel=0.05)


def test_block_trained_forest_is_promoted_and_scores_delivery(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "_MAX_MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("The forest did not grow from blocks"),
    )
    # Synthetic payments. Fraud falls in an amount range that neither a linear model nor a single split can separate.
    lines = [
        f"1,TRANSFER,{n},C{n},{n},0,M1,0,{n},{int(100 <= n < 160)},0"
        for n in range(1, 301)
    ]
    settings = Settings(
        folds=2, forest_trees=10, forest_depth=4, boosting_rounds=1, boosting_depth=1
    )
    scored = load_train_and_score(
        make_deliveries(spark, [HEADER, *lines]), str(tmp_path), "run", settings
    ).collect()
    assert len(scored) == 300 and {row.algorithm for row in scored} == {FOREST}
    assert sum(row.is_fraud == bool(row.label) for row in scored) >= 285
