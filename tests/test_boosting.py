import gc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import array, col, floor, lit, pmod, when, xxhash64

from paywarden.functions import histograms
from paywarden.operators import boosting, training
from paywarden.operators.evaluation import summarize_folds
from paywarden.operators.training import Settings, TrainingSet
from paywarden.plans.training import TrainingRun
from paywarden.schema import BOOSTED
from paywarden.sources.model_store import ModelStore, load_model

FEATURES = ["amount", "balance_diff_orig", "account_tx_count", "old_balance_dest"]
SETTINGS = Settings(boosting_rounds=4, boosting_depth=3)


def make_payments(spark, n_rows):
    """Generate payments with continuous, zero-inflated, low-cardinality and constant features and a noisy label."""

    def sample_uniform(seed):
        return pmod(xxhash64("id", lit(seed)), 10_007) / 10_007

    return spark.range(n_rows).select(
        col("id").alias("tx_id"),
        (1 + 1_000 * sample_uniform(1)).alias("amount"),
        when(sample_uniform(2) < 0.4, 0.0)
        .otherwise(sample_uniform(3) - 0.5)
        .alias("balance_diff_orig"),
        floor(5 * sample_uniform(4)).alias("account_tx_count"),
        lit(0.0).alias("old_balance_dest"),
        (
            sample_uniform(5)
            < 0.05 + 0.5 * sample_uniform(1) * sample_uniform(2) * sample_uniform(4)
        )
        .cast("int")
        .alias("is_fraud"),
    )


def assert_blocks_match_mllib(df, settings, monkeypatch):
    training_set = TrainingSet(df, FEATURES, settings=settings).subset(
        col("tx_id") % 10 > 0
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            GBTClassifier,
            "fit",
            lambda *_: pytest.fail("The rows were not boosted in blocks"),
        )
        actual = training_set.fit(BOOSTED, "blocks")
    monkeypatch.setattr(training, "_MAX_MLLIB_BOOSTING_ROWS", 10**9)
    expected = training_set.fit(BOOSTED, "mllib")
    assert [node[:4] for node in actual.nodes] == [node[:4] for node in expected.nodes]
    node_stats = (
        np.array([node[4:] for node in model.nodes], float)
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*node_stats, rtol=1e-7, atol=1e-9)


def test_large_input_uses_block_boosting_and_matches_mllib(spark, monkeypatch):
    assert_blocks_match_mllib(make_payments(spark, 120_000), SETTINGS, monkeypatch)


def test_checkpointing_and_executor_side_aggregation_do_not_change_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "_MAX_MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(boosting, "_CHECKPOINT_ROUNDS", 2)
    monkeypatch.setattr(boosting, "_HISTOGRAMS_TO_DRIVER", 1)
    assert_blocks_match_mllib(
        make_payments(spark, 5_000),
        replace(SETTINGS, boosting_leaf_rows=400),
        monkeypatch,
    )


@pytest.mark.parametrize("copies", [1, 70_000])
def test_rows_with_same_bins_and_label_aggregate_into_one_cell(spark, copies):
    point = array(col("id") % 3 + col("id") / 10**7, lit(0.0))
    df = spark.range(6 * copies).select(
        (col("id") % 2).alias("is_fraud"), point.alias("point")
    )
    blocks, n_cells = boosting._build_block_rdd(
        [boosting._build_packed_cells(df, [np.array([0.5, 1.5]), np.array([])])]
    )
    actual = [
        (label, *cell)
        for label, bins, counts, _ in blocks.values().collect()
        for cell in zip(*bins, counts)
    ]
    assert n_cells == 6 and sorted(actual) == [
        (label, bin_id, 0, copies) for label in (0, 1) for bin_id in range(3)
    ]


def test_histogram_aggregation_leaves_few_objects_for_worker_gc_to_scan(spark):
    def count_gc_objects_after_tally(blocks):
        list(
            histograms.tally(
                blocks, splits={}, nodes=[1], widths=[2], room=0, is_first=True
            )
        )
        yield len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([], 2)
        .mapPartitions(count_gc_objects_after_tally)
        .max()
        <= 11_000
    )


def test_batched_fits_share_spark_jobs_and_match_individual_fits(spark, monkeypatch):
    full_set = TrainingSet(
        make_payments(spark, 5_000),
        FEATURES,
        settings=replace(SETTINGS, boosting_leaf_rows=400),
    )
    subsets = {
        "narrow": full_set.subset(features=FEATURES[:2]),
        "fold": full_set.subset(col("tx_id") % 10 > 0),
        "too_small_to_split": full_set.subset(col("tx_id") < 700),
    }
    individual_models = training.fit_each(spark, BOOSTED, subsets)
    original_totals, jobs = boosting._totals, []
    monkeypatch.setattr(training, "_MAX_MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(
        boosting, "_totals", lambda *args: jobs.append(args) or original_totals(*args)
    )
    batched_models = training.fit_each(spark, BOOSTED, subsets)
    assert (
        list(batched_models) == list(subsets)
        and len(jobs) == SETTINGS.boosting_rounds * SETTINGS.boosting_depth
    )
    for actual, expected in zip(batched_models.values(), individual_models.values()):
        assert [node[:4] for node in actual.nodes] == [
            node[:4] for node in expected.nodes
        ]
        node_stats = (
            np.array([node[4:] for node in model.nodes], float)
            for model in (actual, expected)
        )
        np.testing.assert_allclose(*node_stats, rtol=1e-7, atol=1e-9)


def test_training_run_shares_spark_jobs_between_candidate_and_cv_folds(
    spark, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    original_totals = boosting._totals
    jobs = []
    store.run_table("run", "sample").replace(make_payments(spark, 2_000))
    monkeypatch.setattr(training, "_MAX_MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(
        boosting, "_totals", lambda *args: jobs.append(args) or original_totals(*args)
    )
    run = TrainingRun(
        None,
        store,
        "run",
        replace(SETTINGS, features=FEATURES, boosting_rounds=2, folds=3),
    )
    run._complete(BOOSTED)
    assert len(jobs) == 2 * SETTINGS.boosting_depth

    run_row = store.runs.read().first()
    saved = load_model(store.bundles.read(), run_row.model_version)
    expected = run.experiment.fit(BOOSTED, "alone")
    assert [node[:4] for node in saved.nodes] == [node[:4] for node in expected.nodes]
    cv_metrics = (
        summarize_folds(run.experiment.cross_validate(BOOSTED), []).first().asDict()
    )
    assert all(
        run_row[name] == value
        for name, value in cv_metrics.items()
        if name.startswith("cv_")
    )
