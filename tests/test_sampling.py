from collections import Counter
from math import ceil

import pytest
from pyspark.sql.functions import col, desc, when

from paywarden.operators import sampling
from paywarden.operators.features import compute_transaction_features
from paywarden.queries import sampling as queries
from paywarden.sources.datasets import read_transactions
from tests.comparing import assert_same_rows


def make_labelled_df(spark, legitimate, fraud, other=3):
    label = (
        when(col("id") < fraud, 1).when(col("id") < fraud + legitimate, 0).otherwise(2)
    )
    return spark.range(legitimate + fraud + other).select(
        col("id").alias("tx_id"), label.alias("is_fraud")
    )


def count_by(df, *columns):
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    )


def is_close_count(count, expected):
    return abs(count - expected) <= 5 * expected**0.5 + 5


@pytest.mark.parametrize("size", [0, 1, 4_321, 19_999, 20_000, 50_000])
def test_random_sample_has_exact_size_and_is_uniform(spark, size):
    ids = [
        row.tx_id
        for row in sampling.random_sample(
            make_labelled_df(spark, 19_000, 997), size
        ).collect()
    ]
    assert len(ids) == len(set(ids)) == min(size, 20_000)
    assert is_close_count(sum(tx_id < 5_000 for tx_id in ids), len(ids) / 4)
    assert is_close_count(sum(tx_id % 8 == 0 for tx_id in ids), len(ids) / 8)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.random_sample(df, 100, seed),
        lambda df, seed: sampling.ratio_sample(df, seed=seed),
        lambda df, seed: sampling.capped_class_sample(df, 30, seed),
        lambda df, seed: sampling.downsample_legitimate(df, 100, seed),
        lambda df, seed: sampling.stratified_split(df, seed=seed),
        lambda df, seed: sampling.stratified_folds(df, seed=seed),
    ],
)
def test_sampling_depends_on_seed_not_partitioning(spark, draw):
    df = make_labelled_df(spark, 900, 50)
    baseline = set(draw(df, 42).collect())
    assert baseline == set(
        draw(df.repartition(5).sortWithinPartitions(desc("tx_id")), 42).collect()
    )
    assert baseline != set(draw(df, 43).collect())


@pytest.mark.parametrize(
    ("legitimate", "fraud", "drawn"), [(900, 20, 100), (30, 20, 30), (30, 0, 0)]
)
def test_ratio_sample_keeps_all_fraud_rows(spark, legitimate, fraud, drawn):
    assert count_by(
        sampling.ratio_sample(make_labelled_df(spark, legitimate, fraud)), "is_fraud"
    ) == Counter({0: drawn, 1: fraud})


def test_capped_class_sample_caps_each_class_independently(spark):
    assert count_by(
        sampling.capped_class_sample(make_labelled_df(spark, 900, 20), 50), "is_fraud"
    ) == {0: 50, 1: 20}


@pytest.mark.parametrize(
    ("legitimate", "fraud"), [(90, 10), (9_001, 77), (3, 1), (7, 0), (0, 0)]
)
def test_stratified_split_has_exact_sizes(spark, legitimate, fraud):
    sizes = count_by(
        sampling.stratified_split(make_labelled_df(spark, legitimate, fraud)),
        "split",
        "is_fraud",
    )
    total = legitimate + fraud
    assert sizes.total() == total
    assert sizes["test", 0] + sizes["test", 1] == ceil(total / 5)
    assert abs(sizes["test", 1] - ceil(total / 5) * fraud / max(total, 1)) <= 0.5


@pytest.mark.parametrize(("legitimate", "fraud"), [(9_003, 77), (5, 3), (1, 0)])
def test_per_class_fold_sizes_differ_by_at_most_one(spark, legitimate, fraud):
    sizes = count_by(
        sampling.stratified_folds(make_labelled_df(spark, legitimate, fraud)),
        "is_fraud",
        "fold",
    )
    for label, count in ((0, legitimate), (1, fraud)):
        fold_sizes = [sizes[label, fold] for fold in range(5)]
        assert sum(fold_sizes) == count and max(fold_sizes) - min(fold_sizes) <= 1


def test_folds_are_independent_of_train_test_split(spark, data_dir):
    joined_df = queries.stratified_split(spark, data_dir).join(
        queries.stratified_folds(spark, data_dir), "tx_id"
    )
    holdout_counts = count_by(joined_df.filter("split = 'test'"), "fold")
    assert all(
        is_close_count(holdout_counts[fold], holdout_counts.total() / 5)
        for fold in range(5)
    )


def test_training_sample_computes_features_from_full_history(spark, small_dir):
    transactions_df = read_transactions(spark, small_dir)
    features_df = compute_transaction_features(transactions_df)
    sample_df = sampling.training_sample(transactions_df, 100)
    assert count_by(sample_df, "is_fraud") == {
        0: 100,
        1: features_df.filter("is_fraud = 1").count(),
    }
    assert set(sample_df.collect()) <= set(features_df.collect())
    assert_same_rows(
        queries.training_sample(spark, small_dir),
        features_df.filter("is_fraud IN (0, 1)"),
    )


@pytest.mark.parametrize(
    "query", [queries.random_sample, queries.ratio_sample, queries.capped_class_sample]
)
def test_sampled_transactions_are_unchanged(spark, data_dir, query):
    sample_df = query(spark, data_dir)
    assert not sample_df.isEmpty()
    assert sample_df.exceptAll(
        read_transactions(spark, data_dir).select(*sample_df.columns)
    ).isEmpty()


@pytest.mark.parametrize(
    ("legitimate", "fraud", "expected"),
    [
        (72, 8, [(0, 1.0, 80 / 144), (1, 9.0, 5.0)]),
        (4, 0, [(0, 1.0, 0.5)]),
        (0, 4, [(1, 0.0, 0.5)]),
    ],
)
def test_class_weights(spark, legitimate, fraud, expected):
    assert_same_rows(
        sampling.with_class_weights(make_labelled_df(spark, legitimate, fraud))
        .drop("tx_id")
        .distinct(),
        expected,
    )
