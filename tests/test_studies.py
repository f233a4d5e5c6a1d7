from math import ceil

import numpy as np
import pytest

from paywarden.operators.features import select_trainable, compute_transaction_features
from paywarden.queries import training as queries
from paywarden.schema import FULL_FEATURES
from paywarden.sources.datasets import read_transactions
from tests.building import SMALL_MODEL_SETTINGS, pairwise_auc


@pytest.fixture(scope="module")
def usable(spark, data_dir):
    return select_trainable(
        compute_transaction_features(read_transactions(spark, data_dir)), FULL_FEATURES
    ).collect()


@pytest.fixture(scope="module")
def single_feature_area(usable):
    return pairwise_auc([(row.is_fraud, row.balance_diff_orig) for row in usable])


def test_full_model_scores_20_percent_holdout_and_beats_baseline(
    spark, data_dir, usable, single_feature_area
):
    holdout_rows = queries.train_boosted_full(
        spark, data_dir, SMALL_MODEL_SETTINGS
    ).collect()
    assert len(holdout_rows) == ceil(len(usable) / 5)
    assert {row[:2] for row in holdout_rows} <= {row[:2] for row in usable}
    assert pairwise_auc([row[1:] for row in holdout_rows]) > single_feature_area


def test_feature_selection_picks_smallest_top_k_set_within_auc_tolerance(
    spark, data_dir, single_feature_area
):
    sweep = sorted(
        queries.feature_selection_study(spark, data_dir, SMALL_MODEL_SETTINGS).collect()
    )
    ranking = sweep[-1].features
    full_auc = sweep[-1].full_auc
    assert sorted(ranking) == sorted(FULL_FEATURES) and full_auc > single_feature_area
    assert [(row.n_features, row.features) for row in sweep] == [
        (size, ranking[:size]) for size in range(4, 14)
    ]
    assert all(
        abs(float(row.roc_auc - row.delta_auc) - full_auc) <= 1e-4 for row in sweep
    )
    assert [row for row in sweep if row.selected] == [
        row for row in sweep if row.roc_auc >= full_auc - 0.001
    ][:1]


def test_threshold_tuning_flags_best_f1_recall_target_and_default_on_full_curve(
    spark, data_dir, usable, single_feature_area
):
    curve = sorted(
        queries.threshold_tuning_study(spark, data_dir, SMALL_MODEL_SETTINGS).collect()
    )
    assert curve[0].true_positives + curve[0].false_positives == ceil(len(usable) / 5)

    def f1(point):
        return (
            2
            * point.precision_score
            * point.recall_score
            / (point.precision_score + point.recall_score + 1e-9)
        )

    high_recall_points = [point for point in curve if point.recall_score >= 0.98]
    assert [point for point in curve if point.is_best_f1] == [max(curve, key=f1)]
    assert [point for point in curve if point.is_recall_target] == [
        max(high_recall_points, key=lambda point: point.precision_score),
    ]
    assert [point for point in curve if point.is_default] == [
        min(curve, key=lambda point: abs(point.threshold - 0.5))
    ]
    true_positives, false_positives = np.array(
        [(0, 0), *(point[1:3] for point in reversed(curve))]
    ).T
    assert (
        np.trapezoid(
            true_positives / true_positives[-1], false_positives / false_positives[-1]
        )
        > single_feature_area
    )
