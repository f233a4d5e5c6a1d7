import math
import random
from decimal import Decimal

import pytest

from paywarden.operators import evaluation
from tests.building import pairwise_auc, scores
from tests.comparing import assert_same_rows

LABEL_SCORE_PAIRS = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.8),
    (1, 0.6),
    (0, 0.5),
    (0, 0.4),
    (1, 0.3),
    (0, 0.1),
]


def make_single_set_df(spark, pairs):
    return scores(spark, [(1, label, score) for label, score in pairs])


def random_score_sets():
    """Generate sets of (label, score) pairs with dispersed, tied, tightly clustered and extreme scores."""
    rng = random.Random(4)
    transforms = [
        lambda x: x,
        lambda x: round(x, 1),
        lambda x: 0.5 + x * 1e-9,
        lambda x: x**60,
        lambda x: 1 - x**60,
    ]
    return {
        set_id: [
            (label, transform(rng.betavariate(1 + label, 1)))
            for label in rng.choices([0, 0, 1], k=400)
        ]
        for set_id, transform in enumerate(transforms)
    }


def make_scores_df(spark, score_sets):
    return scores(
        spark,
        [(set_id, *pair) for set_id, pairs in score_sets.items() for pair in pairs],
    )


def test_score_equal_to_threshold_is_predicted_positive(spark):
    assert_same_rows(
        evaluation.compute_classification_metrics(
            make_single_set_df(spark, LABEL_SCORE_PAIRS)
        ),
        [(4, 4, 3, 2, 1, 2, 0.6, 0.75, 2 / 3, 0.71875)],
    )


def test_undefined_ratios_are_zero_and_undefined_auc_is_null(spark):
    metrics = evaluation.compute_classification_metrics(
        make_single_set_df(spark, [(0, 0.1)])
    ).first()
    assert (
        metrics.precision_score,
        metrics.recall_score,
        metrics.f1_score,
        metrics.roc_auc,
    ) == (0, 0, 0, None)


def test_metrics_round_half_to_even(spark):
    score_sets = {tp: [(1, 0.9)] * tp + [(0, 0.9)] * (160 - tp) for tp in (1, 3)}
    rounded_df = evaluation.round_metrics(
        evaluation.compute_classification_metrics(
            make_scores_df(spark, score_sets), ["set_id"]
        )
    )
    assert_same_rows(
        rounded_df.select("set_id", "precision_score"),
        [(1, Decimal("0.0062")), (3, Decimal("0.0188"))],
    )


def test_invalid_labels_and_scores_are_filtered_out(spark):
    pairs = [
        (1, 1.0),
        (0, 0.0),
        (0, -0.0),
        (1, None),
        (1, math.nan),
        (1, 1.01),
        (0, -0.1),
        (2, 0.5),
        (-1, 0.5),
    ]
    curve_df = evaluation.compute_pr_curve(
        evaluation.filter_valid_scores(make_single_set_df(spark, pairs))
    )
    assert_same_rows(
        curve_df.select("threshold", "true_positives", "false_positives"),
        [(1.0, 1, 0), (0.0, 1, 2)],
    )


def test_approximate_auc_is_within_tolerance_across_score_distributions(spark):
    score_sets = random_score_sets() | {9: [(1, 0.0), (1, 1.0)]}
    actual = {
        row.set_id: row
        for row in evaluation.approximate_roc_auc(
            make_scores_df(spark, score_sets), ["set_id"]
        ).collect()
    }
    assert actual.pop(9)[1:] == (2, 0, None)
    assert {set_id: row.roc_auc for set_id, row in actual.items()} == pytest.approx(
        {set_id: pairwise_auc(pairs) for set_id, pairs in random_score_sets().items()},
        abs=0.002,
    )


def test_average_precision_does_not_interpolate(spark, as_if_large):
    actual_df = evaluation.average_precision(
        evaluation.compute_pr_curve(make_single_set_df(spark, LABEL_SCORE_PAIRS))
    )
    assert_same_rows(actual_df, [(4, (1 + 2 / 3 + 3 / 4 + 4 / 7) / 4)])


def test_operating_point_selection_and_tie_breaking(spark, as_if_large):
    score_sets = {
        1: LABEL_SCORE_PAIRS,
        2: [(1, 0.75), (0, 0.25)],
        3: [(1, 0.9)] * 49 + [(1, 0.8), (0, 0.1)],
        4: [(0, 0.5)],
    }
    points_df = evaluation.select_operating_points(
        evaluation.compute_pr_curve(make_scores_df(spark, score_sets), ["set_id"]),
        ["set_id"],
    )
    expected = {1: (0.5, 0.6, 0.3), 2: (0.25, 0.75, 0.75), 3: (0.8, 0.8, 0.8)}
    assert_same_rows(
        points_df.select("set_id", "point_name", "threshold"),
        [
            (set_id, *point)
            for set_id, thresholds in expected.items()
            for point in zip(("default", "best_f1", "recall_target"), thresholds)
        ],
    )
