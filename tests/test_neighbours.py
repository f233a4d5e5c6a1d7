from collections import Counter

import numpy as np
import pytest

from paywarden.functions.features import model_inputs
from paywarden.functions.spatial import KDTreePartitioner
from paywarden.operators import neighbours
from paywarden.operators.features import select_eligible, select_trainable
from paywarden.operators.neighbours import nearest_neighbours
from paywarden.operators.oversampling import oversample
from paywarden.queries import sampling as queries
from paywarden.schema import SERVING_FEATURES
from paywarden.session import create_small_dataframe
from paywarden.sources.datasets import read_transactions

chance = np.random.default_rng(5)
POINT_CLOUDS = {
    "heavy tails": chance.lognormal(8, 2, (1_500, 5))
    * (chance.random((1_500, 5)) < 0.7),
    "even in five dimensions": chance.random((1_500, 5)),
    "a third are copies": np.vstack(
        [np.full((500, 3), 0.5), chance.random((1_000, 3))]
    ),
    "a coarse grid": chance.integers(0, 6, (1_000, 3)).astype(float),
    "all the same": np.ones((400, 2)),
    "one far outlier": np.vstack([chance.random((300, 2)), [[1e15, -1e15]]]),
    "three points": np.array([[0.0], [1.0], [5.0]]),
}


def make_points_df(spark, points, labels=None):
    labels = [1] * len(points) if labels is None else labels
    rows = [
        {"tx_id": n, "is_fraud": label, "point": list(point)}
        for n, (point, label) in enumerate(zip(points, labels))
    ]
    return create_small_dataframe(
        spark, rows, "tx_id bigint, is_fraud int, point array<double>"
    )


def pairwise_distances(points):
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def validate_and_get_distances(neighbours_df, ids, points):
    """Validate a k-NN result and return the reported and brute-force neighbour distances."""
    index_by_id = {tx_id: i for i, tx_id in enumerate(ids)}
    distances = pairwise_distances(points)
    k = min(5, len(points) - 1)
    rows = sorted(neighbours_df.collect())
    assert [row[:2] for row in rows] == [
        (tx_id, rank) for tx_id in ids for rank in range(1, k + 1)
    ]
    assert len({(row.tx_id, row.neighbour_tx_id) for row in rows}) == len(rows)
    reported = np.array([row.distance for row in rows])
    np.testing.assert_allclose(
        reported,
        [
            distances[index_by_id[row.tx_id], index_by_id[row.neighbour_tx_id]]
            for row in rows
        ],
    )
    return reported.reshape(-1, k), np.sort(distances, axis=1)[:, :k]


@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_exact_neighbours_match_brute_force_search(spark, as_if_large, name):
    points = POINT_CLOUDS[name]
    neighbours_df = nearest_neighbours(make_points_df(spark, points), cell_points=100)
    np.testing.assert_allclose(
        *validate_and_get_distances(neighbours_df, range(len(points)), points)
    )


def test_neighbours_are_exact_when_cell_queries_are_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_MAX_PARTY_POINTS", 100)
    points = POINT_CLOUDS["even in five dimensions"]
    neighbours_df = nearest_neighbours(make_points_df(spark, points), cell_points=100)
    np.testing.assert_allclose(
        *validate_and_get_distances(neighbours_df, range(len(points)), points)
    )


def test_cells_smaller_than_k_use_neighbours_from_other_cells(spark):
    points = POINT_CLOUDS["heavy tails"][:60]
    neighbours_df = nearest_neighbours(
        make_points_df(spark, points), min_recall=0, cell_points=4
    )
    np.testing.assert_allclose(
        *validate_and_get_distances(neighbours_df, range(60), points)
    )


@pytest.mark.parametrize(
    "name", ["heavy tails", "even in five dimensions", "a third are copies"]
)
def test_approximate_neighbours_meet_min_recall(spark, name):
    points = POINT_CLOUDS[name]
    reported, exact = validate_and_get_distances(
        nearest_neighbours(make_points_df(spark, points), min_recall=0.9),
        range(len(points)),
        points,
    )
    assert (np.diff(reported) >= 0).all() and (
        reported <= exact[:, -1:] * (1 + 1e-12)
    ).mean() >= 0.9


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_than_two_points_have_no_neighbours(spark, count):
    assert nearest_neighbours(make_points_df(spark, np.ones((count, 2)))).isEmpty()


def test_duplicate_points_do_not_skew_partitions():
    points = np.vstack([np.zeros((5_000, 3)), chance.normal(size=(10_000, 3))])
    tie_breakers = chance.random(len(points))
    partitioner = KDTreePartitioner(points[::10], tie_breakers[::10], least=2, most=32)
    assert np.bincount(partitioner.home(points, tie_breakers)).max() < 700


def test_fraud_neighbour_queries_on_stored_transactions(spark, data_root):
    dataset_dir = f"{data_root}/sf0.1"
    fraud_df = select_trainable(
        select_eligible(read_transactions(spark, dataset_dir)), SERVING_FEATURES
    ).filter("is_fraud = 1")
    rows = sorted(fraud_df.select("tx_id", *model_inputs(SERVING_FEATURES)).collect())
    ids = [row[0] for row in rows]
    points = np.array([row[1:] for row in rows])
    np.testing.assert_allclose(
        *validate_and_get_distances(
            queries.fraud_neighbours(spark, dataset_dir), ids, points
        )
    )
    reported, exact = validate_and_get_distances(
        queries.fraud_neighbours_approx(spark, dataset_dir), ids, points
    )
    assert (reported <= exact[:, -1:] * (1 + 1e-12)).mean() >= 0.9


@pytest.mark.parametrize(
    ("minority", "majority", "label"), [(40, 1_013, 1), (300, 310, 0), (2, 5_001, 1)]
)
def test_synthetic_rows_interpolate_between_nearest_neighbours(
    spark, minority, majority, label
):
    points = np.random.default_rng(6).lognormal(size=(minority + majority, 3))
    rows = oversample(
        make_points_df(spark, points, [label] * minority + [1 - label] * majority)
    ).collect()
    synthetic = [row for row in rows if row.is_synthetic]
    assert Counter(row.is_fraud for row in rows) == {0: majority, 1: majority}
    assert sorted(row.tx_id for row in rows if not row.is_synthetic) == list(
        range(len(points))
    )

    distances = pairwise_distances(points[:minority])
    for row in synthetic:
        base = points[row.tx_id]
        neighbour = points[row.neighbour_tx_id]
        assert (
            row.neighbour_tx_id
            in np.argsort(distances[row.tx_id])[: min(5, minority - 1)]
            and 0 <= row.gap < 1
        )
        np.testing.assert_allclose(row.point, base + row.gap * (neighbour - base))
    samples_per_base = np.bincount([row.tx_id for row in synthetic], minlength=minority)
    assert samples_per_base.max() - samples_per_base.min() <= 1
    assert (
        abs(np.mean([row.gap for row in synthetic]) - 0.5) < 1.5 / len(synthetic) ** 0.5
    )


@pytest.mark.parametrize("labels", [[0, 0, 0, 1], [0, 0, 1, 1], [0, 0], []])
def test_oversampling_is_noop_for_balanced_classes_or_too_few_minority_rows(
    spark, labels
):
    assert oversample(
        make_points_df(spark, np.ones((len(labels), 2)), labels)
    ).count() == len(labels)


def test_oversampling_is_deterministic_for_a_seed(spark):
    points_df = make_points_df(
        spark, POINT_CLOUDS["a coarse grid"], [1] * 150 + [0] * 850
    )

    def collect_synthetic_rows(df, seed):
        return sorted(oversample(df, seed=seed).filter("is_synthetic").collect())

    assert (
        collect_synthetic_rows(points_df, 42)
        == collect_synthetic_rows(points_df.repartition(3), 42)
        != collect_synthetic_rows(points_df, 43)
    )


def test_oversampling_balances_stored_transactions(spark, small_dir):
    class_counts = dict(
        queries.oversample_minority(spark, small_dir)
        .groupBy("is_fraud")
        .count()
        .collect()
    )
    trainable_df = select_trainable(
        select_eligible(read_transactions(spark, small_dir)), SERVING_FEATURES
    )
    assert (
        class_counts[0]
        == class_counts[1]
        == trainable_df.filter("is_fraud = 0").count()
    )
