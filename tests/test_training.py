import time
from collections import Counter
from dataclasses import replace
from math import ceil

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, lit

from paywarden.functions.features import model_inputs
from paywarden.model import Model
from paywarden.operators import training as fitting
from paywarden.operators.experiments import Experiment
from paywarden.operators.features import (
    select_eligible,
    select_trainable,
    compute_transaction_features,
)
from paywarden.operators.training import TrainingSet, tree_nodes
from paywarden.plans import studies, training
from paywarden.plans.end_to_end import load_train_and_score
from paywarden.plans.ingest import reload_transactions
from paywarden.queries import training as queries
from paywarden.schema import (
    ALGORITHMS,
    BOOSTED,
    CV_METRICS,
    ELIGIBLE_TYPES,
    FOREST,
    SERVING_FEATURES,
)
from paywarden.sources import datasets, deliveries
from paywarden.sources.model_store import ModelNotFound, ModelStore
from paywarden.sources.predictions import PredictionTable
from paywarden.sources.tables import SupersededWriteError
from paywarden.sources.warehouse import Warehouse
from tests.building import SMALL_MODEL_SETTINGS, pairwise_auc, make_stump_model
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def transactions(spark, data_dir):
    return datasets.read_transactions(spark, data_dir)


@pytest.fixture(scope="module")
def usable(transactions):
    return select_trainable(select_eligible(transactions), SERVING_FEATURES)


@pytest.fixture(scope="module")
def single_feature_area(usable):
    """Return the baseline ROC AUC that models must beat, using only the origin balance decrease as the score."""
    return pairwise_auc(usable.select("is_fraud", "balance_diff_orig").collect())


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.mark.parametrize(
    ("algorithm", "estimator"),
    [
        (BOOSTED, lambda: GBTClassifier(maxIter=5, maxDepth=4)),
        (FOREST, lambda: RandomForestClassifier(maxDepth=8)),
    ],
)
def test_portable_model_matches_mllib_probabilities(
    spark, usable, algorithm, estimator
):
    train_df = usable.withColumns(
        {
            "features": array_to_vector(array(*model_inputs(SERVING_FEATURES))),
            "label": col("is_fraud"),
        }
    )
    mllib_model = estimator().fit(train_df)
    model = Model(
        "v",
        algorithm,
        SERVING_FEATURES,
        ELIGIBLE_TYPES,
        nodes=tree_nodes(spark, mllib_model, SERVING_FEATURES),
    )
    probabilities = np.array(
        mllib_model.transform(train_df)
        .select(model.probability(), vector_to_array("probability")[1])
        .collect()
    )
    assert len(model.nodes) == mllib_model.totalNumNodes
    np.testing.assert_allclose(probabilities[:, 0], probabilities[:, 1], atol=1e-12)


def test_weighted_logistic_fit_minimizes_regularized_loss(spark, data_dir, usable):
    data = np.array(
        usable.select("is_fraud", lit(1.0), *model_inputs(SERVING_FEATURES)).collect()
    )
    labels, inputs = data[:, 0], data[:, 1:]
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    penalty = np.diag([0.0, *[1.0] * 5])

    def objective(coefs):
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (inputs @ coefs))
            + coefs @ penalty @ coefs / 2
        )

    optimal_coefs = np.zeros(6)
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -inputs @ optimal_coefs))
        hessian = (
            inputs.T * weights * probabilities * (1 - probabilities)
        ) @ inputs + penalty
        optimal_coefs -= np.linalg.solve(
            hessian,
            inputs.T @ (weights * (probabilities - labels)) + penalty @ optimal_coefs,
        )
    fitted_coefs = dict(queries.weighted_logistic_fit(spark, data_dir).collect())
    assert objective(
        np.array([fitted_coefs[term] for term in ("intercept", *SERVING_FEATURES)])
    ) <= 1.0001 * objective(optimal_coefs)


def test_holdout_and_validation_rows_do_not_leak_into_training(usable, monkeypatch):
    train_ids_by_version = {}

    def record_training_ids(training_set, algorithm, version):
        train_ids_by_version[version] = {
            row.tx_id for row in training_set.points.collect()
        }
        return make_stump_model(version, 0.1, 0.9)

    monkeypatch.setattr(TrainingSet, "fit", record_training_ids)
    experiment = Experiment(
        usable, SERVING_FEATURES, ELIGIBLE_TYPES, training.Settings()
    )
    experiment.fit(FOREST, "final")
    fold_sizes = {
        row.fold: row.fraud_rows + row.legit_rows
        for row in experiment.cross_validate(FOREST).collect()
    }

    train_ids = train_ids_by_version.pop("final")
    test_ids = {row.tx_id for row in experiment.test.collect()}
    assert not train_ids & test_ids and len(train_ids) + len(test_ids) == usable.count()
    assert Counter(
        tx_id for tx_ids in train_ids_by_version.values() for tx_id in tx_ids
    ) == dict.fromkeys(train_ids, 4)
    assert fold_sizes == {
        fold: len(train_ids - train_ids_by_version[f"{FOREST}_fold_{fold}"])
        for fold in range(5)
    }


def test_training_requires_both_classes(usable):
    with pytest.raises(ValueError, match="two rows of each class"):
        TrainingSet(usable.filter("is_fraud = 0"), SERVING_FEATURES).fit(BOOSTED, "v")


def test_all_algorithms_are_validated_on_same_folds_without_synthetic_rows(
    spark, data_dir, usable, single_feature_area
):
    fold_metrics = queries.cross_validate_models(
        spark, data_dir, SMALL_MODEL_SETTINGS
    ).collect()
    assert (
        len(fold_metrics) == 6
        and len({(row.fold, row.fraud_rows, row.legit_rows) for row in fold_metrics})
        == 2
    )
    assert sum(row.fraud_rows + row.legit_rows for row in fold_metrics) == 3 * (
        usable.count() * 4 // 5
    )
    assert all(row.roc_auc > single_feature_area for row in fold_metrics)


def test_training_run_records_three_candidates_and_promotes_highest_auc(
    spark, data_dir, transactions, single_feature_area
):
    rows = sorted(
        queries.train_and_promote(spark, data_dir, SMALL_MODEL_SETTINGS).collect(),
        key=lambda row: ALGORITHMS.index(row[0]),
    )
    labels = [
        row.is_fraud
        for row in select_eligible(transactions).filter("is_fraud IN (0, 1)").collect()
    ]
    assert [row.algorithm for row in rows] == list(ALGORITHMS)
    assert [row for row in rows if row.is_champion] == [
        max(rows, key=lambda row: row.roc_auc)
    ]
    assert {(row.training_rows, float(row.fraud_rate)) for row in rows} == {
        (len(labels), round(np.mean(labels), 4))
    }
    assert all(row.roc_auc > single_feature_area for row in rows)


def test_training_retry_reuses_sample_and_completed_candidates(
    spark, data_dir, transactions, store, monkeypatch
):
    original_fit = TrainingSet.fit
    fitted_algorithms = set()
    failing_algorithms = {FOREST}

    def fit_or_fail(training_set, algorithm, version):
        if algorithm in failing_algorithms:
            raise InterruptedError
        fitted_algorithms.add(algorithm)
        return original_fit(training_set, algorithm, version)

    monkeypatch.setattr(TrainingSet, "fit", fit_or_fail)
    previous_runs_df = store.runs.append(datasets.read(spark, data_dir, "model_runs"))
    with pytest.raises(InterruptedError):
        training.train_and_promote(
            transactions, store, "manual__2025-04-06T00:00:00", SMALL_MODEL_SETTINGS
        )
    assert_same_rows(
        store.runs.read().filter("is_champion"), previous_runs_df.filter("is_champion")
    )
    with pytest.raises(ModelNotFound):
        store.champion()

    failing_algorithms.clear()
    fitted_algorithms.clear()
    changed_df = transactions.filter("step < 100")
    rows = training.train_and_promote(
        changed_df, store, "manual__2025-04-06T00:00:00", SMALL_MODEL_SETTINGS
    ).collect()
    assert (
        fitted_algorithms == {FOREST}
        and len(rows) == 3
        and len({row.training_rows for row in rows}) == 1
    )
    assert all(row[metric] is not None for row in rows for metric in CV_METRICS)
    assert (
        store.runs.read().select("id").distinct().count()
        == previous_runs_df.count() + 3
    )
    assert_same_rows(
        store.runs.read().filter("is_champion").select("model_version"),
        [(store.champion().model_version,)],
    )


def test_csv_to_predictions_scores_complete_rows_and_beats_baseline(spark, data_dir):
    rows = queries.csv_to_predictions(spark, data_dir, SMALL_MODEL_SETTINGS).collect()
    for row in rows:
        has_null_balance = None in (
            row.old_balance_orig,
            row.new_balance_orig,
            row.new_balance_dest,
        )
        assert (
            (row.fraud_probability is None)
            == (row.is_fraud is None)
            == has_null_balance
        )
    scored_rows = [row for row in rows if row.fraud_probability is not None]
    assert len({row.algorithm for row in rows}) == 1
    assert pairwise_auc(
        [(row.label, row.fraud_probability) for row in scored_rows]
    ) > pairwise_auc(
        [
            (row.label, row.old_balance_orig - row.new_balance_orig)
            for row in scored_rows
        ]
    )


def test_pipeline_resumes_after_interruption_without_duplicates(
    spark, data_dir, tmp_path, store, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    input_deliveries = deliveries.from_tables(spark, data_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PredictionTable, "replace_batch", raise_interrupted)
        load_train_and_score(
            input_deliveries, str(tmp_path), "daily", SMALL_MODEL_SETTINGS
        )
    scored_df = load_train_and_score(
        input_deliveries, str(tmp_path), "daily", SMALL_MODEL_SETTINGS
    )
    assert_same_rows(
        scored_df.select("tx_id"),
        select_eligible(warehouse.transactions.read()).select("tx_id"),
    )
    assert warehouse.ingestion_log.read().count() == input_deliveries.files.count()
    assert store.runs.read().count() == store.bundles.read().count() == 3


def test_pipeline_retry_raises_when_load_is_superseded(
    spark, small_dir, tmp_path, store
):
    input_deliveries = deliveries.from_tables(spark, small_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    for run_id in ("stopped", "later"):
        reload_transactions(input_deliveries, warehouse, tag=run_id)
    with pytest.raises(SupersededWriteError, match="stopped"):
        load_train_and_score(
            input_deliveries, str(tmp_path), "stopped", SMALL_MODEL_SETTINGS
        )
    assert not store.runs.exists()


def test_same_seed_produces_same_trees_regardless_of_parallelism(spark, data_root):
    train_df = select_trainable(
        select_eligible(datasets.read_transactions(spark, f"{data_root}/sf0.1")),
        SERVING_FEATURES,
    )
    assert train_df.count() > 64_000
    spark_conf = spark.sparkContext._jsc.sc().conf()
    nodes_per_run = []
    try:
        for parallelism in (2, 5):
            spark_conf.set("spark.default.parallelism", str(parallelism))
            assert spark.sparkContext.defaultParallelism == parallelism
            training_set = TrainingSet(
                train_df.repartition(parallelism),
                SERVING_FEATURES,
                settings=SMALL_MODEL_SETTINGS,
            )
            nodes_per_run.append(
                [
                    (algorithm, *node)
                    for algorithm in (FOREST, BOOSTED)
                    for node in training_set.fit(algorithm, "v").nodes
                ]
            )
    finally:
        spark_conf.remove("spark.default.parallelism")
    assert_same_rows(*nodes_per_run)


def test_boosted_fits_reuse_partition_layout_and_respect_concurrency_limit(
    spark, small_dir, monkeypatch
):
    original_lay_out = fitting._lay_out
    original_fit = GBTClassifier.fit
    layout_calls = []
    fit_intervals = []

    def timed_fit(*args):
        start = time.monotonic()
        model = original_fit(*args)
        fit_intervals.append((start, time.monotonic()))
        return model

    monkeypatch.setattr(
        fitting,
        "_lay_out",
        lambda *args: layout_calls.append(args) or original_lay_out(*args),
    )
    monkeypatch.setattr(GBTClassifier, "fit", timed_fit)
    transactions_df = datasets.read_transactions(spark, small_dir)
    experiment = studies.build_full_experiment(
        transactions_df, replace(SMALL_MODEL_SETTINGS, parallel_fits=2)
    )
    studies.study_features(experiment, sizes=[4, 5, 6, 7])
    experiment.cross_validate(BOOSTED)
    assert (len(layout_calls), len(fit_intervals)) == (1, 7)
    assert (
        max(
            sum(start <= timestamp < end for start, end in fit_intervals)
            for timestamp, _ in fit_intervals
        )
        == 2
    )
