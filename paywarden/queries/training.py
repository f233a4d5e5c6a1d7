"""Queries for training classifiers on transactions and running tuning studies."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.operators.features import select_eligible, select_trainable
from paywarden.operators.training import Settings, TrainingSet
from paywarden.plans import studies, training
from paywarden.plans.end_to_end import load_train_and_score
from paywarden.schema import (
    BOOSTED,
    FOREST,
    HELD_OUT_METRICS,
    LOGISTIC,
    MONEY_COLUMNS,
    SERVING_FEATURES,
)
from paywarden.session import new_run_id, scratch_folder, create_small_dataframe
from paywarden.sources import datasets, deliveries
from paywarden.sources.datasets import read_transactions
from paywarden.sources.model_store import ModelStore


def train_logistic(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit logistic regression on the oversampled training sample and return held-out probabilities."""
    return _probabilities(_new_run(spark, data_dir, settings).train(LOGISTIC))


def train_forest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit a random forest on the oversampled training sample and return held-out probabilities."""
    return _probabilities(_new_run(spark, data_dir, settings).train(FOREST))


def train_boosted(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit gradient-boosted trees on the class-weighted training sample and return held-out probabilities."""
    return _probabilities(_new_run(spark, data_dir, settings).train(BOOSTED))


def train_boosted_full(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit gradient-boosted trees on all 13 features without downsampling and return held-out probabilities."""
    experiment = studies.build_full_experiment(
        read_transactions(spark, data_dir), settings
    )
    return _probabilities(
        training.train_candidate(experiment, BOOSTED, _new_store(spark), new_run_id())
    )


def cross_validate_models(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return metrics for the three candidates on the same five folds, oversampling only within each fold."""
    fold_metrics_df = _new_run(spark, data_dir, settings).cross_validate()
    return fold_metrics_df.select(
        "algorithm",
        "fold",
        "fraud_rows",
        "legit_rows",
        "roc_auc",
        "f1_score",
        "recall_score",
    )


def weighted_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and coefficients of logistic regression on all feature rows with balanced class weights."""
    training_set = TrainingSet(
        select_trainable(
            select_eligible(read_transactions(spark, data_dir)), SERVING_FEATURES
        ),
        SERVING_FEATURES,
    )
    terms = {}
    if all(training_set.sizes.values()):
        model = training_set.fit_weighted_logistic("weighted")
        terms = {"intercept": model.intercept} | dict(
            zip(model.features, model.weights)
        )
    coefficients = [
        {"term": term, "coefficient": value} for term, value in terms.items()
    ]
    return create_small_dataframe(
        spark, coefficients, "term string, coefficient double"
    )


def train_and_promote(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train the three candidates, promote the best to champion and return the rows added to the run history."""
    store = _new_store(spark)
    store.runs.append(datasets.read(spark, data_dir, "model_runs"))
    new_runs_df = training.train_and_promote(
        read_transactions(spark, data_dir), store, new_run_id(), settings
    )
    return new_runs_df.select(
        "algorithm", "training_rows", "fraud_rate", *HELD_OUT_METRICS, "is_champion"
    )


def retrain_from_study(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    study_run_id: str | None = None,
) -> DataFrame:
    """Retrain the candidates on a completed study's features, applying its threshold to the boosted model only."""
    findings = studies.study_findings(
        *datasets.read_score_sets(spark, data_dir), study_run_id
    )
    store = _new_store(spark)
    store.runs.append(datasets.read(spark, data_dir, "model_runs"))
    candidates_df = studies.retrain(
        findings, read_transactions(spark, data_dir), store, new_run_id(), settings
    )
    count_cols = (
        "training_rows",
        "fraud_before",
        "legit_before",
        "fraud_after",
        "legit_after",
    )
    return candidates_df.select(
        "algorithm",
        "study_run_id",
        "features",
        "threshold",
        *count_cols,
        "roc_auc",
        "is_champion"
    )


def csv_to_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train a champion on the latest valid CSV delivery and score that delivery's transfers and cash-outs."""
    scratch_dir = scratch_folder(spark, "end-to-end")
    scored_df = load_train_and_score(
        deliveries.from_tables(spark, data_dir), scratch_dir, new_run_id(), settings
    )
    return scored_df.select(
        "type", *MONEY_COLUMNS, "label", "fraud_probability", "is_fraud", "algorithm"
    )


def feature_selection_study(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return held-out metrics for the top 4 to 13 features by gain, marking the fewest that match the full model."""
    study = studies.study_features(
        studies.build_full_experiment(read_transactions(spark, data_dir), settings)
    )
    studies.write_report(study, scratch_folder(spark, "study"))
    return study.sweep


def threshold_tuning_study(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the full boosted model's held-out precision-recall curve, marking the default and two tuned thresholds."""
    study = studies.study_thresholds(
        studies.build_full_experiment(read_transactions(spark, data_dir), settings)
    )
    studies.write_report(study, scratch_folder(spark, "study"))
    return study.curve


def _new_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, scratch_folder(spark, "models"))


def _new_run(
    spark: SparkSession, data_dir: str, settings: Settings
) -> training.TrainingRun:
    return training.TrainingRun(
        read_transactions(spark, data_dir), _new_store(spark), new_run_id(), settings
    )


def _probabilities(candidate: training.Candidate) -> DataFrame:
    return candidate.scores.withColumnRenamed("score", "probability")
