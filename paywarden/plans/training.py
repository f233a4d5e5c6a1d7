"""Training job: snapshot a sample, train and cross-validate three candidate models, and promote the best."""

import logging
import threading
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, lit

from paywarden.functions.numbers import as_metric
from paywarden.model import Model, format_model_version
from paywarden.operators.evaluation import (
    compute_classification_metrics,
    round_metrics,
    summarize_folds,
)
from paywarden.operators.experiments import Experiment
from paywarden.operators.monitoring import boosting_curve
from paywarden.operators.sampling import training_sample
from paywarden.operators.training import Settings
from paywarden.plans.registry import promote, record_candidates
from paywarden.schema import ALGORITHMS, BOOSTED, ELIGIBLE_TYPES, HELD_OUT_METRICS
from paywarden.session import run_in_parallel, create_small_dataframe
from paywarden.sources.model_store import ModelStore, load_model
from paywarden.sources.tables import Table

log = logging.getLogger(__name__)

CLASS_COUNTS_SCHEMA = "algorithm string, fraud_before bigint, legit_before bigint, fraud_after bigint, legit_after bigint"


class Sample(NamedTuple):
    """A stored training sample, with its ``training_rows`` and ``fraud_rate``."""

    rows: DataFrame
    summary: Row


class Candidate(NamedTuple):
    """A saved model with its scores and metrics on the held-out set."""

    model: Model
    scores: DataFrame
    metrics: Row


def snapshot_sample(
    transactions: DataFrame, snapshot: Table, settings: Settings = Settings()
) -> Sample:
    """Draw the training sample with the configured features and overwrite the snapshot table."""
    sample_df = training_sample(
        transactions, settings.max_legitimate_rows, settings.seed, settings.features
    )
    return _describe(snapshot.replace(sample_df))


def train_candidate(
    experiment: Experiment, algorithm: str, store: ModelStore, run_id: str
) -> Candidate:
    """Fit and save a model unless the run already saved it, then evaluate the copy loaded from the store.

    The held-out metrics, the class counts before and after oversampling, and (for boosted models) the ROC AUC
    every 50 trees are stored with the run.
    """
    version = format_model_version(algorithm, run_id)
    if store.bundles.has(version):
        model = load_model(store.bundles.read(), version)
    else:
        model = store.save(experiment.fit(algorithm, version))
    if algorithm == BOOSTED:
        store.run_table(run_id, "boosting_curve").replace(
            boosting_curve(experiment.test, [model])
        )
    counts = {"algorithm": algorithm} | experiment.class_counts(algorithm)
    store.run_table(run_id, f"{algorithm}_class_counts").replace(
        create_small_dataframe(store.spark, [counts], CLASS_COUNTS_SCHEMA)
    )
    log.info("%s: class counts %s", version, counts)
    scores = experiment.held_out_scores(model)
    metrics_df = store.run_table(run_id, f"{algorithm}_metrics").replace(
        round_metrics(compute_classification_metrics(scores))
    )
    metrics = metrics_df.select(*HELD_OUT_METRICS).first()
    log.info("%s: held-out metrics %s", version, metrics)
    return Candidate(model, scores, metrics)


class TrainingRun:
    """A resumable training run. Restarting with the same ``run_id`` reuses its sample and completed work."""

    def __init__(
        self,
        transactions: DataFrame,
        store: ModelStore,
        run_id: str,
        settings: Settings = Settings(),
    ):
        self.store, self.run_id = store, run_id
        snapshot = store.run_table(run_id, "sample")
        if snapshot.exists():
            self.sample = _describe(snapshot.read())
        else:
            self.sample = snapshot_sample(transactions, snapshot, settings)
        self.experiment = Experiment(
            self.sample.rows, settings.features, ELIGIBLE_TYPES, settings
        )
        self._recording = threading.Lock()

    def train(self, algorithm: str) -> Candidate:
        return train_candidate(self.experiment, algorithm, self.store, self.run_id)

    def cross_validate(self) -> DataFrame:
        """Return each algorithm's per-fold metrics, and store them with their means and standard deviations."""
        per_algorithm = run_in_parallel(
            self.store.spark, self.experiment.cross_validate, ALGORITHMS
        )
        fold_metrics = self.store.run_table(self.run_id, "folds").replace(
            reduce(DataFrame.unionByName, per_algorithm)
        )
        summaries = self.store.run_table(self.run_id, "fold_summary").replace(
            summarize_folds(fold_metrics, ["algorithm"])
        )
        for summary in summaries.collect():
            log.info("Cross-validation: %s", summary)
        return fold_metrics

    def finish(self) -> DataFrame:
        """Train and record any pending candidates, promote the best, and return the run's history rows."""
        pending = [
            name
            for name in ALGORITHMS
            if not self.store.runs.has(format_model_version(name, self.run_id))
        ]
        run_in_parallel(self.store.spark, self._complete, pending)
        if promote(self.store, self.run_id) is None:
            raise ValueError(
                f"Run {self.run_id} has no winner, because its held-out rows lack a class"
            )
        return self.store.runs.read().filter(col("run_id") == self.run_id)

    def _complete(self, algorithm: str) -> None:
        version = format_model_version(algorithm, self.run_id)
        fold_models = []
        if self.experiment.shares_jobs(algorithm) and not self.store.bundles.has(
            version
        ):
            model, fold_models = self.experiment.fit_with_folds(algorithm, version)
            self.store.save(model)
        tasks = (
            self.train,
            partial(self.experiment.cross_validate, fold_models=fold_models),
        )
        candidate, fold_metrics = run_in_parallel(
            self.store.spark, lambda task: task(algorithm), tasks
        )
        metadata = {
            "run_id": self.run_id,
            "algorithm": algorithm,
            "model_version": version,
        }
        metadata |= self.sample.summary.asDict() | candidate.metrics.asDict()
        candidate_df = summarize_folds(fold_metrics, []).withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        with self._recording:
            record_candidates(self.store, candidate_df, tag=version)


def train_and_promote(
    transactions: DataFrame,
    store: ModelStore,
    run_id: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the training job end to end and return its three run history rows."""
    return TrainingRun(transactions, store, run_id, settings).finish()


def _describe(df: DataFrame) -> Sample:
    summary = df.agg(
        count("*").alias("training_rows"),
        as_metric(avg("is_fraud")).alias("fraud_rate"),
    ).first()
    log.info("The training sample has %d rows and a fraud rate of %s", *summary)
    return Sample(df, summary)
