"""Studies on the full feature dataset that select the features and decision threshold for serving."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from paywarden.operators import evaluation, selection
from paywarden.operators.experiments import Experiment
from paywarden.operators.features import compute_transaction_features
from paywarden.operators.training import Settings
from paywarden.plans.training import train_and_promote
from paywarden.schema import (
    ALGORITHMS,
    BOOSTED,
    ELIGIBLE_TYPES,
    FULL_FEATURES,
    SCORE_SETS_SCHEMA,
)
from paywarden.session import run_in_parallel, materialize, create_small_dataframe
from paywarden.sources.model_store import ModelStore
from paywarden.sources.tables import Table

log = logging.getLogger(__name__)

SWEEP_SIZES = range(4, len(FULL_FEATURES) + 1)


class FeatureStudy(NamedTuple):
    """The gain ranking, metrics per feature count, selected and dropped features, and each model's scores."""

    gain_ranking: DataFrame
    sweep: DataFrame
    selection: DataFrame
    score_sets: DataFrame
    scores: DataFrame


class ThresholdStudy(NamedTuple):
    """The precision-recall curve with its three operating points flagged, those points, and the average precision."""

    curve: DataFrame
    operating_points: DataFrame
    average_precision: DataFrame


class StudyFindings(NamedTuple):
    """The features selected by a completed study, and the best-F1 threshold of its all-features baseline model."""

    study_run_id: str
    features: list[str]
    threshold: float | None


class StudyNotFound(LookupError):
    """Raised when no completed study with selected features is found."""


def build_full_experiment(
    transactions: DataFrame, settings: Settings = Settings()
) -> Experiment:
    """Build a train/test experiment on all labelled feature rows with all 13 features, without downsampling."""
    return Experiment(
        compute_transaction_features(transactions),
        FULL_FEATURES,
        ELIGIBLE_TYPES,
        settings,
    )


def study_features(
    experiment: Experiment, sizes: Sequence[int] = SWEEP_SIZES
) -> FeatureStudy:
    """Rank features by boosted-model gain, refit on each top-k subset, and pick the smallest that performs as well."""
    spark = experiment.train.sparkSession
    full_model = experiment.fit(BOOSTED, "all_features")
    full_scores = experiment.held_out_scores(full_model)
    ranking = materialize(selection.gain_ranking(full_model.to_bundle(spark)))
    ranked = [
        row.feature
        for row in ranking.orderBy(
            "gain_rank", desc("split_count"), "feature"
        ).collect()
    ]
    log.info("Features by gain: %s", ", ".join(ranked))
    models = experiment.fit_each(
        BOOSTED, {f"top_{k}": ranked[:k] for k in sizes if k != len(ranked)}
    )

    def score_top_k_model(k: int) -> DataFrame:
        if k == len(ranked):
            return full_scores
        return experiment.held_out_scores(models[f"top_{k}"])

    scores = [full_scores, *run_in_parallel(spark, score_top_k_model, sizes)]
    stages = [
        ("baseline", list(experiment.features)),
        *(("sweep", ranked[:k]) for k in sizes),
    ]
    score_sets = [
        {"set_id": set_id, "run_id": "study", "stage": stage, "features": features}
        for set_id, (stage, features) in enumerate(stages)
    ]
    score_dfs = (
        df.withColumn("set_id", lit(set_id)) for set_id, df in enumerate(scores)
    )
    score_data = create_small_dataframe(spark, score_sets, SCORE_SETS_SCHEMA), reduce(
        DataFrame.unionByName, score_dfs
    )
    sweep = materialize(selection.sweep_metrics(*score_data))
    selected_df = selection.select_features(sweep)
    selected_set = selected_df.first()
    if selected_set is not None:
        log.info(
            "Keep %s and drop %s",
            selected_set.kept_features,
            selected_set.dropped_features,
        )
    is_selected = col("set_id").eqNullSafe(selected_set and selected_set.set_id)
    return FeatureStudy(
        ranking,
        sweep.withColumn("selected", is_selected).drop(
            "set_id", "run_id", "full_features"
        ),
        selected_df,
        *score_data,
    )


def study_thresholds(
    experiment: Experiment, recall_target: float = evaluation.RECALL_TARGET
) -> ThresholdStudy:
    """Fit a boosted model and find its best-F1 and target-recall thresholds on the held-out set."""
    curve = materialize(
        evaluation.compute_pr_curve(
            experiment.held_out_scores(experiment.fit(BOOSTED, "all_features"))
        )
    )
    points = evaluation.select_operating_points(curve, recall_target=recall_target)
    average_precision = evaluation.average_precision(curve)
    thresholds = {point.point_name: point.threshold for point in points.collect()}
    log.info(
        "Average precision %s, thresholds %s",
        average_precision.first().average_precision,
        thresholds,
    )
    flag_cols = {
        f"is_{name}": col("threshold").eqNullSafe(thresholds.get(name))
        for name in ("best_f1", "recall_target", "default")
    }
    return ThresholdStudy(
        curve.drop("fraud_rows").withColumns(flag_cols), points, average_precision
    )


def study_findings(
    score_sets: DataFrame, scores: DataFrame, study_run_id: str | None = None
) -> StudyFindings:
    """Derive a study's findings from its scores. Defaults to the first study by run ID that selected features."""
    if study_run_id is not None:
        score_sets = score_sets.filter(col("run_id") == study_run_id)
    selected_set = (
        selection.select_features(selection.sweep_metrics(score_sets, scores))
        .orderBy("run_id")
        .first()
    )
    if selected_set is None:
        raise StudyNotFound("There is no such study with selected features")
    baselines = score_sets.filter(
        (col("run_id") == selected_set.run_id) & (col("stage") == "baseline")
    )
    baseline_scores = evaluation.filter_valid_scores(scores).filter(
        col("set_id") == baselines.agg(F.min("set_id")).first()[0]
    )
    best_point = (
        evaluation.select_operating_points(evaluation.compute_pr_curve(baseline_scores))
        .filter(col("point_name") == "best_f1")
        .first()
    )
    return StudyFindings(
        selected_set.run_id,
        selected_set.kept_features,
        best_point and best_point.threshold,
    )


def retrain(
    findings: StudyFindings,
    transactions: DataFrame,
    store: ModelStore,
    run_id: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the training job with a study's features and threshold.

    Returns the run's history rows, each with its class counts and its saved model's ``features`` and ``threshold``.
    """
    settings = replace(
        settings, features=findings.features, decision_threshold=findings.threshold
    )
    run_records = train_and_promote(transactions, store, run_id, settings)
    class_counts = (
        store.run_table(run_id, f"{algorithm}_class_counts").read()
        for algorithm in ALGORITHMS
    )
    return (
        run_records.join(
            store.bundles.read().select("model_version", "features", "threshold"),
            "model_version",
        )
        .join(reduce(DataFrame.unionByName, class_counts), "algorithm")
        .withColumn("study_run_id", lit(findings.study_run_id))
    )


def write_report(study: FeatureStudy | ThresholdStudy, report_dir: str) -> None:
    """Write each of the study's DataFrames to a table named after its field."""
    for name, df in study._asdict().items():
        Table(df.sparkSession, f"{report_dir}/{name}").replace(df)
