"""Training run history: summarize candidate models and select the best one per run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    struct,
)

from paywarden.functions.features import is_labelled
from paywarden.functions.numbers import as_metric
from paywarden.operators.evaluation import (
    compute_classification_metrics,
    filter_valid_scores,
    round_metrics,
    summarize_folds,
)
from paywarden.operators.joins import join_dimension
from paywarden.schema import ALGORITHMS, HELD_OUT_METRICS

CANDIDATE_KEYS = ["run_id", "algorithm"]


def with_set_metrics(score_sets: DataFrame, scores: DataFrame) -> DataFrame:
    """Add unrounded metrics to each score set, or nulls if it has no scores. Scores from other sets are ignored."""
    matched_scores = join_dimension(
        filter_valid_scores(scores), score_sets.select("set_id"), ["set_id"], "tx_id"
    )
    return score_sets.join(
        compute_classification_metrics(matched_scores, ["set_id"]), "set_id", "left"
    )


def cross_validation_summary(score_sets: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the mean and spread of the metrics across the "cv" score sets of each run and algorithm."""
    folds = score_sets.filter(col("stage") == "cv")
    return summarize_folds(with_set_metrics(folds, scores), CANDIDATE_KEYS)


def describe_candidates(score_sets: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one run history row for each run and algorithm that has a "holdout" score set.

    Metrics are computed over the candidate's pooled holdout scores. ``training_rows`` and ``fraud_rate``
    describe its full sample, which includes both holdout and cross-validation rows.
    """
    is_held_out = col("stage") == "holdout"
    candidate_sets = score_sets.filter(col("stage").isin("holdout", "cv")).select(
        "set_id", "stage", *CANDIDATE_KEYS
    )
    labelled_scores = join_dimension(
        scores.filter(is_labelled()), candidate_sets, ["set_id"], "tx_id"
    )
    sample_stats = labelled_scores.groupBy(*CANDIDATE_KEYS).agg(
        count("*").alias("training_rows"), avg("is_fraud").alias("fraud_rate")
    )
    metrics = compute_classification_metrics(
        filter_valid_scores(labelled_scores.filter(is_held_out)), CANDIDATE_KEYS
    )
    candidates = (
        candidate_sets.filter(is_held_out)
        .select(*CANDIDATE_KEYS)
        .distinct()
        .join(sample_stats, CANDIDATE_KEYS, "left")
        .join(metrics, CANDIDATE_KEYS, "left")
        .fillna(0, ["training_rows", "precision_score", "recall_score", "f1_score"])
    )
    return round_metrics(candidates).select(
        *CANDIDATE_KEYS,
        concat_ws("_", "algorithm", "run_id").alias("model_version"),
        "training_rows",
        as_metric("fraud_rate").alias("fraud_rate"),
        *HELD_OUT_METRICS,
    )


def select_best_candidates(runs: DataFrame) -> DataFrame:
    """Return the candidate with the highest ROC AUC in each complete run. Ties go to the simpler algorithm.

    Only the latest attempt per algorithm is considered, and a run is complete when all three algorithms
    have a ROC AUC. ``finished`` is a sort key that orders runs by their most recent candidate.
    """
    attempt_order = struct("trained_at", "id")
    candidates = (
        runs.filter(col("algorithm").isin(*ALGORITHMS))
        .groupBy(*CANDIDATE_KEYS)
        .agg(
            max_by(struct("model_version", "roc_auc"), attempt_order).alias("latest"),
            F.max(attempt_order).alias("finished"),
        )
        .select(*CANDIDATE_KEYS, "latest.*", "finished")
    )
    ranking_key = struct(
        "roc_auc", -array_position(lit(list(ALGORITHMS)), col("algorithm"))
    )
    return (
        candidates.groupBy("run_id")
        .agg(
            max_by(struct("algorithm", "model_version", "roc_auc"), ranking_key).alias(
                "winner"
            ),
            F.max("finished").alias("finished"),
            count("roc_auc").alias("measured"),
        )
        .filter(col("measured") == len(ALGORITHMS))
        .select("run_id", "winner.*", "finished")
    )
