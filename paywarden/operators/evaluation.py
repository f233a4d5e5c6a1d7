"""Exact classification metrics, curves and thresholds.

The input is any DataFrame with ``is_fraud`` and ``score``, and ``by`` lists the grouping columns.
Rows are first counted per distinct score, and order-dependent steps run on range partitions (slices)
of the scores, so one very large group parallelizes as well as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    log,
    log1p,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from paywarden.functions.features import is_fraud, is_labelled, is_legitimate
from paywarden.functions.numbers import as_metric, ratio_or_zero
from paywarden.operators.joins import join_dimension
from paywarden.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    with_running_totals,
)
from paywarden.schema import DEFAULT_THRESHOLD, HELD_OUT_METRICS
from paywarden.session import materialize

RECALL_TARGET = 0.98
AUC_TOLERANCE = 0.002

# Avoids division by zero in F1 when precision and recall are both 0.
_F1_EPSILON = 1e-9
_BINS_PER_LOG_ODDS = 64


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the labelled rows with a score in [0, 1]."""
    return scores.filter(is_labelled() & col("score").between(0, 1))


def roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the class counts and exact ROC AUC of each group.

    AUC is the fraction of fraud-legitimate pairs in which fraud scores higher, with ties counting as half.
    Scores may be of any orderable type. AUC is null if either class is absent.
    """
    return _compute_roc_auc(_count_by_score(scores, by), by).select(
        *by, "fraud_rows", "legit_rows", "roc_auc"
    )


def approximate_roc_auc(
    scores: DataFrame, by: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate the ROC AUC of probabilities to within ``tolerance``, in one scan using equal-width log-odds bins.

    Only pairs in the same bin can be miscounted, each by at most a half, which bounds the error.
    Groups whose error bound exceeds the tolerance fall back to the exact computation.
    """
    score = col("score")
    log_odds = log(score) - log1p(-score)
    bin_no = (
        when(score <= 0, -(2**40))
        .when(score >= 1, 2**40)
        .otherwise(floor(log_odds * _BINS_PER_LOG_ODDS))
    )
    bins = scores.groupBy(*by, bin_no.alias("bin_no")).agg(
        *_class_counts(), (F.min(score) < F.max(score)).alias("mixed")
    )
    ambiguous_pairs = when(col("mixed"), _count_pairs()).otherwise(0.0)
    estimates = materialize(
        bins.withColumn(
            "wins",
            _count_concordant_pairs(Window.partitionBy(*by).orderBy("bin_no"))
            + _count_pairs() / 2,
        )
        .groupBy(*by)
        .agg(
            *_sum_columns("fraud_rows", "legit_rows", "wins"),
            F.sum(ambiguous_pairs).alias("in_doubt"),
        )
        .withColumn("roc_auc", try_divide("wins", _count_pairs()))
    )
    within_tolerance = col("in_doubt") / 2 <= _count_pairs() * tolerance
    accepted = estimates.filter(within_tolerance).select(
        *by, "fraud_rows", "legit_rows", "roc_auc"
    )
    fallback_groups = estimates.filter(~within_tolerance).select(*by)
    if fallback_groups.isEmpty():
        return accepted
    return accepted.unionByName(
        roc_auc(
            join_dimension(scores, fallback_groups, by, "score") if by else scores, by
        )
    )


def compute_classification_metrics(
    scores: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    rank_by: Column | None = None,
) -> DataFrame:
    """Compute class counts, the confusion matrix at ``score >= threshold``, and unrounded metrics for the fraud class.

    ROC AUC ranks rows by ``rank_by`` if given, and by the score otherwise.
    """
    flagged = col("score") >= threshold
    counts = scores.groupBy(
        *by, (col("score") if rank_by is None else rank_by).alias("rank")
    ).agg(
        *_class_counts(),
        count_if(flagged & is_fraud()).alias("true_positives"),
        count_if(flagged & is_legitimate()).alias("false_positives"),
    )
    tp = col("true_positives")
    fp = col("false_positives")
    fraud_count = col("fraud_rows")
    return _compute_roc_auc(
        counts.withColumnRenamed("rank", "score"),
        by,
        "true_positives",
        "false_positives",
    ).select(
        *by,
        "fraud_rows",
        "legit_rows",
        "true_positives",
        "false_positives",
        (fraud_count - tp).alias("false_negatives"),
        (col("legit_rows") - fp).alias("true_negatives"),
        *_threshold_metric_columns(tp, fp, fraud_count),
        "roc_auc",
    )


def compute_threshold_metrics(scores: DataFrame, threshold: float) -> DataFrame:
    """Compute precision, recall and F1 at ``score >= threshold``. Omitting ROC AUC avoids shuffling the scores."""
    flagged = col("score") >= threshold
    counts = (
        count_if(condition)
        for condition in (flagged & is_fraud(), flagged & is_legitimate(), is_fraud())
    )
    return scores.filter(col("score").isNotNull()).agg(
        *_threshold_metric_columns(*counts)
    )


def round_metrics(metrics: DataFrame) -> DataFrame:
    """Round ROC AUC, precision, recall and F1 to the four decimal places used in storage."""
    return metrics.withColumns({name: as_metric(name) for name in HELD_OUT_METRICS})


def summarize_folds(fold_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation of ROC AUC, F1 and recall over folds with both classes."""
    aggregations = [
        as_metric(agg_fn(column)).alias(f"cv_{metric}_{statistic}")
        for metric, column in (
            ("auc", "roc_auc"),
            ("f1", "f1_score"),
            ("recall", "recall_score"),
        )
        for statistic, agg_fn in (("mean", avg), ("std", stddev_pop))
    ]
    valid_folds = fold_metrics.filter(col("roc_auc").isNotNull())
    return valid_folds.groupBy(*by).agg(
        count("*").cast("int").alias("folds"), *aggregations
    )


def compute_pr_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the precision-recall curve, using every distinct score as a threshold.

    ``fraud_rows`` counts the fraud rows with exactly that score. Recall is null for groups without fraud.
    """
    totals = with_running_totals(
        _count_by_score(scores, by), by, desc("score"), ["fraud_rows", "legit_rows"]
    )
    tp = col("running_fraud_rows")
    fp = col("running_legit_rows")
    return totals.select(
        *by,
        col("score").alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        (tp / (tp + fp)).alias("precision_score"),
        try_divide(tp, "total_fraud_rows").alias("recall_score"),
        "fraud_rows",
    )


def average_precision(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute non-interpolated average precision: the mean of the precision at each fraud row's score."""
    weighted = F.sum(col("precision_score") * col("fraud_rows"))
    return curve.groupBy(*by).agg(
        F.sum("fraud_rows").alias("fraud_rows"),
        try_divide(weighted, F.sum("fraud_rows")).alias("average_precision"),
    )


def select_operating_points(
    curve: DataFrame, by: Sequence[str] = (), recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Select three operating points for each group that has fraud. Ties are broken by the lowest threshold.

    ``default`` is the threshold nearest 0.5, ``best_f1`` maximizes F1, and ``recall_target``
    maximizes precision among the thresholds that reach the target recall.
    """
    threshold = col("threshold")
    precision = col("precision_score")
    recall = col("recall_score")
    f1 = 2 * precision * recall / (precision + recall + _F1_EPSILON)
    objectives = {
        "default": -F.abs(threshold - DEFAULT_THRESHOLD),
        "best_f1": f1,
        "recall_target": when(recall >= recall_target, precision).otherwise(-1.0),
    }
    flagged = (col("true_positives") + col("false_positives")).alias("flagged_rows")
    points = [
        max_by(
            struct(
                lit(name).alias("point_name"),
                threshold,
                precision,
                recall,
                f1.alias("f1_score"),
                flagged,
            ),
            struct(objective, -threshold),
        )
        for name, objective in objectives.items()
    ]
    selected = (
        curve.filter(recall.isNotNull())
        .groupBy(*by)
        .agg(array_compact(array(*points)).alias("points"))
    )
    return selected.select(*by, inline("points"))


def _threshold_metric_columns(
    tp: Column, fp: Column, fraud_count: Column
) -> list[Column]:
    return [
        ratio_or_zero(tp, tp + fp).alias("precision_score"),
        ratio_or_zero(tp, fraud_count).alias("recall_score"),
        ratio_or_zero(2 * tp, tp + fp + fraud_count).alias("f1_score"),
    ]


def _class_counts() -> list[Column]:
    return [
        count_if(is_fraud()).alias("fraud_rows"),
        count_if(is_legitimate()).alias("legit_rows"),
    ]


def _count_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return scores.groupBy(*by, "score").agg(*_class_counts())


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _count_pairs() -> Column:
    """Count fraud-legitimate pairs, as a double to avoid 64-bit integer overflow."""
    return col("fraud_rows").cast("double") * col("legit_rows")


def _count_concordant_pairs(ascending_window: Window) -> Column:
    """Count the pairs of a fraud row at the current window position and a legitimate row at an earlier one."""
    legit_below = F.sum("legit_rows").over(
        ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return col("fraud_rows").cast("double") * coalesce(legit_below, lit(0))


def _compute_roc_auc(
    counts: DataFrame, by: Sequence[str], *extra_sum_cols: str
) -> DataFrame:
    """Compute ROC AUC by counting concordant pairs within each score slice, then adding the cross-slice pairs."""
    sums = _sum_columns("fraud_rows", "legit_rows", "wins", *extra_sum_cols)
    return (
        assign_range_slices(counts, by, asc("score"))
        .withColumn(
            "wins",
            _count_concordant_pairs(
                Window.partitionBy(SLICE_COLUMN, *by).orderBy("score")
            )
            + _count_pairs() / 2,
        )
        .groupBy(*by, SLICE_COLUMN)
        .agg(*sums)
        .withColumn(
            "wins",
            col("wins")
            + _count_concordant_pairs(Window.partitionBy(*by).orderBy(SLICE_COLUMN)),
        )
        .groupBy(*by)
        .agg(*sums)
        .withColumn("roc_auc", try_divide("wins", _count_pairs()))
    )
