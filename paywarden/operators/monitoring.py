"""Monitoring metrics for saved models, stored predictions and the scoring service."""

from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    rint,
    row_number,
    when,
    window,
)

from paywarden.functions.features import is_fraud, is_legitimate
from paywarden.functions.numbers import sum_money
from paywarden.model import MAX_CONCURRENT_MODELS, Model
from paywarden.operators.evaluation import (
    compute_classification_metrics,
    select_operating_points,
    compute_pr_curve,
)
from paywarden.operators.features import (
    select_eligible,
    filter_labelled,
    with_cold_start_features,
)
from paywarden.schema import DEFAULT_THRESHOLD, HELD_OUT_METRICS
from paywarden.session import materialize, create_small_dataframe

CURVE_STEP = 50

# Round probabilities to eight decimal places for ranking, so floating-point noise does not break ties.
_RANK_SCALE = 1e8


def compare_models(df: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Compute each model's unrounded metrics on the labelled feature rows it can score."""
    metrics = _evaluate(df, models, lambda model: {0: model.probability()})
    return metrics.select("model_version", "scored_rows", *HELD_OUT_METRICS)


def boosting_curve(
    df: DataFrame, models: Iterable[Model], step: int = CURVE_STEP
) -> DataFrame:
    """Compute ROC AUC by boosting round for each model. Each tree is evaluated once per row."""
    curve = _evaluate(df, models, lambda model: model.staged_probabilities(step))
    return curve.select(
        "model_version", col("stage").alias("round_no"), "scored_rows", "roc_auc"
    )


def find_best_thresholds(df: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Return tuned thresholds and ``scored_rows`` for each model that can score a labelled feature row.

    ``threshold`` maximizes F1 and is reported with its precision and recall. ``recall_threshold`` meets the
    target recall with the highest precision. These values are null if no fraud row was scored.
    """
    return _evaluate_in_batches(
        models, lambda batch: _find_best_thresholds_for_batch(df, batch)
    )


def compare_with_flag_rule(
    transactions: DataFrame, model: Model, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count transfers and cash-outs by whether the source's flag rule and the model each raise an alert."""
    scored = with_cold_start_features(select_eligible(transactions)).withColumn(
        "probability", model.probability()
    )
    return scored.groupBy(
        col("is_flagged_fraud").eqNullSafe(1).alias("rule_alert"),
        coalesce(col("probability") >= threshold, lit(False)).alias("model_alert"),
    ).agg(
        count("*").alias("row_count"),
        count_if(is_fraud()).alias("fraud_count"),
        count_if(is_legitimate()).alias("legit_count"),
        sum_money(col("amount"), is_fraud()).alias("fraud_amount"),
    )


def prediction_outcomes(predictions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute a confusion matrix per model version from its latest batch prediction for each transaction."""
    recency_window = Window.partitionBy("model_version", "tx_id").orderBy(
        desc("scored_at"), desc("id")
    )
    latest_predictions = (
        predictions.filter((col("source") == "batch") & col("tx_id").isNotNull())
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") == 1)
        .select("model_version", "tx_id", col("is_fraud").alias("alert"))
    )
    alert = col("alert")
    outcomes = {
        "true_positives": alert & is_fraud(),
        "false_positives": alert & is_legitimate(),
        "false_negatives": ~alert & is_fraud(),
        "true_negatives": ~alert & is_legitimate(),
    }
    return (
        latest_predictions.join(
            transactions.select("tx_id", "is_fraud", "amount"), "tx_id", "left"
        )
        .groupBy("model_version")
        .agg(
            count("*").alias("prediction_count"),
            (count("*") - sum(map(count_if, outcomes.values()))).alias("unjudged"),
            *(count_if(outcome).alias(name) for name, outcome in outcomes.items()),
            sum_money(col("amount"), outcomes["true_positives"]).alias("caught_amount"),
            sum_money(col("amount"), outcomes["false_negatives"]).alias(
                "missed_amount"
            ),
        )
    )


def threshold_change_impact(predictions: DataFrame, threshold: Decimal) -> DataFrame:
    """Count the alerts that reclassifying at ``threshold`` would drop and add, per model version and source."""
    old_alert = col("is_fraud")
    new_alert = col("fraud_probability") >= threshold
    return (
        predictions.filter(old_alert.isNotNull() & col("fraud_probability").isNotNull())
        .groupBy("model_version", "source")
        .agg(
            count("*").alias("prediction_count"),
            count_if(old_alert).alias("alerts_before"),
            count_if(new_alert).alias("alerts_after"),
            count_if(old_alert & ~new_alert).alias("alerts_dropped"),
            count_if(new_alert & ~old_alert).alias("alerts_added"),
            sum_money(col("amount"), old_alert & ~new_alert).alias("dropped_amount"),
        )
    )


def hourly_traffic(responses: DataFrame) -> DataFrame:
    """Aggregate requests, rejections, alerts and mean probability per UTC hour. Supports streaming input."""
    status = col("status")
    return (
        responses.groupBy(window("received_at", "1 hour").alias("hour_start"))
        .agg(
            count("*").alias("request_count"),
            count_if(status == "invalid").alias("invalid_count"),
            count_if(status == "unsupported_type").alias("unsupported_count"),
            count_if(status == "scored").alias("scored_count"),
            count_if("is_fraud").alias("alert_count"),
            avg("probability").alias("mean_probability"),
        )
        .withColumn("hour_start", col("hour_start.start"))
    )


def _evaluate(
    df: DataFrame,
    models: Iterable[Model],
    stages_fn: Callable[[Model], dict[int, Column]],
) -> DataFrame:
    """Compute metrics for each stage of each model, including those that score no rows."""

    def evaluate_batch(batch: Sequence[Model]) -> DataFrame:
        scorer_lookup, scores = _score_model_batch(df, batch, stages_fn)
        metrics = compute_classification_metrics(
            scores, ["scorer_no"], rank_by=rint(col("score") * _RANK_SCALE)
        )
        metrics_with_counts = metrics.withColumn(
            "scored_rows", col("fraud_rows") + col("legit_rows")
        )
        return scorer_lookup.join(metrics_with_counts, "scorer_no", "left").fillna(
            0, ["scored_rows", "precision_score", "recall_score", "f1_score"]
        )

    return _evaluate_in_batches(models, evaluate_batch)


def _find_best_thresholds_for_batch(
    df: DataFrame, models: Sequence[Model]
) -> DataFrame:
    scorer_lookup, scores = _score_model_batch(
        df, models, lambda model: {0: model.probability()}
    )
    curve = compute_pr_curve(scores, ["scorer_no"])
    predicted_positives = col("true_positives") + col("false_positives")
    row_counts = curve.groupBy("scorer_no").agg(
        F.max(predicted_positives).alias("scored_rows")
    )

    def get_point_metric(point_name: str, metric: str) -> Column:
        return F.max(when(col("point_name") == point_name, col(metric)))

    points = select_operating_points(curve, ["scorer_no"]).groupBy("scorer_no")
    thresholds = points.agg(
        *(
            get_point_metric("best_f1", name).alias(name)
            for name in ("threshold", "precision_score", "recall_score")
        ),
        get_point_metric("recall_target", "threshold").alias("recall_threshold"),
    )
    return (
        scorer_lookup.join(row_counts, "scorer_no")
        .join(thresholds, "scorer_no", "left")
        .drop("scorer_no", "stage")
    )


def _evaluate_in_batches(
    models: Iterable[Model], evaluate_fn: Callable[[Sequence[Model]], DataFrame]
) -> DataFrame:
    """Evaluate one batch of models per pass over the data, so only that batch is held in memory."""
    results = None
    for batch in batched(models, MAX_CONCURRENT_MODELS):
        results = (
            evaluate_fn(batch)
            if results is None
            else materialize(results).unionByName(evaluate_fn(batch))
        )
    return evaluate_fn([]) if results is None else results


def _score_model_batch(
    df: DataFrame,
    models: Sequence[Model],
    stages_fn: Callable[[Model], dict[int, Column]],
) -> tuple[DataFrame, DataFrame]:
    """Return a lookup from ``scorer_no`` to ``model_version`` and ``stage``, and the scores of the labelled rows."""
    scorers = {
        (model.model_version, stage): column
        for model in models
        for stage, column in stages_fn(model).items()
    }
    lookup = [
        {"scorer_no": scorer_no, "model_version": version, "stage": stage}
        for scorer_no, (version, stage) in enumerate(scorers)
    ]
    probabilities = array(*scorers.values()).cast("array<double>")
    scores = (
        filter_labelled(df)
        .select("is_fraud", posexplode(probabilities).alias("scorer_no", "score"))
        .filter(col("score").isNotNull())
    )
    return (
        create_small_dataframe(
            df.sparkSession, lookup, "scorer_no int, model_version string, stage int"
        ),
        scores,
    )
