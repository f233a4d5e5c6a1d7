"""Build the champion model report from the outputs of the training and scoring jobs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from paywarden.operators import monitoring
from paywarden.operators.evaluation import compute_threshold_metrics
from paywarden.operators.features import select_eligible, with_history
from paywarden.operators.scoring import score_labelled
from paywarden.operators.selection import feature_importance
from paywarden.schema import HELD_OUT_METRICS
from paywarden.session import ensure_parallelism
from paywarden.sources.model_store import ModelStore, champion, iter_models
from paywarden.sources.predictions import PredictionTable
from paywarden.sources.tables import Table


def write_champion_report(
    transactions: DataFrame,
    store: ModelStore,
    predictions: PredictionTable,
    report_folder: str,
) -> DataFrame:
    """Write the ``champion``, ``model_comparison`` and ``prediction_outcomes`` tables, and return ``champion``.

    The result has one ``value`` per ``section`` and ``item``. Sections are ``importance`` (tree feature importances),
    ``recorded`` (metrics from the latest training run), ``current`` (metrics on all labelled transfers and cash-outs)
    and ``own_threshold`` (metrics on the same rows at the model's decision threshold). The input stores are not
    modified. If there is no champion, the job fails without writing anything.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return Table(store.spark, f"{report_folder}/{name}").replace(df)

    bundles = store.bundles.read()
    model = champion(bundles)
    is_champion = col("model_version") == model.model_version
    features_df = with_history(
        ensure_parallelism(select_eligible(transactions)), transactions
    )
    comparison_df = monitoring.compare_models(features_df, iter_models(bundles))
    comparison_df = write_table(
        "model_comparison", comparison_df.withColumn("is_champion", is_champion)
    )
    write_table(
        "prediction_outcomes",
        monitoring.prediction_outcomes(predictions.read_batch(), transactions),
    )

    latest_run = (
        store.runs.read()
        .filter(is_champion)
        .orderBy(desc("trained_at"), desc("id"))
        .limit(1)
    )
    threshold_metrics = compute_threshold_metrics(
        score_labelled(features_df, model), model.decision_threshold
    )
    sections = {
        "importance": feature_importance(bundles.filter(is_champion)).drop(
            "model_version"
        ),
        "recorded": _unpivot_metrics(
            latest_run.select("training_rows", "fraud_rate", *HELD_OUT_METRICS)
        ),
        "current": _unpivot_metrics(
            comparison_df.filter(is_champion).select("scored_rows", *HELD_OUT_METRICS)
        ),
        "own_threshold": _unpivot_metrics(
            threshold_metrics.withColumn("threshold", lit(model.decision_threshold))
        ),
    }
    section_dfs = (
        df.select(lit(model.model_version), lit(name), "*")
        for name, df in sections.items()
    )
    return write_table(
        "champion",
        reduce(DataFrame.union, section_dfs).toDF(
            "model_version", "section", "item", "value"
        ),
    )


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    double_metrics = metrics.select(
        *(col(name).cast("double") for name in metrics.columns)
    )
    return double_metrics.unpivot([], metrics.columns, "item", "value")
