"""Model registry operations: record candidates, promote a champion and tune decision thresholds."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    desc,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from paywarden.operators.features import select_eligible, with_cold_start_features
from paywarden.operators.monitoring import find_best_thresholds
from paywarden.operators.runs import CANDIDATE_KEYS, select_best_candidates
from paywarden.schema import PROMOTIONS_SCHEMA
from paywarden.session import ensure_parallelism, materialize, create_small_dataframe
from paywarden.sources.model_store import ModelStore, load_model, iter_models
from paywarden.sources.tables import with_next_ids

log = logging.getLogger(__name__)


def record_candidates(
    store: ModelStore, candidates: DataFrame, tag: str | None = None
) -> DataFrame:
    """Append candidate metadata to the run history with ``is_champion`` set to false, and return the new rows."""
    run_records = candidates.withColumns(
        {
            "model_path": concat(lit(f"{store.bundles.path}#"), "model_version"),
            "trained_at": current_timestamp(),
            "is_champion": lit(False),
        }
    )
    return store.runs.append(
        with_next_ids(run_records, store.runs.read(), CANDIDATE_KEYS), tag
    )


def promote(store: ModelStore, run_id: str | None = None) -> Row | None:
    """Promote a run's best candidate to sole champion and return it. Defaults to the latest complete run.

    The candidate is promoted even if the current champion scored higher, because that score came from older data.
    This is a no-op if there is no complete run. The promotion is a single append, so it is atomic for readers.
    """
    history = store.runs.read()
    best_candidates = select_best_candidates(
        history if run_id is None else history.filter(col("run_id") == run_id)
    )
    best_candidate = best_candidates.orderBy(desc("finished")).first()
    if best_candidate is None:
        return None
    if store.bundles.exists():
        # Loading raises on a missing or malformed model, which must never be promoted.
        load_model(store.bundles.read(), best_candidate.model_version)
    promotion = {
        name: best_candidate[name] for name in ("model_version", *CANDIDATE_KEYS)
    }
    latest = _latest_promotion(store)
    if latest is None or any(
        latest[name] != value for name, value in promotion.items()
    ):
        # Keep timestamps strictly increasing so clock skew cannot order the new champion before the old one.
        promoted_at_micros = greatest(
            unix_micros(current_timestamp()), lit(latest.micros + 1 if latest else 0)
        )
        promotion_df = create_small_dataframe(
            store.spark, [promotion], PROMOTIONS_SCHEMA
        )
        store.promotions.append(
            promotion_df.withColumn("promoted_at", timestamp_micros(promoted_at_micros))
        )
    log.info(
        "The champion is %s, with ROC area %s",
        best_candidate.model_version,
        best_candidate.roc_auc,
    )
    return best_candidate


def tune_thresholds(transactions: DataFrame, store: ModelStore) -> DataFrame:
    """Find and store each saved model's best-F1 threshold on the labelled transfers and cash-outs.

    Uses cold-start features, as batch scoring does. A model that scores no fraud rows keeps its threshold. Returns the
    output of :func:`~paywarden.operators.monitoring.find_best_thresholds` with ``previous_threshold`` and the stored
    ``threshold``.
    """
    previous_bundles = store.bundles.read()
    features_df = with_cold_start_features(
        ensure_parallelism(select_eligible(transactions))
    )
    best_thresholds = materialize(
        find_best_thresholds(features_df, iter_models(previous_bundles))
    )
    tuned = best_thresholds.filter(col("threshold").isNotNull()).withColumn(
        "tuned_at", current_timestamp()
    )
    store.thresholds.append(
        with_next_ids(tuned, store.thresholds.read(), ["model_version"])
    )
    return (
        previous_bundles.select(
            "model_version", col("threshold").alias("previous_threshold")
        )
        .join(
            store.bundles.read().select("model_version", "threshold"), "model_version"
        )
        .join(best_thresholds.drop("threshold"), "model_version", "left")
        .fillna(0, ["scored_rows"])
    )


def _latest_promotion(store: ModelStore) -> Row | None:
    """Return the latest promotion, including imported bundles that have a ``promoted_at`` but no run ID."""
    imported = store.bundles.read().select("model_version", "promoted_at")
    promotions = store.promotions.read().unionByName(imported, allowMissingColumns=True)
    timestamped = promotions.withColumn("micros", unix_micros("promoted_at")).filter(
        col("micros").isNotNull()
    )
    return timestamped.orderBy(
        desc("micros"), desc("model_version"), desc("run_id")
    ).first()
