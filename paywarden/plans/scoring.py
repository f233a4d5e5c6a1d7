"""Scoring jobs. Each loads its model first, so a missing model fails the job before anything is written."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from paywarden.model import Model
from paywarden.operators.scoring import answer_requests, score_transactions
from paywarden.schema import DEFAULT_THRESHOLD
from paywarden.session import materialize
from paywarden.sources.model_store import champion
from paywarden.sources.predictions import PredictionTable

log = logging.getLogger(__name__)


def score_batch(
    transactions: DataFrame,
    bundles: DataFrame,
    target: PredictionTable,
    select_model: Callable[[DataFrame], Model] = champion,
    threshold: float = DEFAULT_THRESHOLD,
    use_history: bool = False,
) -> int:
    """Score all transfers and cash-outs, overwrite the previous batch predictions, and return the new row count."""
    model = select_model(bundles)
    count = target.replace_batch(
        score_transactions(transactions, model, threshold, use_history)
    ).count()
    log.info("Scored %d transactions with %s", count, model.model_version)
    return count


def score_request_log(
    requests: DataFrame,
    bundles: DataFrame,
    target: PredictionTable,
    run_id: str | None = None,
) -> DataFrame:
    """Score logged requests with the champion model, store the predictions, and return all responses.

    Passing a ``run_id`` makes the write idempotent across reruns.
    """
    responses = materialize(answer_requests(requests, champion(bundles)))
    target.append_requests(responses, tag=run_id)
    return responses
