"""Score transactions and requests with saved models."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, unix_micros, when

from paywarden.functions.features import balance_features
from paywarden.functions.numbers import as_metric
from paywarden.model import Model
from paywarden.operators.features import (
    select_eligible,
    with_cold_start_features,
    with_history,
)
from paywarden.operators.requests import parse_requests
from paywarden.schema import (
    COLD_START_DEFAULTS,
    DEFAULT_THRESHOLD,
    SCORING_INPUT_COLUMNS,
)

# HTTP status code for each request status.
STATUS_CODES = {"scored": 200, "unsupported_type": 400, "invalid": 422, "no_model": 503}

_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def score_transactions(
    transactions: DataFrame,
    model: Model,
    threshold: float = DEFAULT_THRESHOLD,
    use_history: bool = False,
) -> DataFrame:
    """Score each transfer and cash-out. Unless ``use_history`` is set, use cold-start defaults and avoid a shuffle.

    ``is_fraud`` is derived from the unrounded probability. Both are null if any feature is null.
    """
    features_df = select_eligible(transactions)
    features_df = (
        with_history(features_df, transactions)
        if use_history
        else with_cold_start_features(features_df)
    )
    scored_df = features_df.withColumn("probability", model.probability())
    return scored_df.select(
        *SCORING_INPUT_COLUMNS,
        as_metric("probability").alias("fraud_probability"),
        (col("probability") >= threshold).alias("is_fraud"),
        lit(model.model_version).alias("model_version"),
    )


def score_with_history(
    transactions: DataFrame, model: Model, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score with actual account history and flag rows where cold-start defaults would change the prediction."""
    history_scores = with_history(
        select_eligible(transactions), transactions
    ).withColumn("informed", model.probability())
    combined_scores = with_cold_start_features(history_scores).withColumn(
        "cold", model.probability()
    )
    prediction = col("informed") >= threshold
    return combined_scores.select(
        "tx_id",
        as_metric("informed").alias("fraud_probability"),
        prediction.alias("is_fraud"),
        as_metric("cold").alias("cold_start_probability"),
        (prediction != (col("cold") >= threshold)).alias("decision_differs"),
    )


def score_labelled(features_df: DataFrame, model: Model) -> DataFrame:
    """Return each row's ``tx_id``, label and unrounded ``score`` for evaluation."""
    return features_df.select("tx_id", "is_fraud", model.probability().alias("score"))


def answer_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Assign each request a ``status``, plus a prediction if it is "scored". Supports streaming DataFrames."""
    parsed_df = _parse_with_features(requests)
    return _score_with_assigned_models(
        parsed_df.withColumn("status", coalesce("reject_reason", lit("scored"))),
        [(model, lit(True))],
    )


def score_requests_as_of(
    requests: DataFrame, champions: Mapping[int, Model]
) -> DataFrame:
    """Score each request with the champion model as of its ``received_at``, even for late-arriving requests.

    ``champions`` maps promotion times, in microseconds since the epoch, to models. A valid request
    received before the first promotion gets the status "no_model".
    """
    received_micros = unix_micros("received_at")
    promotion_micros = _coalesce_or_null(
        "bigint",
        (
            when(received_micros >= start, start)
            for start in sorted(champions, reverse=True)
        ),
    )
    status = (
        when(col("reject_reason") == "invalid", "invalid")
        .when(col("reign").isNull(), "no_model")
        .otherwise(coalesce("reject_reason", lit("scored")))
    )
    parsed_df = (
        _parse_with_features(requests)
        .withColumn("reign", promotion_micros)
        .withColumn("status", status)
    )
    return _score_with_assigned_models(
        parsed_df,
        [(model, col("reign") == start) for start, model in champions.items()],
    )


def to_http_responses(results: DataFrame, scored_at: Column) -> DataFrame:
    """Build an HTTP response per request: a status code and a JSON body with the prediction or rejection reason."""
    status = col("status")
    payload = struct(
        "fraud_probability",
        "is_fraud",
        "threshold_used",
        "model_version",
        scored_at.alias("scored_at"),
    )
    status_code = _coalesce_or_null(
        "int", (when(status == name, code) for name, code in STATUS_CODES.items())
    )
    body = when(status == "scored", to_json(payload, _UTC_TIMESTAMP_OPTIONS)).otherwise(
        to_json(struct(status.alias("detail")))
    )
    return results.select(
        "request_id",
        "received_at",
        status_code.alias("status_code"),
        body.alias("response"),
    )


def _parse_with_features(requests: DataFrame) -> DataFrame:
    parsed_df = parse_requests(requests, with_money=True)
    return parsed_df.withColumns(
        balance_features()
        | {"is_high_amount": lit(COLD_START_DEFAULTS["is_high_amount"])}
    )


def _score_with_assigned_models(
    parsed_df: DataFrame, assignments: Sequence[tuple[Model, Column]]
) -> DataFrame:
    """Score each request with status "scored" using the model whose condition it matches."""
    cases = [
        (model, condition & (col("status") == "scored"))
        for model, condition in assignments
    ]
    scored_df = parsed_df.withColumns(
        {
            "probability": _coalesce_or_null(
                "double", (model.probability(condition) for model, condition in cases)
            ),
            "threshold_used": _coalesce_or_null(
                "double",
                (
                    when(condition, model.decision_threshold)
                    for model, condition in cases
                ),
            ),
            "model_version": _coalesce_or_null(
                "string",
                (when(condition, model.model_version) for model, condition in cases),
            ),
        }
    )
    return scored_df.select(
        "request_id",
        "received_at",
        "status",
        "type",
        "money.*",
        "probability",
        as_metric("probability").alias("fraud_probability"),
        (col("probability") >= col("threshold_used")).alias("is_fraud"),
        "threshold_used",
        "model_version",
    )


def _coalesce_or_null(data_type: str, values: Iterable[Column]) -> Column:
    """Return the first non-null value, or a null of ``data_type``. ``values`` may be empty."""
    return coalesce(*values, lit(None).cast(data_type))
