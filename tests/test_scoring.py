import json
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct, to_json

from paywarden.model import Node
from paywarden.operators import monitoring
from paywarden.operators.features import compute_transaction_features
from paywarden.operators.scoring import (
    answer_requests,
    to_http_responses,
    score_transactions,
)
from paywarden.plans.scoring import score_batch, score_request_log
from paywarden.schema import MONEY_COLUMNS, PREDICTIONS_SCHEMA
from paywarden.session import create_small_dataframe
from paywarden.sources.datasets import read, read_bundles, read_transactions
from paywarden.sources.model_store import ModelNotFound, last_boosted
from paywarden.sources.predictions import PredictionTable
from tests.building import (
    MONEY_PRECISION_CASES,
    at,
    body,
    bundles,
    requests,
    make_stump_model,
    transactions,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def predictions(spark, tmp_path):
    return PredictionTable(spark, str(tmp_path / "predictions"))


def test_scoring_classifies_before_rounding_and_keeps_rows_with_null_features(spark):
    transactions_df = transactions(
        spark,
        [
            {},
            {"amount": 100},
            {"new_balance_dest": None},
            {"old_balance_dest": None},
            {"type": "DEBIT"},
        ],
    )
    scored_df = score_transactions(
        transactions_df, make_stump_model("v", 0.49996, 0.5, threshold=0.9)
    ).select("tx_id", "fraud_probability", "is_fraud")
    half = Decimal("0.5000")
    assert_same_rows(
        scored_df,
        [(1, half, False), (2, half, True), (3, None, None), (4, half, False)],
    )


def test_request_scoring_uses_model_threshold(spark):
    requests_df = requests(
        spark,
        (1, 0, body(amount="-5")),
        (2, 0, body(amount="100")),
        (3, 0, "{"),
        (4, 0, body(type='"DEBIT"')),
    )
    results_df = answer_requests(
        requests_df, make_stump_model("v", 0.6, 0.75, threshold=0.75)
    )
    assert_same_rows(
        results_df.select(
            "request_id", "status", "is_fraud", "threshold_used", "model_version"
        ),
        [
            (1, "scored", False, 0.75, "v"),
            (2, "scored", True, 0.75, "v"),
            (3, "invalid", None, None, None),
            (4, "unsupported_type", None, None, None),
        ],
    )


def test_each_result_column_can_be_selected_alone_after_filter(spark, small_dir):
    results_df = answer_requests(
        read(spark, small_dir, "api_requests"), make_stump_model("v", 0.25, 0.75)
    )
    scored_rows = [row for row in results_df.collect() if row.status == "scored"]
    for name in results_df.columns:
        assert_same_rows(
            results_df.filter("status = 'scored'").select(name),
            [(row[name],) for row in scored_rows],
        )


def test_request_and_batch_scoring_return_same_probabilities(spark, small_dir):
    transactions_df = read_transactions(spark, small_dir)
    model = last_boosted(read_bundles(spark, small_dir))
    requests_df = transactions_df.select(
        col("tx_id").alias("request_id"),
        col("ingested_at").alias("received_at"),
        to_json(struct("type", *MONEY_COLUMNS)).alias("body"),
    )
    assert_same_rows(
        answer_requests(requests_df, model)
        .select("request_id", "fraud_probability")
        .dropna(),
        score_transactions(transactions_df, model)
        .select("tx_id", "fraud_probability")
        .dropna(),
    )


def test_account_history_is_used_only_when_enabled(spark):
    nodes = [
        Node(0, 1, "account_tx_count", 1.5, 1.0),
        Node(0, 2, leaf_value=0.0),
        Node(0, 3, leaf_value=1.0),
    ]
    model = replace(
        make_stump_model("v", 0.0, 1.0), features=["account_tx_count"], nodes=nodes
    )
    transactions_df = transactions(
        spark, [{}, {"type": "DEBIT"}, {"name_orig": "B"}, {"name_orig": None}]
    )
    for use_history, expected in (
        (False, [False, False, False]),
        (True, [True, False, None]),
    ):
        scored_df = score_transactions(transactions_df, model, use_history=use_history)
        assert_same_rows(
            scored_df.select("tx_id", "is_fraud"), zip([1, 3, 4], expected)
        )


def test_http_responses_are_json_with_utc_timestamp(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Kolkata")
    results_df = answer_requests(
        requests(spark, (1, 2, body()), (2, 2, "{")), make_stump_model("v", 0.25, 0.75)
    )
    scored, rejected = sorted(
        to_http_responses(results_df, results_df.received_at).collect()
    )
    assert (scored.status_code, json.loads(scored.response)["scored_at"]) == (
        200,
        "2025-03-01T02:00:00.000000Z",
    )
    assert (rejected.status_code, json.loads(rejected.response)) == (
        422,
        {"detail": "invalid"},
    )


def test_batch_scoring_overwrites_previous_batch_and_preserves_request_predictions(
    spark, predictions
):
    first_bundle = bundles(spark, (make_stump_model("first", 0.1, 0.9), 0))
    second_bundle = bundles(spark, (make_stump_model("second", 0.1, 0.9), 0))
    requests_df = requests(
        spark, (1, 0, body(amount="1.005")), (1, 0, body(amount="1.005")), (2, 0, None)
    )
    assert (
        score_batch(transactions(spark, [{}, {}, {}]), first_bundle, predictions) == 3
    )
    assert (
        score_request_log(requests_df, first_bundle, predictions, "monday").count() == 3
    )
    score_request_log(requests_df, first_bundle, predictions, "monday")
    assert score_batch(transactions(spark, [{}]), second_bundle, predictions) == 1

    stored_df = predictions.read()
    assert stored_df.filter("scored_at IS NULL").isEmpty()
    assert_same_rows(
        stored_df.select("source", "tx_id", "request_id", "amount", "model_version"),
        [
            ("batch", 1, None, Decimal("10.00"), "second"),
            *[("request", None, 1, Decimal("1.01"), "first")] * 2,
        ],
    )


def test_request_amounts_are_stored_with_cent_precision(spark, predictions):
    requests_df = requests(
        spark,
        *(
            (request_id, 0, body(amount=raw_amount))
            for request_id, raw_amount in enumerate(MONEY_PRECISION_CASES)
        )
    )
    score_request_log(
        requests_df, bundles(spark, (make_stump_model("v", 0.1, 0.9), 0)), predictions
    )
    assert_same_rows(
        predictions.read().select("request_id", "amount"),
        enumerate(map(Decimal, MONEY_PRECISION_CASES.values())),
    )


def test_missing_champion_raises_and_leaves_predictions_unchanged(spark, predictions):
    transactions_df = transactions(spark, [{}])
    score_batch(
        transactions_df,
        bundles(spark, (make_stump_model("old", 0.1, 0.9), 0)),
        predictions,
    )
    with pytest.raises(ModelNotFound):
        score_batch(
            transactions_df,
            bundles(spark, (make_stump_model("new", 0.1, 0.9), None)),
            predictions,
        )
    assert_same_rows(predictions.read().select("model_version"), [("old",)])


def test_prediction_outcomes_use_latest_prediction_per_transaction(spark):
    entries = [
        (1, 1, 5, True),
        (2, 1, 1, False),
        (3, 2, 1, True),
        (4, 2, 1, False),
        (5, 3, 1, True),
        (6, 9, 1, True),
        (7, 4, 1, None),
    ]
    prediction_rows = [
        {
            "id": prediction_id,
            "source": "batch",
            "tx_id": tx_id,
            "scored_at": at(hour),
            "is_fraud": is_fraud,
            "model_version": "v",
        }
        for prediction_id, tx_id, hour, is_fraud in entries
    ]
    transactions_df = transactions(
        spark,
        [
            {"is_fraud": 1, "amount": 7},
            {"is_fraud": 1, "amount": 3},
            {"is_fraud": 2},
            {},
        ],
    )
    assert_same_rows(
        monitoring.prediction_outcomes(
            create_small_dataframe(spark, prediction_rows, PREDICTIONS_SCHEMA),
            transactions_df,
        ),
        [("v", 5, 3, 1, 0, 1, 0, 7, 3)],
    )


def test_compare_models_includes_model_with_no_scorable_rows(spark):
    features_df = compute_transaction_features(
        transactions(spark, [{"new_balance_dest": None}])
    )
    assert_same_rows(
        monitoring.compare_models(features_df, [make_stump_model("v", 0.1, 0.9)]),
        [("v", 0, None, 0.0, 0.0, 0.0)],
    )
    assert monitoring.compare_models(features_df, []).isEmpty()
