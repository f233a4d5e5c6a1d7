"""Queries for scoring transactions and requests with saved models and evaluating stored predictions."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from paywarden.operators import monitoring
from paywarden.operators.drift import compute_request_drift
from paywarden.operators.requests import parse_requests
from paywarden.operators.scoring import (
    score_requests_as_of,
    to_http_responses,
    score_with_history,
)
from paywarden.plans.scoring import score_batch, score_request_log
from paywarden.queries.sql_fragments import (
    SCORED_REQUESTS_CTE,
    CHAMPION_SUBQUERY,
    COLD_START_ROWS_CTE,
    FEATURE_ROWS_CTE,
    IS_ELIGIBLE,
    LAST_BOOSTED_SUBQUERY,
    MONEY_SELECT_LIST,
    REQUESTS_CTE,
    SCORED_REQUESTS_AS_OF_CTE,
    round_metric,
    probabilities_cte,
)
from paywarden.schema import MONEY_COLUMNS, SCORING_INPUT_COLUMNS
from paywarden.session import scratch_folder
from paywarden.sources import datasets
from paywarden.sources.datasets import read_bundles, read_requests, read_transactions
from paywarden.sources.model_store import ChampionCache, champion, last_boosted
from paywarden.sources.predictions import PredictionTable

# The threshold that maximized F1 in an earlier tuning study.
TUNED_THRESHOLD = Decimal("0.6484")

_DECISION_COLUMNS = ("fraud_probability", "is_fraud", "model_version")
_SCORED_SELECT_LIST = f"""tx_id, type, {MONEY_SELECT_LIST}, {round_metric("probability")} AS fraud_probability,
    probability >= 0.5 AS is_fraud, model_version
FROM cold_rows JOIN scored USING (tx_id)"""


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transfers and cash-outs with the champion, overwrite the batch rows and return all predictions."""
    prediction_table = _existing_predictions(spark, data_dir)
    score_batch(
        read_transactions(spark, data_dir),
        read_bundles(spark, data_dir),
        prediction_table,
    )
    return prediction_table.read().select(
        "source", *SCORING_INPUT_COLUMNS, *_DECISION_COLUMNS
    )


BATCH_SCORE_SQL = f"""
WITH RECURSIVE {COLD_START_ROWS_CTE}, {probabilities_cte("scored", "cold_rows", "tx_id", CHAMPION_SUBQUERY)}
SELECT source, tx_id, type, {MONEY_SELECT_LIST}, fraud_probability, is_fraud, model_version
FROM predictions WHERE source <> 'batch'
UNION ALL SELECT 'batch', {_SCORED_SELECT_LIST}
"""


def batch_score_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return predictions from the last boosted model by name, using defaults for account history."""
    prediction_table = PredictionTable(spark, scratch_folder(spark, "predictions"))
    score_batch(
        read_transactions(spark, data_dir),
        read_bundles(spark, data_dir),
        prediction_table,
        last_boosted,
    )
    return prediction_table.read_batch().select(
        *SCORING_INPUT_COLUMNS, *_DECISION_COLUMNS
    )


BATCH_SCORE_COLD_START_SQL = f"""
WITH RECURSIVE {COLD_START_ROWS_CTE}, {probabilities_cte("scored", "cold_rows", "tx_id", LAST_BOOSTED_SUBQUERY)}
SELECT {_SCORED_SELECT_LIST}
"""


def batch_score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the last boosted model and real account history, flagging decisions that differ from cold start."""
    return score_with_history(
        read_transactions(spark, data_dir), last_boosted(read_bundles(spark, data_dir))
    )


BATCH_SCORE_WITH_HISTORY_SQL = f"""
WITH RECURSIVE {FEATURE_ROWS_CTE}, {probabilities_cte("informed", "feature_rows", "tx_id", LAST_BOOSTED_SUBQUERY)},
{COLD_START_ROWS_CTE}, {probabilities_cte("cold", "cold_rows", "tx_id", LAST_BOOSTED_SUBQUERY)}
SELECT tx_id, {round_metric("informed.probability")} AS fraud_probability, informed.probability >= 0.5 AS is_fraud,
    {round_metric("cold.probability")} AS cold_start_probability, is_fraud <> (cold.probability >= 0.5) AS decision_differs
FROM informed JOIN cold USING (tx_id)
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into typed fields, filling in defaults and adding a reason if it is rejected."""
    return parse_requests(read_requests(spark, data_dir))


VALIDATE_REQUESTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, received_at, nullif(status, 'scored') AS reject_reason, valid.* EXCLUDE (row_no)
FROM requests LEFT JOIN (
    SELECT row_no, type, {MONEY_SELECT_LIST}, account_tx_count, account_cashout_count FROM requests WHERE status <> 'invalid'
) valid USING (row_no)
"""


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's response to each logged request and append scored requests to the predictions table."""
    requests_df = read_requests(spark, data_dir)
    responses_df = score_request_log(
        requests_df,
        read_bundles(spark, data_dir),
        _existing_predictions(spark, data_dir),
    )
    return responses_df.select(
        "request_id",
        "received_at",
        "status",
        "fraud_probability",
        "is_fraud",
        "threshold_used",
        "model_version",
    )


SCORE_REQUESTS_SQL = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT request_id, received_at, status, fraud_probability, is_fraud, threshold_used, model_version FROM answers
"""


def request_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log using the champion as of each request, returning HTTP status codes and JSON bodies."""
    requests_df = read_requests(spark, data_dir)
    responses_df = score_requests_as_of(
        requests_df,
        ChampionCache(lambda: read_bundles(spark, data_dir)).during(requests_df),
    )
    return to_http_responses(responses_df, scored_at=responses_df.received_at)


REQUEST_RESPONSES_SQL = f"""
WITH RECURSIVE {SCORED_REQUESTS_AS_OF_CTE}
SELECT request_id, received_at,
    CASE status WHEN 'scored' THEN 200 WHEN 'invalid' THEN 422 WHEN 'no_model' THEN 503 ELSE 400 END AS status_code,
    CASE WHEN status = 'scored' THEN concat(
        '{{"fraud_probability":', fraud_probability, ',"is_fraud":', is_fraud, ',"threshold_used":', threshold_used,
        ',"model_version":', to_json(model_version),
        ',"scored_at":"', strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'), '"}}'
    ) ELSE json_object('detail', status)::VARCHAR END AS response
FROM answers
"""


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift (PSI) between requests and training transactions per day and serving feature."""
    return compute_request_drift(
        read_transactions(spark, data_dir), read_requests(spark, data_dir)
    )


REQUEST_FEATURE_DRIFT_SQL = f"""
WITH {REQUESTS_CTE}, payments AS (
    SELECT NULL::DATE AS day, type, {MONEY_SELECT_LIST} FROM transactions_raw WHERE {IS_ELIGIBLE}
    UNION ALL
    SELECT (received_at AT TIME ZONE 'UTC')::DATE, type,
        {", ".join(f"(doc ->> '{name}')::DECIMAL(18,2)" for name in MONEY_COLUMNS)}
    FROM accepted
), feature_values AS (
    SELECT day, unnest(['balance_diff_orig', 'orig_zero_end', 'new_balance_dest', 'amount', 'type']) AS feature,
        unnest([
            old_balance_orig::DECIMAL(38,2) - new_balance_orig, if(new_balance_orig = 0, 1, 0), new_balance_dest,
            amount, (type = 'TRANSFER')::INT
        ]) AS value
    FROM payments
), ranked AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
        count(*) OVER (PARTITION BY feature) AS n
    FROM feature_values WHERE day IS NULL AND value IS NOT NULL
), cuts AS (
    SELECT feature, list(value) AS cuts FROM ranked, range(1, 10) steps(k) WHERE place = (k * n + 9) // 10 GROUP BY ALL
), shares AS (
    SELECT day, feature, bin_no, count(*) AS n, greatest(count(*) FILTER (own_bin = bin_no) / count(*), 0.0001) AS share
    FROM (
        SELECT day, feature, len(list_filter(cuts, lambda cut: cut < value)) AS own_bin
        FROM feature_values LEFT JOIN cuts USING (feature) WHERE value IS NOT NULL
    ), range(10) bins(bin_no)
    GROUP BY ALL
)
SELECT a.day, a.feature, a.n AS request_rows, coalesce(b.n, 0) AS baseline_rows,
    sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a LEFT JOIN shares b ON b.day IS NULL AND b.feature = a.feature AND b.bin_no = a.bin_no
WHERE a.day IS NOT NULL GROUP BY ALL
"""


def champion_against_flag_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion's alerts with the source's fraud flag to show what each catches that the other misses."""
    return monitoring.compare_with_flag_rule(
        read_transactions(spark, data_dir), champion(read_bundles(spark, data_dir))
    )


CHAMPION_AGAINST_FLAG_RULE_SQL = f"""
WITH RECURSIVE {COLD_START_ROWS_CTE}, {probabilities_cte("scored", "cold_rows", "tx_id", CHAMPION_SUBQUERY)}
SELECT coalesce(is_flagged_fraud = 1, false) AS rule_alert, coalesce(probability >= 0.5, false) AS model_alert,
    count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_count, count(*) FILTER (is_fraud = 0) AS legit_count,
    coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount
FROM cold_rows JOIN scored USING (tx_id) GROUP BY ALL
"""


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and caught and missed fraud amounts for each model version's batch predictions."""
    predictions_df = datasets.read(spark, data_dir, "predictions")
    return monitoring.prediction_outcomes(
        predictions_df, read_transactions(spark, data_dir)
    )


PREDICTION_OUTCOMES_SQL = """
WITH decisions AS (
    SELECT DISTINCT ON (model_version, tx_id) model_version, tx_id, is_fraud AS alert
    FROM predictions WHERE source = 'batch' AND tx_id IS NOT NULL ORDER BY scored_at DESC, id DESC
)
SELECT model_version, count(*) AS prediction_count,
    count(*) FILTER (alert IS NULL OR is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS unjudged,
    count(*) FILTER (alert AND is_fraud = 1) AS true_positives,
    count(*) FILTER (alert AND is_fraud = 0) AS false_positives,
    count(*) FILTER (NOT alert AND is_fraud = 1) AS false_negatives,
    count(*) FILTER (NOT alert AND is_fraud = 0) AS true_negatives,
    coalesce(sum(amount) FILTER (alert AND is_fraud = 1), 0) AS caught_amount,
    coalesce(sum(amount) FILTER (NOT alert AND is_fraud = 1), 0) AS missed_amount
FROM decisions LEFT JOIN transactions_raw USING (tx_id) GROUP BY model_version
"""


def threshold_change_impact(
    spark: SparkSession, data_dir: str, threshold: Decimal = TUNED_THRESHOLD
) -> DataFrame:
    """Count the alerts that applying ``threshold`` to stored predictions would drop or add."""
    return monitoring.threshold_change_impact(
        datasets.read(spark, data_dir, "predictions"), threshold
    )


THRESHOLD_CHANGE_IMPACT_SQL = f"""
SELECT model_version, source, count(*) AS prediction_count, count(*) FILTER (is_fraud) AS alerts_before,
    count(*) FILTER (alert) AS alerts_after, count(*) FILTER (is_fraud AND NOT alert) AS alerts_dropped,
    count(*) FILTER (alert AND NOT is_fraud) AS alerts_added,
    coalesce(sum(amount) FILTER (is_fraud AND NOT alert), 0) AS dropped_amount
FROM (SELECT *, fraud_probability >= {TUNED_THRESHOLD} AS alert FROM predictions)
WHERE alert IS NOT NULL AND is_fraud IS NOT NULL GROUP BY ALL
"""


def _existing_predictions(spark: SparkSession, data_dir: str) -> PredictionTable:
    prediction_table = PredictionTable(spark, scratch_folder(spark, "predictions"))
    prediction_table.import_rows(datasets.read(spark, data_dir, "predictions"))
    return prediction_table
