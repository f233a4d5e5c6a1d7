"""Streaming queries that each read an input table as a stream and stop once all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.operators.accounts import features_from_totals
from paywarden.plans.accounts import account_table
from paywarden.queries.features import ACCOUNT_FEATURES_SQL
from paywarden.queries.sql_fragments import (
    SCORED_REQUESTS_CTE,
    CSV_RECORDS_CTE,
    SCORED_REQUESTS_AS_OF_CTE,
    TYPED_PAYMENT_COLUMNS,
)
from paywarden.schema import MONEY_COLUMNS, PAYMENT_COLUMNS
from paywarden.session import scratch_folder
from paywarden.sources.datasets import read, read_bundles, read_stream
from paywarden.sources.predictions import PredictionTable
from paywarden.sources.warehouse import Warehouse
from paywarden.streaming import aggregates, scoring
from paywarden.streaming.ingest import ingest_lines


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV lines, appending and returning the valid records and quarantining the rest."""
    scratch_dir = scratch_folder(spark, "ingest-stream")
    warehouse = Warehouse(spark, scratch_dir)
    lines_df = read_stream(spark, data_dir, "csv_lines")
    files_df = read(spark, data_dir, "csv_files")
    ingest_lines(
        lines_df, files_df, warehouse, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    loaded_df = warehouse.transactions.read().withColumnRenamed("tx_id", "line_id")
    return loaded_df.select("line_id", "file_id", *PAYMENT_COLUMNS)


INGEST_STREAM_SQL = f"WITH {CSV_RECORDS_CTE} SELECT line_id, file_id, {TYPED_PAYMENT_COLUMNS} FROM records WHERE outcome = 'loaded'"


def account_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account features incrementally from a transaction stream."""
    scratch_dir = scratch_folder(spark, "account-stream")
    totals_table = account_table(spark, f"{scratch_dir}/accounts")
    transactions_df = read_stream(spark, data_dir, "transactions_raw")
    aggregates.track_accounts(
        transactions_df, totals_table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return features_from_totals(totals_table.read())


ACCOUNT_FEATURES_STREAM_SQL = ACCOUNT_FEATURES_SQL


def fraud_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, fraud and drained-account metrics by day and type from a transaction stream."""
    scratch_dir = scratch_folder(spark, "daily-stream")
    daily_table = aggregates.get_daily_activity_table(spark, f"{scratch_dir}/days")
    transactions_df = read_stream(spark, data_dir, "transactions_raw")
    aggregates.track_daily_activity(
        transactions_df, daily_table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return daily_table.read()


FRAUD_RATE_STREAM_SQL = """
SELECT (floor((step - 1) / 24) + 1)::INT AS day_no, type, count(*) AS row_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count, count(*) FILTER (new_balance_orig = 0) AS drained_count,
    sum(amount) AS total_amount, avg(is_fraud) AS fraud_rate
FROM transactions_raw WHERE type IS NOT NULL GROUP BY ALL
"""


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a request stream with the champion and return the stored predictions."""
    scratch_dir = scratch_folder(spark, "request-stream")
    prediction_table = PredictionTable(spark, f"{scratch_dir}/predictions")
    requests_df = read_stream(spark, data_dir, "api_requests")
    bundles = read_bundles(spark, data_dir)
    scoring.score_requests(
        requests_df, bundles, prediction_table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return prediction_table.read().select(
        "request_id",
        "received_at",
        "type",
        *MONEY_COLUMNS,
        "fraud_probability",
        "is_fraud",
        "model_version",
    )


SCORE_REQUEST_STREAM_SQL = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT request_id, received_at, type,
    {", ".join(f"(doc ->> '{name}')::DECIMAL(18,2) AS {name}" for name in MONEY_COLUMNS)},
    fraud_probability, is_fraud, model_version
FROM answers WHERE status = 'scored'
"""


def score_stream_with_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a request stream using the champion as of each request's arrival and return the responses."""
    scratch_dir = scratch_folder(spark, "reloading-stream")
    response_table = scoring.get_response_table(spark, f"{scratch_dir}/answers")
    requests_df = read_stream(spark, data_dir, "api_requests")
    query = scoring.score_with_reload(
        requests_df,
        lambda: read_bundles(spark, data_dir),
        response_table,
        f"{scratch_dir}/checkpoint",
    )
    query.awaitTermination()
    return response_table.read().drop("scored_at")


SCORE_STREAM_WITH_RELOAD_SQL = (
    f"WITH RECURSIVE {SCORED_REQUESTS_AS_OF_CTE} SELECT * FROM answers"
)


def request_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scoring service's hourly request, rejection and alert counts from the request stream."""
    scratch_dir = scratch_folder(spark, "traffic-stream")
    hourly_table = aggregates.get_hourly_traffic_table(spark, f"{scratch_dir}/hours")
    requests_df = read_stream(spark, data_dir, "api_requests")
    bundles = read_bundles(spark, data_dir)
    aggregates.track_request_traffic(
        requests_df, bundles, hourly_table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return hourly_table.read()


REQUEST_TRAFFIC_STREAM_SQL = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS request_count,
    count(*) FILTER (status = 'invalid') AS invalid_count,
    count(*) FILTER (status = 'unsupported_type') AS unsupported_count,
    count(*) FILTER (status = 'scored') AS scored_count, count(*) FILTER (is_fraud) AS alert_count,
    avg(probability) AS mean_probability
FROM answers GROUP BY ALL
"""
