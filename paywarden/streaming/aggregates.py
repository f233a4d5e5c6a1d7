"""Streaming aggregations that maintain the account, daily activity and hourly request traffic tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paywarden.operators.accounts import compute_account_totals
from paywarden.operators.monitoring import hourly_traffic
from paywarden.operators.profiling import daily_activity
from paywarden.operators.scoring import answer_requests
from paywarden.schema import MONEY_TOTAL_TYPE
from paywarden.sources.model_store import champion
from paywarden.sources.tables import KeyedTable
from paywarden.streaming.micro_batches import upsert_stream

DAILY_ACTIVITY_SCHEMA = (
    "day_no int, type string, row_count bigint, fraud_count bigint, drained_count bigint, "
    f"total_amount {MONEY_TOTAL_TYPE}, fraud_rate double"
)
HOURLY_TRAFFIC_SCHEMA = (
    "hour_start timestamp, request_count bigint, invalid_count bigint, unsupported_count bigint, "
    "scored_count bigint, alert_count bigint, mean_probability double"
)

# Day and hour keys have low cardinality, and each state partition costs a task and a file per micro-batch.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_daily_activity_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, DAILY_ACTIVITY_SCHEMA, ["day_no", "type"])


def get_hourly_traffic_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, HOURLY_TRAFFIC_SCHEMA, ["hour_start"])


def track_accounts(
    transactions_df: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running totals per account. Account state never expires, so it is stored off-heap in RocksDB."""
    return upsert_stream(
        _with_session_conf(compute_account_totals(transactions_df), _LARGE_STATE_CONF),
        target,
        checkpoint,
        interval,
    )


def track_daily_activity(
    transactions_df: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain volume, fraud and drained-account metrics per day and transaction type."""
    return upsert_stream(
        _with_session_conf(daily_activity(transactions_df), _SMALL_STATE_CONF),
        target,
        checkpoint,
        interval,
    )


def track_request_traffic(
    requests_df: DataFrame,
    bundles: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts of requests, rejections and champion model alerts."""
    hourly_df = hourly_traffic(answer_requests(requests_df, champion(bundles)))
    return upsert_stream(
        _with_session_conf(hourly_df, _SMALL_STATE_CONF), target, checkpoint, interval
    )


def _with_session_conf(
    stream_df: DataFrame, conf_overrides: dict[str, str]
) -> DataFrame:
    """Move the stream to a new session via a global temp view, so the config overrides do not affect other jobs."""
    parent_session = stream_df.sparkSession
    new_session = stream_df.sparkSession.newSession()
    for key, value in (parent_session.conf.getAll | conf_overrides).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{new_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)
