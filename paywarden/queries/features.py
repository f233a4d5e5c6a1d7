"""Queries for the feature views and their variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from paywarden.operators import accounts, features
from paywarden.plans.accounts import account_table, merge_batch
from paywarden.queries.sql_fragments import (
    COLD_START_ROWS_CTE,
    FEATURE_ROWS_CTE,
    IS_ELIGIBLE,
    feature_list,
)
from paywarden.schema import FULL_FEATURES, SERVING_FEATURES
from paywarden.session import scratch_folder
from paywarden.sources.datasets import read_transactions


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity, mean and largest amount per paying account. Also registers the view ``v_account_features``."""
    return features.register_account_view(read_transactions(spark, data_dir))


ACCOUNT_FEATURES_SQL = """
SELECT name_orig, count(*) AS tx_count,
    (sign(sum(amount)) * ((abs(sum(amount) * 2000000)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(28,0)
        * 0.000001 AS avg_amount,
    max(amount) AS max_amount, count(*) FILTER (type = 'TRANSFER') AS transfer_count,
    count(*) FILTER (type = 'CASH_OUT') AS cashout_count, count(*) FILTER (old_balance_orig = 0) AS zero_balance_starts
FROM transactions_raw GROUP BY name_orig
"""


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer or cash-out with its 13 training features. Also registers the view ``v_features``."""
    return features.register_feature_view(read_transactions(spark, data_dir))


TRANSACTION_FEATURES_SQL = f"WITH {FEATURE_ROWS_CTE} SELECT * FROM feature_rows"


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the five serving features from each transaction alone, label-encoding the type in sorted order."""
    transactions = read_transactions(spark, data_dir)
    return features.compute_serving_features(
        transactions, features.fit_type_classes(transactions)
    )


SERVING_FEATURES_SQL = f"""
WITH {COLD_START_ROWS_CTE}
SELECT tx_id, {", ".join(SERVING_FEATURES)}, (dense_rank() OVER (ORDER BY type) - 1)::INT AS type_code FROM cold_rows
"""


def cold_start_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 features as batch scoring does, without a join, treating every account as new."""
    eligible_df = features.select_eligible(read_transactions(spark, data_dir))
    return features.with_cold_start_features(eligible_df).select(
        "tx_id", *FULL_FEATURES
    )


COLD_START_FEATURES_SQL = f"WITH {COLD_START_ROWS_CTE} SELECT tx_id, {', '.join(FULL_FEATURES)} FROM cold_rows"


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13-feature array for each transfer or cash-out, or the names of its null features if it has any."""
    return features.feature_vectors(
        features.compute_transaction_features(read_transactions(spark, data_dir))
    )


FEATURE_VECTORS_SQL = f"""
WITH {FEATURE_ROWS_CTE}
SELECT tx_id, is_fraud, CASE WHEN list_count(x) = len(x) THEN x END AS features,
    list_filter({list(FULL_FEATURES)}, lambda name, i: x[i] IS NULL) AS null_features
FROM (SELECT *, {feature_list()} AS x FROM feature_rows)
"""


def account_history_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time account history before each transfer or cash-out, as supplied in a scoring request."""
    return features.compute_point_in_time_history(read_transactions(spark, data_dir))


ACCOUNT_HISTORY_AT_TRANSACTION_SQL = f"""
SELECT tx_id, CASE WHEN placed THEN count(*) OVER earlier END AS prior_tx_count,
    CASE WHEN placed THEN count(if(type = 'CASH_OUT', 1, NULL)) OVER earlier END AS prior_cashout_count,
    CASE WHEN placed AND amount * count(*) OVER earlier > 3 * sum(amount) OVER earlier THEN 1 ELSE 0 END
        AS is_high_amount
FROM (SELECT *, name_orig IS NOT NULL AND step IS NOT NULL AS placed FROM transactions_raw)
WINDOW earlier AS (PARTITION BY name_orig, placed ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY {IS_ELIGIBLE}
"""


def account_features_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest ingested batch into the account table and return each account's features and merge action."""
    transactions = read_transactions(spark, data_dir)
    latest_micros = transactions.agg(F.max(unix_micros("ingested_at"))).first()[0]
    batch_time = timestamp_micros(lit(latest_micros).cast("bigint"))
    table = account_table(spark, scratch_folder(spark, "accounts"))
    merge_batch(
        table,
        transactions.filter(col("ingested_at") < batch_time),
        f"before {latest_micros}",
    )
    merge_batch(
        table,
        transactions.filter(col("ingested_at") == batch_time),
        f"at {latest_micros}",
    )
    merge_action = (
        when(col("first_ingested_at") == batch_time, "inserted")
        .when(col("last_ingested_at") == batch_time, "updated")
        .otherwise("unchanged")
    )
    return accounts.features_from_totals(
        table.read().withColumn("merge_action", merge_action), "merge_action"
    )


ACCOUNT_FEATURES_MERGE_SQL = f"""
WITH rebuilt AS ({ACCOUNT_FEATURES_SQL}), actions AS (
    SELECT name_orig AS account,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action
    FROM (SELECT name_orig, ingested_at = max(ingested_at) OVER () AS is_new FROM transactions_raw) GROUP BY name_orig
)
SELECT rebuilt.*, action AS merge_action FROM rebuilt JOIN actions ON name_orig IS NOT DISTINCT FROM account
"""
