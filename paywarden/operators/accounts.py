"""Per-account features, stored as aggregates that can be merged incrementally across batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from paywarden.functions.numbers import exact_mean
from paywarden.schema import MONEY_TYPE

_COUNT_COLUMNS = ("transfer_count", "cashout_count", "zero_balance_starts")

ACCOUNT_TOTALS_SCHEMA = (
    f"name_orig string, tx_count bigint, total_amount decimal(28,2), max_amount {MONEY_TYPE}, transfer_count bigint, "
    "cashout_count bigint, zero_balance_starts bigint, first_ingested_at timestamp, last_ingested_at timestamp"
)


def compute_account_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions of all types and labels by originating account.

    Null account names are grouped as one account. Supports both batch and streaming DataFrames.
    """
    return transactions.groupBy("name_orig").agg(
        count("*").alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        count_if(col("type") == "TRANSFER").alias("transfer_count"),
        count_if(col("type") == "CASH_OUT").alias("cashout_count"),
        count_if(col("old_balance_orig") == 0).alias("zero_balance_starts"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def merge_account_totals(
    existing_totals: DataFrame, new_totals: DataFrame
) -> DataFrame:
    """Merge the account totals of two sets of transactions into one row per account."""
    return (
        existing_totals.unionByName(new_totals)
        .groupBy("name_orig")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("tx_count", "total_amount", *_COUNT_COLUMNS)
            ),
            F.max("max_amount").alias("max_amount"),
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.max("last_ingested_at").alias("last_ingested_at"),
        )
    )


def features_from_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive account features from ``totals``, appending any ``extra_columns``."""
    avg_amount = exact_mean(col("total_amount"), col("tx_count"))
    return totals.select(
        "name_orig",
        "tx_count",
        avg_amount.alias("avg_amount"),
        "max_amount",
        *_COUNT_COLUMNS,
        *extra_columns,
    )


def compute_account_features(transactions: DataFrame) -> DataFrame:
    """Compute transaction counts, mean and maximum amounts, and zero-balance payment counts per originating account."""
    return features_from_totals(compute_account_totals(transactions))
