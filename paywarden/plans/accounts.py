"""Incrementally update the account table without reprocessing historical transactions."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.operators.accounts import (
    ACCOUNT_TOTALS_SCHEMA,
    compute_account_totals,
    merge_account_totals,
)
from paywarden.operators.joins import join_null_safe
from paywarden.sources.tables import KeyedTable


def account_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the account totals table. It stores sums rather than rounded means so that merges stay exact."""
    return KeyedTable(spark, path, ACCOUNT_TOTALS_SCHEMA, ["name_orig"])


def merge_batch(accounts: KeyedTable, batch_df: DataFrame, batch_name: str) -> None:
    """Upsert totals for only the accounts in a transaction batch. Idempotent for a given ``batch_name``."""
    updated_totals = compute_account_totals(batch_df)
    if accounts.exists():
        existing_totals = join_null_safe(
            accounts.read(),
            updated_totals.select("name_orig"),
            ["name_orig"],
            "left_semi",
        )
        updated_totals = merge_account_totals(existing_totals, updated_totals)
    accounts.upsert(updated_totals, tag=batch_name)
