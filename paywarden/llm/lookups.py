"""Helpers for joining results back to their source rows while shuffling as little text as possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from paywarden.session import materialize, scratch_folder

MAX_BROADCAST_ROWS = 1_000_000


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table of a few fixed-width columns for use as the right side of later joins.

    Tables with at most ``MAX_BROADCAST_ROWS`` rows are broadcast. Larger ones use a shuffle join; because the input
    is materialized and no longer an aggregate, adaptive query execution can split skewed partitions.
    """
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, so downstream plans get accurate size statistics.

    A checkpoint retains the planner's size estimate, which every join multiplies. In a loop, the number of digits in
    the estimate grows exponentially, until planning takes more time and memory than execution.
    """
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return _join_ids(documents, ids, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or not in ``ids``."""
    return _join_ids(documents, ids, "left_anti")


def _join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = ids.select(col("doc_id").alias("listed_id"))
    return documents.join(join_keys, documents["doc_id"] == join_keys["listed_id"], how)
