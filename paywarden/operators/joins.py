"""Joins that handle skewed or null join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

HOT_KEY_ROWS = 10_000
MAX_BROADCAST_ROWS = 100_000
KEY_BUCKETS = 100_000
MAX_HOT_BUCKETS = 10_000
SALT_BUCKETS = 256


def find_hot_keys(df: DataFrame, key: str, hot_key_rows: int) -> Column:
    """Eagerly count rows and return a predicate matching ``key`` values that may have at least ``hot_key_rows`` rows.

    Keys are counted in ``KEY_BUCKETS`` hash buckets, so memory use does not grow with key cardinality. The predicate
    matches the largest buckets, up to ``MAX_HOT_BUCKETS``, including any infrequent keys that hash to them.
    """
    bucket_expr = f"pmod(hash(`{key}`), {KEY_BUCKETS})"
    counts = (
        df.filter(col(key).isNotNull())
        .groupBy(expr(bucket_expr).alias("bucket"))
        .count()
    )
    hot_df = (
        counts.filter(col("count") >= hot_key_rows)
        .orderBy(desc("count"), "bucket")
        .limit(MAX_HOT_BUCKETS)
    )
    # A SQL IN list reaches the JVM in one Py4J call, whereas ``isin`` makes several calls per value.
    in_list = ", ".join(str(row.bucket) for row in hot_df.collect())
    return expr(f"{bucket_expr} IN ({in_list})") if in_list else lit(False)


def skew_safe_left_join(
    transactions: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    row_count: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join transactions to their per-key aggregates without concentrating a hot key in one partition.

    ``agg_df`` has one row per key, and ``row_count`` names its transaction count column. The first join key
    must be a string. Adaptive query execution cannot split a skewed join whose other side is an aggregate,
    so the hottest keys, up to ``MAX_BROADCAST_ROWS``, use a broadcast join. In the shuffle join that follows,
    their rows and rows with a null key are distributed by ``tx_id``.
    """
    value_cols = [name for name in agg_df.columns if name not in keys]
    agg_df = agg_df.filter(~reduce(or_, (col(key).isNull() for key in keys)))
    hot_df = (
        agg_df.filter(col(row_count) >= hot_key_rows)
        .orderBy(desc(row_count), *keys)
        .limit(MAX_BROADCAST_ROWS)
        .withColumnsRenamed({name: f"_hot_{name}" for name in value_cols})
    )
    is_hot_or_null = reduce(
        or_, (col(key).isNull() for key in keys), col(f"_hot_{row_count}").isNotNull()
    )
    first_key, *other_keys = keys
    join_conditions = [
        when(is_hot_or_null, col("tx_id").cast("string")).otherwise(col(first_key))
        == col(f"_key_{first_key}"),
        *(col(key) == col(f"_key_{key}") for key in other_keys),
    ]
    return (
        transactions.join(broadcast(hot_df), list(keys), "left")
        .join(
            agg_df.withColumnsRenamed({key: f"_key_{key}" for key in keys}),
            join_conditions,
            "left",
        )
        .select(
            *transactions.columns,
            *(
                when(is_hot_or_null, col(f"_hot_{name}"))
                .otherwise(col(name))
                .alias(name)
                for name in value_cols
            ),
        )
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join ``df`` to a narrow dimension table on keys that may be heavily skewed.

    The dimension is counted eagerly and broadcast if it is small. Otherwise the join is salted: the
    dimension is replicated per salt bucket, and rows are assigned a bucket by hashing the ``salt_by`` column.
    """
    if dimension.count() <= MAX_BROADCAST_ROWS:
        return join_null_safe(df, broadcast(dimension), keys)
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), lit(SALT_BUCKETS)))
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return join_null_safe(salted_df, salted_dimension, [*keys, "_salt"]).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_key_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )
