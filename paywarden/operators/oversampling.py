"""Class balancing with synthetic minority rows (SMOTE: Chawla et al., JAIR 2002)."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)

from paywarden.functions.randomness import seeded_hash, uniform
from paywarden.operators.neighbours import NEIGHBOURS, nearest_neighbours
from paywarden.operators.sampling import class_sizes, is_sampled
from paywarden.schema import DEFAULT_SEED
from paywarden.session import materialize

_ROWS_PER_BATCH = 1_000
_ROWS_PER_TASK = 500_000


def oversample(
    df: DataFrame, k: int = NEIGHBOURS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add synthetic minority rows to ``(tx_id, is_fraud, point)`` until both classes are the same size.

    Each synthetic point is interpolated at the fraction ``gap`` from a base point to ``neighbour_tx_id``,
    one of the base's ``k`` nearest neighbours, and inherits the base's ``tx_id``. Base points are used
    evenly. Nothing is added if the minority class has fewer than two rows.
    """
    original_df = df.select(
        "tx_id",
        lit(False).alias("is_synthetic"),
        lit(None).cast("bigint").alias("neighbour_tx_id"),
        lit(None).cast("double").alias("gap"),
        "is_fraud",
        "point",
    )
    class_counts = class_sizes(df)
    minority_label = min(class_counts, key=class_counts.get)
    num_synthetic = max(class_counts.values()) - class_counts[minority_label]
    if class_counts[minority_label] < 2 or not num_synthetic:
        return original_df

    minority_df = materialize(
        df.filter(col("is_fraud") == minority_label).select("tx_id", "point")
    )
    copies_per_base, remainder = divmod(num_synthetic, class_counts[minority_label])
    copies = lit(copies_per_base).cast("bigint") + is_sampled(
        minority_df, remainder, "bases", seed
    ).cast("bigint")
    bases = (
        minority_df.withColumn("copies", copies)
        .filter(col("copies") > 0)
        .join(_collect_neighbours(minority_df, k), "tx_id")
    )

    neighbour_index = pmod(
        seeded_hash("neighbour", seed, "tx_id", "copy_no"), size("neighbours")
    ).cast("int")
    sampled_pairs = _replicate_rows(bases, col("copies"), num_synthetic).withColumns(
        {
            "neighbour": get("neighbours", neighbour_index),
            "gap": uniform("gap", seed, "tx_id", "copy_no"),
        }
    )
    synthetic_df = sampled_pairs.select(
        "tx_id",
        lit(True).alias("is_synthetic"),
        "neighbour.neighbour_tx_id",
        "gap",
        lit(minority_label).alias("is_fraud"),
        zip_with(
            "point",
            "neighbour.point",
            lambda base, other: base + col("gap") * (other - base),
        ).alias("point"),
    )
    return original_df.unionByName(synthetic_df)


def _collect_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Collect the IDs and coordinates of up to ``k`` nearest neighbours per point."""
    return (
        nearest_neighbours(points, k)
        .join(points.withColumnRenamed("tx_id", "neighbour_tx_id"), "neighbour_tx_id")
        .groupBy("tx_id")
        .agg(
            sort_array(collect_list(struct("neighbour_tx_id", "point"))).alias(
                "neighbours"
            )
        )
    )


def _replicate_rows(df: DataFrame, copies: Column, total_rows: int) -> DataFrame:
    """Replicate each row with a ``copy_no``, repartitioning in batches to keep parallelism high for a tiny class."""
    start = col("first_copy")
    batches = df.withColumn(
        "first_copy", explode(sequence(lit(0), copies - 1, lit(_ROWS_PER_BATCH)))
    )
    num_partitions = max(
        ceil(total_rows / _ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = batches.repartition(num_partitions, "tx_id", start)
    return partitioned_df.withColumn(
        "copy_no", explode(sequence(start, least(start + _ROWS_PER_BATCH, copies) - 1))
    )
