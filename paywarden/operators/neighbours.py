"""Euclidean nearest-neighbour search in near-linear time, without an all-pairs comparison.

The space is partitioned into cells of bounded size, with duplicate points spread across as many
cells as needed. A local search in each point's own cell gives an upper bound on the distance to its
true neighbours. Other cells are searched only when that radius crosses their boundary.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from paywarden.functions.randomness import uniform
from paywarden.functions.spatial import (
    KDTreePartitioner,
    assign_cell,
    to_matrix,
    find_cross_cell_neighbours,
    find_local_neighbours,
)
from paywarden.session import materialize, create_small_dataframe

NEIGHBOURS = 5

_MIN_CELL_POINTS = 1_024
_MAX_CELL_POINTS = 262_144
_MAX_PARTY_POINTS = 262_144
_PREFERRED_CELLS = 32
_MAX_CELLS = 32_768
_SAMPLE_PER_CELL = 32

_NEIGHBOURS_FIELD = (
    "neighbours array<struct<neighbour_tx_id: bigint, distance: double>>"
)
_SEARCH_SCHEMA = (
    f"tx_id bigint, point array<double>, lot double, cell bigint, {_NEIGHBOURS_FIELD}, "
    "proven bigint, radius double, other_cells array<bigint>"
)
_RESULT_SCHEMA = (
    "tx_id bigint, neighbour_no int, neighbour_tx_id bigint, distance double"
)


def nearest_neighbours(
    points: DataFrame,
    k: int = NEIGHBOURS,
    min_recall: float = 1.0,
    cell_points: int | None = None,
) -> DataFrame:
    """Return each point's ``k`` nearest other points, or all others if there are fewer, ranked from 1.

    ``points`` has ``tx_id`` and the array column ``point``. It is read three times, so it should be materialized.
    The result is exact by default. With a lower ``min_recall``, the cross-cell search is skipped if at
    least that fraction of the neighbours is already confirmed exact, so the recall is guaranteed.
    ``cell_points`` overrides the cell size, which is otherwise derived from the number of points.
    """
    num_points = points.count()
    if num_points < 2:
        return create_small_dataframe(points.sparkSession, [], _RESULT_SCHEMA)
    k = min(k, num_points - 1)
    points = points.withColumn("lot", uniform("cell", 0, "tx_id"))
    partitioner = _partition_space(
        points, num_points, cell_points or _cell_size(num_points)
    )
    local_results = materialize(
        points.withColumn("cell", assign_cell(partitioner))
        .groupBy("cell")
        .applyInArrow(
            lambda cell_table: find_local_neighbours(partitioner, k, cell_table),
            _SEARCH_SCHEMA,
        )
    )
    num_confirmed, min_neighbours = local_results.agg(
        F.sum("proven"), F.min(size("neighbours"))
    ).first()
    if min_neighbours == k and num_confirmed >= min_recall * k * num_points:
        return local_results.select("tx_id", posexplode("neighbours")).select(
            "tx_id", (col("pos") + 1).alias("neighbour_no"), "col.*"
        )

    queries = local_results.select(
        "tx_id", "point", "radius", explode("other_cells").alias("visited")
    )
    # Alias the columns to give them new expression IDs, which a self-cogroup requires.
    candidates = local_results.select(
        *(col(name).alias(name) for name in ("tx_id", "point", "lot", "cell"))
    )
    queries, candidates = _salt_skewed_cells(queries, candidates)
    cross_cell_results = (
        queries.groupBy("visited", "party")
        .cogroup(candidates.groupBy("cell", "party"))
        .applyInArrow(
            lambda left, right: find_cross_cell_neighbours(k, left, right),
            f"tx_id bigint, {_NEIGHBOURS_FIELD}",
        )
    )
    distance_window = Window.partitionBy("tx_id").orderBy("distance", "neighbour_tx_id")
    return (
        local_results.select("tx_id", "neighbours")
        .unionByName(cross_cell_results)
        .select("tx_id", inline("neighbours"))
        .select(
            "tx_id",
            row_number().over(distance_window).alias("neighbour_no"),
            "neighbour_tx_id",
            "distance",
        )
        .filter(col("neighbour_no") <= k)
    )


def _salt_skewed_cells(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each skewed cell's query points into bounded buckets and replicate its candidates to every bucket."""
    bucket_counts = queries.groupBy("visited").agg(
        ceil(count("*") / _MAX_PARTY_POINTS).alias("parties")
    )
    # Safe to broadcast: there is at most one row per cell, and the cells come from a sample of bounded size.
    skewed_cells = broadcast(bucket_counts.filter(col("parties") > 1))
    num_buckets = coalesce("parties", lit(1))
    return (
        queries.join(skewed_cells, "visited", "left").withColumn(
            "party", pmod(xxhash64("tx_id"), num_buckets)
        ),
        candidates.join(
            skewed_cells.toDF("cell", "parties"), "cell", "left"
        ).withColumn("party", explode(sequence(lit(0), num_buckets - 1))),
    )


def _cell_size(num_points: int) -> int:
    preferred_size = min(
        max(num_points // _PREFERRED_CELLS, _MIN_CELL_POINTS), _MAX_CELL_POINTS
    )
    return max(preferred_size, num_points // _MAX_CELLS)


def _partition_space(
    points: DataFrame, num_points: int, cell_points: int
) -> KDTreePartitioner:
    """Build a k-d tree partitioner from a sample of a few points per cell, at most about a million in total."""
    fraction = _SAMPLE_PER_CELL / min(cell_points, num_points)
    sample = points.filter(uniform("walls", 0, "tx_id") < fraction).toArrow()
    return KDTreePartitioner(
        to_matrix(sample["point"]),
        sample["lot"].to_numpy(),
        least=2,
        most=round(cell_points * min(fraction, 1)),
    )
