"""Assign documents to shards by hierarchical weighted rendezvous hashing, using only Spark expressions.

A key is routed from region to rack to shard. At each level, every child is scored as ``ln(u) / weight``, where ``u``
is derived from a hash of the key and the child's name, and the highest score is selected (Weil et al., 2006). Each
child thus receives keys in proportion to its weight, and when weights change, keys move only into or out of the
subtrees that changed.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

ID_BYTES = 8
MAX_LANES = 2**17


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions sequentially.

    Adding a shard in a new region moves keys only to that shard. Adding any other shard raises the weights of its
    region and rack, so keys also move into those; keys never move between the remaining regions.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Shards with weight 0 receive no keys."""
    active_shards = sorted(shard for shard in layout if shard.weight > 0)
    if (
        not active_shards
        or any(shard.weight < 0 for shard in layout)
        or len({s.number for s in layout}) < len(layout)
    ):
        raise ValueError(
            "A layout needs distinct shard numbers, no negative weight and a positive one"
        )
    return _descend(key, active_shards, level=1)


def assign_shards(
    documents: DataFrame, layout: Sequence[Shard], seed: int = 42
) -> DataFrame:
    """Add each document's ``shard``, determined by ``doc_id`` and the layout, and its ``slot`` within that shard.

    Slots are contiguous from 0, in an order shuffled by ``seed``. Each shard is split into hash buckets (lanes) that
    are numbered in parallel, each offset by the row count of the preceding lanes. The offset table has at most
    ``MAX_LANES`` rows.

    Null ids map to a single shard. Rows with the same id get adjacent slots in no particular order. The text is
    ignored, other columns pass through, existing output columns are overwritten, and empty input gives empty output.
    """
    key = col("doc_id").cast("bigint")
    sort_key = xxhash64(lit(seed), key)
    lane_bits = max((MAX_LANES // len(layout)).bit_length() - 1, 1) if layout else 1
    bucketed = documents.drop("shard", "slot").select(
        struct("*").alias("row"),
        shard_for_key(key, layout).alias("shard"),
        shiftright(sort_key, 64 - lane_bits).alias("lane"),
        sort_key.alias("order"),
    )
    shard_window = Window.partitionBy("shard").orderBy("lane")
    lane_offsets = (
        bucketed.groupBy("shard", "lane")
        .count()
        .select(
            "shard",
            "lane",
            (F.sum("count").over(shard_window) - col("count")).alias("start"),
        )
    )
    return (
        bucketed.withColumn(
            "place",
            row_number().over(Window.partitionBy("shard", "lane").orderBy("order")) - 1,
        )
        .join(broadcast(lane_offsets), ["shard", "lane"], "left")
        .select("row.*", "shard", (col("start") + col("place")).alias("slot"))
    )


def shard_manifest(
    documents: DataFrame, layout: Sequence[Shard], seed: int = 42
) -> DataFrame:
    """Run :func:`assign_shards` and return only ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus 8 bytes for the id. Null text counts as empty, so its checksum is 0.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = length(text_bytes).cast("bigint") + ID_BYTES
    metadata = documents.select(
        "doc_id", size.alias("size"), crc32(text_bytes).alias("text_crc32")
    )
    return assign_shards(metadata, layout, seed)


def _descend(key: Column, shards: list[Shard], level: int) -> Column:
    if len(shards) == 1:
        return lit(shards[0].number)
    children = defaultdict(list)
    for shard in shards:
        children[shard[:level]].append(shard)
    child_exprs = [_descend(key, subtree, level + 1) for subtree in children.values()]
    if len(child_exprs) == 1:
        return child_exprs[0]
    scores = [
        _rendezvous_score(key, path, sum(shard.weight for shard in subtree))
        for path, subtree in children.items()
    ]
    shard_expr = child_exprs[-1]
    for i in reversed(range(len(child_exprs) - 1)):
        max_remaining_score = greatest(*scores[i + 1 :], lit(float("-inf")))
        shard_expr = when(scores[i] >= max_remaining_score, child_exprs[i]).otherwise(
            shard_expr
        )
    return shard_expr


def _rendezvous_score(key: Column, path: tuple, weight: float) -> Column:
    uniform = (shiftrightunsigned(xxhash64(key, *map(lit, path)), 12) + 0.5) / 2.0**52
    return log(uniform) / weight
