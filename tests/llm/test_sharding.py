import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from paywarden.llm.queries import document_shards
from paywarden.llm.sharding import (
    Shard,
    assign_shards,
    shard_manifest,
    shard_for_key,
    build_uniform_layout,
)
from tests.comparing import assert_same_rows
from tests.llm.building import uses_python_udf, table, with_clashing_columns

NUM_KEYS = 200_000


def count_shard_moves(spark, old_layout, new_layout):
    """Count the keys assigned to each (old shard, new shard) pair under the two layouts."""
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(
            shard_for_key(col("id"), old_layout), shard_for_key(col("id"), new_layout)
        )
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_is_proportional_to_shard_weights(spark):
    layout = [
        shard._replace(weight=shard.number % 4)
        for shard in build_uniform_layout(14, 3, 2)
    ]
    counts = count_shard_moves(spark, layout, layout[::-1])
    total_weight = sum(shard.weight for shard in layout)
    for shard in layout:
        assert counts.get((shard.number,) * 2, 0) == pytest.approx(
            NUM_KEYS * shard.weight / total_weight, rel=0.04
        )


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    counts = count_shard_moves(
        spark, build_uniform_layout(24), build_uniform_layout(25)
    )
    move_counts = {
        (old, new): count for (old, new), count in counts.items() if old != new
    }
    assert {new for _, new in move_counts} == {24}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS / 25, rel=0.04)


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it(spark):
    old_layout = build_uniform_layout(24)
    new_layout = [
        shard._replace(weight=3) if shard.number == 13 else shard
        for shard in old_layout
    ]
    moves = [
        (old_layout[old], old_layout[new])
        for old, new in count_shard_moves(spark, old_layout, new_layout)
        if old != new
    ]
    assert moves
    for old, new in moves:
        level = next(level for level in (1, 2, 3) if old[:level] != new[:level])
        assert new[:level] == old_layout[13][:level]


def test_slots_are_contiguous_and_independent_of_partitioning(spark, as_if_large):
    documents_df = spark.range(-5000, 60_000, 3).toDF("doc_id")
    rows = assign_shards(documents_df, build_uniform_layout(5)).collect()
    assert_contiguous_slots(rows)
    assert sorted(
        assign_shards(documents_df.repartition(5), build_uniform_layout(5)).collect()
    ) == sorted(rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é😀"),
        (3, "é😀"),
        (None, "a"),
        (None, None),
        (2**63 - 1, "x" * 3_000_000),
    ]
    documents_df = with_clashing_columns(table(spark, rows))
    manifest = shard_manifest(documents_df, build_uniform_layout(3)).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:3] for row in manifest],
        [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded_rows],
    )
    assert_contiguous_slots(manifest)
    sharded_df = assign_shards(documents_df, build_uniform_layout(1))
    assert sorted(sharded_df.columns) == sorted(documents_df.columns)
    assert_contiguous_slots(sharded_df.collect())
    assert shard_manifest(table(spark, []), build_uniform_layout(3)).collect() == []


@pytest.mark.parametrize(
    "layout", [[], [Shard("a", "a", 0, 0)], [Shard("a", "a", 0), Shard("b", "b", 0)]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        assign_shards(table(spark, []), layout)


def test_query_populates_24_shards_without_python_udfs(spark, data_dir):
    result_df = document_shards(spark, data_dir)
    rows = result_df.collect()
    assert not uses_python_udf(result_df)
    assert Counter(row.shard for row in rows).keys() == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) and row.law == "key" for row in rows)
    assert_contiguous_slots(rows)
