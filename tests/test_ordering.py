import random
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, col, desc, lit

from paywarden.operators.ordering import (
    SLICE_COLUMN,
    OrderStatistics,
    assign_range_slices,
    with_running_totals,
)
from paywarden.session import create_small_dataframe
from tests.comparing import assert_same_rows

LONGS = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(-3, 3)
    | st.sampled_from([-(2**63), 2**63 - 1])
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 2), LONGS), max_size=40))
def test_order_statistics_match_sorted_values(spark, pairs):
    df = create_small_dataframe(
        spark,
        [{"label": label, "x": value} for label, value in pairs],
        "label int, x bigint",
    )
    order_stats = OrderStatistics(df, col("x"), col("label"), [0, 1])
    sorted_by_group = {
        group: sorted(value for label, value in pairs if label == group)
        for group in (0, 1)
    }
    expected = {
        (group, rank): values[rank]
        for group, values in sorted_by_group.items()
        for rank in range(0, len(values), 3)
    }
    assert [order_stats.count(group) for group in sorted_by_group] == [
        len(values) for values in sorted_by_group.values()
    ]
    assert order_stats.values_at(expected) == expected


def test_running_totals_span_slices_and_handle_null_group_keys(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        name: [rng.randint(0, 9) for _ in range(size)]
        for name, size in (("big", 900), (None, 200), ("one", 1))
    }
    rows = [
        {"name": name, "x": -i, "n": n}
        for name, counts in groups.items()
        for i, n in enumerate(counts)
    ]
    totals = with_running_totals(
        create_small_dataframe(spark, rows, "name string, x int, n bigint"),
        ["name"],
        desc("x"),
        ["n"],
    )
    assert_same_rows(
        totals.select("name", "x", "running_n", "total_n"),
        [
            (name, -i, n, sum(counts))
            for name, counts in groups.items()
            for i, n in enumerate(accumulate(counts))
        ],
    )


def test_skewed_group_is_split_into_multiple_slices(spark, as_if_large):
    skewed_df = spark.range(8_000).select(
        lit(1).alias("set_id"), (0.5 + col("id") * 1e-15).alias("score")
    )
    slice_counts = (
        assign_range_slices(skewed_df, ["set_id"], asc("score"))
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_counts) < 2_000
