"""Exact order statistics and running totals, computed without sorting a whole group in one task."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from paywarden.operators.joins import join_null_safe
from paywarden.session import materialize

SLICE_COLUMN = "_slice"

_SLICE_BITS = 15
_HISTOGRAM_BITS = 12


def assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], sort_key: Column
) -> DataFrame:
    """Range-partition the data into slices of at most 32,768 rows, numbered by ``sort_key`` within each group.

    Range boundaries are resampled on every execution, so a plan must read the result only once.
    """
    keys = [*map(col, group_cols), sort_key]
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return sorted_df.withColumn(
        SLICE_COLUMN, shiftright(monotonically_increasing_id(), _SLICE_BITS)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_<name>`` and ``total_<name>`` columns for each of ``count_cols``.

    ``sort_key`` must be unique within a group. Each slice is summed in its own task and offset by the
    total of the preceding slices.
    """
    sliced_df = materialize(assign_range_slices(df, group_cols, sort_key))
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *group_cols,
            SLICE_COLUMN,
            *(
                coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(
                    f"running_{name}"
                )
                for name in count_cols
            ),
            *(
                F.sum(name).over(all_slices).alias(f"total_{name}")
                for name in count_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN, *group_cols)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_null_safe(sliced_df, offsets, [SLICE_COLUMN, *group_cols]).withColumns(
        {
            f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
            for name in count_cols
        }
    )


class _Range(NamedTuple):
    group: int
    low: int
    high: int


class OrderStatistics:
    """Find the exact k-th smallest 64-bit ``value`` in each of a small number of groups, without sorting.

    The first scan builds a histogram of about 4,096 bins per group. Each later scan subdivides only the
    bins that contain a requested rank, so a trillion uniformly distributed values take four scans. Only
    bin counts are shuffled and collected.
    """

    def __init__(
        self, df: DataFrame, value: Column, group_col: Column, groups: Sequence[int]
    ):
        self._rows = df.select(group_col.alias("group"), value.alias("value"))
        self._everything = {
            group: _Range(group, -(2**63), 2**63 - 1) for group in groups
        }
        self._bins: dict[_Range, list[tuple[_Range, int]]] = {}
        self._divide(list(self._everything.values()))

    def count(self, group: int) -> int:
        """Return the number of non-null values in the group."""
        return sum(row_count for _, row_count in self._bins[self._everything[group]])

    def values_at(
        self, positions: Iterable[tuple[int, int]]
    ) -> dict[tuple[int, int], int]:
        """Return the value at each ``(group, rank)``. Ranks are zero-based."""
        searches = {
            (group, rank): (self._everything[group], rank) for group, rank in positions
        }
        while unresolved := {
            span for span, _ in searches.values() if span.low < span.high
        }:
            self._divide(sorted(unresolved - self._bins.keys()))
            for position, (span, rank) in searches.items():
                if span in unresolved:
                    bins = self._bins[span]
                    offsets = [0, *accumulate(row_count for _, row_count in bins)]
                    bin_index = bisect_right(offsets, rank) - 1
                    searches[position] = bins[bin_index][0], rank - offsets[bin_index]
        return {position: span.low for position, (span, _) in searches.items()}

    def _divide(self, spans: list[_Range]) -> None:
        if not spans:
            return
        value = col("value")
        cases = []
        for span_index, (group, low, high) in enumerate(spans):
            shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
            bin_key = struct(
                lit(span_index).alias("span"), shiftright(value, shift).alias("bin")
            )
            cases.append(
                when((col("group") == group) & value.between(low, high), bin_key)
            )
        histogram = (
            self._rows.select(value, coalesce(*cases).alias("place"))
            .filter(col("place").isNotNull())
            .groupBy("place.span", "place.bin")
            .agg(F.min(value), F.max(value), F.count("*"))
            .collect()
        )
        self._bins.update({span: [] for span in spans})
        for span_index, _, low, high, row_count in sorted(histogram):
            self._bins[spans[span_index]].append(
                (_Range(spans[span_index].group, low, high), row_count)
            )
