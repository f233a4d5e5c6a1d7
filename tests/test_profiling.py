from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest

from paywarden.operators import profiling
from paywarden.operators.features import compute_transaction_features
from paywarden.plans.profile import write_profile
from paywarden.queries import profiling as queries
from paywarden.sources.datasets import read_transactions
from paywarden.sources.tables import Table
from tests.building import transactions
from tests.comparing import assert_same_rows


def test_histogram_has_exact_edges_and_widens_zero_width_range(spark):
    rows = [{"amount": amount} for amount in (0, 0.29, 0.3, 0.7, 4.9, 5)] + [
        {"amount": 7, "is_fraud": 1},
        {"is_fraud": 2},
    ]
    histogram = profiling.amount_histogram(transactions(spark, rows))
    assert histogram.count() == 100
    assert_same_rows(
        histogram.filter("row_count > 0"),
        [
            (0, 0, 0.0, 0.1, 1),
            (0, 2, 0.2, 0.3, 1),
            (0, 3, 0.3, 0.4, 1),
            (0, 7, 0.7, 0.8, 1),
            (0, 49, 4.9, 5.0, 2),
            (1, 25, 7.0, 7.02, 1),
        ],
    )


def test_sampled_histogram_keeps_all_fraud_at_one_to_five_class_ratio(spark, data_dir):
    sampled = queries.ratio_sample_histogram(spark, data_dir)
    assert_same_rows(
        sampled.filter("is_fraud = 1"),
        queries.amount_histogram(spark, data_dir).filter("is_fraud = 1"),
    )
    class_counts = dict(sampled.groupBy("is_fraud").sum("row_count").collect())
    assert class_counts[0] == 5 * class_counts[1]


@pytest.mark.parametrize(
    "amounts",
    [[5], [0.01, 0.02], [-3, *[7] * 300, 9e15], [n * n / 100 for n in range(777)]],
)
def test_quantile_uses_linear_interpolation(spark, amounts):
    actual = profiling.amount_quantile(
        transactions(spark, [{"amount": amount} for amount in amounts])
    )
    assert_same_rows(actual, [(len(amounts), float(np.quantile(amounts, 0.99)))])


def test_empty_table_has_zero_counts_and_null_metrics(spark):
    empty_df = transactions(spark, [])
    assert_same_rows(profiling.amount_quantile(empty_df), [(0, None)])
    assert_same_rows(
        profiling.dataset_summary(empty_df),
        [("transactions", 0, 0, 0, None), ("features", 0, 0, 0, None)],
    )
    assert_same_rows(
        profiling.correlation_matrix(empty_df).select("pair_rows", "correlation"),
        [(0, None)] * 36,
    )
    assert_same_rows(
        profiling.single_feature_auc(compute_transaction_features(empty_df)).drop(
            "feature"
        ),
        [(0, 0, None)] * 13,
    )
    assert (
        profiling.class_distribution(empty_df).isEmpty()
        and profiling.amount_histogram(empty_df).isEmpty()
    )


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    rows = read_transactions(spark, data_dir).select("is_fraud", "amount").collect()
    estimates = queries.amount_quantile_approx(spark, data_dir).collect()
    assert len(estimates) == 3 * len({row.is_fraud for row in rows})
    for label, percentile, count, amount in estimates:
        amounts = sorted(row.amount for row in rows if row.is_fraud == label)
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.001 * count + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approximate_quantiles_preserve_decimal_precision_of_large_amounts(spark):
    amounts = ["1234567890123456.78", "1234567890123456.79", "9999999999999999.99"]
    actual = profiling.approximate_amount_quantiles(
        transactions(spark, [{"amount": amount} for amount in amounts])
    )
    assert_same_rows(
        actual.select("percentile_no", "amount"),
        zip((50, 90, 99), map(Decimal, amounts[1:] + amounts[2:])),
    )


def test_correlations_drop_nulls_pairwise_and_are_null_for_constant_columns(spark):
    rows = [
        {
            "amount": n,
            "old_balance_orig": n * n,
            "new_balance_orig": -n if n < 9 else None,
            "old_balance_dest": 0.1,
            "is_fraud": int(n > 20),
        }
        for n in range(37)
    ]
    matrix = {
        row[:2]: row[2:]
        for row in profiling.correlation_matrix(
            transactions(spark, rows).repartition(7)
        ).collect()
    }
    assert matrix["amount", "old_balance_orig"] == pytest.approx(
        (37, np.corrcoef(range(37), np.arange(37) ** 2)[0, 1])
    )
    assert matrix["amount", "new_balance_orig"] == pytest.approx((9, -1))
    assert matrix["amount", "amount"] == (37, 1.0)
    assert (
        matrix["amount", "old_balance_dest"]
        == matrix["old_balance_dest", "old_balance_dest"]
        == (37, None)
    )
    assert matrix["new_balance_orig", "is_fraud"] == (9, None)
    assert all(matrix[a, b] == matrix[b, a] for a, b in matrix)


def test_days_begin_at_step_one(spark):
    daily_df = profiling.daily_activity(
        transactions(spark, [{"step": step} for step in (None, 0, 1, 24, 25)])
    )
    assert_same_rows(
        daily_df.select("day_no", "row_count"), [(None, 1), (0, 1), (1, 2), (2, 1)]
    )


def test_sampled_profile_approximates_full_profile(spark, data_root):
    full_profile = {
        row.type: row
        for row in profiling.shares_by_type(
            read_transactions(spark, f"{data_root}/sf0.1")
        ).collect()
    }
    sampled_profile = queries.profile_on_sample(spark, f"{data_root}/sf0.1").collect()
    fraction = 100_000 / sum(row.row_count for row in full_profile.values())
    assert fraction < 1 and sum(row.sample_rows for row in sampled_profile) == 100_000
    for row in sampled_profile:
        for sample_count, total in zip(row[1:4], full_profile[row.type][1:4]):
            assert (
                abs(sample_count - total * fraction)
                <= 5 * (total * fraction) ** 0.5 + 5
            )


def test_write_profile_writes_metrics_histogram_and_correlation_tables(spark, tmp_path):
    metrics = write_profile(
        transactions(spark, [{}, {"amount": 20, "is_fraud": 1}]), str(tmp_path)
    )
    stored = {
        name: Table(spark, f"{tmp_path}/{name}").read()
        for name in ("figures", "amount_histogram", "correlations")
    }
    assert_same_rows(stored["figures"], metrics)
    assert (stored["amount_histogram"].count(), stored["correlations"].count()) == (
        100,
        36,
    )
