from datetime import date
from math import log

import pytest

from paywarden.operators.drift import compute_request_drift
from paywarden.plans.profile import write_profile
from paywarden.queries import profiling, sampling
from paywarden.schema import MONEY_COLUMNS
from paywarden.sources.datasets import read_transactions
from paywarden.sources.tables import Table
from tests.building import body, requests, transactions
from tests.comparing import assert_matches_sql, assert_same_rows


def test_profile_subset_matches_full_table_samples_and_percentile(
    spark, data_root, tmp_path
):
    dataset_dir = f"{data_root}/sf0.1"
    metrics = write_profile(read_transactions(spark, dataset_dir), str(tmp_path))
    assert_matches_sql(metrics, profiling.PROFILE_TRANSACTIONS_SQL, dataset_dir)
    histogram, balances = (
        Table(spark, f"{tmp_path}/{name}").read()
        for name in ("ratio_histogram", "balance_sample")
    )
    assert_same_rows(histogram, profiling.ratio_sample_histogram(spark, dataset_dir))
    assert_same_rows(balances, sampling.capped_class_sample(spark, dataset_dir))


def test_empty_input_profile_has_zero_count_and_null_metrics(spark, tmp_path):
    expected = [
        ("rows", "all", 0.0),
        ("fraud_rate", "all", None),
        ("amount_p99", "all", None),
    ]
    expected += [("label_correlation", name, None) for name in MONEY_COLUMNS]
    assert_same_rows(write_profile(transactions(spark, []), str(tmp_path)), expected)


def test_drift_bins_rounded_amounts_by_utc_day(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Kolkata")
    baseline = transactions(
        spark, [{"amount": amount, "new_balance_dest": None} for amount in range(1, 11)]
    )
    no_drift_requests = [
        (1, 23.9, body(amount=f"{amount}.004")) for amount in range(1, 11)
    ]
    later_requests = [
        (2, 24, body(amount="1.005")),
        (3, 24, body(type='"DEBIT"')),
        (4, 50, "{"),
    ]
    drift = {
        row[:2]: row[2:]
        for row in compute_request_drift(
            baseline, requests(spark, *no_drift_requests, *later_requests)
        ).collect()
    }
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    assert len(drift) == 10 and drift[first_day, "amount"] == (10, 10, 0.0)
    assert drift[second_day, "amount"] == (
        1,
        10,
        pytest.approx(0.9 * log(10) + 9 * 0.0999 * log(1000)),
    )
    assert drift[second_day, "new_balance_dest"] == (1, 0, None)
