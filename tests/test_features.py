import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from paywarden.functions.numbers import exact_mean
from paywarden.operators import features, joins
from paywarden.operators.accounts import compute_account_features, features_from_totals
from paywarden.plans.accounts import account_table, merge_batch
from paywarden.session import create_small_dataframe
from tests.building import transactions
from tests.comparing import assert_same_rows


def test_account_history_includes_all_types_and_is_null_for_null_accounts(spark):
    df = transactions(
        spark,
        [
            *[{"name_orig": "A", "type": "PAYMENT"}] * 2,
            {"name_orig": "A", "type": "CASH_OUT"},
            {"name_orig": "A", "amount": 90.01},
            *[{"name_orig": "a", "type": None}] * 3,
            {"name_orig": "a", "amount": 90},
            {"name_orig": None},
            {"name_orig": "A ", "type": "transfer"},
        ],
    )
    actual_df = features.compute_transaction_features(df).select(
        "tx_id", "is_high_amount", "account_tx_count", "account_cashout_count"
    )
    assert_same_rows(
        actual_df, [(3, 0, 4, 1), (4, 1, 4, 1), (8, 0, 4, 0), (9, 0, None, None)]
    )


def test_null_balances_give_null_differences_and_zero_flags(spark):
    df = transactions(
        spark,
        [
            {},
            {"old_balance_orig": 0, "new_balance_orig": 0},
            {"new_balance_orig": None},
        ],
    )
    features_df = features.compute_transaction_features(df)
    actual_df = features_df.select(
        "tx_id",
        "balance_diff_orig",
        "balance_diff_dest",
        "orig_zero_start",
        "orig_zero_end",
    )
    assert_same_rows(
        actual_df, [(1, 10, 10, 0, 0), (2, 0, 10, 1, 1), (3, None, 10, 0, 0)]
    )
    vectors = sorted(features.feature_vectors(features_df).collect())
    assert (
        vectors[0].features == [1, 10, 30, 20, 0, 10, 10, 10, 0, 0, 0, 3, 0]
        and vectors[0].null_features == []
    )
    assert vectors[2].features is None and vectors[2].null_features == [
        "new_balance_orig",
        "balance_diff_orig",
    ]


def test_views_can_be_queried_from_sql(spark):
    df = transactions(spark, [{}, {"type": "DEBIT"}])
    features.register_account_view(df)
    features.register_feature_view(df)
    assert_same_rows(
        spark.sql("SELECT name_orig, tx_count FROM v_account_features"), [("A", 2)]
    )
    assert_same_rows(
        spark.sql("SELECT tx_id, account_tx_count FROM v_features"), [(1, 2)]
    )


@pytest.fixture(params=["none busy", "some busy", "all busy", "more busy than listed"])
def busy_accounts(request, monkeypatch):
    if request.param != "none busy":
        monkeypatch.setattr(
            features, "BUSY_ACCOUNT_ROWS", 100 if request.param == "some busy" else 1
        )
    if request.param == "more busy than listed":
        monkeypatch.setattr(joins, "MAX_HOT_BUCKETS", 2)


def test_point_in_time_history_matches_brute_force(spark, as_if_large, busy_accounts):
    rng = random.Random(2)
    input_rows = [
        {
            "name_orig": rng.choice(["A", "A", "A", "a", "B", None]),
            "step": rng.choice([None, -1, *range(12)]),
            "type": rng.choice(["TRANSFER", "CASH_OUT", "DEBIT", None]),
            "amount": rng.choice([0, 1, 1, 1, 3, 50]),
        }
        for _ in range(300)
    ]
    expected = []
    for tx_id, row in enumerate(input_rows, 1):
        if row["type"] not in ("TRANSFER", "CASH_OUT"):
            continue
        if row["name_orig"] is None or row["step"] is None:
            expected.append((tx_id, None, None, 0))
            continue
        account_rows = [
            tx
            for tx in input_rows
            if tx["name_orig"] == row["name_orig"] and tx["step"] is not None
        ]
        prior_rows = [tx for tx in account_rows if tx["step"] < row["step"]]
        is_high = row["amount"] * len(prior_rows) > 3 * sum(
            tx["amount"] for tx in prior_rows
        )
        expected.append(
            (
                tx_id,
                len(prior_rows),
                sum(tx["type"] == "CASH_OUT" for tx in prior_rows),
                int(is_high),
            )
        )
    assert_same_rows(
        features.compute_point_in_time_history(transactions(spark, input_rows)),
        expected,
    )


def test_point_in_time_history_handles_edge_cases(spark, as_if_large, busy_accounts):
    # Synthetic edge cases: the real table has no null amounts and no null or duplicate IDs.
    df = transactions(
        spark,
        [
            {"step": -(2**31), "type": "CASH_OUT"},
            {"step": -(2**31), "type": "CASH_OUT", "tx_id": 1},
            {"step": 0, "amount": 30, "tx_id": None},
            {"step": 2**31 - 1, "amount": 50.01},
            {"step": None},
            {"name_orig": None},
            {"name_orig": None, "step": 2},
            {"name_orig": "", "type": None, "amount": None},
            {"name_orig": "", "step": 2},
            {"name_orig": "", "step": 3, "amount": None},
        ],
    )
    keyed_rows = [
        (1, 0, 0, 0),
        (1, 0, 0, 0),
        (None, 2, 2, 0),
        (4, 3, 2, 1),
        (9, 1, 0, 1),
        (10, 2, 0, 0),
    ]
    assert_same_rows(
        features.compute_point_in_time_history(df),
        keyed_rows + [(tx_id, None, None, 0) for tx_id in (5, 6, 7)],
    )
    assert_same_rows(
        features.compute_point_in_time_history(transactions(spark, [])), []
    )


@pytest.mark.parametrize(
    ("name", "step"),
    [("'hot'", "id % 701"), ("'hot'", "1"), ("NULL", "1"), ("'hot'", "NULL")],
)
def test_point_in_time_history_avoids_partition_skew_on_hot_and_null_keys(
    spark, as_if_large, name, step
):
    df = spark.range(24_000, numPartitions=8).selectExpr(
        "id AS tx_id",
        f"if(id % 2 = 0, {name}, string(id % 1000)) AS name_orig",
        f"int(if(id % 2 = 0, {step}, id % 7)) AS step",
        "'TRANSFER' AS type",
        "10.00 AS amount",
    )
    history_df = features.compute_point_in_time_history(df)
    partition_stats = (
        history_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("prior_tx_count"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_stats) == 24_000
        and max(row[1] for row in partition_stats) < 4_000
    )


def test_type_encoding_sorts_and_stores_classes_and_rejects_unseen_types(spark):
    df = transactions(spark, [{}, {}, {"type": "CASH_OUT"}, {"type": "AAA"}])
    assert features.fit_type_classes(df) == ["CASH_OUT", "TRANSFER"]
    transfers_df = df.filter("type = 'TRANSFER'")
    encoded_df = features.compute_serving_features(
        transfers_df, features.fit_type_classes(transfers_df)
    )
    assert_same_rows(encoded_df.select("type_code"), [(0,), (0,)])
    with pytest.raises(
        Exception, match="No code was fitted for transaction type CASH_OUT"
    ):
        features.compute_serving_features(
            df, encoded_df.schema["type_code"].metadata["type_classes"]
        ).collect()


def test_means_are_rounded_once(spark):
    cases = [
        ("0.01", 32),
        ("-0.01", 32),
        ("5000000.00", 10**13 + 1),
        ("29999999999999999.97", 3),
        ("2.00", 3),
        ("0", 1),
    ]
    df = create_small_dataframe(
        spark,
        [{"total": Decimal(total), "n": n} for total, n in cases],
        "total decimal(28,2), n bigint",
    )
    with localcontext(prec=60):
        expected = [
            (Decimal(total) / n).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            for total, n in cases
        ]
    assert [
        row[0] for row in df.select(exact_mean(col("total"), col("n"))).collect()
    ] == expected


def test_incremental_merge_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    batches = {
        "monday": [
            {"name_orig": "A", "amount": 1},
            {"name_orig": None},
            {"name_orig": "B"},
        ],
        "tuesday": [
            {"name_orig": "A", "amount": 0},
            {"name_orig": None, "type": "CASH_OUT"},
            {"name_orig": "C"},
        ],
        "wednesday": [{"name_orig": "A", "amount": 0, "old_balance_orig": 0}],
    }
    table = account_table(spark, str(tmp_path))
    for batch_id in ("monday", "tuesday", "tuesday", "wednesday", "monday"):
        merge_batch(table, transactions(spark, batches[batch_id]), batch_id)
    rebuilt_df = compute_account_features(
        transactions(spark, [row for rows in batches.values() for row in rows])
    )
    assert_same_rows(features_from_totals(table.read()), rebuilt_df)
