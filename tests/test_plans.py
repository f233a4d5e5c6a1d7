"""Tests that physical plans are structured to scale to large inputs."""

import re

import pytest

from paywarden.operators.records import (
    validate_deliveries,
    read_records,
    cast_and_validate_records,
)
from paywarden.operators.sampling import training_sample
from paywarden.operators.scoring import score_transactions
from paywarden.queries import features, profiling, sampling, scoring
from paywarden.schema import SERVING_FEATURES
from paywarden.sources import deliveries
from paywarden.sources.datasets import read_bundles, read_transactions
from paywarden.sources.model_store import champion


@pytest.fixture
def plan(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    set_conf("spark.sql.debug.maxToStringFields", "200")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def executed(spark, set_conf):
    """Return a function that lists the physical plans of queries executed since the test began."""
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.ui.explainMode", "simple")

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(200)
        )
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    last_execution_id = max(get_executions(), default=-1)
    return lambda: [
        execution.physicalPlanDescription()
        for execution_id, execution in get_executions().items()
        if execution_id > last_execution_id
    ]


def test_profile_scans_transactions_four_times(spark, small_dir, executed):
    profiling.profile_transactions(spark, small_dir).collect()
    assert len(re.findall(r"FileScan .*transactions_raw", "\n".join(executed()))) == 4


def test_serving_feature_sample_avoids_shuffle_and_prunes_account_column(
    spark, small_dir, plan
):
    plan_text = plan(
        training_sample(read_transactions(spark, small_dir), features=SERVING_FEATURES)
    )
    assert "Exchange" not in plan_text and "name_orig" not in plan_text


def test_batch_scoring_uses_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, small_dir, plan
):
    plan_text = plan(
        score_transactions(
            read_transactions(spark, small_dir),
            champion(read_bundles(spark, small_dir)),
        )
    )
    assert "Exchange" not in plan_text and plan_text.count("sum_of_leaves(") == 1
    assert "In(type, [CASH_OUT,TRANSFER])" in plan_text and "name_orig" not in plan_text


@pytest.mark.parametrize(
    "query",
    [
        sampling.random_sample,
        sampling.stratified_split,
        sampling.stratified_folds,
        sampling.class_weights,
    ],
)
def test_sampling_neither_shuffles_nor_sorts_rows(spark, small_dir, plan, query):
    assert not re.search(
        "Exchange|Sort|TakeOrdered|Window", plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.validate_requests,
        scoring.prediction_outcomes,
        features.transaction_features,
        features.account_history_at_transaction,
    ],
)
def test_row_level_queries_run_in_parallel_in_the_jvm(
    spark, small_dir, as_if_large, plan, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python", plan(query(spark, small_dir))
    )


def test_feature_view_aggregates_accounts_once(
    spark, small_dir, as_if_large, plan, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    plan_text = plan(features.transaction_features(spark, small_dir))
    assert plan_text.count("FileScan") == 2 and "ReusedExchange" in plan_text


def test_unskewed_account_history_uses_one_shuffle_and_no_join(
    spark, small_dir, as_if_large, plan
):
    plan_text = plan(features.account_history_at_transaction(spark, small_dir))
    assert plan_text.count("Exchange") == 1 and "Join" not in plan_text


def test_filter_does_not_duplicate_parsing_expressions(spark, small_dir, plan):
    valid_records_df = cast_and_validate_records(
        read_records(deliveries.from_tables(spark, small_dir))
    ).filter("fault IS NULL")
    valid_requests_df = scoring.validate_requests(spark, small_dir).filter(
        "reject_reason IS NULL"
    )
    assert plan(valid_records_df).count("regexp_extract_all(concat(line_text") == 1
    assert plan(valid_requests_df).count("from_json(") == 1
    assert (
        plan(valid_requests_df).count("RLIKE(")
        == plan(scoring.validate_requests(spark, small_dir)).count("RLIKE(")
        > 0
    )


def test_parsing_codegen_stays_within_jit_method_size_limit(
    spark, small_dir, set_conf, capsys
):
    # The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them halves throughput.
    set_conf("spark.sql.adaptive.enabled", "false")
    input_deliveries = deliveries.from_tables(spark, small_dir)
    validate_deliveries(
        input_deliveries.files,
        cast_and_validate_records(read_records(input_deliveries)),
    ).explain("codegen")
    scoring.validate_requests(spark, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8_000
    )
