import threading
import time

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col

from paywarden.operators import training
from paywarden.operators.training import Settings, TrainingSet
from paywarden.schema import FOREST
from paywarden.session import run_in_parallel
from tests.building import make_stump_model

NODES = make_stump_model("v", 0.1, 0.9).nodes


def fit_three_models(spark, algorithm, parallel_rows):
    df = spark.range(100).select(
        col("id").alias("tx_id"),
        (col("id") % 2).cast("int").alias("is_fraud"),
        col("id").alias("amount"),
    )
    training_set = TrainingSet(
        df, ["amount"], settings=Settings(parallel_rows=parallel_rows)
    )
    return run_in_parallel(
        spark, lambda version: training_set.fit(algorithm, version), "abc"
    )


@pytest.mark.parametrize(("parallel_rows", "at_once"), [(300, 1), (1_200, 2)])
def test_forest_concurrency_limit_accounts_for_per_tree_cache(
    spark, monkeypatch, parallel_rows, at_once
):
    fit_intervals = []

    def slow_fit(*_):
        start = time.monotonic()
        time.sleep(2)
        fit_intervals.append((start, time.monotonic()))

    monkeypatch.setattr(RandomForestClassifier, "fit", slow_fit)
    monkeypatch.setattr(training, "tree_nodes", lambda *_: NODES)
    assert len(fit_three_models(spark, FOREST, parallel_rows)) == 3
    assert (
        max(
            sum(start <= timestamp < end for start, end in fit_intervals)
            for timestamp, _ in fit_intervals
        )
        == at_once
    )
