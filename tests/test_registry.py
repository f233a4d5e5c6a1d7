from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from paywarden.model import Node
from paywarden.operators.runs import describe_candidates, select_best_candidates
from paywarden.operators.scoring import score_requests_as_of
from paywarden.plans.registry import promote, record_candidates, tune_thresholds
from paywarden.schema import ALGORITHMS, BOOSTED, MODEL_RUNS_SCHEMA, SCORE_SETS_SCHEMA
from paywarden.session import create_small_dataframe
from paywarden.sources import files
from paywarden.sources.model_store import ChampionCache, ModelNotFound, ModelStore
from tests.building import at, body, bundles, scores, make_stump_model, transactions
from tests.comparing import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


def run(run_id, *auc_scores):
    return [(run_id, algorithm, auc) for algorithm, auc in zip(ALGORITHMS, auc_scores)]


def get_champion_ids(store):
    return sorted(row.id for row in store.runs.read().filter("is_champion").collect())


def test_tuning_updates_only_per_model_thresholds(spark, store):
    null_feature_model = replace(
        make_stump_model("blind", 0.1, 0.9, threshold=0.7),
        features=["amount", "old_balance_dest"],
    )
    models = (
        (make_stump_model("low", 0.1, 0.3), 1),
        (make_stump_model("high", 0.6, 0.8, threshold=0.2), 0),
        (null_feature_model, None),
    )
    original_bundles = store.bundles.append(bundles(spark, *models))
    champion_cache = ChampionCache(store.bundles.read)
    requests_df = spark.range(1).select(lit(at(2)).alias("received_at"))
    assert [
        model.threshold for model in champion_cache.during(requests_df).values()
    ] == [None]

    transactions_df = transactions(
        spark, [{}, {}, {"amount": 500, "is_fraud": 1, "old_balance_dest": None}]
    )
    tuned_df = tune_thresholds(transactions_df, store).select(
        "model_version", "scored_rows", "previous_threshold", "threshold"
    )
    assert_same_rows(
        tuned_df, [("low", 3, None, 0.3), ("high", 3, 0.2, 0.8), ("blind", 2, 0.7, 0.7)]
    )
    assert_same_rows(
        store.bundles.read().drop("threshold"), original_bundles.drop("threshold")
    )
    assert (
        [model.threshold for model in champion_cache.during(requests_df).values()]
        == [store.champion().threshold]
        == [0.3]
    )
