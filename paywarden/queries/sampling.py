"""Sampling, splits, class weights, nearest neighbours and oversampling for training. All are reproducible by seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from paywarden.functions.features import is_fraud, model_inputs
from paywarden.operators import sampling
from paywarden.operators.features import select_eligible, select_trainable
from paywarden.operators.neighbours import nearest_neighbours
from paywarden.operators.oversampling import oversample
from paywarden.operators.training import Settings
from paywarden.plans.training import snapshot_sample
from paywarden.queries.sql_fragments import IS_ELIGIBLE
from paywarden.schema import DEFAULT_SEED, FULL_FEATURES, SERVING_FEATURES
from paywarden.session import materialize, scratch_folder
from paywarden.sources.datasets import read_transactions
from paywarden.sources.tables import Table


def random_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly 100,000 transactions for exploratory analysis."""
    return sampling.random_sample(read_transactions(spark, data_dir), seed=seed).drop(
        "ingested_at"
    )


def ratio_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the amounts of all fraud rows plus five randomly sampled legitimate rows per fraud row."""
    return sampling.ratio_sample(read_transactions(spark, data_dir), seed=seed).select(
        "tx_id", "is_fraud", "amount"
    )


def capped_class_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to 5,000 transfers and cash-outs per class and return their old and new origin balances."""
    sample_df = sampling.capped_class_sample(
        select_eligible(read_transactions(spark, data_dir)), seed=seed
    )
    return sample_df.select("tx_id", "is_fraud", "old_balance_orig", "new_balance_orig")


def training_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Store and return the training sample: all fraud rows in the feature view and up to 200,000 legitimate rows."""
    snapshot = Table(spark, scratch_folder(spark, "training-sample"))
    return snapshot_sample(
        read_transactions(spark, data_dir), snapshot, Settings(FULL_FEATURES, seed=seed)
    ).rows


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the feature rows exactly 80/20 into "train" and "test", stratified by label."""
    split_df = sampling.stratified_split(
        select_eligible(read_transactions(spark, data_dir)), seed=seed
    )
    return split_df.select("tx_id", "is_fraud", "split")


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign the feature rows to five equal-sized folds, stratified by label."""
    folds_df = sampling.stratified_folds(
        select_eligible(read_transactions(spark, data_dir)), seed=seed
    )
    return folds_df.select("tx_id", "is_fraud", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosting and balanced weights that correct for class imbalance, for each labelled feature row."""
    weighted_df = sampling.with_class_weights(
        select_eligible(read_transactions(spark, data_dir))
    )
    return weighted_df.select("tx_id", "is_fraud", "boost_weight", "balanced_weight")


CLASS_WEIGHTS_SQL = f"""
SELECT tx_id, is_fraud,
    if(is_fraud = 1, count(if(is_fraud = 0, 1, NULL)) OVER () / count(*) OVER same_class, 1) AS boost_weight,
    count(*) OVER () / (2 * count(*) OVER same_class) AS balanced_weight
FROM transactions_raw WHERE {IS_ELIGIBLE} AND is_fraud IN (0, 1)
WINDOW same_class AS (PARTITION BY is_fraud)
"""


def fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud transaction's exact five nearest fraud neighbours using the unscaled serving features."""
    return nearest_neighbours(_fraud_points(spark, data_dir))


def fraud_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest fraud neighbours per fraud row with at least 90% recall, usually in one shuffle."""
    return nearest_neighbours(_fraud_points(spark, data_dir), min_recall=0.9)


def oversample_minority(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the serving features of the labelled rows, plus synthetic minority rows that balance the classes."""
    feature_names = [
        "type_code" if name == "type" else name for name in SERVING_FEATURES
    ]
    balanced_df = oversample(_serving_points(spark, data_dir), seed=seed)
    return balanced_df.withColumns(
        {name: col("point")[i] for i, name in enumerate(feature_names)}
    ).drop("point")


def _serving_points(spark: SparkSession, data_dir: str) -> DataFrame:
    trainable_df = select_trainable(
        select_eligible(read_transactions(spark, data_dir)), SERVING_FEATURES
    )
    return trainable_df.select(
        "tx_id", "is_fraud", array(*model_inputs(SERVING_FEATURES)).alias("point")
    )


def _fraud_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _serving_points(spark, data_dir).filter(is_fraud()).drop("is_fraud")
    )
