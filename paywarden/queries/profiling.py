"""Exploratory statistics for the transactions and their features."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.operators import profiling
from paywarden.operators.features import compute_transaction_features
from paywarden.operators.sampling import random_sample, ratio_sample
from paywarden.plans.profile import write_profile
from paywarden.queries.sql_fragments import (
    FEATURE_ROWS_CTE,
    IS_ELIGIBLE,
    feature_list,
    set_metrics,
)
from paywarden.schema import FULL_FEATURES
from paywarden.session import scratch_folder
from paywarden.sources.datasets import read_transactions


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, class counts and fraud rate for the transaction table and the feature view."""
    return profiling.dataset_summary(read_transactions(spark, data_dir))


_SUMMARY_AGGREGATES = """count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (is_fraud = 0) AS legit_count, avg(is_fraud) AS fraud_rate"""

DATASET_SUMMARY_SQL = f"""
SELECT 'transactions' AS dataset, {_SUMMARY_AGGREGATES} FROM transactions_raw
UNION ALL SELECT 'features', {_SUMMARY_AGGREGATES} FROM transactions_raw WHERE {IS_ELIGIBLE}
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and percentage per label, showing the class imbalance."""
    return profiling.class_distribution(read_transactions(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT is_fraud, count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM transactions_raw) AS percentage
FROM transactions_raw GROUP BY is_fraud
"""


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transaction types by fraud rate."""
    return profiling.fraud_rate_by_type(read_transactions(spark, data_dir))


FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, count(*) AS row_count, avg(is_fraud) AS fraud_rate,
    (rank() OVER (ORDER BY avg(is_fraud) DESC))::INT AS rate_rank
FROM transactions_raw WHERE type IS NOT NULL GROUP BY type
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount histograms for fraud and legitimate transactions, with 50 equal-width bins each."""
    return profiling.amount_histogram(read_transactions(spark, data_dir))


AMOUNT_HISTOGRAM_SQL = """
WITH ranges AS (
    SELECT is_fraud, if(min(amount) = max(amount), 0.5, 0) AS margin, min(amount) - margin AS low,
        (max(amount) + margin - low)::DECIMAL(28,2) * 0.02 AS width
    FROM transactions_raw WHERE is_fraud IN (0, 1) GROUP BY is_fraud
), bins AS (
    SELECT is_fraud, i::INT AS bin_no, low + width * i::INT AS bin_low, low + width * (i + 1)::INT AS bin_high
    FROM ranges, range(50) numbers(i)
)
SELECT b.is_fraud, bin_no, bin_low::DOUBLE AS bin_low, bin_high::DOUBLE AS bin_high, count(amount) AS row_count
FROM bins b LEFT JOIN transactions_raw t
    ON t.is_fraud = b.is_fraud AND amount >= b.bin_low AND (amount < b.bin_high OR bin_no = 49)
GROUP BY ALL
"""


def ratio_sample_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount histograms for all fraud rows and a 5:1 sample of legitimate rows, so both fit on one chart."""
    return profiling.amount_histogram(ratio_sample(read_transactions(spark, data_dir)))


def amount_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 99th percentile of all amounts."""
    return profiling.amount_quantile(read_transactions(spark, data_dir))


AMOUNT_QUANTILE_SQL = """
SELECT count(*) AS row_count, quantile_cont(amount::DOUBLE, 0.99) AS amount_p99 FROM transactions_raw
"""


def amount_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per label in a single scan."""
    return profiling.approximate_amount_quantiles(read_transactions(spark, data_dir))


def zero_drain_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of transfers and cash-outs that leave the origin balance at zero, per label."""
    return profiling.zero_drain_rate(read_transactions(spark, data_dir))


ZERO_DRAIN_RATE_SQL = f"""
SELECT is_fraud, count(*) AS row_count, count(*) FILTER (new_balance_orig = 0) AS drained_count,
    drained_count / row_count AS zero_drain_rate
FROM transactions_raw WHERE {IS_ELIGIBLE} GROUP BY is_fraud
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the amount, the four balance columns and the label."""
    return profiling.correlation_matrix(read_transactions(spark, data_dir))


CORRELATION_MATRIX_SQL = "\nUNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_rows,
    CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM transactions_raw WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in profiling.CORRELATED_COLUMNS
    for b in profiling.CORRELATED_COLUMNS
)


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiling summary: class balance, fraud rate by type, amounts, drain rates and correlations."""
    return write_profile(
        read_transactions(spark, data_dir), scratch_folder(spark, "profile")
    )


PROFILE_TRANSACTIONS_SQL = f"""
SELECT 'rows' AS measure, 'all' AS item, count(*)::DOUBLE AS value FROM transactions_raw
UNION ALL SELECT 'fraud_rate', 'all', avg(is_fraud) FROM transactions_raw
UNION ALL SELECT 'amount_p99', 'all', amount_p99 FROM ({AMOUNT_QUANTILE_SQL})
UNION ALL SELECT 'class_count', is_fraud::VARCHAR, row_count FROM ({CLASS_DISTRIBUTION_SQL})
UNION ALL SELECT 'type_fraud_rate', type, fraud_rate FROM ({FRAUD_RATE_BY_TYPE_SQL})
UNION ALL SELECT 'zero_drain_rate', is_fraud::VARCHAR, zero_drain_rate FROM ({ZERO_DRAIN_RATE_SQL})
UNION ALL SELECT 'label_correlation', column_a, correlation FROM ({CORRELATION_MATRIX_SQL})
    WHERE column_a <> 'is_fraud' AND column_b = 'is_fraud'
"""


def profile_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fraud and account drain rates per type from a uniform sample of 100,000 transactions."""
    sample_df = random_sample(read_transactions(spark, data_dir))
    return profiling.shares_by_type(sample_df).withColumnRenamed(
        "row_count", "sample_rows"
    )


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's null count, range, mean and standard deviation for fraud and legitimate transactions."""
    return profiling.feature_profile(
        compute_transaction_features(read_transactions(spark, data_dir))
    )


_FEATURE_VALUES_CTE = f"""{FEATURE_ROWS_CTE}, feature_values AS (
    SELECT is_fraud, unnest({list(FULL_FEATURES)}) AS feature,
        unnest({feature_list(data_type="DECIMAL(21,2)")}) AS score
    FROM feature_rows WHERE is_fraud IN (0, 1)
)"""

FEATURE_PROFILE_BY_CLASS_SQL = f"""
WITH {_FEATURE_VALUES_CTE}
SELECT feature, is_fraud, count(score) AS value_count, count(*) - count(score) AS null_count,
    min(score)::DOUBLE AS min_value, max(score)::DOUBLE AS max_value, avg(score) AS mean_value,
    stddev_pop(score) AS std_value
FROM feature_values GROUP BY ALL
"""


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each feature when used alone as a fraud score."""
    return profiling.single_feature_auc(
        compute_transaction_features(read_transactions(spark, data_dir))
    )


SINGLE_FEATURE_AUC_SQL = f"""
WITH {_FEATURE_VALUES_CTE}, {set_metrics("feature_values", "feature")}
SELECT feature, coalesce(fraud_rows, 0) AS fraud_rows, coalesce(legit_rows, 0) AS legit_rows, roc_auc
FROM (SELECT unnest({list(FULL_FEATURES)}) AS feature) LEFT JOIN set_metrics USING (feature)
"""
