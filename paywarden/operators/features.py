"""Per-transaction features for training and scoring."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from paywarden.functions.features import (
    balance_features,
    high_amount_flag,
    is_eligible,
    is_labelled,
    model_inputs,
    type_code,
)
from paywarden.operators.accounts import compute_account_features
from paywarden.operators.joins import find_hot_keys, skew_safe_left_join
from paywarden.schema import COLD_START_DEFAULTS, FULL_FEATURES, SERVING_FEATURES

FEATURE_VIEW_COLUMNS = ("tx_id", "step", *FULL_FEATURES, "is_fraud")

# By default, Spark moves a window partition to a slower, spillable buffer once it exceeds this many rows.
BUSY_ACCOUNT_ROWS = 4_096


def select_eligible(transactions: DataFrame) -> DataFrame:
    """Filter to transfers and cash-outs and add their row-level features."""
    return transactions.filter(is_eligible()).withColumns(balance_features())


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows labelled as fraud or legitimate."""
    return df.filter(is_labelled())


def select_trainable(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the ID, label and features of labelled rows, dropping rows with missing values."""
    return filter_labelled(df).select("tx_id", "is_fraud", *features).dropna()


def with_history(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add history features aggregated over all of the account's ``transactions``, including later ones.

    Rows without an account get null counts.
    """
    accounts = _aggregate_activity(transactions, "name_orig")
    return (
        skew_safe_left_join(df, accounts, ["name_orig"], "tx_count")
        .withColumn(
            "is_high_amount", high_amount_flag(col("total_amount"), col("tx_count"))
        )
        .withColumnsRenamed(
            {"tx_count": "account_tx_count", "cashout_count": "account_cashout_count"}
        )
        .drop("total_amount")
    )


def with_cold_start_features(df: DataFrame) -> DataFrame:
    """Add the default history features for a previously unseen account."""
    return df.withColumns(
        {name: lit(value) for name, value in COLD_START_DEFAULTS.items()}
    )


def compute_transaction_features(transactions: DataFrame) -> DataFrame:
    """Build the feature view: one row per transfer or cash-out, with all 13 features and the label."""
    return with_history(select_eligible(transactions), transactions).select(
        *FEATURE_VIEW_COLUMNS
    )


def register_account_view(transactions: DataFrame) -> DataFrame:
    """Make the account features queryable from SQL as ``v_account_features``, and return that view."""
    compute_account_features(transactions).createOrReplaceTempView("v_account_features")
    return transactions.sparkSession.table("v_account_features")


def register_feature_view(transactions: DataFrame) -> DataFrame:
    """Register the transaction features as the temporary view ``v_features`` and return it."""
    compute_transaction_features(transactions).createOrReplaceTempView("v_features")
    return transactions.sparkSession.table("v_features")


def compute_point_in_time_history(transactions: DataFrame) -> DataFrame:
    """Compute the account history of each transfer or cash-out from strictly earlier steps, to prevent data leakage.

    Most accounts need one shuffle and a running window aggregate. Hot accounts and null keys would skew that window,
    so their rows are joined to hourly totals instead. Both paths give the same result. Calling this function
    eagerly runs a count to find the hot accounts.
    """
    is_hot = find_hot_keys(transactions, "name_orig", BUSY_ACCOUNT_ROWS)
    is_hot_or_null = col("name_orig").isNull() | col("step").isNull() | is_hot
    is_high_amount = high_amount_flag(col("prior_total_amount"), col("prior_tx_count"))
    columns = (
        "tx_id",
        "prior_tx_count",
        "prior_cashout_count",
        is_high_amount.alias("is_high_amount"),
    )
    window_history = _history_from_row_window(transactions.filter(~is_hot_or_null))
    hourly_history = _history_from_hourly_totals(
        transactions.filter(is_hot_or_null), transactions.filter(is_hot)
    )
    return window_history.select(*columns).unionByName(hourly_history.select(*columns))


def fit_type_classes(transactions: DataFrame) -> list[str]:
    """Return the distinct eligible transaction types, sorted. Each type's index is its code."""
    return sorted(
        row.type
        for row in transactions.filter(is_eligible())
        .select("type")
        .distinct()
        .collect()
    )


def compute_serving_features(
    transactions: DataFrame, type_classes: Sequence[str]
) -> DataFrame:
    """Compute the five serving features and the type code. A type not in ``type_classes`` fails the query.

    The classes are stored in the column metadata of ``type_code``, which is preserved in Parquet.
    """
    code = type_code(type_classes).alias(
        "type_code", metadata={"type_classes": list(type_classes)}
    )
    return select_eligible(transactions).select("tx_id", *SERVING_FEATURES, code)


def feature_vectors(
    df: DataFrame, features: Sequence[str] = FULL_FEATURES
) -> DataFrame:
    """Assemble each row's features into an array in model order.

    If any feature is null, the array is null and ``null_features`` lists the missing features.
    """
    missing = array_compact(
        array(*(when(col(name).isNull(), name) for name in features))
    )
    vector = when(size("null_features") == 0, array(*model_inputs(features)))
    return df.withColumn("null_features", missing).select(
        "tx_id", "is_fraud", vector.alias("features"), "null_features"
    )


def feature_values(
    df: DataFrame, features: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Unpivot labelled rows to ``(is_fraud, feature, value)``, using ``convert`` to give the values a common type."""
    values = (
        convert(type_code() if name == "type" else col(name)).alias(name)
        for name in features
    )
    return (
        filter_labelled(df)
        .select("is_fraud", *values)
        .unpivot("is_fraud", list(features), "feature", "value")
    )


def _history_from_row_window(transactions: DataFrame) -> DataFrame:
    # Cast to bigint so the frame bound ``step - 1`` cannot overflow at the minimum step.
    step = col("step").cast("bigint")
    prior_window = (
        Window.partitionBy("name_orig")
        .orderBy(step)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # Ineligible types only contribute to history, so null out their ID and cash-out flag before the shuffle.
    projected = transactions.select(
        "name_orig",
        "step",
        "amount",
        when(is_eligible(), col("tx_id")).alias("tx_id"),
        when(is_eligible(), col("type") == "CASH_OUT").alias("is_cashout"),
    )
    return projected.withColumns(
        {
            "prior_tx_count": count("*").over(prior_window),
            "prior_cashout_count": count_if("is_cashout").over(prior_window),
            "prior_total_amount": coalesce(F.sum("amount").over(prior_window), lit(0)),
        }
    ).filter(col("is_cashout").isNotNull())


def _history_from_hourly_totals(df: DataFrame, transactions: DataFrame) -> DataFrame:
    prior_window = (
        Window.partitionBy("name_orig")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keys = ["name_orig", "step"]
    hourly_totals = _aggregate_activity(transactions.dropna(subset=keys), *keys).select(
        *keys,
        "tx_count",
        *(
            coalesce(F.sum(name).over(prior_window), lit(0)).alias(f"prior_{name}")
            for name in ("tx_count", "cashout_count", "total_amount")
        ),
    )
    return skew_safe_left_join(
        df.filter(is_eligible()), hourly_totals, keys, "tx_count"
    )


def _aggregate_activity(transactions: DataFrame, *keys: str) -> DataFrame:
    return transactions.groupBy(*keys).agg(
        count("*").alias("tx_count"),
        count_if(col("type") == "CASH_OUT").alias("cashout_count"),
        F.sum("amount").alias("total_amount"),
    )
