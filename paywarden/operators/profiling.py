"""Exploratory statistics. All use map-side aggregation, so raw transactions are never shuffled."""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product
from math import ceil, floor

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    covar_pop,
    desc,
    explode,
    inline,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    sequence,
    stddev_pop,
    struct,
    try_element_at,
    var_pop,
    when,
)

from paywarden.functions.features import (
    is_account_drained,
    is_eligible,
    is_fraud,
    is_legitimate,
)
from paywarden.functions.numbers import in_cents
from paywarden.operators.evaluation import roc_auc
from paywarden.operators.features import feature_values, filter_labelled
from paywarden.operators.ordering import OrderStatistics
from paywarden.schema import FULL_FEATURES, MONEY_TYPE, MONEY_COLUMNS, MONEY_TOTAL_TYPE
from paywarden.session import materialize, create_small_dataframe

HISTOGRAM_BINS = 50
CORRELATED_COLUMNS = (*MONEY_COLUMNS, "is_fraud")
STEPS_PER_DAY = 24

# The quantile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def dataset_summary(transactions: DataFrame) -> DataFrame:
    """Return the row count, class counts and fraud rate for all ``transactions`` and for the ``features`` view."""
    summaries = [
        struct(
            lit(name).alias("dataset"),
            count_if(in_dataset).alias("row_count"),
            count_if(in_dataset & is_fraud()).alias("fraud_count"),
            count_if(in_dataset & is_legitimate()).alias("legit_count"),
            avg(when(in_dataset, col("is_fraud"))).alias("fraud_rate"),
        )
        for name, in_dataset in (
            ("transactions", lit(True)),
            ("features", is_eligible()),
        )
    ]
    return transactions.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def class_distribution(df: DataFrame) -> DataFrame:
    """Return the row count and percentage per label. The unpartitioned window has only one row per label."""
    counts = df.groupBy("is_fraud").agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "percentage",
        100 * col("row_count") / F.sum("row_count").over(Window.partitionBy()),
    )


def fraud_rate_by_type(transactions: DataFrame) -> DataFrame:
    """Return the row count and fraud rate per type, ranked by descending rate.

    The unpartitioned window has only one row per type.
    """
    return (
        transactions.filter(col("type").isNotNull())
        .groupBy("type")
        .agg(F.count("*").alias("row_count"), avg("is_fraud").alias("fraud_rate"))
        .withColumn("rate_rank", F.rank().over(Window.orderBy(desc("fraud_rate"))))
    )


def shares_by_type(transactions: DataFrame) -> DataFrame:
    """Return the row count and the fraud and drained-account counts and shares per type, including null."""
    counts = transactions.groupBy("type").agg(
        F.count("*").alias("row_count"),
        count_if(is_fraud()).alias("fraud_rows"),
        count_if(is_account_drained()).alias("drained_rows"),
    )
    total = col("row_count")
    return counts.withColumns(
        {
            "fraud_share": col("fraud_rows") / total,
            "drain_share": col("drained_rows") / total,
        }
    )


def zero_drain_rate(transactions: DataFrame) -> DataFrame:
    """Return the fraction of transfers and cash-outs that empty the origin account, per label."""
    return (
        transactions.filter(is_eligible())
        .groupBy("is_fraud")
        .agg(
            F.count("*").alias("row_count"),
            count_if(is_account_drained()).alias("drained_count"),
        )
        .withColumn("zero_drain_rate", col("drained_count") / col("row_count"))
    )


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate volume, fraud and drained accounts per day and type.

    Steps 1 to 24 are day 1. Supports streaming input.
    """
    day_no = (F.floor((col("step").cast("bigint") - 1) / STEPS_PER_DAY) + 1).cast("int")
    return (
        transactions.filter(col("type").isNotNull())
        .groupBy(day_no.alias("day_no"), "type")
        .agg(
            F.count("*").alias("row_count"),
            count_if(is_fraud()).alias("fraud_count"),
            count_if(is_account_drained()).alias("drained_count"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            avg("is_fraud").alias("fraud_rate"),
        )
    )


def amount_histogram(
    transactions: DataFrame,
    bins: int = HISTOGRAM_BINS,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width histogram over each class's own amount range, including empty bins.

    Binning uses exact arithmetic, and the last bin includes its upper edge. A zero-width range is padded by 0.5
    on each side. To skip the scan that finds the ranges, pass ``extremes``: rows of ``is_fraud`` and ``amount``
    that include each class's minimum and maximum.
    """
    amounts = filter_labelled(transactions).select("is_fraud", "amount")
    margin = (
        when(F.min("amount") == F.max("amount"), 0.5).otherwise(0).cast("decimal(1,1)")
    )
    ranges = (
        (amounts if extremes is None else filter_labelled(extremes))
        .groupBy("is_fraud")
        .agg(
            (F.min("amount") - margin).alias("low"),
            (F.max("amount") - F.min("amount") + 2 * margin).alias("span"),
        )
    )
    low = col("low")
    span = col("span")
    bin_no = col("bin_no")
    bin_index = least(
        call_function("div", (col("amount") - low) * bins, span), lit(bins - 1)
    )
    # There are two classes, so the broadcast has at most two rows.
    counts = (
        amounts.join(broadcast(ranges), "is_fraud")
        .groupBy("is_fraud", "low", "span", bin_index.cast("int").alias("bin_no"))
        .count()
        .groupBy("is_fraud", "low", "span")
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
    )
    return counts.withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1)))).select(
        "is_fraud",
        "bin_no",
        ((low * bins + span * bin_no).cast("double") / bins).alias("bin_low"),
        ((low * bins + span * (bin_no + 1)).cast("double") / bins).alias("bin_high"),
        coalesce(try_element_at("counts", bin_no), lit(0)).alias("row_count"),
    )


def amount_quantile(transactions: DataFrame, percentile: int = 99) -> DataFrame:
    """Return the row count and the exact amount percentile, linearly interpolated between adjacent values.

    Avoids the built-in ``percentile``, which would collect every distinct amount in one task.
    """
    order_stats = amount_order_statistics(transactions)
    count = order_stats.count(0)
    amount = (
        amount_at(order_stats, Fraction(percentile, 100) * (count - 1))
        if count
        else None
    )
    output_col = f"amount_p{percentile}"
    return create_small_dataframe(
        transactions.sparkSession,
        [{"row_count": count, output_col: amount}],
        f"row_count bigint, {output_col} double",
    )


def amount_order_statistics(transactions: DataFrame) -> OrderStatistics:
    return OrderStatistics(transactions, in_cents(col("amount")), lit(0), [0])


def amount_at(order_stats: OrderStatistics, rank: Fraction) -> float:
    """Return the amount at a zero-based rank of :func:`amount_order_statistics`, interpolating fractional ranks."""
    values = order_stats.values_at([(0, floor(rank)), (0, ceil(rank))])
    lower = values[0, floor(rank)]
    upper = values[0, ceil(rank)]
    return float((lower + (upper - lower) * (rank % 1)) / 100)


def approximate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per label to within 0.01% rank error, in one scan with a mergeable sketch.

    The sketch stores doubles, so amounts too large to keep cent precision fall back to an exact lookup.
    """
    cents = in_cents(col("amount"))
    sketch = percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
    )
    estimates = materialize(
        transactions.groupBy("is_fraud")
        .agg(
            F.count("*").alias("row_count"),
            map_from_arrays(lit(list(percentiles)), sketch).alias("found"),
        )
        .select(
            "is_fraud", "row_count", explode("found").alias("percentile_no", "cents")
        )
    )
    is_imprecise = F.abs("cents") >= 2**53
    if imprecise_rows := estimates.filter(is_imprecise).collect():
        positions = [
            (row.is_fraud, (row.row_count * row.percentile_no - 1) // 100)
            for row in imprecise_rows
        ]
        exact = OrderStatistics(
            transactions, cents, col("is_fraud"), list(dict(positions))
        ).values_at(positions)
        corrected_rows = [
            row.asDict() | {"cents": exact[position]}
            for row, position in zip(imprecise_rows, positions)
        ]
        estimates = estimates.filter(~is_imprecise).union(
            create_small_dataframe(
                transactions.sparkSession, corrected_rows, estimates.schema.toDDL()
            )
        )
    amount = (col("cents") * Decimal("0.01")).cast(MONEY_TYPE)
    return estimates.select(
        "is_fraud", "percentile_no", "row_count", amount.alias("amount")
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, with pairwise deletion of nulls.

    One scan computes the moments for each null pattern (at most 64 for six columns). Each pair then pools
    the patterns in which both columns are non-null. The correlation is null if either column is constant.
    """
    agg_fns = {"min": F.min, "max": F.max, "sum": F.sum}
    patterns = (
        df.select(*(col(name).cast("double") for name in columns))
        .groupBy(
            sum(
                col(name).isNull().cast("bigint") * 2**bit
                for bit, name in enumerate(columns)
            )
        )
        .agg(
            F.count("*").alias("rows"),
            *(
                agg_fn(name).alias(f"{statistic} {name}")
                for name in columns
                for statistic, agg_fn in agg_fns.items()
            ),
            *(var_pop(name).alias(f"{name} by {name}") for name in columns),
            *(
                covar_pop(a, b).alias(f"{a} by {b}")
                for a, b in combinations(sorted(columns), 2)
            ),
        )
        .collect()
    )
    entries = []
    for a, b in product(columns, repeat=2):
        complete = [
            pattern
            for pattern in patterns
            if None not in (pattern[f"min {a}"], pattern[f"min {b}"])
        ]
        count = sum(pattern.rows for pattern in complete)
        entries.append(
            {
                "column_a": a,
                "column_b": b,
                "pair_rows": count,
                "correlation": _pearson(complete, a, b),
            }
        )
    return create_small_dataframe(
        df.sparkSession,
        entries,
        "column_a string, column_b string, pair_rows bigint, correlation double",
    )


def _pearson(groups: list[Row], a: str, b: str) -> float | None:
    """Compute the overall Pearson correlation from per-group moments."""
    # Detect constant columns by min and max, because a merged variance may not be exactly 0.
    if any(
        len({group[f"{bound} {name}"] for group in groups for bound in ("min", "max")})
        < 2
        for name in (a, b)
    ):
        return None
    sizes = np.array([group.rows for group in groups])
    sums = {
        name: np.array([group[f"sum {name}"] for group in groups]) for name in (a, b)
    }
    mean_offsets = {
        name: totals / sizes - totals.sum() / sizes.sum()
        for name, totals in sums.items()
    }

    def comoment(x: str, y: str) -> float:
        return sizes @ (
            [group[f"{x} by {y}"] for group in groups]
            + mean_offsets[x] * mean_offsets[y]
        )

    return (
        1.0
        if a == b
        else float(
            np.clip(
                comoment(*sorted((a, b))) / np.sqrt(comoment(a, a) * comoment(b, b)),
                -1,
                1,
            )
        )
    )


def feature_profile(
    df: DataFrame, features: Sequence[str] = FULL_FEATURES
) -> DataFrame:
    """Compute the null count, range, mean and population standard deviation per feature and class."""
    return (
        feature_values(df, features, lambda value: value.cast("double"))
        .groupBy("feature", "is_fraud")
        .agg(
            F.count("value").alias("value_count"),
            count_if(col("value").isNull()).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("std_value"),
        )
    )


def single_feature_auc(
    df: DataFrame, features: Sequence[str] = FULL_FEATURES
) -> DataFrame:
    """Compute ROC AUC using each feature as the score. An AUC below 0.5 means fraud tends to have lower values."""
    values = feature_values(df, features, in_cents).filter(col("value").isNotNull())
    auc_df = roc_auc(values.withColumnRenamed("value", "score"), ["feature"])
    feature_names = create_small_dataframe(
        df.sparkSession, [{"feature": name} for name in features], "feature string"
    )
    return feature_names.join(auc_df, "feature", "left").fillna(
        0, ["fraud_rows", "legit_rows"]
    )
