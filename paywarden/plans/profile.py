"""Generate an exploratory data profiling report for a transaction table."""

from bisect import bisect_right
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log2,
    signum,
    when,
)

from paywarden.functions.features import (
    is_account_drained,
    is_eligible,
    is_fraud,
    is_legitimate,
)
from paywarden.operators import profiling, sampling
from paywarden.schema import DEFAULT_SEED
from paywarden.session import run_in_parallel, materialize, compute_once
from paywarden.sources.tables import Table

PERCENTILE = 99

_BANDS_PER_DOUBLING = 8
_SAMPLED_COLUMNS = ("tx_id", "is_fraud", "old_balance_orig", "new_balance_orig")


def write_profile(
    transactions: DataFrame, report_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the profiling report tables and return the ``figures`` summary table.

    The tables are ``figures``, ``correlations``, ``amount_histogram`` (all rows), ``ratio_histogram`` (all fraud rows
    plus five legitimate rows per fraud row) and ``balance_sample`` (transfers and cash-outs sampled per class).

    The transactions are scanned four times and never shuffled: for counts by type, label and amount band, for the
    correlations, for the histogram, and for a subset that the counts show to cover the samples and the percentile.
    """
    spark = transactions.sparkSession

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return Table(spark, f"{report_dir}/{name}").replace(df)

    band_counts = _count_by_amount_band(transactions)
    amount_bounds = band_counts.select(
        "is_fraud", explode(array("lowest", "highest")).alias("amount")
    )
    in_percentile_bands, position = _locate_percentile_bands(band_counts)
    prefilter = in_percentile_bands | _sample_prefilter(band_counts, seed)
    get_subset = compute_once(
        lambda: materialize(
            transactions.filter(prefilter).select(*_SAMPLED_COLUMNS, "type", "amount")
        )
    )

    def sample_balances() -> DataFrame:
        return sampling.capped_class_sample(
            get_subset().filter(is_eligible()), seed=seed
        ).select(*_SAMPLED_COLUMNS)

    def compute_percentile() -> float | None:
        order_stats = profiling.amount_order_statistics(
            get_subset().filter(in_percentile_bands)
        )
        return (
            profiling.amount_at(order_stats, position) if order_stats.count(0) else None
        )

    tasks = (
        compute_percentile,
        lambda: write_table("correlations", profiling.correlation_matrix(transactions)),
        lambda: write_table(
            "amount_histogram",
            profiling.amount_histogram(transactions, extremes=amount_bounds),
        ),
        lambda: write_table(
            "ratio_histogram",
            profiling.amount_histogram(sampling.ratio_sample(get_subset(), seed=seed)),
        ),
        lambda: write_table("balance_sample", sample_balances()),
    )
    percentile_amount, correlations, *_ = run_in_parallel(
        spark, lambda task: task(), tasks
    )
    return write_table(
        "figures", _summary_metrics(band_counts, percentile_amount, correlations)
    )


def _count_by_amount_band(transactions: DataFrame) -> DataFrame:
    """Count rows by type, label and log-scale amount ``band``. Bands increase with amount and number under 1,000."""
    band = signum("amount") * F.floor(log2(F.abs("amount") + 1) * _BANDS_PER_DOUBLING)
    return materialize(
        transactions.groupBy("type", "is_fraud", band.alias("band")).agg(
            F.count("*").alias("rows"),
            count_if(is_account_drained()).alias("drained"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
        )
    )


def _locate_percentile_bands(band_counts: DataFrame) -> tuple[Column, Fraction]:
    """Return a predicate for the bands needed to compute the percentile, and its position among the matching rows."""
    by_band = band_counts.filter(col("band").isNotNull()).groupBy("band")
    bands = sorted(
        row[1:]
        for row in by_band.agg(
            F.min("lowest"), F.max("highest"), F.sum("rows")
        ).collect()
    )
    if not bands:
        return lit(False), Fraction(0)
    min_amounts, max_amounts, row_counts = zip(*bands)
    offsets = list(accumulate(row_counts, initial=0))
    position = Fraction(PERCENTILE, 100) * (offsets[-1] - 1)
    first_band, last_band = (
        bisect_right(offsets, rank) - 1 for rank in (floor(position), ceil(position))
    )
    return (
        col("amount").between(min_amounts[first_band], max_amounts[last_band]),
        position - offsets[first_band],
    )


def _sample_prefilter(band_counts: DataFrame, seed: int) -> Column:
    predicates = (is_fraud(), is_legitimate(), is_legitimate() & is_eligible())
    counts = band_counts.agg(
        *(F.sum(when(predicate, col("rows"))) for predicate in predicates)
    ).first()
    fraud_count, legit_count, eligible_legit_count = (count or 0 for count in counts)
    return (
        is_fraud()
        | sampling.sample_prefilter(
            sampling.LEGITIMATE_PER_FRAUD * fraud_count, legit_count, "ratio", seed
        )
        | sampling.sample_prefilter(
            sampling.CLASS_CAP, eligible_legit_count, "cap", seed
        )
    )


def _summary_metrics(
    band_counts: DataFrame, percentile_amount: float | None, correlations: DataFrame
) -> DataFrame:
    row_count = col("rows")
    label = col("is_fraud")
    overall_item = lit("all")
    aggs = (
        coalesce(F.sum(row_count), lit(0)).alias("rows"),
        (F.sum(label * row_count) / F.sum(when(label.isNotNull(), row_count))).alias(
            "fraud_rate"
        ),
        (F.sum("drained") / F.sum(row_count)).alias("drain_rate"),
    )
    overall = band_counts.agg(*aggs).withColumn("high_amount", lit(percentile_amount))
    by_type = band_counts.filter(col("type").isNotNull()).groupBy("type").agg(*aggs)
    label_correlations = correlations.filter(
        (col("column_a") != "is_fraud") & (col("column_b") == "is_fraud")
    )
    metric_dfs = [
        _to_measure_rows("rows", overall, overall_item, "rows"),
        _to_measure_rows("fraud_rate", overall, overall_item, "fraud_rate"),
        _to_measure_rows(f"amount_p{PERCENTILE}", overall, overall_item, "high_amount"),
        _to_measure_rows(
            "class_count", band_counts.groupBy(label).agg(*aggs), label, "rows"
        ),
        _to_measure_rows("type_fraud_rate", by_type, col("type"), "fraud_rate"),
        _to_measure_rows(
            "zero_drain_rate",
            band_counts.filter(is_eligible()).groupBy(label).agg(*aggs),
            label,
            "drain_rate",
        ),
        _to_measure_rows(
            "label_correlation", label_correlations, col("column_a"), "correlation"
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def _to_measure_rows(
    measure: str, df: DataFrame, item: Column, value_col: str
) -> DataFrame:
    return df.select(
        lit(measure).alias("measure"),
        item.cast("string").alias("item"),
        col(value_col).cast("double").alias("value"),
    )
