"""Exact-size samples, splits and folds, plus class weights.

Each row gets a seeded hash of its unique ``tx_id``. Exact hash cutoffs for samples and folds are
computed from histograms, and each row is then assigned by comparing its hash with them. This avoids
sorting or shuffling rows, and the same seed gives the same result regardless of input partitioning.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from paywarden.functions.features import is_fraud, is_legitimate
from paywarden.functions.randomness import seeded_hash
from paywarden.operators.features import select_eligible, filter_labelled, with_history
from paywarden.operators.ordering import OrderStatistics
from paywarden.schema import (
    CLASSES,
    COLD_START_DEFAULTS,
    DEFAULT_SEED,
    FRAUD,
    FULL_FEATURES,
    LEGITIMATE,
)

MAX_LEGITIMATE_ROWS = 200_000
TEST_SHARE = Fraction(1, 5)
FOLDS = 5
LEGITIMATE_PER_FRAUD = 5
CLASS_CAP = 5_000


class RandomOrder:
    """A seeded random ordering of the rows within each group. Groups default to the two classes."""

    def __init__(
        self,
        df: DataFrame,
        salt: str,
        seed: int,
        group_col: Column | None = None,
        groups: Sequence[int] = CLASSES,
    ):
        self._number = seeded_hash(salt, seed, "tx_id")
        self._group = col("is_fraud") if group_col is None else group_col
        self._order = OrderStatistics(df, self._number, self._group, groups)
        self.sizes = {group: self._order.count(group) for group in groups}

    def part(self, start_ranks: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's bucket index within its group. ``start_ranks`` marks where buckets 1, 2, ... begin."""
        boundary_ranks = {
            group: [rank for rank in ranks if rank < self.sizes[group]]
            for group, ranks in start_ranks.items()
        }
        cutoffs = self._order.values_at(
            (group, rank) for group, ranks in boundary_ranks.items() for rank in ranks
        )
        bucket_exprs = []
        for group, ranks in boundary_ranks.items():
            bucket_index = sum(
                ((self._number >= cutoffs[group, rank]).cast("int") for rank in ranks),
                lit(0),
            )
            bucket_exprs.append(when(self._group == group, bucket_index))
        return coalesce(*bucket_exprs)

    def drawn(self, sample_sizes: Mapping[int, int]) -> Column:
        """Return a predicate for each group's first ``sample_sizes[group]`` rows, or all if there are fewer."""
        return self.part({group: [size] for group, size in sample_sizes.items()}) == 0


def is_sampled(df: DataFrame, sample_size: int, salt: str, seed: int) -> Column:
    """Return a predicate that uniformly samples exactly ``sample_size`` rows, or all if there are fewer."""
    return RandomOrder(df, salt, seed, lit(0), [0]).drawn({0: sample_size})


def sample_prefilter(sample_size: int, total_rows: int, salt: str, seed: int) -> Column:
    """Return a row-level predicate that keeps slightly more than ``sample_size`` of ``total_rows`` rows.

    Sampling the prefiltered rows gives the same result as sampling all rows, unless too few remain (probability < 1e-21).
    """
    fraction = (sample_size + 10 * sqrt(sample_size) + 100) / max(total_rows, 1)
    return (
        seeded_hash(salt, seed, "tx_id")
        <= min(int(fraction * 2**64), 2**64 - 1) - 2**63
    )


def random_sample(
    df: DataFrame, sample_size: int = 100_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly without replacement, or all if there are fewer."""
    return df.filter(is_sampled(df, sample_size, "sample", seed))


def ratio_sample(
    df: DataFrame, ratio: int = LEGITIMATE_PER_FRAUD, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep all fraud rows and sample up to ``ratio`` legitimate rows per fraud row."""
    random_order = RandomOrder(df, "ratio", seed)
    fraud_count = random_order.sizes[FRAUD]
    return df.filter(
        random_order.drawn({FRAUD: fraud_count, LEGITIMATE: ratio * fraud_count})
    )


def capped_class_sample(
    df: DataFrame, max_per_class: int = CLASS_CAP, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``max_per_class`` rows from each class."""
    return df.filter(
        RandomOrder(df, "cap", seed).drawn(dict.fromkeys(CLASSES, max_per_class))
    )


def downsample_legitimate(
    df: DataFrame,
    max_legitimate_rows: int = MAX_LEGITIMATE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all fraud rows and sample up to ``max_legitimate_rows`` legitimate rows."""
    random_order = RandomOrder(df, "training", seed)
    return df.filter(
        random_order.drawn(
            {FRAUD: random_order.sizes[FRAUD], LEGITIMATE: max_legitimate_rows}
        )
    )


def training_sample(
    transactions: DataFrame,
    max_legitimate_rows: int = MAX_LEGITIMATE_ROWS,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FULL_FEATURES,
) -> DataFrame:
    """Return the downsampled feature view with the given features.

    History features use all transactions and require a shuffle by account, so they are joined only when requested.
    """
    sampled_df = downsample_legitimate(
        select_eligible(transactions), max_legitimate_rows, seed
    )
    if COLD_START_DEFAULTS.keys() & features:
        sampled_df = with_history(sampled_df, transactions)
    return sampled_df.select("tx_id", "step", *features, "is_fraud")


def stratified_split(
    df: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified ``split`` column to the labelled rows, marking ``test_share`` of them (rounded up) as "test"."""
    random_order = RandomOrder(df, "split", seed)
    total_rows = sum(random_order.sizes.values())
    test_count = ceil(total_rows * test_share)
    test_fraud_count = round(
        Fraction(test_count * random_order.sizes[FRAUD], total_rows or 1)
    )
    is_test = random_order.drawn(
        {FRAUD: test_fraud_count, LEGITIMATE: test_count - test_fraud_count}
    )
    return filter_labelled(df).withColumn(
        "split", when(is_test, "test").otherwise("train")
    )


def stratified_folds(
    df: DataFrame, num_folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column to the labelled rows. Within a class, fold sizes differ by at most 1."""
    return filter_labelled(df).withColumn("fold", fold_number(df, num_folds, seed))


def fold_number(
    df: DataFrame, num_folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Return each row's fold index. The expression uses only ``tx_id`` and the label, so it works on any copy of ``df``."""
    random_order = RandomOrder(df, "folds", seed)
    start_ranks = {
        label: [size * fold // num_folds for fold in range(1, num_folds)]
        for label, size in random_order.sizes.items()
    }
    return random_order.part(start_ranks)


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Count the rows in each of the two classes."""
    legitimate_count, fraud_count = df.agg(
        count_if(is_legitimate()), count_if(is_fraud())
    ).first()
    return {LEGITIMATE: legitimate_count, FRAUD: fraud_count}


def boost_weight(class_counts: Mapping[int, int]) -> Column:
    """Return the boosting weight: the legitimate-to-fraud ratio for fraud rows, and 1 for legitimate rows."""
    return when(
        is_fraud(), class_counts[LEGITIMATE] / max(class_counts[FRAUD], 1)
    ).otherwise(1.0)


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return balanced class weights, such that each class's weights sum to half the total row count."""
    weights = {
        label: sum(class_counts.values()) / (2 * max(count, 1))
        for label, count in class_counts.items()
    }
    return when(is_fraud(), weights[FRAUD]).otherwise(weights[LEGITIMATE])


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add ``boost_weight`` and ``balanced_weight`` to the labelled rows."""
    class_counts = class_sizes(df)
    return filter_labelled(df).withColumns(
        {
            "boost_weight": boost_weight(class_counts),
            "balanced_weight": balanced_weight(class_counts),
        }
    )
