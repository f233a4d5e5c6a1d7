"""Feature drift between scoring requests and the training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    get,
    greatest,
    lit,
    log,
    posexplode,
    unix_seconds,
    when,
    zip_with,
)

from paywarden.functions.features import type_code
from paywarden.functions.numbers import in_cents
from paywarden.operators.features import select_eligible
from paywarden.operators.ordering import OrderStatistics
from paywarden.operators.requests import parse_requests
from paywarden.schema import SERVING_FEATURES

DRIFT_BINS = 10

# Lower bound on a bin's share of the rows, which keeps the logarithm finite for empty bins.
_MIN_BIN_SHARE = 0.0001
_SECONDS_PER_DAY = 86_400


def compute_request_drift(
    transactions: DataFrame, requests: DataFrame, bins: int = DRIFT_BINS
) -> DataFrame:
    """Compute the population stability index (``psi``) of accepted requests per UTC day and serving feature.

    The baseline is all transfers and cash-outs, whose exact quantiles define the upper bin edges. Values are
    compared in cents. PSI is null for a feature without baseline values. Only bin counts are shuffled.
    """
    features = range(len(SERVING_FEATURES))
    baseline = _unpivot_features(select_eligible(transactions))
    order_stats = OrderStatistics(baseline, col("value"), col("feature_no"), features)
    ranks = {
        feature: [(i * order_stats.count(feature) - 1) // bins for i in range(1, bins)]
        for feature in features
        if order_stats.count(feature)
    }
    edges = order_stats.values_at(
        (feature, rank) for feature in ranks for rank in ranks[feature]
    )
    bin_no = lit(0)
    for feature in ranks:
        edges_below = sum(
            (
                (col("value") > edges[feature, rank]).cast("int")
                for rank in ranks[feature]
            ),
            lit(0),
        )
        bin_no = when(col("feature_no") == feature, edges_below).otherwise(bin_no)

    def compute_bin_shares(
        df: DataFrame, keys: Sequence[str], prefix: str
    ) -> DataFrame:
        shares = (
            greatest(count_if(col("bin_no") == n) / count("*"), lit(_MIN_BIN_SHARE))
            for n in range(bins)
        )
        grouped = df.withColumn("bin_no", bin_no).groupBy(*keys, "feature_no")
        return grouped.agg(
            count("*").alias(f"{prefix}_rows"), array(*shares).alias(f"{prefix}_shares")
        )

    day = date_from_unix_date(
        floor(unix_seconds("received_at") / _SECONDS_PER_DAY).cast("int")
    )
    accepted = select_eligible(
        parse_requests(requests, with_money=True).select(
            day.alias("day"), "type", "money.*"
        )
    )
    psi_terms = zip_with(
        "request_shares", "baseline_shares", lambda p, q: (p - q) * log(p / q)
    )
    # The aggregated baseline has one row per feature, so at most five rows are broadcast.
    return (
        compute_bin_shares(_unpivot_features(accepted, col("day")), ["day"], "request")
        .join(
            broadcast(compute_bin_shares(baseline, [], "baseline")),
            "feature_no",
            "left",
        )
        .select(
            "day",
            get(lit(list(SERVING_FEATURES)), "feature_no").alias("feature"),
            "request_rows",
            coalesce("baseline_rows", lit(0)).alias("baseline_rows"),
            aggregate(psi_terms, lit(0.0), lambda total, term: total + term).alias(
                "psi"
            ),
        )
    )


def _unpivot_features(df: DataFrame, *id_cols: Column) -> DataFrame:
    values = array(
        *(
            in_cents(type_code() if name == "type" else col(name))
            for name in SERVING_FEATURES
        )
    )
    return df.select(*id_cols, posexplode(values).alias("feature_no", "value")).filter(
        col("value").isNotNull()
    )
