"""Online scoring over a stream of requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from paywarden.operators.scoring import answer_requests, score_requests_as_of
from paywarden.schema import METRIC_TYPE
from paywarden.session import ensure_parallelism
from paywarden.sources.model_store import ChampionCache, champion
from paywarden.sources.predictions import PredictionTable
from paywarden.sources.tables import Table
from paywarden.streaming.micro_batches import for_each_batch

RESPONSE_SCHEMA = (
    f"request_id bigint, received_at timestamp, status string, model_version string, fraud_probability {METRIC_TYPE}, "
    "threshold_used double, is_fraud boolean, scored_at timestamp"
)


def get_response_table(spark: SparkSession, path: str) -> Table:
    """Return the table of scoring responses, including rejected requests."""
    return Table(spark, path, RESPONSE_SCHEMA)


def score_requests(
    requests_df: DataFrame,
    bundles: DataFrame,
    target: PredictionTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score requests with the champion model loaded at query start, and append the predictions."""
    model = champion(bundles)

    def score_batch(batch_df: DataFrame, tag: str) -> None:
        target.append_requests(
            answer_requests(ensure_parallelism(batch_df), model), tag
        )

    return for_each_batch(requests_df, score_batch, checkpoint, interval)


def score_with_reload(
    requests_df: DataFrame,
    read_bundles: Callable[[], DataFrame],
    target: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each request with the champion as of ``received_at``, reloading promotions and thresholds every batch."""
    champion_cache = ChampionCache(read_bundles)

    def score_batch(batch_df: DataFrame, tag: str) -> None:
        responses_df = score_requests_as_of(
            ensure_parallelism(batch_df), champion_cache.during(batch_df)
        )
        target.append(responses_df.withColumn("scored_at", current_timestamp()), tag)

    return for_each_batch(requests_df, score_batch, checkpoint, interval)
