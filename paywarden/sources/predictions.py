"""The predictions table shared by batch scoring and request scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from paywarden.schema import PREDICTIONS_SCHEMA
from paywarden.sources.tables import Table


class PredictionTable:
    """Stores batch predictions separately, so replacing them never rewrites or drops request predictions.

    Batch rows are keyed by ``tx_id``, and request rows by ``request_id`` and ``received_at``.
    Only rows imported from a table with a serial key have an ``id``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batch = Table(spark, f"{path}/batch", PREDICTIONS_SCHEMA)
        self._requests = Table(spark, f"{path}/requests", PREDICTIONS_SCHEMA)

    def read(self) -> DataFrame:
        return self._requests.read().unionByName(self._batch.read())

    def read_batch(self) -> DataFrame:
        return self._batch.read()

    def import_rows(self, existing_df: DataFrame) -> None:
        """Import the rows of an existing predictions table unchanged. Subsequent imports are skipped."""
        is_batch = col("source").eqNullSafe("batch")
        self._batch.append(existing_df.filter(is_batch), tag="import")
        self._requests.append(existing_df.filter(~is_batch), tag="import")

    def replace_batch(self, scored_df: DataFrame) -> DataFrame:
        """Overwrite the batch predictions and return the stored rows."""
        return self._batch.replace(_with_scoring_metadata(scored_df, "batch"))

    def append_requests(
        self, responses_df: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Append the responses with status ``scored`` and return the stored rows."""
        scored_df = responses_df.filter(col("status") == "scored")
        return self._requests.append(_with_scoring_metadata(scored_df, "request"), tag)


def _with_scoring_metadata(scored_df: DataFrame, source: str) -> DataFrame:
    return scored_df.withColumns(
        {"source": lit(source), "scored_at": current_timestamp()}
    )
