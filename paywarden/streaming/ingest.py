"""Streaming ingestion of CSV records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paywarden.plans.ingest import write_records
from paywarden.session import ensure_parallelism
from paywarden.sources.deliveries import Deliveries
from paywarden.sources.warehouse import Warehouse
from paywarden.streaming.micro_batches import for_each_batch


def ingest_lines(
    lines_df: DataFrame,
    files_df: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of CSV lines, appending valid records to the transactions table and quarantining the rest."""

    def ingest_batch(batch_df: DataFrame, tag: str) -> None:
        write_records(
            Deliveries(files_df, ensure_parallelism(batch_df)), warehouse, "append", tag
        )

    return for_each_batch(lines_df, ingest_batch, checkpoint, interval)
