"""Helpers for starting streaming queries that write each micro-batch to a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paywarden.sources.tables import KeyedTable


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, tag)`` for each micro-batch.

    ``interval`` is the trigger interval, such as "10 seconds". Without one, the query processes the available input
    and stops. A batch replayed after a restart has the same tag, so a table that already committed it skips the write.
    """

    def write_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{checkpoint}:{query_id}:{batch_id}")

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(write_with_tag).start()


def upsert_stream(
    agg_df: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation. There is no watermark, so late data is never dropped."""

    def upsert_batch(updates_df: DataFrame, tag: str) -> None:
        if table.has(tag):
            # Evaluate the replayed batch anyway, because the aggregation state only advances when it is computed.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, tag)

    return for_each_batch(agg_df, upsert_batch, checkpoint, interval, "update")
