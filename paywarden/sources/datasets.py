"""Readers for a data directory that stores each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from paywarden import schema
from paywarden.session import ensure_parallelism

SCHEMAS = {
    "transactions_raw": schema.TRANSACTIONS_SCHEMA,
    "csv_files": schema.CSV_FILES_SCHEMA,
    "csv_lines": schema.CSV_LINES_SCHEMA,
    "inbox_folders": schema.INBOX_FOLDERS_SCHEMA,
    "inbox_files": schema.INBOX_FILES_SCHEMA,
    "ingestion_log": schema.INGESTION_LOG_SCHEMA,
    "api_requests": schema.REQUESTS_SCHEMA,
    "model_bundles": schema.MODEL_BUNDLES_SCHEMA,
    "model_runs": schema.MODEL_RUNS_SCHEMA,
    "score_sets": schema.SCORE_SETS_SCHEMA,
    "eval_scores": schema.EVAL_SCORES_SCHEMA,
    "predictions": schema.PREDICTIONS_SCHEMA,
}

STREAM_BYTES_PER_CORE = 512 * 2**20


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "transactions_raw")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read(spark, data_dir, "api_requests"))


def read_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "model_bundles")


def read_score_sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the score set metadata and the corresponding scores."""
    return read(spark, data_dir, "score_sets"), read(spark, data_dir, "eval_scores")


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # The file source treats a plain path as a directory. A glob pattern can also match a single file.
    return parquet_stream(
        spark, f"{data_dir}/{table_name}[.]parquet", SCHEMAS[table_name]
    )


def parquet_stream(spark: SparkSession, path: str, row_schema: str) -> DataFrame:
    """Stream Parquet files as they arrive, limiting each micro-batch to a few splits per core."""
    max_batch_bytes = spark.sparkContext.defaultParallelism * STREAM_BYTES_PER_CORE
    return (
        spark.readStream.schema(row_schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )
