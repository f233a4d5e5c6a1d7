"""CSV deliveries, read as raw lines so that each line can be validated against its own file's header."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from paywarden.session import ensure_parallelism
from paywarden.sources import datasets

# CSV options that read each line verbatim as a single field.
_WHOLE_LINE_CSV_OPTIONS = {"sep": "\n", "quote": "", "escape": ""}


class Deliveries(NamedTuple):
    """Raw CSV input. ``files`` has one row per delivery, including its header. ``lines`` has the data lines."""

    files: DataFrame
    lines: DataFrame


def from_tables(spark: SparkSession, data_dir: str) -> Deliveries:
    """Read pending deliveries from the ``csv_files`` and ``csv_lines`` tables in ``data_dir``."""
    lines_df = ensure_parallelism(datasets.read(spark, data_dir, "csv_lines"))
    return Deliveries(datasets.read(spark, data_dir, "csv_files"), lines_df)


def from_csv(spark: SparkSession, source_path: str, run_id: str) -> Deliveries:
    """Read one delivery from a CSV file, or from a directory of part files that share the same header.

    Files may be compressed. Uncompressed files are splittable, so they are read in parallel regardless of size.
    """
    first_row = (
        spark.read.options(**_WHOLE_LINE_CSV_OPTIONS)
        .csv(source_path, "line_text string")
        .first()
    )
    header = first_row.line_text if first_row else ""
    # Use the header as the column name so that Spark validates each part file's header against it.
    line_schema = StructType([StructField(header or "line_text", StringType())])
    raw_df = spark.read.options(**_WHOLE_LINE_CSV_OPTIONS).csv(
        source_path, line_schema, header=True, enforceSchema=False
    )
    file_id = xxhash64(lit(run_id), lit(source_path)).alias("file_id")
    files_df = spark.range(1, numPartitions=1).select(
        file_id,
        lit(run_id).alias("run_id"),
        lit(source_path).alias("source_file"),
        current_timestamp().alias("received_at"),
        lit(header).alias("header_line"),
    )
    lines_df = raw_df.toDF("line_text").select(
        monotonically_increasing_id().alias("line_id"), file_id, "line_text"
    )
    return Deliveries(files_df, ensure_parallelism(lines_df))
