"""Deliveries that arrive as folders of plain or compressed CSV files, each file with its own header."""

import bz2
import gzip
import io
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    explode,
    lit,
    monotonically_increasing_id,
    split,
    xxhash64,
)

from paywarden.operators.joins import join_dimension
from paywarden.session import ensure_parallelism, scratch_folder
from paywarden.sources import datasets
from paywarden.sources.deliveries import Deliveries

BLOCK_CHARS = 2**20

_DATA_FILE_NAME = r"(?s)\A[^._].*\.csv(\.gz|\.bz2)?\z"
_OPENERS_BY_EXTENSION = {"csv": io.BufferedReader, "gz": gzip.open, "bz2": bz2.open}


class Inbox(NamedTuple):
    """Delivered folders. ``folders`` has one row per delivery. ``entries`` has one row per file, with its bytes."""

    folders: DataFrame
    entries: DataFrame


def from_tables(spark: SparkSession, data_dir: str) -> Inbox:
    """Read pending deliveries from the ``inbox_folders`` and ``inbox_files`` tables in ``data_dir``."""
    return Inbox(
        datasets.read(spark, data_dir, "inbox_folders"),
        datasets.read(spark, data_dir, "inbox_files"),
    )


def from_folder(spark: SparkSession, source_path: str, run_id: str) -> Inbox:
    """Read a folder as one delivery. Each file becomes a single row, so Spark rejects files over 2 GB on disk."""
    folder_id = xxhash64(lit(run_id), lit(source_path)).alias("folder_id")
    folders_df = spark.range(1, numPartitions=1).select(
        folder_id,
        lit(run_id).alias("run_id"),
        lit(source_path).alias("source_file"),
        current_timestamp().alias("received_at"),
    )
    file_name = col("_metadata.file_name").alias("file_name")
    files_df = spark.read.format("binaryFile").load(source_path)
    return Inbox(
        folders_df,
        files_df.select(
            xxhash64("path").alias("entry_id"), folder_id, file_name, "content"
        ),
    )


def unpack(inbox: Inbox) -> Deliveries:
    """Decompress the data files in the listed folders and return the files and their lines, both with ``folder_id``.

    Data file names end in ``.csv``, ``.csv.gz`` or ``.csv.bz2`` and do not start with ``.`` or ``_``. Content must be
    UTF-8 with LF, CRLF or CR line endings. Truncated, corrupt and non-UTF-8 files are flagged as ``damaged``.

    Compressed files are not splittable, so each is decompressed once into a staging table in the shared scratch space.
    The more expensive parsing step reads that table, so it runs in parallel regardless of individual file size.
    """
    spark = inbox.entries.sparkSession
    data_files_df = inbox.entries.filter(
        col("file_name").rlike(_DATA_FILE_NAME)
    ).withColumnRenamed("entry_id", "file_id")
    blocks_df = _read_text_blocks(
        join_dimension(
            data_files_df, inbox.folders.select("folder_id"), ["folder_id"], "file_id"
        )
    )
    lines_df = blocks_df.select(
        "folder_id", "file_id", "part", explode(split("text", "\n")).alias("line_text")
    )
    numbered_df = lines_df.withColumn("line_id", monotonically_increasing_id())
    staging_dir = scratch_folder(spark, "unpacked")
    numbered_df.write.parquet(staging_dir)
    staged_df = spark.read.schema(numbered_df.schema).parquet(staging_dir)
    part = col("part")
    files_df = (
        staged_df.filter(part != "body")
        .groupBy("folder_id", "file_id")
        .agg(
            F.max("line_text").alias("header_line"),
            bool_or(part == "damage").alias("damaged"),
        )
    )
    return Deliveries(
        files_df, ensure_parallelism(staged_df.filter(part == "body").drop("part"))
    )


def _read_text_blocks(files_df: DataFrame) -> DataFrame:
    """Split each file into a header and line-aligned body blocks, adding an empty ``damage`` part on a read error."""

    def iter_parts(file_name: str, content: bytes) -> Iterator[tuple[str, str]]:
        opener = _OPENERS_BY_EXTENSION[
            file_name.rpartition(".")[2] if content else "csv"
        ]
        try:
            with io.TextIOWrapper(opener(io.BytesIO(content)), "utf-8-sig") as reader:
                yield "header", reader.readline().removesuffix("\n")
                while block := reader.read(BLOCK_CHARS) + reader.readline():
                    yield "body", block.removesuffix("\n")
        except (EOFError, OSError, UnicodeError, zlib.error):
            yield "damage", ""

    def decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder_id, file_id, file_name, content in zip(*batch.columns):
                ids = {"folder_id": [folder_id.as_py()], "file_id": [file_id.as_py()]}
                for part, text in iter_parts(file_name.as_py(), content.as_py()):
                    yield pa.record_batch(ids | {"part": [part], "text": [text]})

    contents_df = files_df.select("folder_id", "file_id", "file_name", "content")
    return contents_df.mapInArrow(
        decompress_files, "folder_id bigint, file_id bigint, part string, text string"
    )
