"""CLI that runs a corpus operator on a data directory and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paywarden.llm import bpe, chat, packing, queries
from paywarden.llm.inputs import RANKS_FILE, TOKENIZER_FILE, read_table, tokenizer_path
from paywarden.session import build_session


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    return bpe.encode_documents(
        read_table(spark, data_dir, "documents"),
        bpe.read_ranks(tokenizer_path(RANKS_FILE)),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER_FILE)
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text with its loss mask."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


JOBS = (
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.near_copy_groups,
    queries.embedding_groups,
    queries.deduplicated_passages,
    queries.document_shards,
    token_ids,
    packed_sequences,
    chat_texts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m paywarden.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data-dir",
            required=True,
            help="folder that holds each input table as <name>.parquet",
        )
        job_parser.add_argument(
            "--target", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"paywarden {args.job.__name__}")
    args.job(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
