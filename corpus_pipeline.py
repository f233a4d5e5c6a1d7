"""Pipeline that filters and deduplicates raw documents, then packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage except the last
preserves its input columns. See each operator's docstring for its handling of nulls, duplicates and other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from paywarden.llm.inputs import TOKENIZER_FILE, read_table, tokenizer_path
from paywarden.llm.jaccard_join import drop_near_duplicates
from paywarden.llm.packing import pack_documents
from paywarden.llm.quality import filter_by_quality
from paywarden.llm.queries import train_toxicity_model
from paywarden.llm.substring_dedup import deduplicate_passages
from paywarden.llm.toxicity import drop_toxic
from paywarden.session import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents. Null and empty texts count as short."""
    return filter_by_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate cluster. Texts without words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents that lose all their words."""
    return deduplicate_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of packed 2,048-token sequences, with token ids and their CRC32. Nulls count as empty."""
    return pack_documents(docs, tokenizer_path(TOKENIZER_FILE)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("ngram_jaccard_join", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written to shared storage and read back,
    so losing an executor never triggers recomputation of an earlier stage."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
