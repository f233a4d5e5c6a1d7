"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from paywarden.llm import bpe, url_filter
from paywarden.llm.embedding_dedup import EmbeddingNearDuplicates
from paywarden.llm.inputs import (
    RANKS_FILE,
    TOKENIZER_FILE,
    is_held_out,
    read_table,
    tokenizer_path,
)
from paywarden.llm.jaccard_join import find_jaccard_groups
from paywarden.llm.packing import pack_documents
from paywarden.llm.quality import assess_quality
from paywarden.llm.sharding import shard_manifest, shard_for_key, build_uniform_layout
from paywarden.llm.substring_dedup import remove_repeated_passages
from paywarden.llm.toxicity import ToxicityModel, score_toxicity
from paywarden.llm.toxicity_training import fit_toxicity
from paywarden.llm.url_filter import ALLOW, BLOCK, SiteRule
from paywarden.session import ensure_parallelism

NUM_SHARDS = 24

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    return EmbeddingNearDuplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    ).groups()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards by key alone, and report its shard after scaling out to 25."""
    manifest = shard_manifest(
        read_table(spark, data_dir, "documents"), build_uniform_layout(NUM_SHARDS)
    )
    rebalanced_shard = shard_for_key(
        col("doc_id").cast("bigint"), build_uniform_layout(NUM_SHARDS + 1)
    )
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules and rules mined from the crawl's weak labels."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages,
        SITE_RULES,
        url_filter.mine_rules(url_filter.generate_weak_labels(pages, SITE_RULES)),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and compression metrics, and whether it passes the quality rules."""
    return assess_quality(_read_texts(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return find_jaccard_groups(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links,
    min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY sizes.doc_id, doc_id, n_shingles
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed spans."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the held-out set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", is_held_out().alias("held_out"), *scored.columns[1:])


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(tokenizer_path(RANKS_FILE, tokenizer_dir))
    decoded = bpe.decode_documents(
        bpe.encode_documents(_read_texts(spark, data_dir), ranks), ranks
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
