"""DataFrame builders and helpers for the corpus tests. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from paywarden.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = """block class_id copies count cut found fingerprint host ids kept key lane order part passages path
    place range rank report row rule score segments set shard size slot start text_hash tokens toxic turns
    verdict""".split()

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def table(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CLASHING_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a compression ratio close to that of natural text."""
    syllables = "an ber chi do en fa gu ha is jo ka li mo nu or pe qui ra so tu ul ve wa yo ze str ing ed".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text: str | None) -> list[str]:
    return words_of((text or "").translate(_ASCII_LOWER))


def smallest_reachable(nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
