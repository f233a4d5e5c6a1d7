import base64
import random
from collections import Counter

import zstandard

from paywarden.llm.quality import (
    CompressionBand,
    QualityRules,
    assess_quality,
    filter_by_quality,
)
from paywarden.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows
from tests.llm.building import (
    get_physical_plan,
    random_prose,
    random_words,
    table,
    with_clashing_columns,
    words_of,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_metrics(doc_id, text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "😀",
        "#",
        "<|",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0c",
        "\x1c",
        "\xa0",
        "\0",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(400))))
        for doc_id in range(300)
    ]
    words = random_words(rng, 75)
    rows += [
        (300, None),
        (301, ""),
        (None, "a a a a"),
        (302, "x y"),
        (302, "x y"),
        (303, random_prose(rng, 300_000)),
    ]
    rows += [
        (304, " ".join(words + words[:25])),
        (305, " ".join(words + words[:26])),
        (306, " ".join(words[:50])),
    ]
    result_df = assess_quality(with_clashing_columns(table(spark, rows)))
    assert_same_rows(
        result_df.select(BASE_COLUMNS), [brute_force_metrics(*row) for row in rows]
    )
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1


def test_rejects_low_quality_documents_with_expected_reason(spark):
    rng = random.Random(2)

    def make_noise_text(num_words):
        return " ".join(
            base64.b85encode(rng.randbytes(16)).decode() for _ in range(num_words)
        )

    def make_templated_text(num_words):
        return " ".join(f"product-listing-number-{i}" for i in range(num_words))

    # All of these texts are synthetic.
    cases = [(random_prose(rng, length), None) for length in (60, 300, 2000, 50_000)]
    cases += [
        (None, "too_short"),
        ("buy it now " * 40, "repeated_words"),
        (make_templated_text(300), "repetitive"),
    ]
    cases += [
        (make_noise_text(200), "incompressible"),
        (make_noise_text(500) + make_templated_text(300), "odd_chunks"),
    ]
    documents_df = with_clashing_columns(
        table(spark, enumerate(text for text, _ in cases))
    )
    rows = sorted(assess_quality(documents_df).collect())
    assert [(row.reason, row.kept) for row in rows] == [
        (reason, reason is None) for _, reason in cases
    ]
    content = cases[2][0].encode()
    assert rows[2].ratio == len(
        zstandard.ZstdCompressor(write_content_size=False).compress(content)
    ) / len(content)
    assert rows[4].ratio is None
    assert_same_rows(filter_by_quality(documents_df), documents_df.filter("doc_id < 4"))


def test_compression_limits_are_interpolated_by_log_length():
    low, high = QualityRules(
        bands=(CompressionBand(100, 0.6, 1.0), CompressionBand(10_000, 0.2, 0.6))
    ).limits([0, 1000, 10**9])
    assert low.round(9).tolist() == [0.6, 0.4, 0.2] and high.round(9).tolist() == [
        1.0,
        0.8,
        0.6,
    ]


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(table(spark, [])).collect() == []


def test_query_computes_exact_metrics_and_keeps_high_quality_documents(spark, data_dir):
    result_df = quality_verdicts(spark, data_dir)
    documents = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        result_df.select(BASE_COLUMNS), [brute_force_metrics(*row) for row in documents]
    )
    high_quality_rows = result_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1"), "doc_id"
    ).collect()
    assert high_quality_rows and all(
        row.kept != row.base_failed for row in high_quality_rows
    )


def test_compression_bands_catch_most_base_rule_misses_without_false_positives(
    spark, data_root
):
    dataset_dir = f"{data_root}/sf0.1"
    labels_df = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    rows = (
        quality_verdicts(spark, dataset_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    low_quality_rows = [row for row in rows if row.quality == 0]
    long_low_quality_rows = [row for row in low_quality_rows if row.n_chunks >= 2]
    assert all(row.kept for row in rows if row.quality == 1)
    assert sum(not row.kept for row in low_quality_rows) > 0.5 * len(low_quality_rows)
    assert sum(not row.kept for row in long_low_quality_rows) > 0.85 * len(
        long_low_quality_rows
    )
