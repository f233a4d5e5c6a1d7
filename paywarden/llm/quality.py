"""Text quality filters based on word counts, repetition and compression ratio.

Prose has a narrow range of compression ratios that decreases with length. Templates, keyword lists and repeated text
compress better, while encoded or random data compresses worse. The document-level ratio detects repetition at any
distance, and fixed-size chunk ratios detect documents in which the two kinds of low-quality content cancel out.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from paywarden.llm.batches import (
    to_struct_array,
    offsets_to_parent_indices,
    get_utf8_buffers,
    concat_ranges,
    text_udf,
)
from paywarden.llm.words import Words, rehash, hash_shingles, split_words

REPEAT_WINDOW = 3

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPORT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reason string, ratio double, n_chunks bigint, n_odd_chunks bigint"""


class CompressionBand(NamedTuple):
    """The allowed range of compressed-to-uncompressed size ratios for a text of ``length`` bytes."""

    length: int
    low: float
    high: float


# Calibrated for prose in alphabetic scripts at zstandard level 3. The lower limits leave a margin below clean prose,
# wider for very short and very long texts. From about 2 KB up, they exceed the ratios of most keyword lists.
PROSE_COMPRESSION_BANDS = (
    CompressionBand(128, 0.48, 1.10),
    CompressionBand(256, 0.48, 0.90),
    CompressionBand(512, 0.48, 0.80),
    CompressionBand(1024, 0.47, 0.73),
    CompressionBand(4096, 0.43, 0.66),
    CompressionBand(16_384, 0.395, 0.62),
    CompressionBand(131_072, 0.36, 0.60),
    CompressionBand(1_048_576, 0.31, 0.60),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio limits are interpolated between ``bands`` by log length and clamped outside them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 30
    level: int = 3

    def limits(self, lengths) -> tuple[np.ndarray, np.ndarray]:
        band_lengths, low, high = np.array(sorted(self.bands)).T
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(band_lengths), low), np.interp(
            log_lengths, np.log(band_lengths), high
        )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each full text and apply ``rules``, in one pass without a shuffle.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in a repeated
    trigram), ``base_failed`` (too few words or too many repeated words), ``kept``, the first rejection ``reason``,
    the compression ``ratio``, ``n_chunks`` (full chunks) and ``n_odd_chunks`` (those outside the ratio limits).

    A null text is treated as empty: all counts are 0, the ratio is null and it is rejected as too short. A value equal
    to a limit passes. Each row is evaluated independently, including duplicates, very long texts and null ids. Other
    columns are ignored, and empty input returns an empty result.
    """
    return documents.select(
        "doc_id", _build_report_column(rules).alias("report")
    ).select("doc_id", "report.*")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns."""
    return documents.filter(_build_report_column(rules)["kept"])


def _build_report_column(rules: QualityRules) -> Column:
    def build_quality_report(texts: pa.Array) -> pa.Array:
        return _assess(texts, rules)

    return text_udf(build_quality_report, _REPORT_SCHEMA)("text")


def _assess(texts: pa.Array, rules: QualityRules) -> pa.Array:
    data, offsets = get_utf8_buffers(texts)
    contents = [data[start:stop].tobytes() for start, stop in pairwise(offsets)]
    words = split_words(texts)
    lengths = np.diff(offsets)
    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeated_words(words)

    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    ratios = np.array([len(compress(content)) for content in contents]) / np.maximum(
        lengths, 1
    )
    min_ratios, max_ratios = rules.limits(lengths)
    n_chunks = lengths // rules.chunk_bytes
    text_indices = np.repeat(np.arange(len(texts)), n_chunks)
    chunk_starts = offsets[text_indices] + rules.chunk_bytes * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    chunk_sizes = np.array(
        [
            len(compress(data[start : start + rules.chunk_bytes]))
            for start in chunk_starts
        ]
    )
    min_size, max_size = (
        limit * rules.chunk_bytes for limit in rules.limits(rules.chunk_bytes)
    )
    n_outlier_chunks = np.bincount(
        text_indices[(chunk_sizes < min_size) | (chunk_sizes > max_size)],
        minlength=len(texts),
    )
    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "odd_chunks": 100 * n_outlier_chunks > rules.max_odd_chunk_percent * n_chunks,
    }
    reasons = np.select(list(violations.values()), list(violations), "")
    word_bytes = np.bincount(
        offsets_to_parent_indices(words.bounds), words.ends - words.starts, len(texts)
    ).astype(np.int64)
    return to_struct_array(
        n_words=n_words,
        word_chars=word_bytes - _count_between(data >> 6 == 0b10, offsets),
        n_symbols=_count_between(_IS_SYMBOL[data], offsets),
        n_dup_lines=np.array(
            [_count_duplicate_lines(content) for content in contents], np.int64
        ),
        n_repeat_words=n_repeat_words,
        base_failed=violations["too_short"] | violations["repeated_words"],
        kept=reasons == "",
        reason=pa.array(reasons, mask=reasons == ""),
        ratio=pa.array(ratios, mask=lengths == 0),
        n_chunks=n_chunks,
        n_odd_chunks=n_outlier_chunks,
    )


def _count_between(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, offsets = hash_shingles(words, REPEAT_WINDOW)
    salted_hashes = rehash(hashes, offsets_to_parent_indices(offsets))
    order = np.argsort(salted_hashes)
    duplicates = np.flatnonzero(np.diff(salted_hashes[order]) == 0)
    window_starts = concat_ranges(words.bounds[:-1], np.diff(offsets))[
        order[np.concatenate([duplicates, duplicates + 1])]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[np.add.outer(window_starts, np.arange(REPEAT_WINDOW))] = True
    return _count_between(is_repeated, words.bounds)
