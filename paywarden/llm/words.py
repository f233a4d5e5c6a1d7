"""Vectorized 64-bit hashing of words and word shingles for batches of texts.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from paywarden.llm.batches import counts_to_offsets, get_utf8_buffers, concat_ranges

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """Word spans and hashes for a batch, where the words of text ``i`` are the slice ``bounds[i] : bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def build_code_point_string() -> str:
    """Build a string of all Unicode characters indexed by code point, with surrogates replaced by spaces."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = ord(" ")
    return code_points.tobytes().decode("utf-32-le")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def rehash(hashes: np.ndarray, seeds) -> np.ndarray:
    """Rehash with the given seeds. Different seeds produce independent hashes."""
    return mix64(hashes + (np.atleast_1d(seeds).astype(np.uint64) + 1) * _GOLDEN_GAMMA)


def split_words(texts: pa.LargeStringArray) -> Words:
    data, edges = get_utf8_buffers(texts)
    is_word_byte = np.concatenate(
        [[False], (data != 0x20) & ((data < 0x09) | (data > 0x0D)), [False]]
    )
    is_boundary = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[edges] = True
    starts = np.flatnonzero(is_boundary & is_word_byte[1:])
    ends = np.flatnonzero(is_boundary & is_word_byte[:-1])
    return Words(
        starts, ends, _hash_spans(data, starts, ends), np.searchsorted(starts, edges)
    )


def hash_shingles(
    words: Words, width: int, short_as_one: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, and the offsets delimiting each text's hashes.

    A text with fewer than ``width`` words has no shingles. With ``short_as_one``, its words form a single shingle.
    """
    word_counts = np.diff(words.bounds)
    padded_starts = words.bounds[:-1] + (width - 1) * np.arange(len(word_counts))
    n_positions = len(words.hashes) + (width - 1) * len(word_counts)
    padded_hashes = np.zeros(n_positions + width, np.uint64)
    padded_hashes[concat_ranges(padded_starts, word_counts)] = words.hashes
    shingle_hashes = padded_hashes[:n_positions].copy()
    for offset in range(1, width):
        shingle_hashes *= _GOLDEN_GAMMA
        shingle_hashes += padded_hashes[offset : offset + n_positions]
    shingle_counts = np.maximum(
        word_counts - width + 1, (word_counts > 0) & short_as_one
    )
    return mix64(
        shingle_hashes[concat_ranges(padded_starts, shingle_counts)]
    ), counts_to_offsets(shingle_counts)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    digests = (
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[pending], ends[pending])
    )
    hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
    return hashes
