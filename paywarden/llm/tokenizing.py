"""Batch tokenization and sentence boundary detection using a byte-level tokenizer file."""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from paywarden.llm.batches import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    get_utf8_buffers,
    flatten_lists,
)

CACHE_BYTES = 40 * 2**20

_WORDS_PER_CALL = 256
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


class TokenizedBatch(NamedTuple):
    """Flattened token ids for a batch, where text ``i`` is ``ids[bounds[i] : bounds[i + 1]]``.

    ``sentence_ends`` holds the exclusive end offsets of sentences and lines in ``ids``.
    """

    ids: np.ndarray
    bounds: np.ndarray
    sentence_ends: np.ndarray


def check_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if the tokenizer could encode a word differently in isolation than in context."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not splits_words
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError(
            "The tokenizer must be byte-level, without a normalizer or a prefix space"
        )
    if not all(token["special"] for token in config.get("added_tokens", [])):
        raise ValueError(
            "The tokenizer must have no added tokens other than special ones"
        )


class WordTokenizer:
    """Caching tokenizer that encodes each distinct word once and produces the same ids as encoding whole texts.

    Pre-tokens never cross from non-whitespace into whitespace, so texts can safely be split there. Only the first
    ``CACHE_BYTES`` of words and ids are cached. Special token strings are treated as plain text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def tokenize(self, texts: pa.LargeStringArray) -> TokenizedBatch:
        data, edges = get_utf8_buffers(texts)
        word_offsets = _find_word_boundaries(data, edges)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        ids, id_offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        inner_offsets = word_offsets[1:-1]
        is_sentence_end = _ENDS_SENTENCE[data[inner_offsets - 1]] | (
            data[inner_offsets] == ord("\n")
        )
        return TokenizedBatch(
            ids.to_numpy(),
            id_offsets[np.searchsorted(word_offsets, edges)],
            id_offsets[1:-1][is_sentence_end],
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[
            pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        ] = np.arange(len(self._words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        if self._words.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices[:-1])

    def _encode(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word as a list of token ids.

        A byte-level token string has one character per input byte, so token lengths give each word's end offset.
        """
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [words[start : start + _WORDS_PER_CALL].to_pylist()]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        word_offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            ids,
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), word_offsets),
        )


def _find_word_boundaries(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of each space or line feed that follows definite non-whitespace.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1, E2 or E3.
    """
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), False)
    is_boundary[1:] &= data > ord(" ")
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[edges] = True
    return np.flatnonzero(is_boundary)
