"""Byte-level BPE encoding in overlapping chunks, and decoding.

Each text is split into chunks at fixed offsets, and the chunks are pre-tokenized independently. A chunk that starts
inside a pre-token is initially misaligned. However, the split pattern has no lookbehind, so once two adjacent chunks
agree on one boundary in their overlap, they agree on all later ones. They are merged at that first shared boundary.

Token ids are stored as little-endian uint32 values in a binary column, which a data loader can map directly.
"""

import base64
import re
from collections.abc import Iterator
from itertools import accumulate, groupby, islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    xxhash64,
)

from paywarden.llm.batches import (
    to_binary_array,
    cache_per_worker,
    get_utf8_buffers,
    split_batch_by_bytes,
)
from paywarden.llm.words import build_code_point_string

# Pre-tokenization pattern used by the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BYTES = 4
CHUNK_CHARS = 16_384

# A misaligned chunk start corrupts at most two pre-tokens, and truncation at the chunk end at most two more.
_OVERLAP_PIECES = 8
_MAX_CACHED_PIECES = 250_000
_MAX_CACHED_PIECE_CHARS = 32
_SPLIT = regex.compile(SPLIT_PATTERN)
_ENCODED_SCHEMA = "doc_id bigint, ids binary"


class Chunk(NamedTuple):
    """A slice of a document. ``text[own_chars:]`` overlaps the next chunk and is empty for the last chunk."""

    text: str
    own_chars: int


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line. Only the driver reads the file."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    documents: DataFrame, ranks: dict[bytes, int], chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode each document in full and return ``doc_id``, ``ids`` and ``n_tokens``.

    Special-token strings are encoded as ordinary text. Chunks of long texts are distributed across the cluster and
    then reassembled. Texts that fit in one chunk are not shuffled.

    A null text is treated as empty and has no ids. Each input row produces one output row, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces an empty result.
    """
    get_encoder = cache_per_worker(documents.sparkSession, ChunkEncoder, ranks)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, sub_batch in split_batch_by_bytes(batch["text"], batch):
                chunks = map(
                    Chunk, texts.to_pylist(), sub_batch["own_chars"].to_pylist()
                )
                ids, skip_bytes = zip(*map(get_encoder().encode, chunks))
                keys = sub_batch.drop_columns(Chunk._fields)
                yield keys.append_column(
                    "ids", pa.array(ids, pa.binary())
                ).append_column("surplus", pa.array(skip_bytes))

    texts = documents.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    is_long = octet_length("text") > chunk_chars
    short_texts = texts.filter(~is_long).withColumn("own_chars", lit(chunk_chars))
    key_schema = "doc_id bigint, text_hash bigint, number bigint"
    encoded_long_texts = (
        texts.filter(is_long)
        .select("doc_id", xxhash64("text").alias("text_hash"), "text")
        .mapInArrow(
            lambda batches: _chunk_texts(batches, get_encoder().splitter, chunk_chars),
            f"{key_schema}, text string, own_chars bigint",
        )
        .repartition("doc_id", "text_hash", "number")
        .mapInArrow(encode_chunks, f"{key_schema}, ids binary, surplus bigint")
        .repartition("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash", "number")
        .mapInArrow(_merge_chunks, _ENCODED_SCHEMA)
    )
    encoded = (
        short_texts.mapInArrow(encode_chunks, f"{_ENCODED_SCHEMA}, surplus bigint")
        .drop("surplus")
        .union(encoded_long_texts)
    )
    return encoded.withColumn("n_tokens", (length("ids") / ID_BYTES).cast("bigint"))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add or replace the ``decoded`` column, which holds the concatenated bytes of the tokens in ``ids``.

    The column is binary because a truncated id sequence may end mid-character. Null ids decode to no bytes, and an
    out-of-vocabulary id fails the job.
    """
    get_vocabulary = cache_per_worker(encoded.sparkSession, _build_vocabulary, ranks)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode(sub_batch, get_vocabulary())
                for (sub_batch,) in split_batch_by_bytes(ids.view(pa.string()))
            ]
        )

    return encoded.withColumn("decoded", decode("ids"))


class PreTokenizer:
    """Applies the split pattern consistently with tiktoken, whose Unicode tables may be older than those of ``regex``.

    Letters and digits missing from tiktoken's tables are treated as symbols.
    """

    def __init__(self):
        pattern = r"[\p{L}\p{N}]"
        characters = build_code_point_string()
        byte_ranks = {bytes([value]): value for value in range(256)}
        matcher = tiktoken.Encoding(
            "letters", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_code_points = np.frombuffer(
            bytes(matcher.encode_ordinary(characters)).decode().encode("utf-32-le"),
            "<u4",
        )
        regex_code_points = np.fromiter(
            (match.start() for match in regex.finditer(pattern, characters)), np.uint32
        )
        self._too_new = dict.fromkeys(
            np.setdiff1d(regex_code_points, tiktoken_code_points).tolist(), "#"
        )
        self._maybe_too_new = re.compile(
            f"[{characters[min(self._too_new, default=-1)]}-{characters[-1]}]"
        )

    def pieces(self, text: str) -> list[str]:
        normalized = self._readable(text)
        pieces = _SPLIT.findall(normalized)
        if normalized == text:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]

    def chunks(self, text: str, chunk_chars: int) -> Iterator[Chunk]:
        """Yield chunks that overlap by a fixed number of pre-tokens of any length, guaranteeing a shared boundary."""
        normalized = self._readable(text)
        start = 0
        end = 0
        while (next_start := max(start + chunk_chars, end)) < len(text):
            end = max(
                match.end()
                for match in islice(
                    _SPLIT.finditer(normalized, next_start), _OVERLAP_PIECES
                )
            )
            if end == len(text):
                break
            yield Chunk(text[start:end], next_start - start)
            start = next_start
        yield Chunk(text[start:], len(text) - start)

    def _readable(self, text: str) -> str:
        return (
            text
            if text.isascii() or not self._maybe_too_new.search(text)
            else text.translate(self._too_new)
        )


class ChunkEncoder(dict):
    """Maps pre-tokens to token ids. Caches the first pre-tokens seen, which tend to include the most frequent ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self.splitter = PreTokenizer()
        self._merge = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._merge.encode_ordinary(piece), "<u4").tobytes()
        if len(self) < _MAX_CACHED_PIECES and len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self[piece] = ids
        return ids

    def encode(self, chunk: Chunk) -> tuple[bytes, int]:
        """Encode a chunk up to the first pre-token boundary it shares with the next chunk.

        Returns the ids and the number of leading bytes to skip in the next chunk's ids.
        """
        pieces, skipped_pieces = self.splitter.pieces(chunk.text), []
        if chunk.own_chars < len(chunk.text):
            next_pieces = self.splitter.pieces(chunk.text[chunk.own_chars :])
            offsets = list(accumulate(map(len, pieces), initial=0))
            next_offsets = list(
                accumulate(map(len, next_pieces), initial=chunk.own_chars)
            )
            boundary = min(set(next_offsets).intersection(offsets))
            pieces, skipped_pieces = (
                pieces[: offsets.index(boundary)],
                next_pieces[: next_offsets.index(boundary)],
            )
        return b"".join(map(self.__getitem__, pieces)), sum(
            len(self[piece]) for piece in skipped_pieces
        )


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], splitter: PreTokenizer, chunk_chars: int
) -> Iterator[pa.RecordBatch]:
    """Explode each text into one row per chunk, adding the chunk index as ``number`` and keeping other columns."""
    for batch in batches:
        for texts, keys in split_batch_by_bytes(
            batch["text"], batch.drop_columns("text")
        ):
            indexed_chunks = (
                (row_index, chunk_index, *chunk)
                for row_index, text in enumerate(texts.to_pylist())
                for chunk_index, chunk in enumerate(splitter.chunks(text, chunk_chars))
            )
            row_indices, *columns = map(list, zip(*indexed_chunks))
            yield pa.record_batch(
                [*keys.take(row_indices).columns, *columns],
                [*keys.column_names, "number", *Chunk._fields],
            )


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted chunks into documents. Duplicate input rows repeat each chunk and are emitted once per copy."""
    parts = (
        part
        for batch in batches
        for _, part in split_batch_by_bytes(batch["ids"].view(pa.string()), batch)
    )
    rows = (row for part in parts for row in part.to_pylist())
    for (doc_id, _), chunks in groupby(
        rows, lambda row: (row["doc_id"], row["text_hash"])
    ):
        parts, skip_bytes, num_copies = [], 0, 0
        for chunk in chunks:
            num_copies += chunk["number"] == 0
            if chunk["number"] == len(parts):
                parts.append(chunk["ids"][skip_bytes:])
                skip_bytes = chunk["surplus"]
        yield from [
            pa.record_batch(
                {"doc_id": pa.array([doc_id], pa.int64()), "ids": [b"".join(parts)]}
            )
        ] * num_copies


def _build_vocabulary(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )


def _decode(ids: pa.Array, vocabulary: pa.Array) -> pa.Array:
    id_bytes, id_offsets = get_utf8_buffers(ids)
    tokens = vocabulary.take(id_bytes.view("<u4"))
    if tokens.null_count:
        raise ValueError("An id is not in the vocabulary")
    token_bytes, token_offsets = get_utf8_buffers(tokens)
    return to_binary_array(token_bytes, token_offsets[id_offsets // ID_BYTES])
