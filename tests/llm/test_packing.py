import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paywarden.llm import packing, tokenizing
from paywarden.llm.inputs import TOKENIZER_FILE, tokenizer_path
from paywarden.llm.packing import PackingConfig, find_optimal_cuts, pack_documents
from paywarden.llm.queries import packed_pieces
from tests.llm.building import random_prose, table, with_clashing_columns

FRAGMENTS = [
    *" \n\t\r\x85\xa0\u2003\u3000\x1c\0'.,!éß€漢😀",
    "  ",
    "s",
    "'ll",
    "12",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_tokenizer(path):
    return tokenizing.WordTokenizer(Path(path).read_text("utf-8"))


def collect_sorted(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


def reassemble_documents(pieces):
    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, [], piece.doc_tokens))
        doc_id, token_ids, _ = documents[-1]
        assert (piece.doc_id, piece.start, len(piece.ids)) == (
            doc_id,
            len(token_ids),
            4 * piece.length,
        )
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
    return documents


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    word_tokenizer, library_ids, texts
):
    tokens = word_tokenizer.tokenize(pa.array(texts, pa.large_string()))
    assert [
        tokens.ids[start:stop].tolist() for start, stop in pairwise(tokens.bounds)
    ] == list(map(library_ids, texts))


def test_full_cache_does_not_change_token_ids(path, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 100)
    tokenizer = tokenizing.WordTokenizer(Path(path).read_text("utf-8"))
    rng = random.Random(1)
    for text in (random_prose(rng, 900) for _ in range(3)):
        assert tokenizer.tokenize(
            pa.array([text], pa.large_string())
        ).ids.tolist() == library_ids(text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 14)), min_size=1, max_size=25)
)
def test_monotonic_queue_finds_minimum_cost_cuts(candidates):
    positions = list(accumulate((gap for gap, _ in candidates), initial=0))
    penalties = dict(zip(positions, [0, *(cost for _, cost in candidates)]))
    min_costs = {0: 0}
    for end in positions[1:]:
        min_costs[end] = penalties[end] + min(
            cost + 10 - (end - start)
            for start, cost in min_costs.items()
            if end - start <= 10
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and all(
        0 < b - a <= 10 for a, b in pairwise(cuts)
    )
    assert (
        sum(10 - (b - a) + penalties[b] for a, b in pairwise(cuts))
        == min_costs[positions[-1]]
    )


def test_packs_edge_case_rows_losslessly_and_in_order_regardless_of_partitioning(
    spark, path, library_ids, as_if_large, monkeypatch
):
    rng = random.Random(2)
    rows = [
        (rng.randrange(-(2**62), 2**62), random_prose(rng, rng.randrange(200)))
        for _ in range(150)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, "b"),
        (None, "a"),
        (3, "no end " * 900),
        (4, "x" * 3000),
    ]
    rows += [(5, random_prose(rng, 100_000))] + [(6, random_prose(rng, 30))] * 200
    documents_df = with_clashing_columns(table(spark, rows))
    monkeypatch.setattr(packing, "MAX_RANGES", 20)
    config = PackingConfig(sequence_length=128, run_bytes=10_000)
    pieces = collect_sorted(pack_documents(documents_df, path, config))
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    assert reassemble_documents(pieces) == [
        (doc_id, token_ids := library_ids(text) + [1], len(token_ids))
        for doc_id, text in sorted_rows
    ]
    assert max(get_sequence_lengths(pieces)) <= 128
    assert (
        collect_sorted(pack_documents(documents_df.repartition(5), path, config))
        == pieces
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark, path):
    sentence = " one two three four five six seven eight nine."
    rows = [(1, sentence * 2), (2, sentence * 3), (3, sentence * 5)]
    pieces = collect_sorted(
        pack_documents(table(spark, rows), path, PackingConfig(sequence_length=32))
    )
    placements = [(piece.doc_id, piece.length, piece.offset) for piece in pieces]
    assert placements == [(1, 21, 0), (2, 31, 0), (3, 30, 0), (3, 21, 0)]


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_documents(table(spark, []), path).collect() == []


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(table(spark, []), tokenizer_path("word_bpe_49k.json"))


def test_query_packs_every_token_once_with_low_padding(spark, data_dir, library_ids):
    documents = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    token_ids_by_doc = {
        doc_id: np.array(library_ids(text) + [1], "<u4") for doc_id, text in documents
    }
    pieces = collect_sorted(packed_pieces(spark, data_dir))
    packed_counts = defaultdict(int)
    for piece in pieces:
        assert piece.start == packed_counts[piece.doc_id]
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][
                piece.start : packed_counts[piece.doc_id]
            ].tobytes()
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)
