import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from paywarden.llm.batches import split_batch_by_bytes
from paywarden.llm.words import hash_shingles, split_words
from tests.llm.building import words_of

FRAGMENTS = [
    "a",
    "b",
    "é",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "😀",
    "abcdefgh",
    "x" * 31,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6
)


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 5), st.booleans())
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width, allow_short):
    hashes, offsets = hash_shingles(
        split_words(pa.array(["cut off", *texts], pa.large_string())[1:]),
        width,
        allow_short,
    )
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words and allow_short)))
        ]
        for words in map(words_of, texts)
    ]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, expected))
    shingles = [shingle for text_shingles in expected for shingle in text_shingles]
    assert (
        len(set(shingles))
        == len(set(hashes.tolist()))
        == len(set(zip(shingles, hashes.tolist())))
    )


def test_split_batch_preserves_rows_and_bounds_chunk_size():
    texts = pa.array(["x" * 30, None, "y" * 500, "z", "", "w" * 99] * 5)
    chunks = list(split_batch_by_bytes(texts, pa.array(range(30)), part_bytes=100))
    assert [row_id for _, row_ids in chunks for row_id in row_ids.to_pylist()] == list(
        range(30)
    )
    assert [text for chunk, _ in chunks for text in chunk.to_pylist()] == [
        text or "" for text in texts.to_pylist()
    ]
    assert all(sum(map(len, chunk.to_pylist()[:-1])) < 100 for chunk, _ in chunks)
