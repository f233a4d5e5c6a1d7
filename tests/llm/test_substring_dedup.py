import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paywarden.llm import lookups, substring_dedup
from paywarden.llm.batches import counts_to_offsets
from paywarden.llm.compact_windows import (
    build_compact_windows,
    find_covered_intervals,
    find_near_duplicate_windows,
)
from paywarden.llm.queries import deduplicated_passages
from paywarden.llm.substring_dedup import (
    PassageSearchConfig,
    remove_repeated_passages,
    deduplicate_passages,
)
from tests.comparing import assert_same_rows
from tests.llm.building import (
    folded_words,
    random_words,
    table,
    with_clashing_columns,
    words_of,
)


def find_repeated_positions(texts, length):
    """Return each text's word positions covered by an n-gram of ``length`` words that occurs in an earlier text."""
    seen, repeated_positions = set(), []
    for words in map(folded_words, texts):
        ngram_hashes = [
            hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        ]
        repeated_positions.append(
            {
                i + j
                for i, h in enumerate(ngram_hashes)
                if h in seen
                for j in range(length)
            }
        )
        seen.update(ngram_hashes)
    return repeated_positions


def get_removed_positions(text, row):
    """Return a result row's removed word positions, asserting that they match its text and removed word count."""
    spans = [
        (len(words_of(text[:start])), len(words_of(text[:end])))
        for start, end in row.removed
    ]
    positions = {pos for span in spans for pos in range(*span)}
    assert words_of(row.text) == [
        word for pos, word in enumerate(words_of(text)) if pos not in positions
    ]
    assert row.n_removed_words == len(positions)
    return positions


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_compact_windows_cover_each_long_subsequence_once_with_correct_min_hash(
    texts, width
):
    hashes = np.array(sum(texts, []), np.uint64) << 32
    offsets = counts_to_offsets(list(map(len, texts)))
    actual = [
        (start, stop, hashes[centre])
        for left, centre, right in zip(*build_compact_windows(hashes, offsets, width))
        for start in range(left, centre + 1)
        for stop in range(max(centre + 1, start + width), right + 1)
    ]
    assert sorted(actual) == [
        (start, stop, hashes[start:stop].min())
        for text_start, text_end in zip(offsets, offsets[1:])
        for start in range(text_start, text_end)
        for stop in range(start + width, text_end + 1)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), max_size=10),
    st.integers(1, 4),
)
def test_covered_intervals_match_brute_force(intervals, min_coverage):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    covered_starts, covered_ends = find_covered_intervals(
        starts, starts + lengths, min_coverage
    )
    expected = [
        point
        for point in range(40)
        if ((starts <= point) & (point < starts + lengths)).sum() >= min_coverage
    ]
    assert [
        point for span in zip(covered_starts, covered_ends) for point in range(*span)
    ] == expected
    assert (covered_starts[1:] > covered_ends[:-1]).all()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), min_size=6, max_size=12),
    st.lists(st.integers(0, 4), max_size=20),
)
def test_single_anchor_token_search_matches_brute_force_over_all_offsets(
    passage, source
):
    width, drift = 6, 1

    def is_near_duplicate(start, offset):
        def has_match(i, tolerance):
            return any(
                token == passage[i] and abs(j - i - offset) <= tolerance
                for j, token in enumerate(source)
            )

        window = range(start, start + width)
        matches = [has_match(i, drift) for i in window]
        return (
            matches[0]
            and matches[-1]
            and sum(matches) >= width - drift
            and any(has_match(i, 0) for i in window)
        )

    for start in range(len(passage) - width + 1):
        if passage[start] in source:
            actual = find_near_duplicate_windows(
                np.array(passage), np.array(source), passage[start], width, drift
            )
            assert actual[start] == any(
                is_near_duplicate(start, offset) for offset in range(-15, 25)
            )


def test_exact_deduplication_matches_brute_force(spark, as_if_large, monkeypatch):
    # With such a small vocabulary, the first document containing a min-hash is rarely the true source.
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcA", k=rng.randrange(150))) for _ in range(120)]
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    config = PassageSearchConfig(min_words=9, shingle_words=3, similarity=1)
    rows = sorted(
        remove_repeated_passages(table(spark, enumerate(texts)), config).collect()
    )
    assert [
        get_removed_positions(text, row) for text, row in zip(texts, rows, strict=True)
    ] == find_repeated_positions(texts, 9)


def test_removes_near_duplicates_and_keeps_short_or_dissimilar_passages(spark):
    rng = random.Random(2)
    passage = random_words(rng, 200)
    shadowed_passage = random_words(rng, 52)
    cases = [
        (passage, 0),
        (passage[30:80], 50),
        (passage[30:79], 0),
        (passage[:100] + ["changed"] + passage[101:], 200),
        (passage[:70] + ["inserted"] + passage[70:], 201),
        ([word if pos % 12 else "other" for pos, word in enumerate(passage)], 0),
        (shadowed_passage[:49], 0),
        (shadowed_passage, 0),
        (shadowed_passage, 52),
        (random_words(rng, 60) * 3, 0),
    ]
    texts = [
        " ".join(random_words(rng, 40) + words + random_words(rng, 40))
        for words, _ in cases
    ]
    rows = sorted(remove_repeated_passages(table(spark, enumerate(texts))).collect())
    assert [get_removed_positions(*pair) for pair in zip(texts, rows)] == [
        set(range(40, 40 + count)) for _, count in cases
    ]
    assert (rows[0].source_ids, rows[1].source_ids, rows[8].source_ids) == (
        [],
        [0],
        [7],
    )


def test_removes_near_duplicates_when_variants_precede_the_original(spark):
    rng = random.Random(4)

    def replace_words(words, *positions):
        return [
            random_words(rng, 1)[0] if pos in positions else word
            for pos, word in enumerate(words)
        ]

    def get_expected_positions(edit_pos):
        """Return positions in near-duplicate windows: those whose first and last shingles are unedited."""
        starts = [
            start
            for start in range(11)
            if edit_pos - start not in (*range(5), *range(45, 50))
        ]
        return {30 + start + offset for start in starts for offset in range(50)}

    passages, duplicates = [], []
    for n_variants in (1, 1, 1, 40):
        original = random_words(rng, 60)
        passages += [replace_words(original, 28, 33) for _ in range(n_variants)] + [
            original
        ]
        duplicates += enumerate(range(10, 50, 2), len(passages))
        passages += [replace_words(original, pos) for pos in range(10, 50, 2)]
    texts = [
        " ".join(random_words(rng, 30) + passage + random_words(rng, 30))
        for passage in passages
    ]
    rows = sorted(remove_repeated_passages(table(spark, enumerate(texts))).collect())
    removed = [get_removed_positions(*pair) for pair in zip(texts, rows)]
    assert sum(
        removed[doc_id] == get_expected_positions(pos) for doc_id, pos in duplicates
    ) == len(duplicates)
    assert not removed[0] and all(
        positions <= set(range(30, 90)) for positions in removed
    )
    assert all(source_id < row.doc_id for row in rows for source_id in row.source_ids)


def test_search_materializes_far_fewer_rows_than_duplicated_words(spark, monkeypatch):
    rng = random.Random(5)
    materialize = substring_dedup.materialize
    dfs = []
    originals = [random_words(rng, 1_000) for _ in range(20)]
    duplicates = [
        ["changed" if pos % 50 == 25 else word for pos, word in enumerate(words)]
        for words in originals
    ]
    monkeypatch.setattr(
        substring_dedup,
        "materialize",
        lambda df: dfs.append(materialize(df)) or dfs[-1],
    )
    rows = sorted(
        remove_repeated_passages(
            table(spark, enumerate(map(" ".join, originals + duplicates)))
        ).collect()
    )
    # One near-duplicate is only partially removed because too few min-hashes match at its boundary.
    assert [row.n_removed_words for row in rows] == [0] * 20 + [1_000] * 6 + [984] + [
        1_000
    ] * 13
    assert sum(df.count() for df in dfs) < 10_000


def test_frequent_shingles_do_not_trigger_all_pairs_comparison(spark, monkeypatch):
    # Synthetic spam: each text is a unique pair of repeated-word runs, but every run occurs in many texts.
    texts = [
        f"first{i} " * 30 + f"second{j} " * 30 for i in range(12) for j in range(12)
    ]
    texts.append("first4 " * 30 + "between " + "second4 " * 30)
    original_verify = substring_dedup._verify_probes
    comparison_count = spark.sparkContext.accumulator(0)

    def count_and_verify(batch, search):
        comparison_count.add(len(batch))
        return original_verify(batch, search)

    monkeypatch.setattr(substring_dedup, "_verify_probes", count_and_verify)
    rows = sorted(remove_repeated_passages(table(spark, enumerate(texts))).collect())
    assert [row.n_removed_words for row in rows] == [0] * 144 + [61]
    assert rows[-1].source_ids == [52] and 0 < comparison_count.value < len(texts)


def test_edge_case_rows_match_documented_behaviour(spark):
    rng = random.Random(3)
    shared = " ".join(random_words(rng, 60))
    long_text = " ".join(random_words(rng, 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, shared),
        (3, shared),
        *[(4, f"é {shared}\nend")] * 2,
        (None, shared),
    ]
    rows += [
        (5, f"a {shared}"),
        (5, f"b {shared}"),
        (6, f"{long_text} {shared}"),
        (7, "la " * 50_000),
        (8, "LA " * 70),
    ]
    expected = (
        rows[:4]
        + [(4, "é end")] * 2
        + [(None, shared), (5, "a "), rows[8], (6, f"{long_text} "), rows[10]]
    )
    documents_df = with_clashing_columns(table(spark, rows))
    assert_same_rows(
        remove_repeated_passages(documents_df).select("doc_id", "text"),
        [*expected, (8, "")],
    )
    deduplicated_df = deduplicate_passages(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_query_removes_all_exact_duplicates_and_preserves_original_text(
    spark, data_dir
):
    texts = [
        row.text
        for row in spark.read.parquet(f"{data_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    rows = sorted(deduplicated_passages(spark, data_dir).collect())
    for text, row, exact_matches, shingle_matches in zip(
        texts,
        rows,
        find_repeated_positions(texts, 50),
        find_repeated_positions(texts, 5),
        strict=True,
    ):
        removed = get_removed_positions(text, row)
        assert (
            exact_matches <= removed
            and len(removed - shingle_matches) <= len(removed) / 20
        )
