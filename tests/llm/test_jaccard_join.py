import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paywarden.llm import jaccard_join, lookups, prefix_tree
from paywarden.llm.jaccard_join import drop_near_duplicates, find_jaccard_groups
from paywarden.llm.prefix_tree import PrefixTree
from paywarden.llm.queries import NEAR_COPY_GROUPS_SQL, near_copy_groups
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.building import (
    folded_words,
    random_words,
    smallest_reachable,
    table,
    with_clashing_columns,
)

SETS = st.lists(st.frozensets(st.integers(-3, 8), min_size=1), min_size=1, max_size=12)


def brute_force_dedup(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(folded_words, texts)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= Fraction(str(threshold)) * len(shingle_sets[a] | shingle_sets[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = smallest_reachable(len(shingle_sets), edges)
    return [
        (
            node,
            len(shingles),
            degrees[node],
            component_ids[node],
            component_ids[node] == node,
        )
        for node, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts(seed):
    """Generate near-duplicate texts of varying lengths, about half of which share a boilerplate line."""
    rng = random.Random(seed)
    boilerplate, texts = random_words(rng, 12), []
    for length in (1, 2, 3, 4, 6, 11, 12, 21, 40, 80, 150, 400):
        variants = [random_words(rng, length) + boilerplate * rng.randint(0, 1)]
        for _ in range(rng.choice([3, 8, 40])):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 2)] = random_words(
                rng, rng.randint(0, 2)
            )
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(40)]
    texts += [text.upper() for text in texts[::9]]
    rng.shuffle(texts)
    return texts


def make_edited_copies(rng, length, edit_counts):
    """Generate one copy of a random text per entry in ``edit_counts``, replacing that many words."""
    original = random_words(rng, length)
    replacements_per_copy = [
        dict(zip(rng.sample(range(length), count), random_words(rng, count)))
        for count in edit_counts
    ]
    return [
        " ".join(
            replacements.get(position, word) for position, word in enumerate(original)
        )
        for replacements in replacements_per_copy
    ]


def find_trie_pairs(indexed_sets, probe_sets, threshold, earlier_only=False):
    tree = PrefixTree([np.array(sorted(tokens)) for tokens in indexed_sets])
    matches = tree.join(
        [np.array(sorted(tokens)) for tokens in probe_sets], threshold, earlier_only
    )
    return sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    )


@settings(deadline=None, max_examples=300)
@given(SETS, SETS, st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]))
def test_trie_join_matches_brute_force(indexed_sets, probe_sets, threshold):
    def find_similar_pairs(other_sets):
        pairs = product(enumerate(indexed_sets), enumerate(other_sets))
        return [
            (i, j) for (i, a), (j, b) in pairs if len(a & b) >= threshold * len(a | b)
        ]

    assert find_trie_pairs(indexed_sets, probe_sets, threshold) == find_similar_pairs(
        probe_sets
    )
    assert find_trie_pairs(
        indexed_sets, indexed_sets, threshold, earlier_only=True
    ) == [(i, j) for i, j in find_similar_pairs(indexed_sets) if j < i]


def test_trie_batches_probes_under_memory_limit(monkeypatch):
    sets = [range(start, start + 10) for start in range(8)]
    monkeypatch.setattr(prefix_tree, "_MEMBERSHIP_CELLS", 60)
    assert find_trie_pairs(sets, sets, Fraction(4, 5), earlier_only=True) == [
        (n + 1, n) for n in range(7)
    ]


@pytest.mark.parametrize(("width", "threshold", "seed"), [(3, 0.9, 1), (1, 0.5, 2)])
def test_groups_and_edge_counts_match_brute_force(spark, width, threshold, seed):
    texts = make_near_duplicate_texts(seed)
    groups_df = find_jaccard_groups(table(spark, enumerate(texts)), width, threshold)
    assert_same_rows(groups_df, brute_force_dedup(texts, width, threshold))


def test_tiled_blocks_and_shuffle_joins_preserve_all_edges(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    texts = make_near_duplicate_texts(3)
    assert_same_rows(
        find_jaccard_groups(table(spark, enumerate(texts)), tile_sets=4),
        brute_force_dedup(texts, 5, 0.8),
    )


@pytest.fixture
def tiled(monkeypatch):
    """Capture the tiled DataFrame that each join passes to its prefix trees."""
    original_fn = jaccard_join._cut_into_tiles
    captured_dfs = []
    monkeypatch.setattr(
        jaccard_join,
        "_cut_into_tiles",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[-1],
    )
    return captured_dfs


def test_core_and_non_core_documents_match_brute_force(spark, tiled):
    rng = random.Random(6)
    texts = [
        text
        for length in (120, 200)
        for text in make_edited_copies(rng, length, [0, 1, 1, 1, 2, 2, 3, 4, 6] * 15)
    ]
    texts += texts[::7]
    assert_same_rows(
        find_jaccard_groups(table(spark, enumerate(texts)), tile_sets=16),
        brute_force_dedup(texts, 5, 0.8),
    )
    assert 0 < tiled[0].filter("core IS NOT NULL").count() < tiled[0].count()


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, tiled):
    cluster_size = 5000
    texts = make_edited_copies(random.Random(7), 200, [1] * cluster_size)
    groups_df = find_jaccard_groups(table(spark, enumerate(texts)))
    assert_same_rows(
        groups_df,
        [
            (doc_id, 196, cluster_size - 1, 0, doc_id == 0)
            for doc_id in range(cluster_size)
        ],
    )
    assert tiled[0].count() <= 3 * cluster_size


def test_handles_edge_case_rows(spark):
    words = random_words(random.Random(4), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "one"),
        (5, "ONE"),
        (5, "ONE"),
        (None, "one"),
        (None, "alone here"),
    ]
    rows += [
        (6, " ".join(words[:12])),
        (7, " ".join(words[:11])),
        (7, " ".join(words[500:900])),
    ]
    rows += [
        (8, " ".join(words)),
        (9, " ".join(words[:-100])),
        (10, " ".join(words[:170_000])),
    ]
    expected = [
        (1, 0, 0, 1, True),
        (2, 0, 0, 2, True),
        (3, 0, 0, 3, True),
        (4, 1, 3, 4, True),
        (5, 1, 3, 4, False),
    ]
    expected += [(5, 1, 3, 4, False), (None, 1, 3, 4, False), (None, 1, 0, None, True)]
    expected += [(6, 10, 1, 6, True), (7, 9, 1, 6, False), (7, 398, 0, 7, True)]
    expected += [
        (8, 199_998, 1, 8, True),
        (9, 199_898, 1, 8, False),
        (10, 169_998, 0, 10, True),
    ]
    assert_same_rows(
        find_jaccard_groups(with_clashing_columns(table(spark, rows)), 3, 0.9), expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(5), 100))
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, "other"),
        (6, None),
        (7, None),
        (None, text),
    ]
    documents_df = with_clashing_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(3,), (5,), (6,), (7,), (None,)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_jaccard_groups(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        near_copy_groups(spark, data_dir), NEAR_COPY_GROUPS_SQL, data_dir
    )
