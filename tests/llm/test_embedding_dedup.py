import math
from collections import Counter

import numpy as np

from paywarden.llm.embedding_dedup import EmbeddingNearDuplicates, compute_num_passes
from tests.comparing import assert_same_rows
from tests.llm.building import smallest_reachable, table, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_duplicates(num_base_vectors, num_pairs, cluster_size):
    """Generate random vectors, neighbors with cosine similarity just above or below 0.9, and one tight cluster."""
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((num_base_vectors, 32)))
    noise = rng.standard_normal((num_pairs, 32))
    orthogonal = l2_normalize(
        noise - (noise * base[:num_pairs]).sum(axis=1, keepdims=True) * base[:num_pairs]
    )
    cosines = rng.uniform(0.88, 0.93, (num_pairs, 1))
    neighbors = 3 * (cosines * base[:num_pairs] + np.sqrt(1 - cosines**2) * orthogonal)
    return rng.permutation(
        np.concatenate(
            [base, neighbors, base[-1] + 0.02 * rng.standard_normal((cluster_size, 32))]
        )
    )


def brute_force_pairs(vectors):
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9, 1)
            ).tolist(),
        )
    )


def test_small_window_has_high_recall_and_no_false_positives(spark, as_if_large):
    vectors = make_vectors_with_duplicates(3000, 500, 20)
    search = EmbeddingNearDuplicates(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), window=16
    )
    actual = [tuple(pair) for pair in search.pairs().collect()]
    expected = brute_force_pairs(vectors)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.97 * len(expected)
    degrees = Counter(node for pair in actual for node in pair)
    component_ids = smallest_reachable(len(vectors), actual)
    expected_groups = [
        (node, degrees[node], component_id, node == component_id)
        for node, component_id in enumerate(component_ids)
    ]
    assert_same_rows(search.groups(), expected_groups)


def test_finds_pairs_in_dense_cluster(spark):
    rng = np.random.default_rng(2)
    cluster = l2_normalize(
        2 * l2_normalize(rng.standard_normal((1, 64)))
        + l2_normalize(rng.standard_normal((2500, 64)))
    )
    noise = rng.standard_normal((400, 64))
    orthogonal = l2_normalize(
        noise - (noise * cluster[:400]).sum(axis=1, keepdims=True) * cluster[:400]
    )
    neighbors = 0.91 * cluster[:400] + math.sqrt(1 - 0.91**2) * orthogonal
    vectors = np.concatenate([cluster, neighbors, rng.standard_normal((1000, 64))])
    search = EmbeddingNearDuplicates(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), window=16
    )
    actual = [tuple(pair) for pair in search.pairs().collect()]
    expected = brute_force_pairs(vectors)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_cluster_spanning_many_windows_forms_one_group_regardless_of_partitioning(
    spark,
):
    vectors = make_vectors_with_duplicates(400, 1, 600)
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    groups = sorted(
        EmbeddingNearDuplicates(vectors_df, window=4, passes=6).groups().collect()
    )
    assert max(Counter(row.component_id for row in groups).values()) == 601
    assert_same_rows(
        EmbeddingNearDuplicates(vectors_df.repartition(7), window=4, passes=6).groups(),
        groups,
    )


def test_counts_all_edges_in_cluster_spanning_multiple_tiles(spark):
    vectors = make_vectors_with_duplicates(200, 1, 2500)
    vectors = np.concatenate([vectors, vectors[:50]])
    rows = sorted(
        EmbeddingNearDuplicates(
            table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        )
        .groups()
        .collect()
    )
    expected = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9).sum(axis=1) - 1
    assert sum(row.n_links for row in rows) == expected.sum()
    assert [row.n_links for row in rows] == expected.tolist()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (None, [1e-300, 0.0]),
        (22, [-1.0, 0.0]),
    ]
    rows += [
        (23, [1.0, 0.0, 0.0]),
        (30, [1.0, 0.0, 0.0, 0.0]),
        (31, [9.0, 3.0, 3.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 22, 23]]
    expected += [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (None, 3, 20, False)]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert_same_rows(
        EmbeddingNearDuplicates(
            with_clashing_columns(table(spark, rows, VECTOR_SCHEMA))
        ).groups(),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        EmbeddingNearDuplicates(table(spark, [], VECTOR_SCHEMA)).groups().collect()
        == []
    )


def test_num_passes_increases_with_vector_count():
    assert (
        8
        == compute_num_passes(0, 0.9, 256, 0.99)
        < compute_num_passes(10**5, 0.9, 256, 0.99)
        < compute_num_passes(10**8, 0.9, 256, 0.99)
    )
