import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paywarden.llm.components import find_connected_components, find_local_roots
from tests.llm.building import smallest_reachable, table


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_roots_are_smallest_reachable_nodes(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_local_roots(30, left, right).tolist() == smallest_reachable(30, edges)


def test_finds_components_in_chain_star_and_sparse_graphs(spark, as_if_large):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(299)]
    star_edges = [(node, 400) for node in range(300, 600)]
    edges = (
        chain_edges
        + star_edges
        + star_edges
        + [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(160)]
        + [(900, 900)]
    )
    labels = dict(
        find_connected_components(table(spark, edges, "a bigint, b bigint")).collect()
    )
    expected = smallest_reachable(901, edges)
    assert labels.keys() == {
        node for edge in edges if edge[0] != edge[1] for node in edge
    }
    label_pairs = {(label, expected[node]) for node, label in labels.items()}
    assert (
        len(label_pairs)
        == len(set(labels.values()))
        == len({expected[node] for node in labels})
    )


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    labels_df = find_connected_components(spark.range(2000).selectExpr("id", "id + 1"))
    assert labels_df.select("label").distinct().count() == 1
    assert (
        int(
            labels_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        ).bit_length()
        < 400
    )
