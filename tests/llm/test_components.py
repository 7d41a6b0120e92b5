"""Test connected components against a reference union-find implementation."""

import random

from atalaya.llm.components import connected_components
from tests.llm import brute_force

ADJACENCY_SCHEMA = "node long, neighbours array<long>"


def test_chain_star_and_random_graphs_match_union_find_across_tasks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-200, 200), 400)
    edges = list(zip(chain, chain[1:]))
    edges += [(2**62, node) for node in range(1000, 1400)]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    edges += [(7000, 7000), *edges[:50]]
    adjacency_df = spark.createDataFrame(
        [(node, [neighbour]) for node, neighbour in edges], ADJACENCY_SCHEMA
    ).repartition(4)
    component_ids = brute_force.find_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(adjacency_df, edges_per_task=400).collect()
    assert sorted(actual) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_graph_without_edges_returns_no_rows(spark):
    assert (
        connected_components(spark.createDataFrame([(1, [])], ADJACENCY_SCHEMA)).count()
        == 0
    )
