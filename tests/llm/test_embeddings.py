"""Test near-duplicate embedding detection against all-pairs cosine similarity in float64."""

import math

import numpy as np
import pytest

from atalaya.llm import queries, queries_sql
from atalaya.llm.embeddings import mark_near_duplicates, find_candidate_pairs, quantise
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import assert_columns_preserved, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def _generate_clustered_vectors(
    count: int, dimensions: int, num_clusters: int
) -> np.ndarray:
    """Generate vectors with a within-cluster cosine similarity of about 0.9."""
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(num_clusters, dimensions))[
        rng.integers(0, num_clusters, count)
    ]
    noisy_vectors = centroids + rng.normal(scale=1 / 3, size=centroids.shape)
    return (noisy_vectors * rng.uniform(0.01, 100, (count, 1))).astype(np.float32)


def _cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_candidate_pairs_include_all_matches_and_exclude_dissimilar_vectors(dimensions):
    vectors = _generate_clustered_vectors(400, dimensions, 5)
    vectors[::7, 0] *= 40
    quantised = quantise(vectors)
    similarities = _cosine_similarity_matrix(vectors)
    candidate_mask, confirmed_mask = np.zeros((2, *similarities.shape), bool)
    rows, columns, is_confirmed = find_candidate_pairs(quantised, quantised, 0.9)
    candidate_mask[rows, columns], confirmed_mask[rows, columns] = True, is_confirmed
    assert quantised.codes.dtype == np.int8
    assert (
        candidate_mask[similarities >= 0.9].all()
        and not candidate_mask[similarities < 0.7].any()
    )
    assert confirmed_mask.any() and not confirmed_mask[similarities < 0.9].any()


@pytest.mark.parametrize("count, tile_values", [(600, 1200), (7000, 4_000_000)])
def test_link_counts_and_components_match_brute_force(spark, count, tile_values):
    vectors = _generate_clustered_vectors(count, 24, count // 6)
    vectors[:200] = vectors[0]
    adjacency = _cosine_similarity_matrix(vectors) >= 0.9
    np.fill_diagonal(adjacency, False)
    component_ids = brute_force.find_components(
        range(count), np.argwhere(adjacency).tolist()
    )
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    marked_df = mark_near_duplicates(vectors_df, tile_values=tile_values).drop(
        "embedding"
    )
    degrees = adjacency.sum(axis=1)
    assert collect_sorted_rows(marked_df) == [
        (vec_id, degrees[vec_id], component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]


def test_identical_vectors_are_deduplicated_before_search(spark):
    num_duplicates = 300_000
    duplicates_df = spark.range(10, 10 + num_duplicates).selectExpr(
        "id", "array(1F, 0F)"
    )
    distinct_df = spark.createDataFrame(
        [(1, [1.0, 0.4]), (2, [1.0, 0.9]), (3, [-1.0, 0.0])], VECTORS_SCHEMA
    )
    marked_df = mark_near_duplicates(distinct_df.union(duplicates_df))
    assert collect_sorted_rows(
        marked_df.groupBy("n_links", "component_id").count()
    ) == [
        (0, 3, 1),
        (1, 1, 1),
        (num_duplicates, 1, num_duplicates),
        (num_duplicates + 1, 1, 1),
    ]


def test_duplicate_ids_aggregate_only_their_own_links(spark):
    unit_x, unit_y = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, unit_x), (1, unit_y), (2, unit_x), (3, unit_y), (4, unit_y)]
    marked_df = mark_near_duplicates(spark.createDataFrame(rows, VECTORS_SCHEMA))
    assert collect_sorted_rows(marked_df, "vec_id", "n_links", "component_id") == [
        (vec_id, n_links, 1)
        for vec_id, n_links in [(1, 3), (1, 3), (2, 1), (3, 2), (4, 2)]
    ]


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e-40, 1e-40]),
        (21, [3e38, 3e38]),
        (21, [3e38, 3e38]),
        (None, [1.0, 1.0]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    marked_df = mark_near_duplicates(vectors_df)
    assert collect_sorted_rows(
        marked_df, "vec_id", "n_links", "component_id", "kept"
    ) == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        *[(20, 1, 20, True), (21, 1, 20, False), (21, 1, 20, False)],
        *[(22, 0, 22, True), (23, 0, 23, True), (None, 0, None, True)],
    ]
    assert_columns_preserved(marked_df, {"component_id"})
    assert mark_near_duplicates(vectors_df.limit(0)).collect() == []


def test_embedding_groups_query_matches_sql(spark, tmp_path):
    rows = [
        *enumerate(_generate_clustered_vectors(150, 16, 20).tolist()),
        (-1, None),
        (-2, [0.0] * 16),
    ]
    spark.createDataFrame(rows, VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    report_df = queries.embedding_groups(spark, str(tmp_path))
    assert_matches_sql(report_df, str(tmp_path), queries_sql.EMBEDDING_GROUPS)
