"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from atalaya.llm import queries
from atalaya.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)


def _find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int = 3
) -> set[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


@pytest.mark.parametrize("distance, segments", [(3, 2), (7, 3)])
def test_finds_all_pairs_within_hamming_distance_in_split_buckets(
    spark, distance, segments
):
    rng = random.Random(5)
    base_fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), i % 5)) for i in range(600)
    ]
    fingerprints = dict(
        enumerate({rng.choice(base_fingerprints) ^ mask for mask in flip_masks})
    )
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(signed_rows, "node long, fingerprint long")
    adjacency_rows = find_similar_fingerprints(
        fingerprints_df, distance, segments, bucket_size=4
    ).collect()
    actual = {
        tuple(sorted((node, neighbour)))
        for node, neighbours in adjacency_rows
        for neighbour in neighbours
    }
    assert actual == _find_near_duplicate_pairs(fingerprints, distance)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(2)
    texts = ["One", "ONE\n", "one two", "É", "é", "a\xa0b c"]
    for i in range(90):
        words = generate_text(i % 4, 300).split()
        for _ in range(i % 6):
            words[rng.randrange(300)] = "other"
        texts.append(rng.choice([" ", "\t\n"]).join(words))
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    component_ids = brute_force.find_components(
        fingerprints, _find_near_duplicate_pairs(fingerprints)
    )
    docs_df = documents(spark, enumerate(texts))
    groups = collect_sorted_rows(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == sorted(component_ids.items())
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(docs_df), "doc_id", "text"
    )
    assert deduplicated_rows == [
        (doc_id, texts[doc_id]) for doc_id in sorted(set(component_ids.values()))
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    component_ids = {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        None: None,
        -6: -6,
        2**62: 2**62,
        8: 8,
    }
    expected = {
        (row[0], brute_force.simhash(row[1]), component_ids[row[0]])
        for row in EDGE_CASE_ROWS
    }
    rows = find_near_duplicate_groups(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    } == expected
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (-6,),
        (1,),
        (4,),
        (8,),
        (2**62,),
        (None,),
    ]
    assert_columns_preserved(deduplicated_df, set())
    assert drop_near_duplicates(no_docs).collect() == []


def test_null_and_duplicate_ids_do_not_cause_partition_skew(spark, many_partitions):
    doc_id_expr = "CASE id % 3 WHEN 1 THEN -1 WHEN 2 THEN id END AS doc_id"
    docs_df = spark.range(2400, numPartitions=8).selectExpr(
        doc_id_expr, "concat('word', id) AS text"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df.filter("doc_id = -1"), "text") == [
        ("word1",)
    ]
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in deduplicated_df.selectExpr(
            "spark_partition_id()"
        ).collect()
    )
    assert partition_sizes.total() == 1601 and max(partition_sizes.values()) < 200


def test_simhash_groups_query_matches_brute_force(spark, small_dir):
    texts = collect_sorted_rows(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts}
    component_ids = brute_force.find_components(
        fingerprints, _find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, small_dir)) == expected
