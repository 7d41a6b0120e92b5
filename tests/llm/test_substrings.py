"""Test the FM-index against naive search and passage removal against a sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from atalaya.llm import queries, queries_sql
from atalaya.llm.fm_index import FMIndex, WaveletTree
from atalaya.llm.substrings import remove_repeated_passages
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)

PROPERTY_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@PROPERTY_SETTINGS
@given(st.lists(st.integers(0, 20), min_size=1, max_size=100))
def test_wavelet_tree_rank_and_count_below_match_brute_force(values):
    tree = WaveletTree(np.array(values, np.uint32), 21)
    query_values, ends = np.indices((22, len(values) + 1), np.uint32).reshape(2, -1)
    assert tree.rank(query_values, ends).tolist() == [
        values[:n].count(v) for v, n in zip(query_values, ends)
    ]
    expected_counts = [
        sum(value < v for value in values[n // 2 : n])
        for v, n in zip(query_values, ends)
    ]
    assert (
        tree.count_below(query_values, np.stack([ends // 2, ends])).tolist()
        == expected_counts
    )


@PROPERTY_SETTINGS
@given(
    st.lists(
        st.tuples(st.text("abc", max_size=12), st.integers(0, 4)),
        min_size=1,
        max_size=8,
    ),
    st.text("abcd", min_size=1, max_size=15),
    st.integers(0, 5),
)
def test_matching_statistics_use_only_documents_with_lower_ids(shard, query, doc_id):
    passages, ids = zip(*shard)
    index = FMIndex(pa.array(map(" ".join, passages)), np.array(ids))
    ends = np.arange(len(query) + 1)
    symbols = index.symbols(pa.array(list(query)))
    match_lengths = index.matching_statistics(
        symbols, 0 * ends, ends, np.full(len(ends), doc_id)
    )
    lower_id_text = "|".join(
        passage for passage, passage_doc_id in shard if passage_doc_id < doc_id
    )
    expected = [
        max(n for n in range(end + 1) if query[end - n : end] in lower_id_text)
        for end in ends
    ]
    assert match_lengths.tolist() == expected


def _generate_overlapping_texts() -> dict[int, str]:
    """Generate texts from a few shared sources, with one passage in about a third of the texts."""
    rng = random.Random(8)
    sources = [generate_text(seed, 200).split() for seed in range(5)] + [
        ["ha"] * 60,
        ["a", "b"] * 30,
    ]
    texts = {}
    for doc_id in rng.sample(range(-500, 500), 150):
        words = sources[0][:20] if doc_id % 3 == 0 else []
        for _ in range(rng.randrange(5)):
            source = rng.choice(sources)
            start = rng.randrange(len(source))
            words += source[start : start + rng.choice([11, 12, 13, 14, 40])]
            words += generate_text(rng.randrange(10**6), rng.randrange(4)).split()
        texts[doc_id] = "".join(
            word + rng.choice([" ", " ", "\n", " \t"]) for word in words
        )
    return texts


@pytest.mark.parametrize(
    "shape",
    [
        {},
        {"block_bytes": 3000, "crowd": 8},
        {"crowd": 1},
        {"min_words": 3, "anchor_words": 1},
    ],
)
def test_passage_removal_matches_brute_force_across_configs(spark, configure, shape):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    texts = _generate_overlapping_texts()
    expected = brute_force.remove_duplicate_windows(texts, shape.get("min_words", 13))
    rows = remove_repeated_passages(documents(spark, texts.items()), **shape).collect()
    assert {row.doc_id: row.text.split() for row in rows} == expected
    for row in rows:
        words = texts[row.doc_id].split()
        removed_indices = {i for start, end in row.removed for i in range(start, end)}
        assert [
            word for i, word in enumerate(words) if i not in removed_indices
        ] == expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert row.n_removed or row.text == texts[row.doc_id]


def test_preserves_remaining_line_breaks_and_shuffles_text_once(spark, capsys):
    passage = generate_text(1, 13)
    docs_df = documents(spark, [(1, passage), (2, f"Title\n\n{passage}\nlast\tline\n")])
    deduplicated_df = remove_repeated_passages(docs_df)
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        passage,
        "Title\n\nlast\tline",
    ]
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduplicated_df = remove_repeated_passages(odd_docs)
    expected = [
        (doc_id, "" if doc_id in (5, None) else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"), key=str
    ) == sorted(expected, key=str)
    assert_columns_preserved(deduplicated_df, {"n_words", "removed"})
    assert remove_repeated_passages(no_docs).collect() == []


def test_repeated_passage_removal_query_matches_sql(spark, medium_dir):
    report_df = queries.repeated_passage_removal(spark, medium_dir)
    assert_matches_sql(report_df, medium_dir, queries_sql.REPEATED_PASSAGE_REMOVAL)
