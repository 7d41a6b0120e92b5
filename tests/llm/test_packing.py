"""Test token IDs against the reference tokenizer, planner optimality and packing round trips."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from atalaya.llm import queries
from atalaya.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from atalaya.llm.packing_plan import (
    iter_size_combinations,
    nonnegative_least_squares,
    plan_sequences,
)
from atalaya.llm.tokens import Encoder, resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_ROWS, generate_text


def _encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    rng = random.Random(4)
    fragments = [
        *" \t\n.,.,'sΣİß語ª1²-\x1c\x85\xa0\u0301\u2028\u0958",
        "<|endoftext|>",
        "It's",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        None,
        generate_text(1, 3000).title().replace("a ", "a. ").replace("o ", "o, "),
    ]
    encoder = Encoder(Path(resolve_tokenizer_path(f"{name}.json")).read_text("utf-8"))
    assert encoder.by_word == by_word
    for batch in (texts[::2], texts, [""]):
        expected = [_encode_text(encoder.tokenizer, text) for text in batch]
        assert encoder.encode(pa.array(batch)).to_pylist() == expected


def test_enumerates_all_size_combinations_that_fill_window():
    assert list(iter_size_combinations(5, 3, 4)) == [
        (4, 1, 0),
        (3, 2, 0),
        (3, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize("shape", [(30, 10), (10, 60), (40, 40)])
def test_nnls_solution_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(6)
    matrix = rng.random(shape)
    target = rng.normal(1, 1, shape[0])
    solution = nonnegative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and negative_gradient.max() < 1e-7
    assert negative_gradient[solution > 0] == pytest.approx(0, abs=1e-7)


def test_planner_finds_optimal_packing_missed_by_greedy_longest_first():
    layouts = plan_sequences({800: 10**9, 624: 2 * 10**9}, 2048)
    assert layouts == [({800: 1, 624: 2}, 10**9)]


@pytest.mark.parametrize(
    "window, typical", [(2048, 600), (2048, 40), (1000, 250), (7, 2)]
)
def test_plan_matches_length_histogram_with_low_padding(window, typical):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(typical), 0.9, 50_000).astype(int)
    )
    histogram = Counter((lengths % window + 1).tolist())
    planned_counts = Counter()
    layouts = plan_sequences(histogram, window)
    for piece_counts, repeats in layouts:
        assert (
            repeats > 0
            and sum(length * n for length, n in piece_counts.items()) <= window
        )
        planned_counts.update(
            {length: n * repeats for length, n in piece_counts.items()}
        )
    assert planned_counts == histogram
    assert sum(histogram.elements()) > 0.98 * window * sum(
        layout.repeats for layout in layouts
    )


def test_packing_round_trips_edge_case_documents(odd_docs, vocabulary):
    assigned_df = assign_pieces_to_sequences(
        tokenize_into_pieces(odd_docs, vocabulary, 1, window=100), window=100
    )
    unpacked_pieces = []
    for row in assemble_sequences(assigned_df, window=100, pad_id=70_000).collect():
        ids, end_offset = np.frombuffer(row.token_ids, "<u4").tolist(), 0
        for offset, doc_id, start, length in row.pieces:
            assert offset == end_offset
            end_offset += length
            unpacked_pieces.append((doc_id, start, *ids[offset:end_offset]))
        assert ids[end_offset:] == [70_000] * (
            0 if end_offset.bit_count() == 1 else 100 - end_offset
        )
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenized_docs = [
        (doc_id, [*_encode_text(tokenizer, text), 1])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected_pieces = [
        (doc_id, start, *ids[start : start + 100])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 100)
    ]
    assert Counter(unpacked_pieces) == Counter(expected_pieces)


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(
    spark, many_partitions
):
    pieces_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 20, id % 64 + 1) AS length"
    )
    original_rows, repartitioned_rows = (
        collect_sorted_rows(assign_pieces_to_sequences(df, 64))
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert (
        original_rows == repartitioned_rows
        and len({row[2:] for row in original_rows}) == 3000
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(
    spark, no_docs, vocabulary
):
    assert (
        assemble_sequences(
            assign_pieces_to_sequences(tokenize_into_pieces(no_docs, vocabulary, 1))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        assign_pieces_to_sequences(spark.range(11).toDF("length"), 8)


def test_packed_pieces_query_covers_all_tokens_with_low_padding(
    spark, medium_dir, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = collect_sorted_rows(
        queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    token_ids_by_doc = {
        doc_id: np.array([*_encode_text(tokenizer, text), 1], "<u4")
        for doc_id, text in texts
    }
    sequence_lengths = defaultdict(int)
    packed_token_counts = Counter()
    for row in queries.packed_pieces(spark, medium_dir).orderBy("offset").collect():
        token_ids = token_ids_by_doc[row.doc_id]
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.start : row.start + row.length]
        )
        assert (row.doc_tokens, row.offset) == (
            len(token_ids),
            sequence_lengths[row.sequence_id],
        )
        sequence_lengths[row.sequence_id] += row.length
        packed_token_counts[row.doc_id] += row.length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert packed_token_counts.total() > 0.98 * 2048 * len(sequence_lengths)
