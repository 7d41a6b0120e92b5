"""Test piecewise fingerprints against a byte-by-byte reference and check sensitivity to edits."""

import string
import zlib

import pytest
from pyspark.sql.functions import col, lit

from atalaya.llm.fingerprints import compare_texts, fingerprint_similarity
from tests.llm.made_up import assert_columns_preserved, generate_text

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def _reference_fingerprint(text: str | None) -> str:
    data, state, hashes = (text or "").encode(), 0, []
    for byte in data[:-1]:
        state = state >> 8 | byte << 48
        hashes.append(state * 0x9E3779B97F4A7C15 % 2**64 >> 32)

    def compute_signature(block_size: int) -> str:
        triggers = [
            (end, value)
            for end, value in enumerate(hashes, 1)
            if value < 2**32 // block_size
        ]
        run_interior_offsets = {
            b[0]
            for a, b, c in zip(triggers, triggers[1:], triggers[2:])
            if a[1] == b[1] == c[1]
        }
        boundaries = [
            0,
            *(end for end, _ in triggers if end not in run_interior_offsets),
            len(data),
        ]
        checksums = [
            zlib.crc32(data[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ]
        return "".join(
            ALPHABET[value // 64 ** (block_size.bit_length() % 5) % 64]
            for value in checksums
        )

    block_size = 3
    while len(compute_signature(block_size)) > 64:
        block_size *= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def test_edge_case_fingerprints_match_reference(odd_docs, no_docs):
    compared_df = compare_texts(odd_docs, {"same": "text"})
    rows = compared_df.collect()
    assert [row.fingerprint for row in rows] == [
        _reference_fingerprint(row.text) for row in rows
    ]
    assert {row.near_same for row in rows} == {1.0}
    assert_columns_preserved(compared_df, {"fingerprint"})
    assert compare_texts(no_docs, {"same": "text"}).collect() == []


@pytest.mark.parametrize("words", [100, 20_000])
def test_similarity_reflects_text_overlap(spark, words):
    text = generate_text(1, words)
    unrelated_text = generate_text(2, words)
    third = len(text) // 3
    cases = [
        (text[:-1] + "!", 0.9, 0.999),
        ("A new beginning. " + text, 0.8, 0.999),
        (text[:third] + unrelated_text[:third] + text[2 * third :], 0.4, 0.85),
        (text + unrelated_text[: 2 * third], 0.4, 0.85),
        (unrelated_text, 0.0, 0.2),
    ]
    pairs_df = spark.createDataFrame(
        [(text, edited_text) for edited_text, _, _ in cases], ["text", "edit"]
    )
    scores = [row.near_it for row in compare_texts(pairs_df, {"it": "edit"}).collect()]
    assert all(
        low <= score <= high for score, (_, low, high) in zip(scores, cases)
    ), scores


def test_compares_only_signatures_with_matching_block_size(spark):
    fingerprint = "6:ABCDEFGHIJ:abcdefgh"
    expected = {
        "6:ABCDEFGHxx:zzzzzzzz": 0.8,
        "12:abcdef:ABCDEFGHIJ": 0.75,
        "3:abcdefgh:ABCDE": 0.5,
        "24:ABCDEFGHIJ:abcdefgh": 0.0,
        None: None,
    }
    candidates_df = spark.createDataFrame(
        [(candidate,) for candidate in expected], "other string"
    )
    for operands in (
        [lit(fingerprint), col("other")],
        [col("other"), lit(fingerprint)],
    ):
        assert (
            dict(
                candidates_df.select(
                    "other", fingerprint_similarity(*operands)
                ).collect()
            )
            == expected
        )
