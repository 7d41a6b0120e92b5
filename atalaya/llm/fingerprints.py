"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

Text is split wherever a rolling hash of the last seven bytes hits a trigger value, on average once
per block size. Each chunk is hashed to one character, so an edit changes only the characters of
the affected chunks. The format is ``block size:signature:signature``, where the second signature
uses twice the block size so that texts of different lengths can be compared.
"""

import string
import zlib
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    levenshtein,
    lit,
    split,
    when,
)

SIGNATURE_LENGTH = 64

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_MIN_BLOCK_SIZE = 3
# Signatures shorter than this collide too often to receive a full similarity score.
_MIN_SIGNIFICANT_LENGTH = 7
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Compute a 32-bit hash of the seven-byte window ending at each position.

    The rolling state shifts one byte in and one out, so it can be read directly from the data as
    overlapping 64-bit words.
    """
    states = np.ndarray(len(data), "<u8", bytes(7) + data + bytes(1), strides=1) >> 8
    states *= _HASH_MULTIPLIER
    states >>= 32
    return states.astype(np.uint32)


def _compute_signature(
    data: bytes, block_size: int, last_byte_indices: np.ndarray
) -> str:
    offsets = [0, *(last_byte_indices + 1).tolist(), len(data)]
    # Vary the hash bits by block size so collisions in the two signatures are independent.
    shift = 6 * (block_size.bit_length() % 5)
    return "".join(
        [_ALPHABET[zlib.crc32(data[a:b]) >> shift & 63] for a, b in pairwise(offsets)]
    )


def _iter_chunk_boundaries(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block size in ascending order, with the last-byte indices of its chunks.

    A run of a repeated word or character is split only at the start and end of the run.
    """
    block_size = _MIN_BLOCK_SIZE
    triggers = np.flatnonzero(hashes < 2**32 // _MIN_BLOCK_SIZE)
    while True:
        trigger_hashes = hashes[triggers]
        hash_changed = trigger_hashes[1:] != trigger_hashes[:-1]
        is_boundary = np.ones(len(triggers), bool)
        is_boundary[1:-1] = hash_changed[1:] | hash_changed[:-1]
        yield block_size, triggers[is_boundary]
        block_size *= 2
        triggers = triggers[trigger_hashes < 2**32 // block_size]


def _fingerprint(data: bytes) -> str:
    levels = _iter_chunk_boundaries(_rolling_hashes(data)[:-1])
    base_level = next(level for level in levels if len(level[1]) < SIGNATURE_LENGTH)
    return f"{base_level[0]}:{_compute_signature(data, *base_level)}:{_compute_signature(data, *next(levels))}"


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([_fingerprint(text.as_py() or b"") for text in texts], pa.string())


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the full text, treating null as an empty string.

    The block size is the smallest of 3, 6, 12, ... that produces at most 64 chunks, so signatures
    are never truncated, regardless of text length.
    """
    return arrow_udf(_compute_fingerprints, "string")(text.cast("binary"))


def _edit_similarity(left: Column, right: Column) -> Column:
    max_length = greatest(length(left), length(right))
    return (max_length - levenshtein(left, right)) / greatest(
        max_length, lit(_MIN_SIGNIFICANT_LENGTH)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is the highest normalised Levenshtein similarity across their shared block sizes.
    Identical fingerprints score 1, and those with no shared block size score 0.
    """
    left_parts = split(left, ":")
    right_parts = split(right, ":")
    block_ratio = left_parts[0].cast("long") / right_parts[0].cast("long")
    return (
        when(left == right, 1.0)
        .when(
            block_ratio == 1,
            greatest(
                _edit_similarity(left_parts[1], right_parts[1]),
                _edit_similarity(left_parts[2], right_parts[2]),
            ),
        )
        .when(block_ratio == 2, _edit_similarity(left_parts[1], right_parts[2]))
        .when(block_ratio == 0.5, _edit_similarity(left_parts[2], right_parts[1]))
        .when(block_ratio.isNotNull(), 0.0)
    )


def compare_texts(
    df: DataFrame, comparison_cols: Mapping[str, str], text_col: str = "text"
) -> DataFrame:
    """Fingerprint ``text_col`` and compare it with other text columns in the same row.

    Adds ``fingerprint`` and, for each name that ``comparison_cols`` maps to a column,
    ``<name>_fingerprint`` and the similarity score ``near_<name>``. Nulls are treated as empty
    strings. Rows are processed independently, so duplicates get identical results and no shuffle
    is needed.
    """
    source_cols = {"fingerprint": text_col} | {
        f"{name}_fingerprint": col for name, col in comparison_cols.items()
    }
    hashed_df = df.withColumns(
        {name: fingerprint(F.col(col)) for name, col in source_cols.items()}
    )
    base_fingerprint = F.col("fingerprint")
    return hashed_df.withColumns(
        {
            f"near_{name}": fingerprint_similarity(
                base_fingerprint, F.col(f"{name}_fingerprint")
            )
            for name in comparison_cols
        }
    )
