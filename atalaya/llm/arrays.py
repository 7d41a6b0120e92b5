"""Array helpers for work inside tasks.

Rows of different lengths lie end to end in one flat array. Their ``offsets`` hold the start of each
row, and then the end of the last.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of rows with these sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each flat position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row of each of some flat positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges with these starts and sizes, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Flat values as an Arrow list per row."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Join the consecutive lists of each row into one."""
    bounds = lists.offsets.to_numpy()
    return to_list_array(lists.flatten(), bounds[offsets] - bounds[0])


def iter_chunks(rows: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts or lists, of about ``size`` bytes or items; at least one."""
    length = pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length
    starts = sizes_to_offsets(length(rows).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // size)) + 1
    for start, end in pairwise([0, *cuts, len(rows)]):
        yield rows[start:end]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters between ASCII white space, flat, with each text's offsets."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    offsets = parts.offsets.to_numpy()
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), offsets - np.searchsorted(
        np.flatnonzero(~filled), offsets
    )


class EncodedWords(NamedTuple):
    """Words as positions in a list of the distinct ones, so that each is looked at only once."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """The words of ``split_words``, coded."""
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    return EncodedWords(coded.dictionary, coded.indices.to_numpy(), offsets)
