"""FM-index (Ferragina and Manzini, 2000) over one shard of passages, with batched search.

Each word is one symbol. The built index retains neither the passages nor their suffix array, only
the Burrows-Wheeler transform and the document array, both as bit-packed wavelet trees.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from atalaya.llm.arrays import dictionary_encode_words, expand_ranges, split_words


class BitVector:
    """Bit vector packed into 32-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 4 + -len(packed) % 4)).view("<u4")
        popcounts = np.bitwise_count(self.words)
        self.before = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        self.zeros = np.uint32(len(bits) - self.before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = (positions >> 5).astype(np.intp)
        lower_bits = (
            self.words.take(word_indices) & (np.uint32(1) << (positions & 31)) - 1
        )
        return self.before.take(word_indices) + np.bitwise_count(lower_bits)


class WaveletTree:
    """Wavelet tree over integers up to ``max_value``, with one bit vector per bit position.

    Levels use the pointerless wavelet matrix layout of Claude and Navarro (2012), which suits large
    alphabets. Values and positions are unsigned 32-bit arrays.
    """

    def __init__(self, values: np.ndarray, max_value: int) -> None:
        self.levels: list[tuple[int, BitVector]] = []
        for bit in reversed(range(max(max_value, 1).bit_length())):
            is_set = (values >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])
        alphabet = np.arange(max_value + 1, dtype=np.uint32)
        self.leaf_starts = self._leaf_positions(alphabet, np.zeros_like(alphabet))

    def _descend(self, values: np.ndarray, positions: np.ndarray) -> Iterator[tuple]:
        """Yield each level's branch bits, zero counts before the positions, and next positions."""
        for bit, vector in self.levels:
            branch = values >> bit & 1
            ones = vector.rank(positions)
            zeros = positions - ones
            positions = zeros + branch * (vector.zeros + ones - zeros)
            yield branch, zeros, positions

    def _leaf_positions(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for _, _, next_positions in self._descend(values, positions):
            positions = next_positions
        return positions

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before its corresponding position or positions."""
        return self._leaf_positions(values, positions) - self.leaf_starts.take(values)

    def count_below(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the entries in ``[bounds[0], bounds[1])`` that are less than each value."""
        levels = self._descend(values, bounds)
        return sum(branch * (zeros[1] - zeros[0]) for branch, zeros, _ in levels)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Passage terminators (0) sort by position."""
    size, is_terminator = len(symbols), symbols == 0
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator), symbols + is_terminator.sum()
    )
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] += ranks[prefix_length:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == size:
            return order
        prefix_length *= 2


class FMIndex:
    """FM-index over one or more passages, each belonging to a document with an integer ID."""

    def __init__(self, passages: pa.Array, doc_ids: np.ndarray) -> None:
        self.vocabulary, codes, offsets = dictionary_encode_words(passages)
        self.doc_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        # Symbol 0 terminates a passage; the last symbol represents out-of-vocabulary words.
        self.unknown = len(self.vocabulary) + 1
        symbols = np.insert(codes + 1, offsets[1:], 0).astype(np.uint32)
        suffix_array = _build_suffix_array(symbols)
        counts = np.bincount(symbols, minlength=self.unknown + 1)
        self.first_rows = (np.cumsum(counts) - counts).astype(np.uint32)
        self.size = len(symbols)
        self.transform = WaveletTree(symbols[suffix_array - 1], self.unknown)
        symbol_doc_ranks = np.repeat(doc_ranks.astype(np.uint32), np.diff(offsets) + 1)
        self.documents = WaveletTree(symbol_doc_ranks[suffix_array], len(self.doc_ids))

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its symbol."""
        codes = pc.index_in(words, self.vocabulary).fill_null(self.unknown - 1)
        return codes.to_numpy().astype(np.uint32) + 1

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the length of each range's longest suffix found in a document with a lower ID.

        Runs backward search on all ranges at once. Each step narrows the suffix array interval to
        suffixes starting with the symbols read so far. A search stops when none of those suffixes
        belongs to a document with a lower ID.
        """
        lengths = np.zeros(len(ends), np.int64)
        doc_ranks = np.searchsorted(self.doc_ids, doc_ids).astype(np.uint32)
        active = np.flatnonzero(ends > starts)
        bounds = np.tile(np.array([[0], [self.size]], np.uint32), len(active))
        while len(active):
            positions = ends[active] - lengths[active] - 1
            current_symbols = symbols[positions]
            bounds = self.first_rows.take(current_symbols) + self.transform.rank(
                current_symbols, bounds
            )
            matched = self.documents.count_below(doc_ranks[active], bounds) > 0
            lengths[active] += matched
            can_extend = matched & (positions > starts[active])
            active = active[can_extend]
            bounds = bounds.compress(can_extend, axis=1)
        return lengths

    def repeated_intervals(
        self, texts: pa.Array, doc_ids: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find intervals covering every span of ``min_words`` words found in a lower-ID document.

        Returns arrays of text indices, start word offsets and exclusive end word offsets.
        """
        words, offsets = split_words(texts)
        symbols = self.symbols(words)
        starts = offsets[:-1]
        word_counts = np.diff(offsets)
        suffix_lengths = self.matching_statistics(symbols, starts, offsets[1:], doc_ids)
        # A text that matches in full needs no additional searches from interior positions.
        search_counts = np.where(
            suffix_lengths < word_counts, np.maximum(word_counts - min_words, 0), 0
        )
        text_indices = np.repeat(np.arange(len(texts)), search_counts)
        ends = expand_ranges(starts + min_words, search_counts)
        interior_lengths = self.matching_statistics(
            symbols, starts[text_indices], ends, doc_ids[text_indices]
        )

        text_indices = np.concatenate([np.arange(len(texts)), text_indices])
        ends = np.concatenate([offsets[1:], ends]) - starts[text_indices]
        lengths = np.concatenate([suffix_lengths, interior_lengths])
        has_min_words = lengths >= min_words
        return (
            text_indices[has_min_words],
            (ends - lengths)[has_min_words],
            ends[has_min_words],
        )
