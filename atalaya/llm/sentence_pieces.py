"""SentencePiece encoding using a prefix-sharing Viterbi search, and the corresponding decoding.

Each text is split into words that start with the word boundary marker, which represents a space.
The distinct words in a batch are sorted, which is equivalent to a depth-first traversal of their
trie. Forward scores depend only on the prefix, so each trie node is scored once and reused by all
words that share it.

A unigram model scores a path as the sum of its piece scores. A BPE model additionally allows two
adjacent pieces only if applying its merges to their concatenation reproduces them. Exactly one path
through a word satisfies this constraint, and it matches the result of merging the whole word. Both
model types therefore produce the same ids as the SentencePiece library, which is used here to load
the model and normalize text.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import SentencePieceProcessor

from atalaya.llm.arrays import (
    EncodedWords,
    to_list_array,
    concatenate_lists,
    sizes_to_offsets,
    iter_chunks,
)
from atalaya.llm.columns import add_columns_in_chunks

WORD_BOUNDARY_MARKER = "▁"

# SentencePiece's text for an unknown piece, and its penalty relative to the lowest piece score.
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0
_CHUNK_BYTES = 16 << 20
_WORD_BYTES = 1 << 18
_IDS_PER_BATCH = 1 << 20
_PAIR_CACHE_SIZE = 500_000


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _split_at_markers(normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of markers. Return the flattened words and per-text offsets."""
    text_offsets = sizes_to_offsets(pc.binary_length(normalized).to_numpy())
    data = np.frombuffer(normalized.buffers()[2], np.uint8, text_offsets[-1])
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    markers = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers[np.diff(markers, prepend=-4) != 3]] = True
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, text_offsets)


def _backtrack(path: list[tuple]) -> list[int]:
    """Return the token ids of the best segmentation ending at the last node of ``path``."""
    reversed_ids, depth = [], len(path) - 1
    while depth:
        _, piece, ids, _ = path[depth]
        reversed_ids += ids[::-1]
        depth -= len(piece)
    return reversed_ids[::-1]


class Segmenter:
    """Segments text with a Viterbi search over a SentencePiece model's vocabulary."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.merges = not _is_unigram(processor)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        all_ids = list(range(processor.get_piece_size()))
        normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_checks], axis=0)
        ).tolist()
        pieces = processor.id_to_piece(normal_ids)
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError("The model has pieces that span words")
        self.ids = {piece: (piece_id,) for piece, piece_id in zip(pieces, normal_ids)}
        self.scores = dict(zip(pieces, processor.get_score(normal_ids)))
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.beginnings = {
            piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
        }
        self.steps: dict[str, tuple[str, list[tuple]]] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. A null text yields an empty list."""
        vocabulary, codes, offsets = self._sorted_words(texts)
        # Otherwise Arrow retains the normalized texts' memory for the duration of the search.
        pa.default_memory_pool().release_unused()
        chunks = (
            chunk.to_numpy(zero_copy_only=False)
            for chunk in iter_chunks(vocabulary, _WORD_BYTES)
        )
        return concatenate_lists(
            self.segment(chain.from_iterable(chunks)).take(codes), offsets
        )

    def _sorted_words(self, texts: pa.Array) -> EncodedWords:
        normalized = (self.processor.normalize(text.as_py() or "") for text in texts)
        words, offsets = _split_at_markers(
            pa.array(normalized, pa.string(), size=len(texts))
        )
        encoded = words.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        ranks = np.argsort(order).astype(np.int32)
        return EncodedWords(
            encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()], offsets
        )

    def segment(self, words: Iterable[str]) -> pa.ListArray:
        """Return the token ids for each word. Sorted input is fastest due to prefix reuse."""
        step_cache = self.steps
        pair_cache = self.neighbours
        is_bpe = self.merges
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        # One entry per trie node from the root to the current node: its forward score, the last
        # piece on its best path, that piece's ids, and its longest suffix that is a piece prefix.
        path = [(0.0, "", (), "")]
        prefix, flat_ids, offsets = "", [], [0]
        for word in words:
            while not word.startswith(prefix):
                prefix = prefix[: min(len(word), len(prefix) - 1)]
            del path[len(prefix) + 1 :]
            for character in word[len(prefix) :]:
                suffix = path[-1][3] + character
                suffix, candidates = step_cache.get(suffix) or self._step(suffix)
                best = None
                for piece, back_offset, piece_score, ids in candidates:
                    score, prev_piece, _, _ = path[back_offset]
                    if is_bpe:
                        allowed = pair_cache.get((prev_piece, piece))
                        if allowed or (
                            allowed is None and self._may_follow(prev_piece, piece)
                        ):
                            best = score + piece_score, piece, ids, suffix
                            break
                    elif best is None or score + piece_score > best[0]:
                        best = score + piece_score, piece, ids, suffix
                path.append(best)
            flat_ids += _backtrack(path)
            offsets.append(len(flat_ids))
            prefix = word
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        values = np.array(flat_ids, np.int32)
        keep_mask = (values != self.processor.unk_id()) | (
            np.diff(values, prepend=-1) != 0
        )
        keep_mask[offsets[:-1]] = True
        return to_list_array(values[keep_mask], sizes_to_offsets(keep_mask)[offsets])

    def _step(self, word_suffix: str) -> tuple[str, list[tuple]]:
        """Cache and return the longest suffix that is a piece prefix, and the pieces ending here."""
        suffixes = [word_suffix[start:] for start in range(len(word_suffix))]
        candidates = [
            (piece, -len(piece), self.scores[piece], self.ids[piece])
            for piece in suffixes
            if piece in self.ids
        ]
        if word_suffix[-1] not in self.ids:
            fallback_ids = tuple(
                self.byte_ids[byte] for byte in word_suffix[-1].encode()
            )
            candidates.append((word_suffix[-1], -1, self.unknown_score, fallback_ids))
        piece_prefix = next(
            (suffix for suffix in suffixes if suffix in self.beginnings), ""
        )
        self.steps[word_suffix] = piece_prefix, candidates
        return piece_prefix, candidates

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE merges (highest score first, then leftmost) reproduce both pieces."""
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            merge_scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            index = merge_scores.index(max(merge_scores))
            if merge_scores[index] == -math.inf:
                break
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        self.neighbours[prev_piece, piece] = allowed = symbols == (
            [prev_piece, piece] if prev_piece else [piece]
        )
        return allowed


class Decoder:
    """Decodes a SentencePiece model's token ids to text."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        is_byte = processor.is_byte(all_ids)
        self.unknown = processor.unk_id()
        self.silent = np.array(processor.is_control(all_ids))
        pieces[self.unknown] = _UNKNOWN_TEXT
        dummy_prefix = processor.normalize("a").removesuffix("a")
        # The mid-text form of every piece, followed by the start-of-text form of every piece.
        piece_forms = pieces + [piece.removeprefix(dummy_prefix) for piece in pieces]
        self.surfaces = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if is_byte_piece
                else piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            )
            for piece, is_byte_piece in zip(piece_forms, is_byte * 2)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.concat_arrays(
            list(map(self._decode_slice, iter_chunks(id_lists, _IDS_PER_BATCH)))
        )

    def _decode_slice(self, id_lists: pa.ListArray) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.silent)), ids, self.unknown)
        control_positions = np.flatnonzero(self.silent.take(ids))
        ids = np.delete(ids, control_positions)
        offsets = sizes_to_offsets(sizes)
        offsets -= np.searchsorted(control_positions, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self.silent)
        joined = pc.binary_join(to_list_array(self.surfaces.take(ids), offsets), b"")
        texts = [data.decode(errors="replace") for data in joined.to_pylist()]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())


@dataclass(frozen=True)
class SentencePieceCodec:
    """Encodes and decodes columns with a unigram or BPE model that has no user-defined symbols.

    No shuffle is required, and duplicate rows produce identical results.
    """

    model: bytes

    @classmethod
    def load(cls, path: str) -> "SentencePieceCodec":
        """Load a model file. Its contents are sent to executors, so only the driver needs it."""
        return cls(Path(path).read_bytes())

    def encode(
        self,
        docs: DataFrame,
        text: str = "text",
        output: str = "token_ids",
        decoded: str | None = None,
    ) -> DataFrame:
        """Add a column of token ids, without truncation. Null or empty text yields an empty array.

        Ties between paths are broken in favour of the longer last piece. If ``decoded`` is set, the
        same pass writes the result of ``decode`` to that column for round-trip verification.
        """

        def init_task() -> Callable[[pa.Array], list[pa.Array]]:
            segmenter = Segmenter(self.model)
            decoder = decoded and Decoder(self.model)

            def encode_chunk(texts: pa.Array) -> list[pa.Array]:
                ids = segmenter.encode(texts)
                return [ids, decoder.decode(ids)] if decoder else [ids]

            return encode_chunk

        output_types = {output: ArrayType(IntegerType())}
        if decoded:
            output_types[decoded] = StringType()
        return add_columns_in_chunks(docs, text, _CHUNK_BYTES, init_task, output_types)

    def decode(
        self, df: DataFrame, ids: str = "token_ids", output: str = "text"
    ) -> DataFrame:
        """Add a column with the decoded text of each token id array, or null for a null array.

        Control ids are skipped, null or out-of-range ids decode as unknown, and invalid UTF-8 bytes
        become U+FFFD. An encode/decode round trip returns the text as normalized by the model,
        except that a literal word boundary marker (U+2581) becomes a space.
        """

        def init_task() -> Callable[[pa.Array], list[pa.Array]]:
            decoder = Decoder(self.model)
            return lambda id_lists: [decoder.decode(id_lists)]

        return add_columns_in_chunks(
            df, ids, _IDS_PER_BATCH, init_task, {output: StringType()}
        )
