"""Tokenize text with a ``tokenizers`` file and pack the ids as little-endian uint32 values."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from atalaya.llm.arrays import (
    to_list_array,
    dictionary_encode_words,
    concatenate_lists,
    sizes_to_offsets,
    iter_chunks,
)

ID_BYTES = 4

_CHUNK_BYTES = 8 << 20
_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 1_500_000
# Per-word encoding is enabled only if it matches full-text encoding on these texts.
_PROBE_TEXTS = ("Plain words only", "Two  words,\nit's 42.\tÉtÉ... (x), y")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1]), offsets
    )


class Encoder:
    """Encodes texts to token ids, without truncation or special tokens.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes a word the
    same way in any context. In that case each distinct word is tokenized once and cached, which is
    several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        self.by_word = False
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[list(vocabulary.values())] = [
                token.endswith(suffix) for token in vocabulary
            ]
            # Words containing only a-z need no normalization and go directly to the model.
            self.bare_model = Tokenizer(self.tokenizer.model)
            self.bare_model.pre_tokenizer = WhitespaceSplit()
            self.by_word = all(
                self._encode_by_word(pa.array([text])).equals(
                    _encode_each(self.tokenizer, [text])
                )
                for text in _PROBE_TEXTS
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. A null text yields an empty list."""
        if self.by_word:
            return self._encode_by_word(texts)
        return _encode_each(self.tokenizer, texts.fill_null("").to_pylist())

    def _forget(self) -> None:
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        vocabulary, codes, offsets = dictionary_encode_words(texts)
        parts = dictionary_encode_words(self._with_stops_apart(vocabulary))
        raw_words = parts.vocabulary
        lowercased = pc.if_else(
            pc.utf8_is_alpha(raw_words), pc.ascii_lower(raw_words), raw_words
        )
        encoded = lowercased.dictionary_encode()
        ids = self._look_up(encoded.dictionary).take(encoded.indices.take(parts.codes))
        return concatenate_lists(
            concatenate_lists(ids, parts.offsets).take(codes), offsets
        )

    def _with_stops_apart(self, words: pa.Array) -> pa.Array:
        """Split a trailing period or comma from alphabetic words to improve the cache hit rate.

        Some letters normalize to symbols that would merge with the punctuation, so each
        two-character suffix is checked to confirm that splitting does not change its ids.
        """
        stems = pc.utf8_slice_codeunits(words, 0, -1)
        last_chars = pc.utf8_slice_codeunits(words, -1)
        is_candidate = pc.and_(
            pc.is_in(last_chars, pa.array([".", ","])), pc.utf8_is_alpha(stems)
        )
        suffixes = pc.utf8_slice_codeunits(words, -2)
        candidate_suffixes = suffixes.filter(is_candidate).unique().to_pylist()
        joined_ids = _encode_each(self.tokenizer, candidate_suffixes)
        split_ids = _encode_each(
            self.tokenizer, list(map(" ".join, candidate_suffixes))
        )
        safe_suffixes = pa.array(
            [
                suffix
                for suffix, joined, split in zip(
                    candidate_suffixes, joined_ids, split_ids
                )
                if joined == split
            ],
            "string",
        )
        should_split = pc.and_(is_candidate, pc.is_in(suffixes, safe_suffixes))
        return pc.if_else(
            should_split, pc.binary_join_element_wise(stems, last_chars, " "), words
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct words, calling the tokenizer only on cache misses."""
        if len(self.known_words) > _WORD_CACHE_SIZE:
            self._forget()
        cache_indices = (
            pc.index_in(words, self.known_words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        alpha_masks = [
            check(words.take(misses)) for check in (pc.ascii_is_alpha, pc.utf8_is_alpha)
        ]
        misses = misses[
            np.lexsort([mask.to_numpy(zero_copy_only=False) for mask in alpha_masks])
        ]
        cache_indices[misses] = len(self.known_words) + np.arange(len(misses))
        new_words = words.take(misses)
        batches = to_list_array(
            new_words,
            np.append(np.arange(0, len(misses), _WORDS_PER_CALL), len(misses)),
        )
        new_ids = map(self._encode_words, pc.binary_join(batches, " ").to_pylist())
        self.known_ids = pa.concat_arrays([self.known_ids, *new_ids])
        self.known_words = pa.concat_arrays([self.known_words, new_words])
        return self.known_ids.take(cache_indices)

    def _encode_words(self, joined_words: str) -> pa.ListArray:
        """Return the token ids for each space-separated word.

        If all words are alphabetic, they are encoded in one call and split at end-of-word tokens.
        """
        if joined_words.replace(" ", "").isalpha():
            tokenizer = self.bare_model if joined_words.isascii() else self.tokenizer
            ids = _encode_each(tokenizer, [joined_words]).values.to_numpy()
            word_ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(word_ends) == joined_words.count(" ") + 1:
                return to_list_array(ids, np.append(0, word_ends))
        return _encode_each(self.tokenizer, joined_words.split(" "))


def _pack_token_ids(ids: pa.ListArray, end_id: int) -> pa.Array:
    list_offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), list_offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    byte_offsets = pa.array(
        (list_offsets + np.arange(len(list_offsets))) * ID_BYTES, pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def token_ids(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Tokenize the full text, append ``end_id`` and pack the ids as bytes.

    Null text is treated as empty. The tokenizer file's contents are sent to executors, so only the
    driver needs the file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer threading because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer_json)
        for texts in batches:
            chunks = iter_chunks(texts, _CHUNK_BYTES)
            yield pa.concat_arrays(
                [_pack_token_ids(encoder.encode(chunk), end_id) for chunk in chunks]
            )

    return arrow_udf(tokenize, "binary")(text.cast("string"))
