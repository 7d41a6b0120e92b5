"""Substring deduplication: remove passages found in earlier documents using sharded FM-indexes.

Querying every shard with every document would take quadratic time. The data is therefore sharded by
content, so that each passage is looked up in only one shard:

1. Assign each sliding window of words an anchor (minimizer): the minimum hash of its short word
   n-grams. Identical windows have identical anchors. Consecutive windows with the same anchor form
   a passage.
2. Count anchors across the corpus. A passage with a unique anchor cannot share a window with
   another passage, so it is skipped.
3. Route the remaining passages to shards by anchor. Each shard indexes its distinct passages and
   queries the index with all of them. The matching statistics give the intervals to remove.
4. Join the intervals back to their documents.

Hashes are used only for routing, so collisions affect performance but never the result.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from atalaya.llm.arrays import (
    EncodedWords,
    to_list_array,
    dictionary_encode_words,
    expand_ranges,
    get_row_indices_at,
    split_words,
)
from atalaya.llm.columns import unpack_row_struct
from atalaya.llm.fm_index import FMIndex

_ANCHOR_SCHEMA = "anchor long, block int, passages int"
_PASSAGE_SCHEMA = "route long, id long, text string, block int, start int, end int"
_INTERVAL_SCHEMA = "block int, start int, end int"
_OUTPUT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"

_WORD_AND_SPACE = re.compile(r"[^ \t-\r]+[ \t-\r]*")
_WHITE_SPACE = " \t\n\v\f\r"
# 2**64 divided by the golden ratio, the multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_ID = 2**63 - 1
_ROW_BYTES = 100


class _Passages(NamedTuple):
    """Word ranges within a block, each with the hash used as its shard key."""

    routes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def where(self, mask: np.ndarray) -> "_Passages":
        return _Passages(self.routes[mask], self.starts[mask], self.ends[mask])


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that word positions are consistent across stages."""
    return block.sort_by([("id", "ascending"), ("text", "ascending")])


def _hash_words(words: EncodedWords) -> np.ndarray:
    joined = pc.binary_join(
        to_list_array(words.vocabulary, np.array([0, len(words.vocabulary)])), " "
    )
    distinct_words = joined.cast(pa.binary())[0].as_py().split()
    return np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[words.codes]


def _sliding_window_columns(values: np.ndarray, size: int) -> list[np.ndarray]:
    """Return ``size`` arrays, where array i holds element i of every sliding window."""
    num_windows = max(len(values) - size + 1, 0)
    return [values[offset : offset + num_windows] for offset in range(size)]


def _hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    hashes = reduce(
        lambda acc, x: acc * _HASH_MULTIPLIER + x,
        _sliding_window_columns(word_hashes, size),
    )
    return hashes.view(np.int64)


def _build_passage_texts(words: EncodedWords, passages: _Passages) -> pa.Array:
    sizes = passages.ends - passages.starts
    passage_words = words.vocabulary.take(
        words.codes[expand_ranges(passages.starts, sizes)]
    )
    return pc.binary_join(
        to_list_array(passage_words, np.append(0, np.cumsum(sizes))), " "
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of True values, splitting runs at row boundaries."""
    before = np.append(False, mask)
    after = np.append(mask, False)
    is_boundary = before != after
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def _remove_intervals(block: pa.Table, intervals: pa.Table) -> pa.Table:
    """Remove the words in the intervals from a block's texts."""
    block = _sort_block(block)
    texts = block["text"].combine_chunks()
    offsets = split_words(texts)[1]
    remove_mask = _coverage_mask(
        intervals["start"].to_numpy(), intervals["end"].to_numpy(), offsets[-1]
    )
    starts, ends = _find_runs(remove_mask, offsets)
    row_indices = get_row_indices_at(offsets, starts)
    n_removed = np.bincount(row_indices, ends - starts, len(block)).astype(np.int64)

    def rebuild_text(row: int) -> str:
        keep_mask = (~remove_mask[offsets[row] : offsets[row + 1]]).tolist()
        words = _WORD_AND_SPACE.findall(texts[row].as_py())
        return "".join(compress(words, keep_mask)).rstrip(_WHITE_SPACE)

    rebuilt_texts = pa.array(map(rebuild_text, np.flatnonzero(n_removed)), texts.type)
    bounds = [starts - offsets[row_indices], ends - offsets[row_indices]]
    removed = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.table(
        {
            "text": pc.replace_with_mask(texts, pa.array(n_removed > 0), rebuilt_texts),
            "n_words": np.diff(offsets),
            "n_removed": n_removed,
            "removed": to_list_array(removed, np.searchsorted(starts, offsets)),
            "row": block["row"],
        }
    )


@dataclass(frozen=True)
class _PassageDedupStages:
    """Executor-side stages of passage deduplication, defined in execution order."""

    min_words: int
    anchor_words: int

    def _passages(self, word_hashes: np.ndarray, offsets: np.ndarray) -> _Passages:
        ngrams_per_window = self.min_words - self.anchor_words + 1
        ngram_hashes = _hash_ngrams(word_hashes, self.anchor_words)
        min_hashes = reduce(
            np.minimum, _sliding_window_columns(ngram_hashes, ngrams_per_window)
        )
        window_starts = expand_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.min_words + 1, 0)
        )
        anchors = min_hashes[window_starts]
        is_run_start = np.diff(window_starts, prepend=-2) != 1
        is_run_start[1:] |= anchors[1:] != anchors[:-1]
        # Cap passage length. Only repetitive text keeps an anchor beyond ngrams_per_window windows.
        indices = np.arange(len(window_starts))
        first_indices = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * is_run_start))
            % ngrams_per_window
            == 0
        )
        window_counts = np.diff(first_indices, append=len(window_starts))
        starts = window_starts[first_indices]
        return _Passages(
            anchors[first_indices], starts, starts + window_counts + self.min_words - 1
        )

    def count_anchors(self, block: pa.Table) -> pa.Table:
        """Count the passages for each distinct anchor in a block."""
        words = dictionary_encode_words(block["text"].combine_chunks())
        shard_keys = self._passages(_hash_words(words), words.offsets).routes
        anchors, counts = np.unique(shard_keys, return_counts=True)
        block_ids = pa.repeat(block["block"][0], len(anchors))
        return pa.table(
            {"anchor": anchors, "block": block_ids, "passages": counts.astype(np.int32)}
        )

    def route_passages(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return a block's passages that have shared anchors, along with their shard keys.

        Passages with a skewed anchor would overload one shard, so they are split into windows, each
        routed by its own hash. Only the first document in the block containing such a window needs
        an index lookup. In later documents the window is a known duplicate and is emitted as an
        interval with null text.
        """
        block = _sort_block(block)
        words = dictionary_encode_words(block["text"].combine_chunks())
        ids = block["id"].to_numpy()
        hashes = _hash_words(words)
        passages = self._passages(hashes, words.offsets)
        anchors = shared_anchors["anchor"].to_numpy()
        is_skewed = shared_anchors["crowded"].to_numpy()

        def to_table(selected: _Passages, texts: pa.Array) -> pa.Table:
            return pa.table(
                {
                    "route": selected.routes,
                    "id": ids[get_row_indices_at(words.offsets, selected.starts)],
                    "text": texts,
                    "block": pa.repeat(block["block"][0], len(texts)),
                    "start": selected.starts.astype(np.int32),
                    "end": selected.ends.astype(np.int32),
                }
            )

        unskewed = passages.where(np.isin(passages.routes, anchors[~is_skewed]))
        skewed = passages.where(np.isin(passages.routes, anchors[is_skewed]))
        starts = expand_ranges(
            skewed.starts, skewed.ends - skewed.starts - self.min_words + 1
        )
        shard_keys = _hash_ngrams(hashes, self.min_words)[starts]
        windows = _Passages(shard_keys, starts, starts + self.min_words)
        texts = _build_passage_texts(words, windows)
        window_doc_ids = ids[get_row_indices_at(words.offsets, starts)]
        needs_lookup = (
            window_doc_ids == window_doc_ids[pc.index_in(texts, texts).to_numpy()]
        )
        duplicate_mask = _coverage_mask(
            starts[~needs_lookup], windows.ends[~needs_lookup], len(hashes)
        )
        duplicate_starts, duplicate_ends = _find_runs(duplicate_mask, words.offsets)
        synthetic_keys = duplicate_starts + (block["block"][0].as_py() << 32)
        known_duplicates = _Passages(synthetic_keys, duplicate_starts, duplicate_ends)
        return pa.concat_tables(
            [
                to_table(unskewed, _build_passage_texts(words, unskewed)),
                to_table(windows.where(needs_lookup), texts.filter(needs_lookup)),
                to_table(known_duplicates, pa.nulls(len(synthetic_keys), texts.type)),
            ]
        )

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate intervals from passages sorted by route and id. Each batch is one shard.

        A route can span batches, so the distinct passages of a batch's last route are carried over
        and also indexed with the next batch.
        """
        carryover = []
        for batch in batches:
            yield batch.filter(batch["text"].is_null()).select(
                ["block", "start", "end"]
            )
            queries = batch.filter(batch["text"].is_valid())
            if not len(queries):
                continue
            candidates = pa.Table.from_batches(
                [*carryover, queries.select(["route", "text", "id"])]
            )
            grouped = candidates.group_by(["route", "text"], use_threads=False)
            first_occurrences = grouped.aggregate([("id", "min")])
            shard = first_occurrences.rename_columns(candidates.column_names).cast(
                candidates.schema
            )
            index = FMIndex(shard["text"].combine_chunks(), shard["id"].to_numpy())
            row_indices, starts, ends = index.repeated_intervals(
                queries["text"], queries["id"].to_numpy(), self.min_words
            )
            passage_starts = queries["start"].to_numpy()[row_indices]
            starts, ends = (
                (passage_starts + bound).astype(np.int32) for bound in (starts, ends)
            )
            block_ids = queries["block"].take(row_indices)
            yield pa.record_batch({"block": block_ids, "start": starts, "end": ends})
            carryover = shard.filter(
                pc.equal(shard["route"], queries["route"][-1])
            ).to_batches()


def remove_repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = 13,
    anchor_words: int = 5,
    block_bytes: int = 4 << 20,
    crowd: int = 10_000,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly as they appear in the input. Remaining
    words keep their trailing whitespace, and a text with no removals is unchanged. Adds
    ``n_words``, ``n_removed`` and ``removed``, a list of zero-based, end-exclusive word intervals.

    No rows are dropped. A null text has no words and stays null. Rows that share an id are not
    deduplicated against each other, and null ids sort last.

    The remaining parameters affect only performance. Documents are processed in blocks of about
    ``block_bytes``. A larger ``anchor_words`` gives fewer chance matches but shorter passages. An
    anchor with more than ``crowd`` passages is treated as skewed and distributed across all shards.
    """
    if not 1 <= anchor_words < min_words:
        raise ValueError(
            "An anchor must have at least one word, and fewer than a window"
        )
    stages = _PassageDedupStages(min_words, anchor_words)
    text_col = col(text).cast("string")
    total_bytes = docs.agg(
        F.sum(coalesce(octet_length(text_col), lit(0)) + _ROW_BYTES)
    ).first()[0]
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), parallelism)
    # All three passes read this same DataFrame so that Spark can reuse a single shuffle.
    keyed_df = docs.select(
        pmod(xxhash64(doc_id, text_col), lit(num_blocks)).cast("int").alias("block"),
        coalesce(col(doc_id).cast("long"), lit(_MAX_ID)).alias("id"),
        text_col.alias("text"),
        struct("*").dropFields(text).alias("row"),
    )
    blocks = keyed_df.groupBy("block")

    anchors = blocks.applyInArrow(
        lambda block: stages.count_anchors(block), _ANCHOR_SCHEMA
    )
    anchor_totals = anchors.withColumn(
        "total", F.sum("passages").over(Window.partitionBy("anchor"))
    )
    shared_anchors = anchor_totals.filter(col("total") > 1).select(
        "block", "anchor", (col("total") > crowd).alias("crowded")
    )
    passages = blocks.cogroup(shared_anchors.groupBy("block")).applyInArrow(
        lambda block, block_anchors: stages.route_passages(block, block_anchors),
        _PASSAGE_SCHEMA,
    )
    sharded_df = passages.repartition("route").sortWithinPartitions("route", "id")
    intervals = sharded_df.mapInArrow(
        lambda batches: stages.search_shards(batches), _INTERVAL_SCHEMA
    )
    schema = StructType.fromDDL(_OUTPUT_SCHEMA).add(keyed_df.schema["row"])
    deduplicated_df = blocks.cogroup(intervals.groupBy("block")).applyInArrow(
        _remove_intervals, schema
    )

    stats_columns = {name: col(name) for name in ("n_words", "n_removed", "removed")}
    return unpack_row_struct(
        deduplicated_df, docs.columns, {text: col("text")} | stats_columns
    )
