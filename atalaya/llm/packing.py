"""Pack tokenized documents into fixed-size training sequences with little padding.

``tokenize_into_pieces`` tokenizes and splits documents, ``assign_pieces_to_sequences`` assigns each
piece a sequence and offset, and ``assemble_sequences`` concatenates the pieces. Only the histogram
of piece lengths is collected to the driver, where ``packing_plan`` computes the layouts.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from atalaya.llm.columns import array_literal
from atalaya.llm.packing_plan import SequenceLayout, plan_sequences
from atalaya.llm.tokens import ID_BYTES, token_ids
from atalaya.runtime import get_shuffle_partitions, stage

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "sequence",
    "offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split documents longer than ``window``.

    Each piece has a ``doc_id``, its ``start`` token offset in the document, its ``length`` in
    tokens, the document's total ``doc_tokens``, and ``token_ids`` encoded as little-endian unsigned
    32-bit integers. A null or empty text produces one piece containing only ``eos_id``. Duplicate
    rows and rows with null ids are kept. Other columns are dropped.
    """
    encoded = docs.select(doc_id, token_ids(col(text), tokenizer_path, eos_id))
    doc_tokens = (octet_length("ids") / ID_BYTES).cast("long")
    start = col("start")
    starts = explode(sequence(lit(0).cast("long"), doc_tokens - 1, lit(window)))
    exploded = encoded.toDF("doc_id", "ids").withColumn("start", starts)
    return exploded.select(
        "doc_id",
        "start",
        least(doc_tokens - start, lit(window)).alias("length"),
        doc_tokens.alias("doc_tokens"),
        substring("ids", start * ID_BYTES + 1, window * ID_BYTES).alias("token_ids"),
    )


def _build_slot_table(layouts: Sequence[SequenceLayout]) -> pa.Table:
    """Map piece rank ranges to sequence positions, with one row per layout and piece length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pieces, repeats in layouts:
        offset = 0
        for length, count in pieces.items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * repeats,
            )
            slot = length, first_rank, next_rank[length], count, sequence_id, offset
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            offset += length * count
        sequence_id += repeats
    return pa.Table.from_pylist(
        slots, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], window: int
) -> DataFrame:
    """Assign zero-based ranks within each piece length, deterministically across task retries.

    Frequent lengths are salted into multiple buckets to avoid skew. Each bucket is ranked
    independently, then offset by the cumulative size of the preceding buckets. The total bucket
    count is at most the number of distinct lengths plus four per shuffle partition.
    """
    bucket_size = (
        sum(histogram.values()) / (4 * get_shuffle_partitions(pieces.sparkSession)) + 1
    )
    buckets_per_length = [
        math.ceil(histogram.get(length, 0) / bucket_size)
        for length in range(window + 1)
    ]
    n_buckets = get(
        array_literal(buckets_per_length, "long"), col("length").cast("int")
    )
    salted = pieces.withColumn("lot", pmod("hash", n_buckets))
    bucket_counts = salted.groupBy("length", "lot").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    offsets = bucket_counts.select("length", "lot", rank_offset.alias("before"))
    local_rank = (
        row_number().over(Window.partitionBy("length", "lot").orderBy("hash")) - 1
    )
    ranked = salted.withColumn("within", local_rank).join(
        broadcast(offsets), ["length", "lot"]
    )
    return ranked.select(
        "piece", "length", (col("before") + col("within")).alias("rank")
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int = 2048, depth: int = 3
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both zero-based and contiguous.

    Every row must have a ``length`` from 1 to ``window``, or a ``ValueError`` is raised. Other
    columns are preserved. Pieces of equal length are assigned by a hash of their columns, so the
    result does not depend on input partitioning.
    """
    spark = pieces.sparkSession
    added_cols = ("sequence_id", "offset")
    hashed = pieces.select(struct("*"), col("length").cast("long"), xxhash64("*"))
    hashed = stage(hashed.toDF("piece", "length", "hash"))
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(hashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}")
    slots = spark.createDataFrame(
        _build_slot_table(plan_sequences(histogram, window, depth))
    )

    rank = col("rank")
    per_sequence = col("per_sequence")
    candidates = _rank_within_length(hashed, histogram, window).join(
        broadcast(slots), "length"
    )
    assigned = candidates.filter((rank >= col("first_rank")) & (rank < col("end_rank")))
    rank_in_slot = rank - col("first_rank")
    return assigned.select(
        *(
            col("piece")[name].alias(name)
            for name in pieces.columns
            if name.lower() not in added_cols
        ),
        (col("sequence") + floor(rank_in_slot / per_sequence)).alias("sequence_id"),
        (col("offset") + rank_in_slot % per_sequence * col("length")).alias("offset"),
    )


def assemble_sequences(
    assigned: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, packed ``token_ids`` and ordered ``pieces``.

    Sequences are padded to ``window`` unless their token count is a power of two, since those can
    be batched with others of the same length without padding.
    """
    piece = struct("offset", "doc_id", "start", "length", "token_ids")
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, (padded_length * ID_BYTES).cast("int"), padding).alias("token_ids"),
        transform("pieces", lambda x: x.dropFields("token_ids")).alias("pieces"),
    )
