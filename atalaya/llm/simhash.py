"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

If two fingerprints differ in at most d bits, at least one of their m segments differs in at most
d // m bits. Each segment is therefore indexed in its own hash table. A fingerprint probes every
value within that radius of its segment, and the candidates are filtered by full Hamming distance.
"""

from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from atalaya.llm.columns import add_lookup_columns, array_literal, temp_column_name
from atalaya.llm.components import connected_components
from atalaya.operators.joins import USES, lookup_join, build_lookups
from atalaya.runtime import spread, stage, stage_result

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_KEYS = ("segment", "value")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() only recognize ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    A bit is set if it is set in the XXH64 hashes of more than half the word shingles, counting
    duplicates. Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text that is null or has no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts]
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def _hamming_ball(width: int, radius: int) -> Column:
    """Return an array of all ``width``-bit masks with at most ``radius`` bits set."""
    bit_sets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return array_literal((sum(1 << bit for bit in bits) for bits in bit_sets), "long")


def find_similar_fingerprints(
    distinct_df: DataFrame,
    max_distance: int = 3,
    segments: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Find ``neighbours`` within ``max_distance`` bits in a materialized table of fingerprints.

    ``distinct_df`` has one ``node`` per ``fingerprint``. Every matching pair is listed under at
    least one of its two nodes. Buckets with more than ``bucket_size`` entries are salted into
    sub-buckets of about that size, all of which are probed, so skew from near-duplicates does not
    inflate any task or list. Two segments give only a few entries per bucket, even with tens of
    billions of texts.
    """
    if not 2 <= segments <= 64:
        raise ValueError(f"A fingerprint cannot be cut into {segments} segments")
    fingerprint = col("fingerprint")
    value = col("value")
    bit_ranges = list(pairwise(64 * i // segments for i in range(segments + 1)))
    values = [
        shiftrightunsigned(fingerprint, a).bitwiseAND((1 << b - a) - 1)
        for a, b in bit_ranges
    ]
    probe_masks = array(
        *(_hamming_ball(b - a, max_distance // segments) for a, b in bit_ranges)
    )
    entries = distinct_df.select(
        "node", "fingerprint", posexplode(array(*values)).alias(*_BUCKET_KEYS)
    )

    bucket_counts = entries.groupBy(*_BUCKET_KEYS).agg(F.count("*").alias(USES))
    skewed_buckets = bucket_counts.filter(col(USES) > bucket_size)
    skewed_buckets = stage(
        skewed_buckets.withColumn("parts", ceil(col(USES) / bucket_size))
    )
    (skew_lookup,) = build_lookups([(skewed_buckets, _BUCKET_KEYS)])
    num_salts = coalesce("parts", lit(1))
    hash_table = (
        skew_lookup.join(entries, "left")
        .groupBy(*_BUCKET_KEYS, pmod(xxhash64(fingerprint), num_salts).alias("part"))
        .agg(collect_list(struct("node", "fingerprint")).alias("entries"))
    )

    # Probe in one direction only: the fingerprint with the higher segment value finds the other.
    probe_value = value.bitwiseXOR(col("mask"))
    exploded = spread(entries, "node").withColumn(
        "mask", explode(probe_masks[col("segment")])
    )
    probes = (
        exploded.filter(probe_value <= value)
        .withColumn("value", probe_value)
        .drop("mask")
    )
    all_salts = explode(sequence(lit(0).cast("long"), num_salts - 1))
    probes = skew_lookup.join(probes, "left").withColumn("part", all_salts)

    def is_similar(entry: Column) -> Column:
        return bit_count(entry["fingerprint"].bitwiseXOR(fingerprint)).between(
            1, max_distance
        )

    matches = probes.join(hash_table, [*_BUCKET_KEYS, "part"]).filter(
        exists("entries", is_similar)
    )
    return matches.select(
        "node", F.filter("entries", is_similar)["node"].alias("neighbours")
    )


def _find_components(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Find connected components, running the similarity search on distinct fingerprints only.

    Documents that share a fingerprint are linked to the lowest id among them.
    """
    non_null_df = hashed_df.filter(col("id").isNotNull())
    representatives = non_null_df.groupBy("fingerprint").agg(
        F.min("id").alias("node"), F.count("*").alias(USES)
    )
    distinct_df = stage(representatives)
    exact_matches = lookup_join(
        non_null_df, distinct_df.filter(col(USES) > 1), ["fingerprint"]
    )
    near_matches = find_similar_fingerprints(distinct_df, max_distance)
    return connected_components(
        near_matches.union(exact_matches.select("node", array("id")))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each group
    is a connected component, identified by its lowest id. Texts without words are all linked, and
    rows that share an id belong to the same group. Rows with a null id are never linked and get a
    null ``component_id``.
    """
    hashed_df = docs.select(col(doc_id).cast("long"), simhash(col(text), shingle_words))
    hashed_df = stage(hashed_df.toDF("id", "fingerprint"))
    components = stage_result(
        docs.sparkSession, lambda: _find_components(hashed_df, max_distance)
    )
    groups = add_lookup_columns(
        hashed_df,
        col("id"),
        components,
        lambda match: {"component_id": coalesce(match["component"], col("id"))},
    )
    return groups.withColumnRenamed("id", doc_id)


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep the lowest-id document of each group from ``find_near_duplicate_groups``, unchanged.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    id_col = col(doc_id)
    duplicate_id_name = temp_column_name(docs, "id")
    row_number_name = temp_column_name(docs, "place")

    def find_duplicate_ids() -> DataFrame:
        groups = find_near_duplicate_groups(
            docs, doc_id, text, shingle_words, max_distance
        )
        return groups.filter(id_col != col("component_id")).select(
            id_col.alias(duplicate_id_name)
        )

    duplicate_ids = stage_result(docs.sparkSession, find_duplicate_ids)
    # This order of operations avoids skew: each task shuffles only its first row per id, and rows
    # with a null id are not shuffled at all. The join needs no additional shuffle.
    id_window = Window.partitionBy(id_col).orderBy(text)
    ranked_df = docs.filter(id_col.isNotNull()).withColumn(
        row_number_name, row_number().over(id_window)
    )
    first_per_id_df = ranked_df.filter(col(row_number_name) == 1).drop(row_number_name)
    deduplicated_df = first_per_id_df.join(
        duplicate_ids, id_col == col(duplicate_id_name), "left_anti"
    )
    return deduplicated_df.union(docs.filter(id_col.isNull()))
