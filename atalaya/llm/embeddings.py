"""Exact near-duplicate vector search using tiled int8 matrix products and error bounds.

A unit vector u is represented as scale * codes + e, with the norm of e as its quantisation error.
By the Cauchy-Schwarz inequality, the cosine similarity of two vectors differs from their quantised
dot product by at most error_u + error_v + error_u * error_v. Only pairs that this bound can
neither accept nor reject are recomputed in double precision.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    unhex,
    xxhash64,
)

from atalaya.llm.columns import add_lookup_columns
from atalaya.llm.components import connected_components, union_components
from atalaya.operators.joins import USES, lookup_join
from atalaya.runtime import stage, stage_result

_BLOCK_SIZE = 1024
_VALUES_PER_BATCH = 1 << 20
# Up to this many dimensions, single-precision BLAS computes int8 dot products without rounding.
_MAX_EXACT_DIMENSIONS = 2**24 // 127**2
# Exceeds the total rounding error from scaling and comparing the dot products.
_TOLERANCE = 1e-5


class QuantisedVectors(NamedTuple):
    """Vectors and their norms, plus the int8 codes, scales and errors of their unit vectors."""

    vectors: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


class CandidatePairs(NamedTuple):
    """Index pairs into two blocks. ``certain`` flags those guaranteed to meet the threshold."""

    rows: np.ndarray
    columns: np.ndarray
    certain: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise the rows of a matrix to int8. Every row must be finite and non-zero."""
    # Scaling by a power of two preserves cosine similarity and keeps the squares within range.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return QuantisedVectors(vectors, norms, codes, scales, errors)


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> CandidatePairs:
    """Use the int8 codes to find pairs whose cosine similarity may meet the threshold."""
    dtype = np.float32 if left.codes.shape[1] <= _MAX_EXACT_DIMENSIONS else np.float64
    products = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    products *= right.scales.astype(dtype)

    def compute_error_bound(
        left_errors: np.ndarray, right_errors: np.ndarray
    ) -> np.ndarray:
        return left_errors + right_errors + left_errors * right_errors + _TOLERANCE

    # Using the right block's maximum error gives one cutoff per row, which is a cheap prefilter.
    cutoffs = (
        (threshold - compute_error_bound(left.errors, right.errors.max())) / left.scales
    ).astype(dtype)
    rows, columns = np.divmod(
        np.flatnonzero(products >= cutoffs[:, None]), products.shape[1]
    )
    margins = products[rows, columns] * left.scales[rows] - threshold
    error_bounds = compute_error_bound(left.errors[rows], right.errors[columns])
    is_candidate = margins >= -error_bounds
    return CandidatePairs(
        rows[is_candidate],
        columns[is_candidate],
        (margins >= error_bounds)[is_candidate],
    )


def _cosine_similarities(
    left: QuantisedVectors,
    right: QuantisedVectors,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    dots = np.empty(len(rows))
    batch_size = max(1, _VALUES_PER_BATCH // left.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = np.einsum(
            "ij,ij->i", left.vectors[rows[batch]], right.vectors[columns[batch]]
        )
    return dots / (left.lengths[rows] * right.lengths[columns])


def _iter_quantised_blocks(
    vectors: pa.ChunkedArray, start: int, end: int
) -> Iterator[tuple[int, QuantisedVectors]]:
    for offset in range(start, end, _BLOCK_SIZE):
        block = vectors[offset : min(offset + _BLOCK_SIZE, end)]
        yield offset, quantise(
            pc.list_flatten(block).to_numpy().reshape(len(block), -1)
        )


def _compare_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Compare distinct vectors across two tiles, or within a single tile.

    Returns one row per linked vector, regardless of the number of matching pairs. Each row has the
    vector's link count (including duplicates) and component representative within this tile pair.
    """
    tile_pair = tile_pair.sort_by([("visiting", "ascending"), ("node", "ascending")])
    nodes = tile_pair["node"].to_numpy()
    copy_counts = tile_pair["copies"].to_numpy()
    left_size = len(tile_pair) - pc.sum(tile_pair["visiting"]).as_py()
    left_blocks = list(_iter_quantised_blocks(tile_pair["vector"], 0, left_size))
    is_same_tile = tile_pair["low"][0] == tile_pair["high"][0]
    right_blocks = (
        left_blocks
        if is_same_tile
        else _iter_quantised_blocks(tile_pair["vector"], left_size, len(tile_pair))
    )
    link_counts = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for right_start, right in right_blocks:
        for left_start, left in left_blocks:
            if left_start > right_start:
                break
            rows, columns, is_certain = find_candidate_pairs(left, right, threshold)
            left_indices = rows + left_start
            right_indices = columns + right_start
            is_linked = left_indices < right_indices
            needs_check = is_linked & ~is_certain
            is_linked[needs_check] = (
                _cosine_similarities(
                    left, right, rows[needs_check], columns[needs_check]
                )
                >= threshold
            )
            left_indices = left_indices[is_linked]
            right_indices = right_indices[is_linked]
            np.add.at(link_counts, left_indices, copy_counts[right_indices])
            np.add.at(link_counts, right_indices, copy_counts[left_indices])
            labels = union_components(labels, left_indices, right_indices)
    result = {
        "digest": tile_pair["digest"],
        "node": nodes,
        "links": link_counts,
        "reaches": nodes[labels],
    }
    return pa.table(result).filter(link_counts > 0)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _search_tile_pairs(
    distinct_df: DataFrame, num_tiles: int, threshold: float
) -> DataFrame:
    """Hash-partition the distinct vectors into tiles and compare each tile pair in a task."""
    tile_id = pmod(xxhash64("digest"), lit(num_tiles))
    other_tile_id = col("other")
    all_tile_ids = explode(sequence(lit(0), lit(num_tiles - 1)))
    replicated_df = distinct_df.withColumn("other", all_tile_ids).select(
        size("vector").alias("dimensions"),
        least(tile_id, other_tile_id).alias("low"),
        greatest(tile_id, other_tile_id).alias("high"),
        (tile_id > other_tile_id).alias("visiting"),
        *("digest", "node", "copies", "vector"),
    )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, threshold)

    keys = "dimensions", "low", "high"
    tile_pairs = replicated_df.repartition(
        num_tiles * (num_tiles + 1) // 2, *keys
    ).groupBy(*keys)
    return tile_pairs.applyInArrow(
        compare_tile_pair, "digest binary, node long, links long, reaches long"
    )


def _find_links_and_components(
    vectors_df: DataFrame, threshold: float, tile_values: int
) -> DataFrame:
    """Search the deduplicated vectors, then propagate the results to their exact duplicates."""
    valid_df = vectors_df.filter(
        col("id").isNotNull() & _is_valid_vector(col("vector"))
    )
    hashed_df = valid_df.withColumn(
        "digest", unhex(sha2(col("vector").cast("string"), 256))
    )
    digest_ids_df = stage(
        hashed_df.select("digest", "id", size("vector").alias("size")).distinct()
    )
    groups_df = digest_ids_df.groupBy("digest").agg(
        F.min("id").alias("node"),
        count("*").alias("copies"),
        F.max("size").alias("size"),
    )
    num_values = groups_df.agg(F.sum("size")).first()[0] or 0
    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(math.ceil(num_values / tile_values), math.isqrt(4 * parallelism))
    distinct_df = hashed_df.select("digest", "vector").dropDuplicates(["digest"])
    matches_df = stage(
        _search_tile_pairs(
            distinct_df.join(groups_df.hint("merge"), "digest"), num_tiles, threshold
        )
    )

    external_links_df = matches_df.groupBy("digest").agg(
        F.sum("links").alias("outside")
    )
    link_count = coalesce("outside", lit(0)) + col("copies") - 1
    totals_df = groups_df.join(
        external_links_df.hint("merge"), "digest", "left"
    ).select("digest", "node", col("copies").alias(USES), link_count.alias("links"))
    members_df = lookup_join(
        digest_ids_df, stage(totals_df.filter(col("links") > 0)), ["digest"]
    )
    adjacency_df = matches_df.select("node", array("reaches").alias("neighbours"))
    components_df = connected_components(
        adjacency_df.union(members_df.select("node", array("id")))
    )
    link_counts_df = members_df.groupBy(col("id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    return link_counts_df.join(components_df, "node", "left")


def mark_near_duplicates(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    tile_values: int = 4_000_000,
) -> DataFrame:
    """Mark near duplicates by linking exactly the pairs with cosine similarity >= ``threshold``.

    Adds ``n_links``, ``component_id`` (the lowest ID in the connected component) and ``kept``
    (whether the row represents its component). A row has no links if its ID is null, or if its
    vector is null, zero, or has a null or non-finite element. Vectors of different dimensions are
    never linked. Duplicate rows count once, and links are combined across rows with the same ID.

    Identical vectors are deduplicated first, so exact duplicates add no search cost. Distinct
    vectors are hashed into tiles of about ``tile_values`` elements, and each task compares two
    tiles, so large near-duplicate clusters do not cause skew. Pairs are never shuffled. The search
    is exhaustive, so its cost is quadratic in the number of distinct vectors.
    """
    if threshold > 1:
        raise ValueError(f"No cosine reaches {threshold}")
    row_id = col(id_col).cast("long")
    vectors_df = df.select(row_id, vector_col).toDF("id", "vector")
    linked_df = stage_result(
        df.sparkSession,
        lambda: _find_links_and_components(vectors_df, threshold, tile_values),
    )

    def build_outputs(match: Column) -> dict[str, Column]:
        return {
            "n_links": coalesce(match["links"], lit(0)),
            "component_id": coalesce(match["component"], row_id),
            "kept": match["component"].isNull(),
        }

    return add_lookup_columns(df, row_id, linked_df, build_outputs)
