"""Distributed connected components for graphs too large for one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from atalaya.operators.joins import lookup_join
from atalaya.runtime import stage, stage_result

_EDGE_SCHEMA = "node long, component long"


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components connected by the given edges, labelling each with its lowest index."""
    while True:
        left, right = labels[left], labels[right]
        unmerged = left != right
        if not unmerged.any():
            return labels
        left = left[unmerged]
        right = right[unmerged]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels


def _build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest, linking each non-root node to its component's lowest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        union_components(
            np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
        )
    ]
    return pa.record_batch({"node": nodes, "component": roots}).filter(nodes != roots)


def _contract_adjacency_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].take(pc.list_parent_indices(batch["neighbours"]))
        yield _build_star_edges(
            nodes.to_numpy(), batch["neighbours"].flatten().to_numpy()
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        yield _build_star_edges(edges["node"].to_numpy(), edges["component"].to_numpy())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, component, 0, 1) AS (id, leaves, arrives)"
    )
    roles_df = endpoints_df.groupBy("id").agg(
        (F.sum("leaves") + F.max("arrives")).alias("roles")
    )
    return roles_df.filter(col("roles") > 1).count() == 0


def _jump_pointers(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its target's lowest parent, if the target has one."""
    parents_df = stage(
        edges_df.groupBy("node").min("component").toDF("component", "lowest")
    )
    joined_df = lookup_join(edges_df, parents_df, ["component"], "left")
    return joined_df.select("node", coalesce("lowest", "component").alias("component"))


def connected_components(
    adjacency_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the lowest node ID in it.

    ``adjacency_df`` has a ``node`` column and a ``neighbours`` array, all non-null longs. Edges are
    undirected, and a node may appear in any number of rows.

    The loop alternates the small-star and large-star steps of Kiveris et al. (2014), using a
    per-partition union-find as the small-star step. Each task emits at most one edge per node, so
    even a node with a third of all edges does not skew the next stage.
    """

    def run_until_converged() -> DataFrame:
        edges_df = stage(
            adjacency_df.select("node", "neighbours").mapInArrow(
                _contract_adjacency_lists, _EDGE_SCHEMA
            )
        )
        num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        while True:
            edges_df = stage(
                edges_df.repartition(num_partitions, "node").mapInArrow(
                    _contract_partition, _EDGE_SCHEMA
                )
            )
            if _is_star_forest(edges_df):
                return edges_df
            edges_df = _jump_pointers(edges_df)

    return stage_result(adjacency_df.sparkSession, run_until_converged)
