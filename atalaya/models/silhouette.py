"""Silhouette scores (Rousseeuw, 1987) with Euclidean distance, and cluster summary statistics.

A point's silhouette is ``(b - a) / max(a, b)``, where a is its mean distance to the rest of its
group and b is the smallest mean distance to another group. It is 0 if either is undefined. MLlib's
evaluator returns only an overall mean, and only for squared distances.

Point pairs are never materialized as rows. Points are deduplicated into weighted sites and hashed
into blocks, and each pair of blocks (a tile) is reduced to one distance sum per site and group.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from atalaya.models.geometry import squared_distances
from atalaya.models.points import count_distinct_sites, summarize_sites
from atalaya.operators.joins import lookup_join
from atalaya.runtime import checkpoint

BLOCK_SITES = 2048

_FIRST_GRID_CELLS = 4096


def _group_into_tiles(
    sites: DataFrame, targets: DataFrame, axes: Sequence[str], by: Sequence[str]
) -> GroupedData:
    """Group sites and targets so that each site-target pair falls in exactly one tile."""

    def count_groups_and_blocks(df: DataFrame) -> tuple[int, int]:
        n_groups, max_size = (
            df.groupBy(*by).count().agg(count("*"), F.max("count")).first()
        )
        return n_groups or 1, math.ceil((max_size or 1) / BLOCK_SITES)

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, copy_col: str, n_copies: int
    ):
        copy_ids = explode(sequence(lit(0), lit(n_copies - 1)))
        with_block = df.withColumn(block_col, pmod(F.hash(*axes), lit(n_blocks)))
        return with_block.withColumn(copy_col, copy_ids)

    (n_groups, n_rows), (_, n_cols) = count_groups_and_blocks(
        sites
    ), count_groups_and_blocks(targets)
    tiled_sites = assign_tiles(sites, "_row", n_rows, "_column", n_cols)
    tiled_targets = assign_tiles(targets, "_column", n_cols, "_row", n_rows)
    tile_keys = [*by, "_row", "_column"]
    # Tiles are small but compute-heavy, so don't let Spark size the partitions by bytes.
    n_tasks = min(
        n_groups * n_rows * n_cols,
        4 * sites.sparkSession.sparkContext.defaultParallelism,
    )
    combined = tiled_sites.unionByName(tiled_targets, allowMissingColumns=True)
    return combined.repartitionByRange(n_tasks, *tile_keys).groupBy(*tile_keys)


def _distance_sums(
    sites: DataFrame, targets: DataFrame, axes: list[str], group: str, by: Sequence[str]
) -> DataFrame:
    """Compute the ``members`` count and bounds on the distance sum per site and target group.

    Each target is the centroid of ``weight`` points. Their mean distance from any site is at least
    the site's distance d to the target, and at most ``sqrt(d ** 2 + spread)``.
    """
    site_cols = [*by, group, *axes, "weight"]

    def reduce_tile(tile: pd.DataFrame) -> pd.DataFrame:
        is_site = tile["spread"].isna()
        site_pdf = tile.loc[is_site, site_cols]
        sums = []
        for label, cells in tile[~is_site].groupby(group):
            sq_dist = squared_distances(
                site_pdf[axes].to_numpy(float), cells[axes].to_numpy(float)
            )
            weights = cells["weight"].to_numpy(float)
            spread = cells["spread"].to_numpy()
            lower = np.sqrt(sq_dist) @ weights
            upper = np.sqrt(sq_dist + spread) @ weights if spread.any() else lower
            sums.append(
                site_pdf.assign(
                    other=label, members=weights.sum(), least=lower, most=upper
                )
            )
        return pd.concat(sums) if sums else pd.DataFrame()

    measures = ["members", "least", "most"]
    schema = StructType([sites.schema[name] for name in site_cols])
    schema.add("other", sites.schema[group].dataType)
    for name in measures:
        schema.add(name, "double")
    partial = _group_into_tiles(sites, targets, axes, by).applyInPandas(
        reduce_tile, schema
    )
    return partial.groupBy(*site_cols, "other").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _silhouette_bounds(
    sites: DataFrame,
    targets: DataFrame,
    axes: Sequence[str],
    group: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each site's silhouette bounds, ``lowest`` and ``highest``, against the targets."""
    is_same_group = col(group) == col("other")

    def silhouette(intra_sum_col: str, inter_sum_col: str) -> Column:
        a = F.min(when(is_same_group, try_divide(intra_sum_col, col("members") - 1)))
        b = F.min(when(~is_same_group, col(inter_sum_col) / col("members")))
        return coalesce(try_divide(b - a, greatest(a, b)), lit(0.0))

    sums = _distance_sums(sites, targets, list(axes), group, by)
    return sums.groupBy(*by, group, *axes, "weight").agg(
        silhouette("most", "least").alias("lowest"),
        silhouette("least", "most").alias("highest"),
    )


def add_silhouettes(
    points: DataFrame, axes: Sequence[str], group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each point's exact ``silhouette``. The ``by`` columns identify independent clusterings.

    The cost is quadratic in the number of distinct coordinates; see ``estimate_silhouettes``.
    """
    sites = count_distinct_sites(points, axes, [*by, group])
    exact = _silhouette_bounds(
        sites, sites.withColumn("spread", lit(0.0)), axes, group, by
    )
    join_keys = [*by, group, *axes]
    scores = checkpoint(exact.select(*join_keys, col("lowest").alias("silhouette")))
    return lookup_join(points, scores, join_keys)


def estimate_silhouettes(
    points: DataFrame, axes: Sequence[str], group: str, tolerance: float = 0.01
) -> DataFrame:
    """Return ``points`` and ``mean_silhouette`` per group, with error at most ``tolerance``.

    Every point is scored against a grid summary of the groups, so the cost is linear in the number
    of points. The grid is refined until the error bound of every mean is within the tolerance.
    """
    sites = count_distinct_sites(points, axes, [group])
    weight = col("weight")
    lower = col("lowest")
    upper = col("highest")
    max_cells = _FIRST_GRID_CELLS
    while True:
        bounds = _silhouette_bounds(
            sites, summarize_sites(sites, axes, max_cells, [group]), axes, group
        )
        means = checkpoint(
            bounds.groupBy(group).agg(
                F.sum(weight).alias("points"),
                (F.sum(weight * (upper + lower) / 2) / F.sum(weight)).alias(
                    "mean_silhouette"
                ),
                (F.sum(weight * (upper - lower) / 2) / F.sum(weight)).alias("doubt"),
            )
        )
        if means.filter(col("doubt") > tolerance).isEmpty():
            return means.drop("doubt")
        max_cells *= 4


def score_cluster_counts(scored_points: DataFrame) -> DataFrame:
    """Compute the cost and mean silhouette for each ``k``, and flag the best by silhouette."""
    scores = scored_points.groupBy("k").agg(
        count("*").alias("points"),
        F.sum(col("distance") ** 2).alias("cost"),
        avg("silhouette").alias("mean_silhouette"),
    )
    rank = row_number().over(Window.orderBy(desc("mean_silhouette"), "k"))
    return scores.withColumn("best", rank == 1)


def compute_box_plot_stats(
    points: DataFrame, group: str, measures: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics per group and measure. Quartiles are linearly interpolated."""
    values = points.select(group, *(col(name).cast("double") for name in measures))
    quartiles = percentile("value", [0.25, 0.5, 0.75])
    return (
        values.unpivot(group, list(measures), "measure", "value")
        .groupBy(group, "measure")
        .agg(
            count("*").alias("points"),
            F.min("value").alias("minimum"),
            *(
                quartiles[i].alias(name)
                for i, name in enumerate(["q1", "median", "q3"])
            ),
            F.max("value").alias("maximum"),
            avg("value").alias("mean"),
        )
    )
