"""Standardize profiles as points, deduplicate them into weighted sites and bin them on a grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from atalaya.operators.joins import attach_summary
from atalaya.operators.olap import totals_by
from atalaya.operators.tallies import Tallies
from atalaya.runtime import checkpoint, spread

PROFILE_AXES = ("anio_z", "total_z")


def _mean_and_deviation(column: str) -> Column:
    """Compute the mean and sample standard deviation of a column.

    Exact decimal sums make the result bit-for-bit identical regardless of partitioning.
    """
    value = col(column).cast("decimal(19,0)")
    n = count(value)
    total = F.sum(value)
    sum_squares = F.sum(value * value)
    variance = try_divide(
        (n * sum_squares - total * total).cast("double"), n * (n - 1.0)
    )
    mean = try_divide(total.cast("double"), n)
    return struct(mean.alias("mean"), sqrt(variance).alias("deviation"))


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a z-score, ``<column>_z``, for each of the given integer columns.

    Scores use the sample standard deviation, and are 0 for columns with no variance.
    """
    moments = df.agg(*(_mean_and_deviation(name).alias(f"_{name}") for name in columns))
    z_scores = []
    for name in columns:
        z_score = try_divide(col(name) - col(f"_{name}.mean"), f"_{name}.deviation")
        z_scores.append(coalesce(z_score, lit(0.0)).alias(f"{name}_z"))
    return attach_summary(df, moments).select(*df.columns, *z_scores)


def year_profiles(incidents: DataFrame | Tallies, location_col: str) -> DataFrame:
    """Return one point per location and year, with its case total and ``PROFILE_AXES`` coordinates.

    The result is checkpointed because later steps join on the exact floating-point coordinates.
    """
    totals = checkpoint(totals_by(incidents, location_col, "anio"))
    return checkpoint(standardize(totals, ["anio", "total"]))


def count_distinct_sites(
    points: DataFrame, axes: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct coordinates (sites), with their point count in ``weight``."""
    sites = points.groupBy(*keys, *axes).agg(count("*").alias("weight"))
    return checkpoint(spread(sites, *axes).sortWithinPartitions(*axes))


def _aggregate_grid_cells(
    sites: DataFrame,
    axes: Sequence[str],
    keys: Sequence[str],
    origin: Sequence[float],
    width: float,
) -> DataFrame:
    weight = col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    coords = [col(axis) for axis in axes]
    cell_index = [floor((x - low) / width) for x, low in zip(coords, origin)]
    variance = sum(
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x) for x in coords
    )
    cells = sites.groupBy(*keys, array(*cell_index).alias("_cell")).agg(
        *(weighted_mean(x).alias(axis) for axis, x in zip(axes, coords)),
        F.sum(weight).alias("weight"),
        when((count("*") > 1) & (variance > 0), variance)
        .otherwise(0.0)
        .alias("spread"),
    )
    return checkpoint(cells.drop("_cell"))


def summarize_sites(
    sites: DataFrame, axes: Sequence[str], max_cells: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Summarize the sites as at most ``max_cells`` weighted centroids (or one per group).

    If the sites already fit the limit, all are kept. Otherwise they are aggregated on a grid, which
    is refined as long as the limit would hold even if every new cell were occupied. ``spread`` is
    the mean squared distance of a cell's points from their centroid.
    """
    bounds = [array(*map(agg_func, axes)) for agg_func in (F.min, F.max)]
    site_count, min_coords, max_coords = sites.agg(count("*"), *bounds).first()
    if site_count <= max_cells:
        return sites.withColumn("spread", lit(0.0))
    cell_width = (
        1.001 * max(high - low for low, high in zip(min_coords, max_coords)) or 1.0
    )
    while True:
        cells = _aggregate_grid_cells(sites, axes, keys, min_coords, cell_width)
        divisions = int((max_cells / cells.count()) ** (1 / len(axes)))
        if divisions < 2:
            return cells
        cell_width /= divisions
