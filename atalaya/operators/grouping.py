"""General aggregations: grouping sets, dense crosstabs, quantiles and bands."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    try_element_at,
    when,
)

from atalaya.functions.measures import band
from atalaya.operators.joins import attach_summary
from atalaya.runtime import checkpoint

# Percentiles that separate the low, medium and high volume bands.
BAND_PERCENTS = (33, 66)


def group_by_each(
    df: DataFrame, groupings: Mapping[str, Sequence[str]], *measures: Column
) -> dict[str, DataFrame]:
    """Aggregate by each named grouping set in one scan. Without measures, return distinct keys."""
    columns = list(dict.fromkeys(name for keys in groupings.values() for name in keys))

    def grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    distinct_sets = {grouping_id(keys): list(keys) for keys in groupings.values()}
    grouped = df.groupingSets(list(distinct_sets.values()), *columns)
    agg_df = checkpoint(grouped.agg(F.grouping_id().alias("_grouping"), *measures))
    measure_cols = agg_df.columns[len(columns) + 1 :]
    return {
        name: agg_df.filter(col("_grouping") == grouping_id(keys)).select(
            *keys, *measure_cols
        )
        for name, keys in groupings.items()
    }


def dense_crosstab(
    df: DataFrame,
    axes: Mapping[str, Sequence],
    measures: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``keys`` group and combination of axis labels, filling empty cells with 0.

    Each group's non-empty cells are collected into a map, which is no larger than the crosstab.
    """
    for name, labels in axes.items():
        df = df.filter(col(name).isin(list(labels)))
    cells = df.groupBy(*keys, *axes).agg(*measures)
    measure_cols = cells.columns[len(keys) + len(axes) :]
    entry = struct(struct(*axes), struct(*measure_cols))
    grid = cells.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("_filled")
    )
    for name, labels in axes.items():
        label_array = lit(list(labels)).cast(f"array<{dict(cells.dtypes)[name]}>")
        grid = grid.withColumn(name, explode(label_array))
    cell = try_element_at("_filled", struct(*axes))
    values = [coalesce(cell[name], lit(0)).alias(name) for name in measure_cols]
    return grid.select(*keys, *axes, *values)


def quantile_cuts(
    df: DataFrame,
    column: str = "total",
    keys: Sequence[str] = (),
    percentiles: Sequence[int] = BAND_PERCENTS,
    error: float = 0.0,
) -> DataFrame:
    """Compute the value count ``n`` and a cut point ``q<percent>`` for each percentile, per group.

    An exact cut point is the smallest value with at least that percentage of values at or below it,
    computed from the counts of distinct values. This suits totals, since c cases can produce only
    about sqrt(2c) distinct totals. If ``error`` is nonzero, a fixed-size sketch is used instead,
    and the rank of each cut point may be off by up to ``error * n``.
    """
    if error:
        # Merging sketches from many tasks adds further error, so leave a margin.
        probabilities = [p / 100 for p in percentiles]
        approx_quantiles = percentile_approx(column, probabilities, round(4 / error))
        cuts = [approx_quantiles[i].alias(f"q{p}") for i, p in enumerate(percentiles)]
        return df.groupBy(*keys).agg(count(column).alias("n"), *cuts)
    window = Window.partitionBy(*keys)
    counts = df.dropna(subset=column).groupBy(*keys, column).count()
    ranked = counts.withColumns(
        {
            "_rank": F.sum("count").over(window.orderBy(column)),
            "n": F.sum("count").over(window),
        }
    )
    rank = col("_rank")
    n = col("n")
    value = col(column)
    cuts = [F.min(when(rank * 100 >= n * p, value)).alias(f"q{p}") for p in percentiles]
    return ranked.groupBy(*keys).agg(coalesce(F.max(n), lit(0)).alias("n"), *cuts)


def cut_columns(percentiles: Sequence[int] = BAND_PERCENTS) -> list[Column]:
    """Return the cut point columns of ``quantile_cuts``, in order."""
    return [col(f"q{p}") for p in percentiles]


def unpivot_cuts(
    cuts: DataFrame,
    keys: Sequence[str] = (),
    percentiles: Sequence[int] = BAND_PERCENTS,
) -> DataFrame:
    """Unpivot the output of ``quantile_cuts`` to one row per ``percent``, dropping empty groups."""
    entries = [
        struct(lit(p).alias("percent"), "n", cut.alias("cut"))
        for p, cut in zip(percentiles, cut_columns(percentiles))
    ]
    return cuts.filter(col("n") > 0).select(*keys, inline(array(*entries)))


def add_bands(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the exact cut points of each group's totals, and the ``band`` of each row's total."""
    checkpointed = checkpoint(df)
    cuts = quantile_cuts(checkpointed, "total", keys).drop("n")
    band_expr = band(col("total"), cut_columns())
    return attach_summary(checkpointed, cuts, keys).withColumn("band", band_expr)
