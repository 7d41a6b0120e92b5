"""Dashboard aggregations: KPIs, distributions, drill-downs and cubes."""

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from atalaya.functions.measures import (
    date_span,
    reports,
    rolled_up,
    meets_min_share,
    total,
)
from atalaya.operators.cleaning import add_calendar_columns
from atalaya.operators.grouping import group_by_each
from atalaya.operators.tallies import Tallies
from atalaya.runtime import stage

PLACE_CODES = ("cod_depto", "cod_muni")
BREAKDOWNS = ("departamento", "zona", "sexo", "arma_medio")
# Time breakdowns and the date format of each one's labels.
PERIOD_FORMATS = {"anio": "yyyy", "mes": "yyyy-MM", "fecha": "yyyy-MM-dd"}

Day = datetime.date | str | None


def filter_incidents(
    incidents: DataFrame,
    date_range: tuple[Day, Day] = (None, None),
    **filters: Sequence[str]
) -> DataFrame:
    """Filter incidents by date range and by a list of allowed values per column.

    The range is inclusive. A ``None`` bound or an empty list applies no filter.
    """
    start_date, end_date = date_range
    conditions = [
        col(name).isin(list(allowed)) for name, allowed in filters.items() if allowed
    ]
    if start_date is not None:
        conditions.append(col("fecha_hecho") >= lit(start_date).cast("date"))
    if end_date is not None:
        conditions.append(col("fecha_hecho") <= lit(end_date).cast("date"))
    return reduce(DataFrame.filter, conditions, incidents)


def aggregate_incidents(incidents: DataFrame, *keys: str) -> DataFrame:
    """Aggregate reports, cases and date range by ``keys``. All can be rolled up further."""
    return (
        add_calendar_columns(incidents, *keys)
        .groupBy(*keys)
        .agg(reports(), total(), *date_span())
    )


def rollup_measures() -> list[Column]:
    """Return the aggregate expressions that roll up the output of ``aggregate_incidents``."""
    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    return [*rolled_up("reports", "total"), *date_bounds]


def compute_kpis_from_aggregates(
    aggregates: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute KPIs per group from incidents aggregated by ``keys`` and ``PLACE_CODES``."""
    return aggregates.groupBy(*keys).agg(
        *rollup_measures(),
        count_distinct("cod_depto").alias("departments"),
        count_distinct("cod_muni").alias("municipalities"),
    )


def compute_kpis(incidents: DataFrame) -> DataFrame:
    """Return one KPI row: reports, cases, date range, distinct departments and municipalities."""
    return compute_kpis_from_aggregates(aggregate_incidents(incidents, *PLACE_CODES))


def build_overview(
    incidents: DataFrame | Tallies, breakdowns: Sequence[str] = BREAKDOWNS
) -> tuple[DataFrame, DataFrame]:
    """Compute distributions by column and period, and the ``compute_kpis`` row, in one scan."""
    groupings = {name: [name] for name in (*breakdowns, "fecha_hecho")} | {
        "places": PLACE_CODES
    }
    if isinstance(incidents, Tallies):
        aggregates = {
            name: incidents.holding(*keys) for name, keys in groupings.items()
        }
    else:
        aggregates = group_by_each(
            incidents, groupings, reports(), total(), *date_span()
        )
    daily_totals = aggregates["fecha_hecho"]

    def member_struct(breakdown: str, member: Column) -> Column:
        return struct(
            lit(breakdown).alias("breakdown"), member.cast("string").alias("member")
        )

    def unpivot(df: DataFrame, *entries: Column) -> DataFrame:
        return df.select(inline(array(*entries)), "reports", "total")

    periods = [
        member_struct(name, F.date_format("fecha_hecho", date_format))
        for name, date_format in PERIOD_FORMATS.items()
    ]
    unpivoted = [
        unpivot(aggregates[name], member_struct(name, col(name))) for name in breakdowns
    ]
    distributions = (
        reduce(DataFrame.union, unpivoted, unpivot(daily_totals, *periods))
        .groupBy("breakdown", "member")
        .agg(*rolled_up("reports", "total"))
        .withColumn(
            "share", try_divide("total", daily_totals.agg(F.sum("total")).scalar())
        )
    )
    return distributions, compute_kpis_from_aggregates(aggregates["places"])


def _preaggregate(incidents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pre-aggregate incidents, since Spark duplicates each input row once per grouping set."""
    return (
        add_calendar_columns(incidents, *columns)
        .groupBy(*columns)
        .agg(reports(), total())
    )


def cube(incidents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate reports and cases for every subset of the columns.

    ``rolled_up`` is a bitmask of the omitted columns, with the first column as the highest bit.
    """
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    grouped = _preaggregate(incidents, columns).cube(*columns)
    return grouped.agg(grouping_id, *rolled_up("reports", "total")).select(
        "rolled_up", *columns, "reports", "total"
    )


def drilldown(incidents: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Roll up a hierarchy, returning each node with its ``depth`` and share of the parent total."""
    depth = (len(levels) - bit_count(F.grouping_id())).alias("depth")
    nodes = (
        _preaggregate(incidents, levels)
        .rollup(*levels)
        .agg(depth, *rolled_up("reports", "total"))
    )
    parent_keys = [
        when(col("depth") > i, col(name)) for i, name in enumerate(levels[:-1], 1)
    ]
    parent_total = F.sum("total").over(Window.partitionBy("depth", *parent_keys))
    share = when(col("depth") > 0, try_divide("total", parent_total))
    return nodes.select(
        "depth", *levels, "reports", "total", share.alias("parent_share")
    )


def estimate_yearly_coverage(incidents: DataFrame, precision: int = 14) -> DataFrame:
    """Count reports and estimate distinct municipalities and municipality-days per year.

    A null year marks the grand total. Each task shuffles two HyperLogLog sketches per year,
    regardless of input size. At the default precision a sketch takes 16 KB, and its standard error
    is 0.8%.
    """
    distinct_keys = {
        "municipalities": ["cod_muni"],
        "municipality_days": ["cod_muni", "fecha_hecho"],
    }
    sketches = [
        hll_sketch_agg(xxhash64(*columns), precision).alias(name)
        for name, columns in distinct_keys.items()
    ]
    with_municipality = add_calendar_columns(
        incidents.dropna(subset="cod_muni"), "anio"
    )
    yearly = with_municipality.groupBy("anio").agg(reports(), *sketches)
    # Add an all-null row so that empty input still produces the grand total row.
    padded = yearly.unionByName(
        incidents.sparkSession.range(1).drop("id"), allowMissingColumns=True
    )
    rollup_year = explode(array_distinct(array("anio", lit(None))))
    # A sketch's estimate depends on input order until it has been through a union.
    estimates = [
        hll_sketch_estimate(hll_union(hll_union_agg(name), hll_union_agg(name))).alias(
            name
        )
        for name in distinct_keys
    ]
    grouped = padded.withColumn("anio", rollup_year).groupBy("anio")
    return grouped.agg(*rolled_up("reports"), *estimates)


def frequent_profiles(
    incidents: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return counts for the value combinations found in at least ``min_share`` of all reports."""
    counts = stage(incidents.groupBy(*columns).agg(reports()))
    total_reports = counts.agg(F.sum("reports")).scalar()
    return counts.filter(meets_min_share(col("reports"), total_reports, min_share))
