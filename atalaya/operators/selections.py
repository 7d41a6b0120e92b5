"""Evaluate all saved dashboard selections in a single scan of the incidents.

Testing every report against every selection would cross join the largest table. Instead, reports
are pre-aggregated into cells that lie entirely inside or outside each selection, and the cells are
matched to selections with equi-joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    date_add,
    explode,
    expr,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from atalaya.functions.dates import month_start, period_label
from atalaya.functions.measures import rolled_up
from atalaya.operators.explore import (
    PLACE_CODES,
    compute_kpis_from_aggregates,
    rollup_measures,
    aggregate_incidents,
)
from atalaya.operators.joins import lookup_join
from atalaya.runtime import checkpoint

# Maps each filterable incident column to the selection column that lists its allowed values.
ALLOWED_VALUES = {
    "departamento": "departamentos",
    "zona": "zonas",
    "sexo": "sexos",
    "arma_medio": "armas",
}
_WILDCARD = "*"


def _aggregate_cells(
    incidents: DataFrame, selections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate incidents by the filterable columns, ``keys`` and date bucket within each month.

    Months are split wherever a selection starts or ends. The boundaries are encoded as a bitmask,
    so the broadcast table has at most one small row per month for any number of selections.
    """
    boundary_dates = selections.select(
        explode(array("date_from", date_add("date_to", 1))).alias("day")
    )
    boundary_masks = (
        boundary_dates.dropna()
        .groupBy(month_start("day").alias("month_start"))
        .agg(bit_or(expr("shiftleft(1L, dayofmonth(day))")).alias("cuts"))
    )
    remaining_boundaries = expr(
        "bit_count(shiftright(cuts, dayofmonth(fecha_hecho) + 1))"
    )
    bucketed = (
        incidents.withColumn("month_start", month_start("fecha_hecho"))
        .join(broadcast(boundary_masks), "month_start", "left")
        .withColumn("cuts_ahead", remaining_boundaries)
    )
    return checkpoint(
        aggregate_incidents(
            bucketed, *ALLOWED_VALUES, *keys, "month_start", "cuts_ahead"
        )
    )


def _term(column: str, value: Column) -> Column:
    return concat(lit(f"{column}="), value)


def _allowed_terms(column: str) -> Column:
    allowed_values = array_distinct(coalesce(ALLOWED_VALUES[column], array()))
    return transform(allowed_values, lambda value: _term(column, value))


def _match_profiles_to_selections(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Pair each distinct combination of filterable values with every selection it matches.

    Both sides are exploded into ``column=value`` terms, with a wildcard term for selections that
    have no value filters. A match requires one shared term for each column the selection filters.
    """
    filter_flags = [
        when(size(name) > 0, 1).otherwise(0) for name in ALLOWED_VALUES.values()
    ]
    filter_count = sum(filter_flags[1:], filter_flags[0])
    allowed_terms = concat(*map(_allowed_terms, ALLOWED_VALUES))
    selection_terms = when(filter_count > 0, allowed_terms).otherwise(
        array(lit(_WILDCARD))
    )
    selection_cols = ["filter_id", "date_from", "date_to"]
    exploded_selections = selections.select(
        *selection_cols,
        filter_count.alias("restrictions"),
        explode(selection_terms).alias("term"),
    )
    profile_terms = array(
        lit(_WILDCARD), *(_term(name, col(name)) for name in ALLOWED_VALUES)
    )
    exploded_profiles = (
        cells.select(*ALLOWED_VALUES)
        .distinct()
        .withColumn("term", explode(profile_terms))
    )
    candidates = exploded_profiles.join(exploded_selections, "term").groupBy(
        *ALLOWED_VALUES, *selection_cols, "restrictions"
    )
    matches = candidates.count().filter(col("count") >= col("restrictions"))
    return checkpoint(matches.select(*ALLOWED_VALUES, *selection_cols))


def _join_cells_to_selections(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each cell to every selection whose value filters and date range it matches."""
    cell_date = col("first_date")
    date_from = col("date_from")
    date_to = col("date_to")
    matches = lookup_join(
        cells, _match_profiles_to_selections(cells, selections), list(ALLOWED_VALUES)
    )
    return matches.filter(
        (date_from.isNull() | (cell_date >= date_from))
        & (date_to.isNull() | (cell_date <= date_to))
    )


def selection_kpis(incidents: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute KPIs for every selection, including those that match no incidents."""
    matched_cells = _join_cells_to_selections(
        _aggregate_cells(incidents, selections, PLACE_CODES), selections
    )
    place_aggregates = matched_cells.groupBy("filter_id", *PLACE_CODES).agg(
        *rollup_measures()
    )
    with_all_selections = place_aggregates.unionByName(
        selections.select("filter_id"), allowMissingColumns=True
    )
    return compute_kpis_from_aggregates(with_all_selections, ["filter_id"])


def selection_trends(incidents: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute each selection's monthly totals and their share of the national monthly total."""
    cells = _aggregate_cells(incidents, selections, ())
    national_totals = cells.groupBy("month_start").agg(F.sum("total").alias("national"))
    monthly_groups = _join_cells_to_selections(cells, selections).groupBy(
        "filter_id", "month_start"
    )
    return (
        monthly_groups.agg(*rolled_up("total"))
        .join(national_totals, "month_start")
        .select(
            "filter_id",
            period_label("month_start").alias("fecha"),
            "total",
            try_divide("total", "national").alias("share"),
        )
    )
