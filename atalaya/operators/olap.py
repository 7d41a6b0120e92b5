"""Standard OLAP analyses: totals, trends and rankings.

Each analysis accepts either cleaned incidents or facts joined to their dimensions. Rows are
aggregated first, so sorts and windows run only over locations, categories and periods.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, try_divide

from atalaya.functions.measures import rolled_up, total
from atalaya.operators.cleaning import add_calendar_columns
from atalaya.operators.grouping import group_by_each
from atalaya.operators.ranking import (
    add_row_numbers,
    order_rows,
    top_k,
    top_k_per_group,
)
from atalaya.operators.tallies import Tallies
from atalaya.runtime import map_concurrently


def totals_by(incidents: DataFrame | Tallies, *keys: str) -> DataFrame:
    """Sum cases by the given grouping keys, which may include derived calendar columns."""
    if isinstance(incidents, Tallies):
        return incidents.holding(*keys).groupBy(*keys).agg(*rolled_up("total"))
    return add_calendar_columns(incidents, *keys).groupBy(*keys).agg(total())


@dataclass(frozen=True)
class Analysis:
    """A two-key aggregation with a deterministic sort order and an optional ``top`` row limit."""

    name: str
    keys: tuple[str, str]
    order: tuple[str, ...]
    top: int | None = None

    def __call__(self, incidents: DataFrame) -> DataFrame:
        totals = totals_by(incidents, *self.keys)
        if self.top is None:
            return order_rows(totals, self.order)
        return top_k(totals, self.order, self.top)

    def numbered(self, totals: DataFrame) -> DataFrame:
        """Sort precomputed totals, apply the ``top`` limit if set, and add ``row_no``."""
        if self.top is None:
            return add_row_numbers(totals, "row_no", self.order)
        return top_k(totals, self.order, self.top)


def top_k_analysis(name: str, keys: tuple[str, str], k: int) -> Analysis:
    """Build an analysis that keeps the k largest totals, breaking ties by the grouping keys."""
    return Analysis(name, keys, ("-total", *keys), k)


# Results are published under these analysis names.
BY_DEPARTMENT_YEAR = Analysis(
    "por_departamento_anio",
    ("departamento", "anio"),
    ("-anio", "-total", "departamento"),
)
MONTHLY_TREND = Analysis("tendencia_mensual", ("anio", "mes"), ("anio", "mes"))
TOP_WEAPON_ZONE = top_k_analysis("arma_zona_top10", ("arma_medio", "zona"), 10)
TOP_SEX_MODALITY = top_k_analysis(
    "sexo_modalidad_top15", ("sexo", "modalidad_presunta"), 15
)
TOP_MUNICIPALITIES = top_k_analysis("top_municipios", ("municipio", "departamento"), 20)

WAREHOUSE_REPORT = (
    BY_DEPARTMENT_YEAR,
    TOP_WEAPON_ZONE,
    MONTHLY_TREND,
    TOP_SEX_MODALITY,
)
FILE_REPORT = (BY_DEPARTMENT_YEAR, TOP_WEAPON_ZONE, MONTHLY_TREND, TOP_MUNICIPALITIES)


def get_groupings(analyses: Sequence[Analysis]) -> dict[str, Sequence[str]]:
    """Map each analysis name to its grouping keys."""
    return {analysis.name: analysis.keys for analysis in analyses}


def rank_totals(
    totals: Mapping[str, DataFrame], analyses: Sequence[Analysis]
) -> dict[str, DataFrame]:
    """Rank each analysis's totals, grouped according to ``get_groupings``, adding ``row_no``."""
    spark = next(iter(totals.values())).sparkSession
    results = map_concurrently(
        spark, lambda analysis: analysis.numbered(totals[analysis.name]), analyses
    )
    return dict(zip(totals, results))


def run_analyses(
    incidents: DataFrame | Tallies, analyses: Sequence[Analysis]
) -> dict[str, DataFrame]:
    """Run the analyses in a single scan and return the results by name, each with ``row_no``."""
    if isinstance(incidents, Tallies):
        totals = {
            analysis.name: totals_by(incidents, *analysis.keys) for analysis in analyses
        }
        return rank_totals(totals, analyses)
    df = add_calendar_columns(
        incidents, *(key for analysis in analyses for key in analysis.keys)
    )
    return rank_totals(group_by_each(df, get_groupings(analyses), total()), analyses)


def union_results(
    results: Mapping[str, DataFrame], analyses: Sequence[Analysis]
) -> DataFrame:
    """Union the results of ``run_analyses``, casting both grouping keys to strings."""
    result_dfs = [
        results[analysis.name].select(
            lit(analysis.name).alias("result_name"),
            col("row_no").cast("int"),
            col(analysis.keys[0]).cast("string").alias("key_1"),
            col(analysis.keys[1]).cast("string").alias("key_2"),
            "total",
        )
        for analysis in analyses
    ]
    return reduce(DataFrame.union, result_dfs)


def top_members_per_group(
    incidents: DataFrame, group_cols: Sequence[str], member_col: str, k: int
) -> DataFrame:
    """Return each group's top k members by case count, with their share of the group total."""
    totals = totals_by(incidents, *group_cols, member_col)
    share = try_divide("total", F.sum("total").over(Window.partitionBy(*group_cols)))
    top_members = top_k_per_group(
        totals.withColumn("share", share), group_cols, ["-total", member_col], k
    )
    return top_members.select(*group_cols, "row_no", member_col, "total", "share")


def year_over_year_change(incidents: DataFrame, member_col: str) -> DataFrame:
    """Compute each member's yearly total, change from the previous calendar year, and rank."""
    previous_year_window = (
        Window.partitionBy(member_col).orderBy("anio").rangeBetween(-1, -1)
    )
    previous_total = col("previous_total")
    return (
        totals_by(incidents, member_col, "anio")
        .withColumn("previous_total", F.sum("total").over(previous_year_window))
        .withColumn(
            "change_rate", try_divide(col("total") - previous_total, previous_total)
        )
        .withColumn(
            "year_rank", rank().over(Window.partitionBy("anio").orderBy(desc("total")))
        )
    )
