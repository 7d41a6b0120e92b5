"""Jobs that build the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from atalaya.functions.measures import reports, total
from atalaya.operators import explore
from atalaya.operators.cleaning import add_calendar_columns
from atalaya.operators.grouping import dense_crosstab
from atalaya.operators.selections import selection_kpis, selection_trends
from atalaya.operators.tallies import Tallies
from atalaya.plans.inputs import read_file_incidents
from atalaya.runtime import resolve_output_folder
from atalaya.sinks.tables import write_table, write_tables
from atalaya.sources.tables import DASHBOARD_FILTERS


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: reports, cases, date range, departments and municipalities."""
    return explore.compute_kpis(read_file_incidents(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tallies: Tallies | None = None
) -> DataFrame:
    """Compute case totals and shares by department, zone, sex, weapon, year, month and day.

    Overwrites the ``distributions`` and ``headline`` tables from the previous refresh.
    """
    distributions, headline = explore.build_overview(
        tallies or read_file_incidents(spark, data_dir)
    )
    folder = resolve_output_folder(spark, output)
    return write_tables(folder, distributions=distributions, headline=headline)[
        "distributions"
    ]


def dashboard_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a ``cube`` of totals over the five filter dimensions to avoid repeated scans."""
    totals = explore.cube(
        read_file_incidents(spark, data_dir), ["anio", *explore.BREAKDOWNS]
    )
    return write_table(totals, resolve_output_folder(spark, output), "cube")


def incident_slice(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2015-01-01",
    last_day: str = "2019-12-31",
    zones: tuple[str, ...] = ("RURAL",),
    weapons: tuple[str, ...] = ("PROYECTIL", "FILO O PUNTA"),
) -> DataFrame:
    """Filter incident reports by date range, zone and weapon."""
    incidents = read_file_incidents(spark, data_dir, fill_class=False)
    return explore.filter_incidents(
        incidents, (first_day, last_day), zona=zones, arma_medio=weapons
    )


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for each saved dashboard filter."""
    filters = DASHBOARD_FILTERS.read(spark, data_dir)
    return selection_kpis(read_file_incidents(spark, data_dir), filters)


def filtered_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals and their share of the national total for each saved filter."""
    filters = DASHBOARD_FILTERS.read(spark, data_dir)
    return selection_trends(read_file_incidents(spark, data_dir), filters)


def geographic_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals and shares at the national, department, municipality and zone levels."""
    return explore.drilldown(
        read_file_incidents(spark, data_dir), ["departamento", "municipio", "zona"]
    )


def weekday_month_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate weekday and calendar month for each department, including empty cells."""
    axes = {"dia_semana": range(7), "mes": range(1, 13)}
    incidents = add_calendar_columns(read_file_incidents(spark, data_dir), *axes)
    return dense_crosstab(incidents, axes, [reports(), total()], ["departamento"])


def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct municipalities and municipality-days with reports, per year and overall."""
    return explore.estimate_yearly_coverage(read_file_incidents(spark, data_dir))


def approx_frequent_profiles(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent combinations of municipality, zone, sex, weapon and circumstance."""
    profile_cols = ["cod_muni", "zona", "sexo", "arma_medio", "modalidad_presunta"]
    return explore.frequent_profiles(
        read_file_incidents(spark, data_dir), profile_cols, min_share
    )
