"""Jobs that aggregate, rank and publish data from the incident file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, make_date

from atalaya.functions.dates import period_label
from atalaya.functions.measures import profile_label
from atalaya.operators import olap
from atalaya.operators.explore import aggregate_incidents
from atalaya.operators.quality import merge_name_variants
from atalaya.operators.ranking import paginate, top_k
from atalaya.operators.tallies import Tallies
from atalaya.plans.inputs import read_file_incidents
from atalaya.runtime import checkpoint, resolve_output_folder
from atalaya.sinks.publication import CLEAN_TABLE, CURRENT_DIR, publish_incidents
from atalaya.sinks.results import get_or_compute_results, write_results


def totals_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by department and year, ordered by year and then total, both descending."""
    return olap.BY_DEPARTMENT_YEAR(read_file_incidents(spark, data_dir))


def top_weapon_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 weapon and zone combinations by case count."""
    return olap.TOP_WEAPON_ZONE(read_file_incidents(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases for each month that has reports, in chronological order, with a chart label."""
    label = period_label(make_date("anio", "mes", lit(1))).alias("fecha")
    return olap.MONTHLY_TREND(read_file_incidents(spark, data_dir)).select(
        "anio", "mes", label, "total"
    )


def top_sex_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 sex and circumstance combinations by case count, with labels."""
    keys = olap.TOP_SEX_MODALITY.keys
    ranked = olap.TOP_SEX_MODALITY(read_file_incidents(spark, data_dir))
    return ranked.select("row_no", *keys, profile_label(*keys).alias("label"), "total")


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 municipalities by case count, grouped by name and department."""
    return olap.TOP_MUNICIPALITIES(read_file_incidents(spark, data_dir))


def top_municipalities_by_code(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Rank municipalities grouped by code, so renames and misspellings do not split totals."""
    merged = merge_name_variants(read_file_incidents(spark, data_dir))
    return top_k(merged, ["-total", "cod_muni"], top)


def leading_municipalities(
    spark: SparkSession, data_dir: str, leaders: int = 3
) -> DataFrame:
    """Return the top municipalities per department and year, with their share of that total."""
    incidents = read_file_incidents(spark, data_dir)
    return olap.top_members_per_group(
        incidents, ["departamento", "anio"], "municipio", leaders
    )


def department_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's yearly total, year-over-year change and national rank."""
    return olap.year_over_year_change(
        read_file_incidents(spark, data_dir), "departamento"
    )


def result_page(
    spark: SparkSession, data_dir: str, number: int = 2, size: int = 20
) -> DataFrame:
    """Return one page of the department-year totals, with pagination counts."""
    analysis = olap.BY_DEPARTMENT_YEAR
    totals = checkpoint(
        olap.totals_by(read_file_incidents(spark, data_dir), *analysis.keys)
    )
    return paginate(totals, analysis.order, number, size)


def file_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tallies: Tallies | None = None,
) -> DataFrame:
    """Publish the incident file's four standard analyses as JSON, using a single scan."""
    results = olap.run_analyses(
        tallies or read_file_incidents(spark, data_dir), olap.FILE_REPORT
    )
    published = write_results(
        spark, results, f"{resolve_output_folder(spark, output)}/file_report"
    )
    return olap.union_results(published, olap.FILE_REPORT)


def stable_results_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the clean table and its four analyses to paths that are stable across runs.

    Consumers can read them as plain files, and a failed run leaves the previous version intact.
    Returns each result's format and path.
    """
    folder = f"{resolve_output_folder(spark, output)}/publication"
    publish_incidents(read_file_incidents(spark, data_dir, fill_class=False), folder)
    formats = {CLEAN_TABLE: "parquet"} | {
        analysis.name: "json" for analysis in olap.FILE_REPORT
    }
    manifest = [
        (name, fmt, f"{folder}/{CURRENT_DIR}/{name}") for name, fmt in formats.items()
    ]
    return spark.createDataFrame(
        manifest, "result_name string, format string, path string"
    )


def stored_results_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recompute: bool = False,
) -> DataFrame:
    """Return yearly totals per municipality from the cached JSON results.

    The incident file is read only on a cache miss or if ``recompute`` is set.
    """
    name = "municipality_years"
    keys = ("cod_muni", "municipio", "anio")

    def compute_results() -> dict[str, DataFrame]:
        yearly_totals = aggregate_incidents(read_file_incidents(spark, data_dir), *keys)
        return {name: yearly_totals.select(*keys, "total", "last_date")}

    folder = f"{resolve_output_folder(spark, output)}/stored_results"
    return get_or_compute_results(spark, compute_results, folder, recompute)[name]
