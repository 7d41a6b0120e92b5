"""Jobs that build and query the star-schema warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from atalaya.functions.measures import total
from atalaya.operators import olap
from atalaya.operators.cleaning import clean_incidents
from atalaya.plans.inputs import read_api_incidents, read_file_incidents
from atalaya.runtime import resolve_output_folder, releasing_intermediates, stage
from atalaya.sinks.results import write_results
from atalaya.sinks.tables import write_table
from atalaya.sources.json_pages import (
    validate_responses,
    latest_pages,
    page_records,
    get_invalid_responses,
)
from atalaya.sources.portal import HttpPages, IncompleteDownloadError
from atalaya.sources.tables import API_PAGES
from atalaya.warehouse import star
from atalaya.warehouse.portal_seed import REFUSED, seed_from_portal
from atalaya.warehouse.store import Warehouse

DATABASE = "incident_warehouse"

log = logging.getLogger(__name__)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from observed dates, with year, month, quarter and weekday."""
    return star.TIME.build(read_api_incidents(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension (department, municipality, zone), keeping spelling variants."""
    return star.LOCATION.build(read_api_incidents(spark, data_dir))


def dim_weapon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weapon dimension, with a surrogate key for each weapon."""
    return star.WEAPON.build(read_api_incidents(spark, data_dir))


def dim_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modality dimension (circumstance, sex, legal class), including free-text notes."""
    return star.MODALITY.build(read_api_incidents(spark, data_dir))


def warehouse_seed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    force: bool = False,
    database: str = DATABASE,
) -> DataFrame:
    """Build the warehouse from the API records if it is missing, and return the fact table.

    Dimension joins use codes and are not null-safe: a record with a null join key yields no fact,
    and a location with two spellings yields two. ``force`` replaces all five tables, but only
    after the new ones are complete.
    """
    warehouse = Warehouse(
        spark, f"{resolve_output_folder(spark, output)}/warehouse", database
    )
    outcome = warehouse.ensure(
        lambda: read_api_incidents(spark, data_dir), force, lossless=False
    )
    log.info("Warehouse %s", outcome)
    return warehouse.star().facts


def portal_warehouse_seed(
    spark: SparkSession,
    url: str,
    output: str | None = None,
    force: bool = False,
    database: str = DATABASE,
    page_size: int = 1000,
) -> DataFrame:
    """Like ``warehouse_seed``, but read from a URL template with ``{offset}`` and ``{limit}``.

    If a page cannot be fetched, write ``failed_pulls`` and raise without modifying the warehouse.
    """
    folder = resolve_output_folder(spark, output)
    outcome = seed_from_portal(
        spark, HttpPages({0: url}, page_size), folder, force, database
    )
    if outcome == REFUSED:
        raise IncompleteDownloadError(f"A page is missing; see {folder}/failed_pulls")
    log.info("Warehouse %s", outcome)
    return Warehouse(spark, f"{folder}/warehouse").star().facts


def warehouse_lossless(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    force: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Build the warehouse with exactly one fact per dated record, and return the fact table.

    Commits only if every foreign key matches exactly one dimension row and the fact totals
    reconcile with the source.
    """
    warehouse = Warehouse(
        spark, f"{resolve_output_folder(spark, output)}/lossless_warehouse", database
    )
    warehouse.ensure(lambda: read_api_incidents(spark, data_dir), force, verify=True)
    return warehouse.star().facts


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery in a scratch warehouse: leave a build incomplete, then rerun it twice.

    Returns each run's outcome and the fact and case counts stored after it.
    """
    folder = resolve_output_folder(spark, None)

    def load_incidents() -> DataFrame:
        return read_api_incidents(spark, data_dir)

    def summarize_run(run_number: int, outcome: str) -> DataFrame:
        warehouse = Warehouse(spark, folder)
        label_columns = lit(run_number).alias("run"), lit(outcome).alias("outcome")
        if not warehouse.is_built():
            return spark.range(1).select(*label_columns)
        return warehouse.star().facts.agg(
            *label_columns, count("*").alias("facts"), total()
        )

    with releasing_intermediates(spark):
        Warehouse(spark, folder).write_dimensions(
            star.build_dimensions(load_incidents())
        )
    runs_df = summarize_run(1, "stopped")
    for run_number in (2, 3):
        outcome = Warehouse(spark, folder).ensure(load_incidents, lossless=False)
        runs_df = runs_df.unionByName(
            summarize_run(run_number, outcome), allowMissingColumns=True
        )
    return runs_df


def olap_report_export(
    spark: SparkSession, data_dir: str, output: str | None = None, force: bool = False
) -> DataFrame:
    """Publish the four standard analyses as JSON, building the warehouse first if it is missing.

    ``force`` rebuilds the warehouse first. On failure, nothing is published and the previous run's
    results are preserved.
    """
    folder = resolve_output_folder(spark, output)
    try:
        warehouse = Warehouse(spark, f"{folder}/warehouse")
        warehouse.ensure(
            lambda: read_api_incidents(spark, data_dir), force, lossless=False
        )
        with releasing_intermediates(spark):
            totals = warehouse.star().totals_by_each(
                olap.get_groupings(olap.WAREHOUSE_REPORT)
            )
            results = olap.rank_totals(totals, olap.WAREHOUSE_REPORT)
            published = write_results(spark, results, f"{folder}/warehouse_report")
    except Exception:
        log.exception("The warehouse report failed, and nothing was published")
        raise
    return olap.union_results(published, olap.WAREHOUSE_REPORT)


def cold_start_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a new warehouse from downloaded JSON pages and return totals by department and year.

    Responses that cannot be loaded are written to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output)
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    with releasing_intermediates(spark):
        validated_df = stage(validate_responses(API_PAGES.read(spark, data_dir)))
        write_table(get_invalid_responses(validated_df), folder, "quarantine")
        clean_df = stage(clean_incidents(page_records(latest_pages(validated_df))))
        warehouse.ensure(lambda: clean_df, force=True, lossless=False)
    return olap.BY_DEPARTMENT_YEAR(warehouse.star().join(olap.BY_DEPARTMENT_YEAR.keys))


def star_cross_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the incident file into a star schema; total by quarter, department, weapon and sex."""
    attributes = ["anio", "trimestre", "departamento", "arma_medio", "sexo"]
    warehouse = Warehouse(
        spark, f"{resolve_output_folder(spark, output)}/file_warehouse"
    )
    warehouse.ensure(lambda: read_file_incidents(spark, data_dir), force=True)
    facts_df = warehouse.star().join(attributes)
    return facts_df.groupBy(*attributes).agg(count("*").alias("facts"), total())


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the seeded warehouse's totals with the source totals by department and year."""
    return star.reconcile(read_api_incidents(spark, data_dir))
