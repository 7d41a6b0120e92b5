"""Entry point that orchestrates the full study."""

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from atalaya.models.patterns import BASKET_COLUMNS
from atalaya.operators.tallies import Tallies
from atalaya.plans import (
    associations,
    classifiers,
    clustering,
    dashboard,
    forecasting,
    reports,
)
from atalaya.plans.inputs import read_file_incidents
from atalaya.plans.warehouse import olap_report_export
from atalaya.runtime import (
    map_concurrently,
    resolve_output_folder,
    releasing_intermediates,
)
from atalaya.sinks.results import read_results, write_results
from atalaya.sinks.tables import read_table
from atalaya.warehouse.star import TIME
from atalaya.warehouse.store import Warehouse


@dataclass(frozen=True)
class StudyJob:
    """A study job with a summary metric indicating which data its stored results are based on.

    ``figure`` is the metric: a SQL aggregate over the published result, or over ``table`` if set.
    ``reuses`` marks a job that reuses its previous output and so must be passed ``force``.
    ``tallied`` marks a job that only needs the incident file aggregated by ``SHARED_GROUPINGS``.
    """

    job: Callable[..., DataFrame]
    figure_name: str
    figure: str
    table: Callable[[SparkSession, str], DataFrame] | None = None
    reuses: bool = False
    tallied: bool = False


def _warehouse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, f"{folder}/warehouse").star().dimensions[TIME.table]


def _mined_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "baskets")


# The cardinality of these groupings does not grow with the number of reports. Classifier profiles
# include free-text notes, so their cardinality does grow and they are counted in a separate scan.
SHARED_GROUPINGS = {
    "days": ("fecha_hecho",),
    "department_years": ("departamento", "anio"),
    "places": ("cod_depto", "departamento", "cod_muni", "municipio"),
    "categories": (*BASKET_COLUMNS, "anio"),
}

# The parts of the study. No part depends on another's output.
PARTS = {
    "dashboard": StudyJob(
        dashboard.dashboard_refresh,
        "cases",
        "sum(total) FILTER (WHERE breakdown = 'anio')",
        tallied=True,
    ),
    "warehouse": StudyJob(
        olap_report_export, "dates", "count(*)", _warehouse_dates, reuses=True
    ),
    "file_report": StudyJob(
        reports.file_analysis_report,
        "months",
        "count_if(result_name = 'tendencia_mensual')",
        tallied=True,
    ),
    "clustering": StudyJob(
        clustering.clustering_study, "department-years", "count(*)", tallied=True
    ),
    "association": StudyJob(
        associations.association_study,
        "reports",
        "sum(baskets)",
        _mined_baskets,
        tallied=True,
    ),
    "classification": StudyJob(
        classifiers.classifier_comparison,
        "test reports",
        "coalesce(sum(test_rows) FILTER (WHERE model = 'naive_bayes'), 0)",
    ),
    "forecast": StudyJob(
        forecasting.monthly_forecast_run,
        "first forecast month",
        "bigint(replace(min(item) FILTER (WHERE kind = 'forecast'), '-'))",
        tallied=True,
    ),
}


def full_study_run(
    spark: SparkSession, data_dir: str, output: str | None = None, force: bool = False
) -> DataFrame:
    """Run the dashboard, warehouse, mining and forecast jobs concurrently and publish the results.

    Each part writes its tables to the output, then its result as JSON under ``published``.
    Publishing marks the part as complete, so a rerun on the same output runs only incomplete parts.
    When new data arrives, use ``force`` to rebuild the warehouse, refit the models and overwrite
    every result. Returns one row per part with its outcome (``built``, ``skipped`` or ``rebuilt``),
    the name of its published result, and a summary metric computed from its stored output.

    Parts that only need aggregates of the incident file share a single scan.
    """
    folder = resolve_output_folder(spark, output)
    publish_paths = {name: f"{folder}/published/{name}" for name in PARTS}
    existing_results = {
        name: read_results(spark, path) for name, path in publish_paths.items()
    }
    pending_parts = [name for name in PARTS if force or not existing_results[name]]

    def run_part(name: str, **options) -> DataFrame:
        part, path = PARTS[name], publish_paths[name]
        result_name = part.job.__name__
        published = existing_results[name]
        outcome = "skipped"
        if name in pending_parts:
            outcome = "rebuilt" if published else "built"
            options |= {"force": force} if part.reuses else {}
            with releasing_intermediates(spark):
                result_df = part.job(spark, data_dir, folder, **options)
                published = write_results(spark, {result_name: result_df}, path)
        stored_df = part.table(spark, folder) if part.table else published[result_name]
        return stored_df.agg(
            lit(name).alias("part"),
            lit(outcome).alias("outcome"),
            lit(result_name).alias("result_name"),
            lit(part.figure_name).alias("figure_name"),
            expr(part.figure).alias("figure"),
        )

    def run_group(names: list[str]) -> dict[str, DataFrame]:
        with releasing_intermediates(spark):
            shared_options = {}
            if len(names) > 1:
                shared_options["tallies"] = Tallies(
                    read_file_incidents(spark, data_dir), SHARED_GROUPINGS
                )
            return dict(
                zip(
                    names,
                    map_concurrently(spark, partial(run_part, **shared_options), names),
                )
            )

    shared_scan_group = [name for name in pending_parts if PARTS[name].tallied]
    standalone_groups = [[name] for name in PARTS if name not in shared_scan_group]
    summaries = ChainMap(
        *map_concurrently(spark, run_group, [shared_scan_group, *standalone_groups])
    )
    return reduce(DataFrame.union, (summaries[name] for name in PARTS))
