"""Test that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from atalaya.cli import JOBS
from atalaya.operators import joins
from tests.compare import assert_matches_sql, run_sql


def _get_job_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


SQL_BY_JOB = {name: sql for name, job in JOBS.items() if (sql := _get_job_sql(job))}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL_BY_JOB[name])


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, SQL_BY_JOB[name])


@pytest.mark.parametrize(
    "name",
    [
        "api_paged_download",
        "csv_ingest",
        "warehouse_seed",
        "star_cross_analysis",
        "filtered_kpis",
        "band_silhouettes",
    ],
)
def test_job_matches_sql_when_tables_exceed_broadcast_threshold(
    spark, awkward_dir, name, monkeypatch, configure, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, SQL_BY_JOB[name])


@pytest.mark.parametrize("name", ["csv_file_audit", "dim_modality", "feed_upsert"])
def test_job_matches_sql_without_adaptive_execution(
    spark, awkward_dir, name, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, SQL_BY_JOB[name])


@pytest.mark.parametrize("name", ["totals_by_department_year", "monthly_trend"])
def test_sorted_results_match_sql_row_order(spark, data_dir, name, many_partitions):
    actual = JOBS[name](spark, data_dir).toArrow()
    assert actual.to_pylist() == run_sql(data_dir, SQL_BY_JOB[name]).to_pylist()
