"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from atalaya.operators.cleaning import clean_incidents
from atalaya.plans import dashboard, feed, ingest, reports, series
from atalaya.plans.inputs import read_api_incidents
from atalaya.sources.tables import INCIDENTS
from atalaya.warehouse.star import build_dimensions, build_facts


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's formatted physical plan."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_operators(plan: str, name: str) -> int:
    """Count occurrences of an operator in the plan, excluding subqueries."""
    return len(
        re.findall(
            rf"^\(\d+\) {name}\b", plan.split("===== Subqueries")[0], re.MULTILINE
        )
    )


def test_ranking_prunes_columns_and_shuffles_once(spark, small_dir, plan_of):
    plan = plan_of(reports.top_weapon_zone(spark, small_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: (.*)", plan).group(1)
    )
    assert sorted(scanned_columns) == ["arma_medio", "cantidad", "fecha_hecho", "zona"]
    assert (
        _count_operators(plan, "Exchange"),
        _count_operators(plan, "TakeOrderedAndProject"),
    ) == (1, 1)


def test_slice_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(dashboard.incident_slice(spark, small_dir))
    assert "EqualTo(zona,RURAL)" in plan and "In(arma_medio" in plan
    assert _count_operators(plan, "Exchange") == 0


def test_typed_date_is_cast_once(spark, small_dir, plan_of):
    assert (
        plan_of(clean_incidents(INCIDENTS.read(spark, small_dir))).count(" as date)")
        == 1
    )


def test_facts_are_built_without_a_shuffle(spark, small_dir, plan_of):
    clean_df = read_api_incidents(spark, small_dir)
    plan = plan_of(build_facts(clean_df, build_dimensions(clean_df)))
    assert (
        _count_operators(plan, "BroadcastHashJoin"),
        _count_operators(plan, "Exchange"),
    ) == (4, 0)


@pytest.mark.parametrize(
    "job", [series.baseline_errors, series.baseline_recursive_forecast]
)
def test_series_jobs_shuffle_once(spark, small_dir, plan_of, job):
    assert _count_operators(plan_of(job(spark, small_dir)), "Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        ingest.api_response_audit,
        ingest.csv_file_audit,
        ingest.clean_api_records,
        dashboard.filtered_kpis,
        dashboard.weekday_month_crosstab,
        feed.month_completeness,
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)
