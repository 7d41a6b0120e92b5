"""Tests for the pre-aggregations that let jobs share a single scan of the incidents."""

import pytest

from atalaya.models.patterns import count_baskets, format_itemset
from atalaya.models.points import year_profiles
from atalaya.operators import explore, olap
from atalaya.operators.series import monthly_series
from atalaya.operators.tallies import Tallies
from atalaya.plans import study
from atalaya.plans.inputs import read_file_incidents
from atalaya.sinks.results import read_results
from tests.compare import assert_same_table
from tests.made_up import make_api_record, write_inputs


def _build_summaries(incidents) -> list:
    return [
        *explore.build_overview(incidents),
        *olap.run_analyses(incidents, olap.FILE_REPORT).values(),
        year_profiles(incidents, "departamento"),
        count_baskets(incidents).withColumn("items", format_itemset("items")),
        count_baskets(incidents, era_years=3).withColumn(
            "items", format_itemset("items")
        ),
        monthly_series(incidents),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_rolled_up_aggregates_match_direct_aggregation(spark, request, tables):
    incidents_df = read_file_incidents(spark, request.getfixturevalue(tables))
    duplicated_df = incidents_df.union(incidents_df)
    aggregates = Tallies(duplicated_df, study.SHARED_GROUPINGS)
    for rolled_up_df, direct_df in zip(
        _build_summaries(aggregates), _build_summaries(duplicated_df), strict=True
    ):
        assert_same_table(rolled_up_df.toArrow(), direct_df.toArrow())


def test_rejects_grouping_by_columns_not_aggregated_together(spark, awkward_dir):
    aggregates = Tallies(
        read_file_incidents(spark, awkward_dir), study.SHARED_GROUPINGS
    )
    with pytest.raises(ValueError, match="municipio, anio"):
        olap.totals_by(aggregates, "municipio", "anio")


def test_shared_scan_failure_does_not_block_warehouse(spark, tmp_path):
    data_dir = write_inputs(tmp_path, api_records=[make_api_record()])
    with pytest.raises(Exception, match="incidents"):
        study.full_study_run(spark, data_dir, data_dir)
    published = [
        name
        for name in study.PARTS
        if read_results(spark, f"{data_dir}/published/{name}")
    ]
    assert published == ["warehouse"]
