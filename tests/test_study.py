"""Tests for the full study run, the CLI, and the session's shared folder."""

from types import SimpleNamespace

import pytest

from atalaya import cli, runtime
from atalaya.plans import dashboard_sql, reports_sql, study, warehouse_sql
from atalaya.sinks.results import read_results
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    make_api_record,
    generate_dirty_tables,
    make_incident,
    write_inputs,
)


def test_study_reruns_unfinished_parts_and_rebuilds_all_when_forced(spark, tmp_path):
    tables = generate_dirty_tables()
    data_dir = write_inputs(tmp_path, incidents=tables["incidents"])
    with pytest.raises(Exception, match="api_records"):
        study.full_study_run(spark, data_dir, data_dir)
    write_inputs(tmp_path, api_records=tables["api_records"])
    parts = study.full_study_run(spark, data_dir, data_dir).collect()
    expected = dict.fromkeys(study.PARTS, "skipped") | {"warehouse": "built"}
    assert {row.part: row.outcome for row in parts} == expected
    published = {
        row.part: read_results(spark, f"{data_dir}/published/{row.part}")[
            row.result_name
        ]
        for row in parts
    }
    assert all(published[row.part].count() > 0 and row.figure > 0 for row in parts)
    assert_matches_sql(
        published["dashboard"], data_dir, dashboard_sql.DASHBOARD_REFRESH
    )
    assert_matches_sql(
        published["warehouse"], data_dir, warehouse_sql.OLAP_REPORT_EXPORT
    )

    write_inputs(
        tmp_path,
        incidents=[make_incident("2021-06-03")],
        api_records=[make_api_record("2021-6-3")],
    )
    save_path = f"{tmp_path}/refreshed"
    cli.main(
        [
            "full_study_run",
            "--data-dir",
            data_dir,
            "--output",
            data_dir,
            "--force",
            "--save",
            save_path,
        ]
    )
    figures = {row.part: row.figure + 1 for row in parts} | {"forecast": 202107}
    refreshed = collect_sorted_rows(
        spark.read.parquet(save_path), "part", "outcome", "figure"
    )
    assert refreshed == sorted(
        (part, "rebuilt", figure) for part, figure in figures.items()
    )


def _count_table_scans(spark, table: str) -> int:
    """Count the queries in this session that have read the given table."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    queries = spark._jsparkSession.sharedState().statusStore().executionsList()
    return sum(
        table in queries.apply(i).physicalPlanDescription()
        for i in range(queries.size())
    )


def test_study_scans_incidents_twice_and_rerun_adds_no_scans(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    data_dir = write_inputs(tmp_path, **generate_dirty_tables())
    for outcome in ("built", "skipped"):
        parts = study.full_study_run(spark, data_dir, data_dir).collect()
        assert [(row.part, row.outcome) for row in parts] == [
            (part, outcome) for part in study.PARTS
        ]
        assert _count_table_scans(spark, f"{data_dir}/incidents.parquet") == 2


def test_cli_runs_job_and_saves_result(spark, small_dir, tmp_path):
    cli.main(["top_weapon_zone", "--data-dir", small_dir, "--save", f"{tmp_path}/top"])
    saved_df = spark.read.parquet(f"{tmp_path}/top")
    assert_matches_sql(saved_df, small_dir, reports_sql.TOP_WEAPON_ZONE)


@pytest.mark.parametrize(
    "words, option, value",
    [
        ("warehouse_seed --force", "force", True),
        ("result_page --number 7", "number", 7),
        ("incident_slice --zones A B", "zones", ["A", "B"]),
        ("warm_start_clusters --centres [[0,1]]", "centres", [[0, 1]]),
    ],
)
def test_job_parameters_are_exposed_as_cli_options(words, option, value):
    options = cli.build_parser().parse_args([*words.split(), "--data-dir", "tables"])
    assert getattr(options, option) == value


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path for path in runtime.stage(spark.range(3)).inputFiles()
    )
    assert runtime.resolve_output_folder(spark, None).startswith(shared_dir)


def test_context_manager_releases_only_its_own_intermediates_on_failure(
    spark, new_intermediates
):
    staged_df = runtime.stage_result(spark, lambda: runtime.checkpoint(spark.range(3)))
    with pytest.raises(InterruptedError), runtime.releasing_intermediates(spark):
        runtime.map_concurrently(
            spark,
            lambda materialize: materialize(staged_df),
            [runtime.stage, runtime.checkpoint],
        )
        raise InterruptedError
    assert len(new_intermediates()) == 1 and staged_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
