"""Tests for atomic table set commits and JSON publishing."""

import json

import pytest
from pyspark.sql.functions import raise_error

from atalaya import cli
from atalaya.operators import olap
from atalaya.plans import dashboard, reports
from atalaya.plans.inputs import read_file_incidents
from atalaya.sinks.publication import publish_incidents
from atalaya.sinks.results import read_results, write_results
from atalaya.sinks.table_set import ConcurrentWriteError, TableSet
from atalaya.sinks.tables import read_table, write_table
from tests.compare import collect_sorted_rows
from tests.made_up import make_incident, write_inputs


def _make_failing_df(spark):
    return spark.range(1).select(raise_error("broken").cast("int").alias("id"))


def _commit(tables: TableSet, df) -> None:
    draft = tables.draft()
    draft.replace("numbers", df)
    tables.commit(draft)


def test_uncommitted_draft_is_not_visible_to_readers(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    _commit(tables, spark.range(1))
    uncommitted = tables.draft()
    uncommitted.append("numbers", spark.range(10, 20))
    assert uncommitted.read("numbers").count() == 11
    assert collect_sorted_rows(tables.latest().read("numbers")) == [(0,)]
    draft = tables.draft()
    draft.append("numbers", spark.range(5, 6))
    tables.commit(draft, progress=3)
    reopened = TableSet(spark, str(tmp_path)).latest()
    assert (collect_sorted_rows(reopened.read("numbers")), reopened.notes) == (
        [(0,), (5,)],
        {"progress": 3},
    )


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    first, second = tables.draft(), tables.draft()
    tables.commit(first)
    with pytest.raises(ConcurrentWriteError):
        tables.commit(second)


def test_run_removes_only_its_own_outdated_versions(spark, tmp_path):
    _commit(TableSet(spark, str(tmp_path)), spark.range(1))
    later_run = TableSet(spark, str(tmp_path))
    for size in range(2, 6):
        _commit(later_run, spark.range(size))
    assert sorted(int(path.name[1:]) for path in tmp_path.iterdir()) == [1, 4, 5]
    assert later_run.outdated_editions() == [f"{later_run.folder}/v00000001"]


def test_appended_parts_are_compacted_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("atalaya.sinks.table_set.MAX_LOOSE_PARTS", 2)
    tables = TableSet(spark, str(tmp_path))
    for number in range(7):
        draft = tables.draft()
        draft.append("numbers", spark.range(number, number + 1))
        tables.commit(draft)
    assert collect_sorted_rows(tables.latest().read("numbers")) == [
        (number,) for number in range(7)
    ]
    assert len(list(tmp_path.iterdir())) == 3


def test_write_table_is_atomic_and_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "numbers" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("kept")
    write_table(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="broken"):
        write_table(_make_failing_df(spark), str(tmp_path), "numbers")
    assert read_table(spark, str(tmp_path), "numbers").count() == 2
    write_table(spark.range(3), str(tmp_path), "numbers")
    assert (
        read_table(spark, str(tmp_path), "numbers").count() == 3
        and unrelated_file.exists()
    )


def test_results_are_written_as_utf8_json_with_nulls_preserved(spark, tmp_path):
    df = spark.createDataFrame([("RIÑA", None)], "text string, total long")
    write_results(spark, {"example": df}, str(tmp_path))
    text = "".join(
        path.read_text("utf-8") for path in tmp_path.glob("*/example/*.json")
    )
    assert "RIÑA" in text and json.loads(text) == {"text": "RIÑA", "total": None}
    assert read_results(spark, str(tmp_path))["example"].schema == df.schema


def test_nothing_is_published_if_any_result_fails(spark, tmp_path):
    write_results(spark, {"a": spark.range(1)}, str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        write_results(
            spark, {"a": spark.range(2), "b": _make_failing_df(spark)}, str(tmp_path)
        )
    published = read_results(spark, str(tmp_path))
    assert {name: df.count() for name, df in published.items()} == {"a": 1}


def test_stored_result_is_reused_without_source_unless_recomputed(spark, tmp_path):
    data_dir = write_inputs(tmp_path, incidents=[make_incident()])
    output_dir = str(tmp_path / "out")
    first_result = collect_sorted_rows(
        reports.stored_results_replay(spark, data_dir, output_dir)
    )
    assert (
        collect_sorted_rows(
            reports.stored_results_replay(spark, f"{data_dir}/nowhere", output_dir)
        )
        == first_result
    )
    write_inputs(tmp_path, incidents=[make_incident()])
    assert (
        reports.stored_results_replay(spark, data_dir, output_dir, recompute=True)
        .first()
        .total
        == 2
    )


def test_publication_has_stable_paths_and_survives_failed_run(spark, tmp_path, caplog):
    publish_dir = tmp_path / "publication"

    def read_published_counts() -> tuple[int, int]:
        df = spark.read.parquet(
            f"{publish_dir}/current/clean_incidents", recursiveFileLookup=True
        )
        return (
            df.count(),
            spark.read.json(f"{publish_dir}/current/top_municipios").first().total,
        )

    for num_batches in (1, 2):
        data_dir = write_inputs(tmp_path, incidents=[make_incident()])
        cli.main(
            ["stable_results_publish", "--data-dir", data_dir, "--output", data_dir]
        )
        assert read_published_counts() == (num_batches, num_batches)
    subset_df = read_file_incidents(spark, data_dir).limit(1)
    with pytest.raises(Exception, match="absent"):
        publish_incidents(
            subset_df,
            str(publish_dir),
            [olap.top_k_analysis("broken", ("zona", "absent"), 1)],
        )
    assert read_published_counts() == (2, 2) and "Nothing was published" in caplog.text
    assert sorted(path.name for path in publish_dir.iterdir()) == [
        "current",
        "previous",
    ]


def test_dashboard_refresh_overwrites_previous_output(spark, tmp_path):
    for expected_reports in (1, 2):
        data_dir = write_inputs(tmp_path, incidents=[make_incident()])
        assert dashboard.dashboard_refresh(spark, data_dir, data_dir).count() == 7
        assert dashboard.dashboard_cube(spark, data_dir, data_dir).count() == 32
        headline_df = read_table(spark, data_dir, "headline")
        assert collect_sorted_rows(headline_df) == collect_sorted_rows(
            dashboard.headline_kpis(spark, data_dir)
        )
        assert headline_df.first().reports == expected_reports
