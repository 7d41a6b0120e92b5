"""Tests for incrementally upserting feed batches into stored tables."""

import random

import pytest
from pyspark.sql.functions import explode, lit, sequence

from atalaya.plans import feed, feed_sql
from atalaya.schemas import REPORT_COLUMNS
from atalaya.sinks.table_set import TableSet
from atalaya.warehouse.incremental import CurrentReports, FeedWarehouse
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import generate_dirty_tables, make_df, make_message, write_inputs


def _load_messages(table, *messages: dict) -> None:
    table.load(make_df(table.spark, "incident_feed", list(messages)))


def test_reports_are_inserted_updated_deleted_and_restored(spark, tmp_path):
    table = CurrentReports(spark, str(tmp_path))
    first_batch = make_message(1), make_message(2), make_message(3)
    deletes = make_message(2, 2, withdrawn=True), make_message(3, 2, fecha_hecho=None)
    second_batch = make_message(1, 3, zona=None), *deletes
    steps = [
        (first_batch, [(1, 1, "URBANA"), (2, 1, "URBANA"), (3, 1, "URBANA")]),
        (second_batch, [(1, 3, None)]),
        (second_batch, [(1, 3, None)]),
        ((make_message(1, 2), *first_batch), [(1, 3, None)]),
        ((make_message(2, 5),), [(1, 3, None), (2, 5, "URBANA")]),
    ]
    for batch, expected in steps:
        _load_messages(table, *batch)
        assert (
            collect_sorted_rows(table.read(), "report_id", "revision", "zona")
            == expected
        )


def test_batch_writes_only_changed_reports_until_compaction(spark, tmp_path):
    table = CurrentReports(spark, str(tmp_path))
    report_ids = explode(sequence(lit(1), lit(50_000).cast("long")))
    table.load(
        make_df(spark, "incident_feed", [make_message(0)]).withColumn(
            "report_id", report_ids
        )
    )
    _load_messages(table, make_message(7, 2, withdrawn=True))
    assert spark.read.parquet(f"{tmp_path}/v00000002/reports").count() == 1
    assert table.read().count() == 49_999
    table.compact()
    assert table.tables.latest().read(table.TABLE).count() == 50_000
    _load_messages(table, make_message(7))
    assert table.read().count() == 49_999


def test_catch_up_loads_one_batch_per_year_and_scans_only_that_year(
    spark, tmp_path, monkeypatch
):
    messages = [
        make_message(year, published=f"{year}-12-31T23:59")
        for year in range(2002, 2026)
    ]
    load_calls = []

    def record_load(_, batch_df, **metadata):
        files_read = batch_df.rdd.getNumPartitions()
        load_calls.append(
            (batch_df.first().report_id, files_read, len(metadata["loaded"]))
        )

    monkeypatch.setattr(CurrentReports, "load", record_load)
    CurrentReports(spark, str(tmp_path)).catch_up(
        make_df(spark, "incident_feed", messages)
    )
    assert load_calls == [
        (2001 + batch_number, 1, batch_number) for batch_number in range(1, 25)
    ]


def test_upsert_is_independent_of_batch_boundaries(spark, awkward_dir, tmp_path):
    messages = generate_dirty_tables()["incident_feed"]
    random.Random(3).shuffle(messages)
    table = CurrentReports(spark, str(tmp_path))
    for start in range(3):
        _load_messages(table, *messages[start::3])
    assert_matches_sql(table.read(), awkward_dir, feed_sql.FEED_UPSERT)


def test_interrupted_load_stays_readable_and_resumes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_commit = TableSet.commit
    commit_attempts = []

    def fail_on_third_commit(tables, staged_version, **metadata):
        commit_attempts.append(max(metadata["loaded"]))
        if len(commit_attempts) == 3:
            raise InterruptedError
        original_commit(tables, staged_version, **metadata)

    monkeypatch.setattr(TableSet, "commit", fail_on_third_commit)
    with pytest.raises(InterruptedError):
        feed.warehouse_incremental_load(spark, awkward_dir, str(tmp_path))
    warehouse = FeedWarehouse(spark, f"{tmp_path}/feed_warehouse")
    warehouse.star().check_ids()
    dimensions_before = {
        name: set(collect_sorted_rows(table))
        for name, table in warehouse.star().dimensions.items()
    }

    result_df = feed.warehouse_incremental_load(spark, awkward_dir, str(tmp_path))
    assert commit_attempts[3] == commit_attempts[2]
    assert_matches_sql(result_df, awkward_dir, feed_sql.WAREHOUSE_INCREMENTAL_LOAD)
    star = warehouse.star()
    assert all(
        dimensions_before[name] <= set(collect_sorted_rows(table))
        for name, table in star.dimensions.items()
    )
    denormalized_df = feed.feed_upsert(spark, awkward_dir)
    assert collect_sorted_rows(star.join(REPORT_COLUMNS)) == collect_sorted_rows(
        denormalized_df, *REPORT_COLUMNS
    )


def test_year_is_reloaded_only_if_it_has_new_messages(spark, tmp_path):
    base_dir = write_inputs(
        tmp_path,
        incident_feed=[make_message(1), make_message(2, published="2021-01-01")],
    )
    tables = TableSet(spark, f"{base_dir}/current_reports")
    for _ in range(2):
        assert feed.feed_upsert(spark, base_dir, base_dir).count() == 2
        assert tables.latest().edition == "v00000002"
    write_inputs(tmp_path, incident_feed=[make_message(3)])
    assert feed.feed_upsert(spark, base_dir, base_dir).count() == 3
    assert tables.latest().edition == "v00000003"
