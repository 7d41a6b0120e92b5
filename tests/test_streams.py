"""Tests for streaming jobs with incremental input and recovery from mid-batch failures."""

import pytest

from atalaya.plans import streams, streams_sql
from atalaya.sinks.table_set import TableSet
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    make_api_record,
    generate_dirty_tables,
    make_incident,
    make_message,
    write_inputs,
)

STREAMED_TABLES = {
    "stream_clean_records": "api_records",
    "stream_monthly_trend": "incidents",
    "stream_top_municipalities": "incidents",
    "stream_corrected_totals": "incident_feed",
    "stream_publication_delays": "incident_feed",
    "stream_classify_reports": "incident_feed",
}


def _remove_last_batch_commit(output_dir) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    [commits_dir] = output_dir.glob("*/_progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarts_do_not_drop_or_duplicate_rows(spark, tmp_path, name):
    job = getattr(streams, name)
    table = STREAMED_TABLES[name]
    output_dir = tmp_path / "out"
    tables = generate_dirty_tables()
    rows = tables.pop(table)
    data_dir = write_inputs(tmp_path, **tables)
    for delivery in range(3):
        write_inputs(tmp_path, **{table: rows[delivery::3]})
        result_df = job(spark, data_dir, str(output_dir))
        if delivery == 1:
            _remove_last_batch_commit(output_dir)
    assert_matches_sql(result_df, data_dir, getattr(streams_sql, name.upper()))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, name):
    table = STREAMED_TABLES[name]
    (tmp_path / f"{table}.parquet").mkdir()
    if table != "incidents":
        write_inputs(tmp_path, incidents=[make_incident()])
    assert getattr(streams, name)(spark, str(tmp_path)).count() == 0


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_input(spark, tmp_path):
    data_dir = write_inputs(tmp_path, incident_feed=[make_message(1)])
    tables = TableSet(spark, f"{data_dir}/correction_stream")
    tables.commit(tables.draft(), batch_id=5)
    with pytest.raises(Exception, match="older than its tables"):
        streams.stream_corrected_totals(spark, data_dir, data_dir)


def test_records_with_invalid_dates_are_quarantined_with_raw_values(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        api_records=[make_api_record(), make_api_record("ayer", cantidad="DOS")],
    )
    assert streams.stream_clean_records(spark, data_dir, data_dir).count() == 1
    stored_df = spark.read.parquet(f"{data_dir}/clean_stream/records")
    quarantined_df = stored_df.filter("destination = 'quarantine'")
    assert collect_sorted_rows(quarantined_df, "raw.fecha_hecho", "raw.cantidad") == [
        ("ayer", "DOS")
    ]


def test_resumed_stream_scores_with_original_model(spark, tmp_path):
    for report_id, label in enumerate(["DOLOSO", "AGRAVADO"]):
        data_dir = write_inputs(
            tmp_path,
            incidents=[make_incident(spoa_caracterizacion=label)] * (report_id + 1),
            incident_feed=[make_message(report_id, spoa_caracterizacion=None)],
        )
        predictions_df = streams.stream_classify_reports(spark, data_dir, data_dir)
    assert collect_sorted_rows(predictions_df) == [
        (0, 1, "DOLOSO", 1.0),
        (1, 1, "DOLOSO", 1.0),
    ]


def test_stream_leaves_no_config_changes_or_active_queries(spark, awkward_dir):
    original_conf = spark.conf.getAll
    streams.stream_publication_delays(spark, awkward_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
