"""Tests for folder ingestion and extract diffs. The malformed files are synthetic."""

import gzip
import json
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import substring_index, url_decode

from atalaya import cli
from atalaya.plans import ingest, ingest_sql
from atalaya.schemas import REPORT_COLUMNS
from atalaya.sinks.tables import read_table
from atalaya.sources import csv_exports
from atalaya.sources.folders import SMALL_FILE_BYTES, TextFolder
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    CSV_HEADER,
    make_api_record,
    generate_dirty_tables,
    make_incident,
    write_inputs,
)

CSV_LINE = '7/3/2019,05,NORTE,05001,"EL ""ALTO"",\r\n\r\nSUR",URBANA,,"",RIÑA,,2.5'


def _write_files(folder, file_contents: dict[str, str]) -> str:
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def _with_file_name(df):
    return df.withColumn("file", url_decode(substring_index("file", "/", -1)))


@pytest.fixture(params=["whole files", "split files"])
def either_reader(request, monkeypatch, configure):
    if request.param == "split files":
        monkeypatch.setattr(csv_exports, "WHOLE_FILE_BYTES", 5)
        configure({"spark.sql.files.maxPartitionBytes": "4096"})


def test_csv_files_are_loaded_or_quarantined_idempotently(
    spark, tmp_path, either_reader
):
    invalid_date_line = CSV_LINE.replace("7/3/2019", "2019")
    file_contents = {
        "2019/a ñ.csv": f"\ufeff{CSV_HEADER}\r\n\r\n{CSV_LINE}\r\n{CSV_LINE},\r\n{invalid_date_line}",
        "header.csv": CSV_HEADER,
        "other.csv": "ZONA\nRURAL",
        "void 1.csv": "",
    }
    folder = _write_files(tmp_path / "in", file_contents)
    for _ in range(2):
        cli.main(["csv_folder_load", "--folder", folder, "--output", str(tmp_path)])
    clean_df, quarantine_df, summary_df = (
        read_table(spark, f"{tmp_path}/csv_load", name)
        for name in ("clean_incidents", "quarantine", "summary")
    )
    location = ("05", "NORTE", "05001", 'EL "ALTO",\r\n\r\nSUR', "URBANA")
    assert collect_sorted_rows(clean_df) == [
        (date(2019, 3, 7), *location, None, None, "RIÑA", "SIN DATO", 3)
    ]
    assert collect_sorted_rows(_with_file_name(quarantine_df)) == [
        ("a ñ.csv", "ragged", f"{CSV_LINE},"),
        ("a ñ.csv", "undated", invalid_date_line),
        ("other.csv", "bad_header", None),
        ("void 1.csv", "empty", None),
    ]
    assert collect_sorted_rows(
        summary_df, "outcome", "anio", "records", "files", "total"
    ) == [
        ("loaded", 2019, 1, 1, 3),
        ("ragged", None, 1, 1, None),
        ("undated", None, 1, 1, None),
    ]


def test_dirty_csv_folder_load_matches_reference_sql(
    spark, awkward_dir, tmp_path, either_reader
):
    file_contents = {
        row["file_name"]: row["csv_text"] or ""
        for row in generate_dirty_tables()["csv_files"]
    }
    ingest.csv_folder_load(
        spark, _write_files(tmp_path / "in", file_contents), str(tmp_path)
    )
    clean_df = read_table(spark, f"{tmp_path}/csv_load", "clean_incidents")
    expected_sql = f"SELECT * EXCLUDE (file_id) FROM ({ingest_sql.CSV_INGEST})"
    assert_matches_sql(clean_df, awkward_dir, expected_sql)


def test_every_json_file_is_accounted_for(spark, tmp_path):
    records = [
        make_api_record(cantidad=2.5),
        make_api_record("2021/3/4"),
        make_api_record("ayer"),
    ]
    file_contents = {
        "a.json": json.dumps(records),
        "b.json": "[]",
        "c.json": '{"error": 1}',
        "d.json": "",
    }
    folder = _write_files(tmp_path / "in", file_contents)
    cli.main(["json_folder_load", "--folder", folder, "--output", str(tmp_path)])
    clean_df, quarantine_df, files_df = (
        read_table(spark, f"{tmp_path}/json_load", name)
        for name in ("clean_incidents", "quarantine", "files")
    )
    assert tuple(clean_df.columns) == REPORT_COLUMNS and collect_sorted_rows(
        clean_df, "cantidad"
    ) == [(1,), (3,)]
    assert collect_sorted_rows(
        _with_file_name(quarantine_df), "file", "reason", "record.fecha_hecho"
    ) == [
        ("a.json", "undated", "ayer"),
        ("c.json", "not_array", None),
        ("d.json", "empty", None),
    ]
    assert collect_sorted_rows(_with_file_name(files_df)) == [
        ("a.json", True, 2, 1, 4, date(2020, 1, 1), date(2021, 3, 4)),
        *((f"{name}.json", name == "b", 0, 0, 0, None, None) for name in "bcd"),
    ]


def test_small_files_share_tasks_and_each_file_is_read_once(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    parallelism = spark.sparkContext.defaultParallelism
    file_contents = {f"{i}.json": f"\ufeff[{i}]\r\nñ" for i in range(10 * parallelism)}
    file_contents |= {
        "small.json": " " * SMALL_FILE_BYTES,
        "large.json": " " * (SMALL_FILE_BYTES + 1),
    }
    contents_df = TextFolder(spark, _write_files(tmp_path, file_contents)).texts()
    assert sorted(collect_sorted_rows(_with_file_name(contents_df))) == sorted(
        file_contents.items()
    )
    assert contents_df.rdd.getNumPartitions() <= parallelism + 1


def test_empty_files_are_detected_without_per_file_jvm_calls(spark, tmp_path):
    file_contents = {f"{i}.json": "[]" if i else "" for i in range(3000)}
    folder = TextFolder(spark, _write_files(tmp_path, file_contents))
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        empty_files_df = folder.files_without(folder.texts())
    assert send_command_spy.call_count < len(file_contents)
    assert collect_sorted_rows(_with_file_name(empty_files_df)) == [("0.json",)]


def test_handles_compressed_files_and_empty_folder(spark, tmp_path):
    assert ingest.json_folder_load(spark, str(tmp_path)).collect() == []
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b"[{}]"))
    contents_df = TextFolder(spark, _write_files(tmp_path, {"b.json": "[]"})).texts()
    assert collect_sorted_rows(_with_file_name(contents_df)) == [
        ("a.json.gz", "[{}]"),
        ("b.json", "[]"),
    ]


def test_correction_removes_one_record_and_adds_another(spark, tmp_path):
    old_records = [make_incident(zona=None)] * 3 + [
        make_incident(cantidad=None),
        make_incident(None),
    ]
    new_records = [make_api_record(zona=None)] * 2 + [
        make_api_record(zona="urbana"),
        make_api_record(),
    ]
    input_dir = write_inputs(tmp_path, incidents=old_records, api_records=new_records)
    paths = f"{input_dir}/incidents.parquet", f"{input_dir}/api_records.parquet"
    changes_df = ingest.extract_changes(spark, *paths)
    assert collect_sorted_rows(
        changes_df, "zona", "old_copies", "new_copies", "change"
    ) == [
        ("urbana", 0, 1, "added"),
        (None, 3, 2, "removed"),
    ]
