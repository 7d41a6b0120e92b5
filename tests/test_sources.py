"""Tests for Parquet, JSON and CSV sources. Malformed files and response bodies are synthetic."""

import json
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from atalaya.plans import ingest
from atalaya.schemas import (
    CSV_FILES,
    PUBLISHED_HEADERS,
    REPORT_COLUMNS,
    MissingColumnError,
)
from atalaya.sinks.tables import read_table
from atalaya.sources.csv_exports import scan_csv
from atalaya.sources.json_pages import validate_responses, scan_json
from tests.compare import collect_sorted_rows
from tests.made_up import (
    CSV_HEADER,
    make_api_record,
    make_df,
    make_incident,
    make_response,
    write_inputs,
)

CSV_LINE = '7/3/2019,05,NORTE,05001,"EL ""ALTO"",\r\nSUR",URBANA,,"",RIÑA,,2.5'


def _write_published_file(directory, incident_date, count, without=()) -> str:
    values = make_incident(fecha_hecho=incident_date, cantidad=count).values()
    row = {
        name: value
        for name, value in zip(PUBLISHED_HEADERS, values)
        if name not in without
    }
    pq.write_table(pa.Table.from_pylist([row]), directory / "incidents.parquet")
    return str(directory)


@pytest.mark.parametrize(
    "when, count",
    [
        (datetime(2020, 1, 1, 0, 30), 2),
        (datetime(2020, 1, 1, 0, 30, tzinfo=timezone.utc), 2),
        (date(2020, 1, 1), 2.0),
        ("2020/1/1", "2"),
    ],
)
def test_load_maps_published_headers_and_coerces_types(spark, tmp_path, when, count):
    loaded_df = ingest.incident_file_load(
        spark, _write_published_file(tmp_path, when, count)
    )
    actual = collect_sorted_rows(
        loaded_df, "fecha_hecho", "modalidad_presunta", "cantidad", "anio", "mes"
    )
    assert actual == [(date(2020, 1, 1), "RIÑA", 2, 2020, 1)]


def test_missing_column_error_includes_header_name(spark, tmp_path):
    data_dir = _write_published_file(
        tmp_path, "2020-01-01", 1, without=[" MODALIDAD PRESUNTA"]
    )
    with pytest.raises(MissingColumnError, match="' MODALIDAD PRESUNTA'"):
        ingest.incident_file_load(spark, data_dir)


def test_reload_overwrites_table_and_partitions_by_year(spark, tmp_path):
    older_dir = write_inputs(
        tmp_path / "older", incidents=[make_incident("2018-05-05"), make_incident()]
    )
    newer_dir = write_inputs(
        tmp_path / "newer", incidents=[make_incident(), make_incident("2021-05-05")]
    )
    ingest.incident_file_load(spark, older_dir, str(tmp_path))
    loaded_df = ingest.incident_file_load(spark, newer_dir, str(tmp_path))
    assert collect_sorted_rows(loaded_df, "anio") == [(2020,), (2021,)]
    assert {Path(file).parent.name for file in loaded_df.inputFiles()} == {
        "anio=2020",
        "anio=2021",
    }


def test_load_does_not_sort_or_change_spark_conf(spark, awkward_dir, configure):
    configure({"parquet.block.size": "2000000"})
    original_conf = spark.conf.getAll
    ingest.incident_file_load(spark, awkward_dir)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("years", [0, 3, 100])
def test_load_preserves_nulls_and_duplicates_for_any_number_of_years(
    spark, tmp_path, years
):
    rows = [
        make_incident(f"{1925 + i}-05-05", zona=None, cantidad=None)
        for i in range(years)
    ]
    data_dir = write_inputs(tmp_path, incidents=[*rows, make_incident(None), *rows])
    actual = collect_sorted_rows(
        ingest.incident_file_load(spark, data_dir), "anio", "zona", "cantidad"
    )
    assert actual == [(1925 + i // 2, None, 1) for i in range(2 * years)]


def test_validate_responses_classifies_each_body_type(spark):
    bodies = {
        "ok": [
            "[]",
            ' [\n{} ,{"zona": null}]\n',
            '[{"a":1,"a":2}]',
            '[{"x":{"y":[1.5]}}]',
        ],
        "bad_json": [
            None,
            "",
            " ",
            "[",
            "[] x",
            "[]]",
            "[],[]",
            "[{},]",
            "[{'a':1}]",
            "<html>",
        ],
        "not_array": ["{}", '{"error":true}', "null", "7", '"[]"'],
        "bad_record": ["[1]", "[{},null]", "[[{}]]", '[""]', '[{},"x"]'],
    }
    bodies["bad_json"] += [
        '[{"a":NaN}]',
        '[{"a":01.5}]',
        '[{"a":1.}]',
        '[{"a":1.5,2:3}]',
    ]
    cases = [
        (verdict, body) for verdict, examples in bodies.items() for body in examples
    ]
    responses_df = make_df(
        spark,
        "api_pages",
        [make_response(i, body) for i, (_, body) in enumerate(cases)],
    )
    actual = collect_sorted_rows(
        validate_responses(responses_df), "response_id", "verdict"
    )
    assert [(verdict, cases[i][1]) for i, verdict in actual] == cases


def test_json_number_literals_are_preserved_verbatim(spark, tmp_path):
    numbers = ["2", "2.50", "-0.5", "1e2", "12345678.5"]
    records = [f'{{"zona":"a\\":1.0","cantidad" : {number}}}' for number in numbers]
    data_dir = write_inputs(
        tmp_path, api_pages=[make_response(1, f"[{','.join(records)}]")]
    )
    actual = collect_sorted_rows(
        ingest.api_pages_ingest(spark, data_dir), "record_no", "cantidad", "zona"
    )
    assert actual == [(i, number, 'a":1.0') for i, number in enumerate(numbers)]


def test_ingests_latest_valid_response_and_quarantines_invalid_ones(spark, tmp_path):
    responses = [
        make_response(1, 2),
        make_response(2, 1),
        make_response(3, "[{"),
        make_response(4, 2, status=500),
    ]
    data_dir = write_inputs(tmp_path, api_pages=responses)
    assert ingest.api_pages_ingest(spark, data_dir, data_dir).count() == 1
    quarantine_df = read_table(spark, data_dir, "quarantine")
    assert collect_sorted_rows(quarantine_df, "response_id", "reason") == [
        (3, "bad_json"),
        (4, "http_error"),
    ]


def test_large_bodies_and_files_are_not_truncated(spark, tmp_path):
    long_value = 'x"\\,\n' * 100_000
    body = json.dumps(
        [
            make_api_record(zona=long_value),
            *[make_api_record()] * 5000,
            make_api_record(cantidad=2.5),
        ]
    )
    escaped = long_value.replace('"', '""')
    text = "\n".join(
        [CSV_HEADER, *[CSV_LINE] * 5000, CSV_LINE.replace("URBANA", f'"{escaped}"')]
    )
    files = [{"file_id": 1, "file_name": "a", "csv_text": text}]
    data_dir = write_inputs(
        tmp_path, api_pages=[make_response(1, body)], csv_files=files
    )
    for job, expected_count in (
        (ingest.api_pages_ingest, 5002),
        (ingest.csv_ingest, 5001),
    ):
        zones = collect_sorted_rows(job(spark, data_dir), "zona")
        assert len(zones) == expected_count and zones[-1] == (long_value,)


def test_scan_json_reads_records_and_rejects_non_arrays(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '[{"_modalidad_presunta": "RI\\u00d1A",\n"cantidad": 2}, {}]'
    )
    (tmp_path / "b.json").write_text("[]")
    records_df = scan_json(spark, str(tmp_path))
    assert tuple(records_df.columns) == REPORT_COLUMNS
    assert collect_sorted_rows(records_df, "modalidad_presunta", "cantidad") == [
        ("RIÑA", "2"),
        (None, None),
    ]
    (tmp_path / "c.json").write_text('{"error": true}')
    with pytest.raises(Exception, match="c.json is no array of records: not_array"):
        scan_json(spark, str(tmp_path)).collect()


def test_scan_csv_reads_records_and_rejects_mismatched_header(spark, tmp_path):
    line = CSV_LINE.replace("\r", "")
    (tmp_path / "a.csv").write_text(f"\ufeff{CSV_HEADER}\n{line}\n")
    actual = collect_sorted_rows(
        scan_csv(spark, str(tmp_path)), "cod_depto", "municipio", "modalidad_presunta"
    )
    assert actual == [("05", 'EL "ALTO",\nSUR', "RIÑA")]
    (tmp_path / "b.csv").write_text(
        f"{CSV_HEADER.replace('ZONA,SEXO', 'SEXO,ZONA')}\n{line}\n"
    )
    with pytest.raises(Exception, match="b.csv"):
        scan_csv(spark, str(tmp_path)).collect()


def test_csv_files_are_loaded_or_quarantined_with_reason(spark, tmp_path):
    undated_line = CSV_LINE.replace("7/3/2019", "2019")
    file_contents = [
        ("a", f"{CSV_HEADER}\n{CSV_LINE}"),
        ("a", f"\ufeff{CSV_HEADER}\r\n\r\n{CSV_LINE}\r\n{CSV_LINE},\r\n{undated_line}"),
        ("b", "ZONA\nRURAL"),
        ("c", None),
    ]
    files = [
        dict(zip(CSV_FILES.names, (i, *file))) for i, file in enumerate(file_contents)
    ]
    data_dir = write_inputs(tmp_path, csv_files=files)
    location = ("05", "NORTE", "05001", 'EL "ALTO",\r\nSUR', "URBANA")
    expected_row = (1, date(2019, 3, 7), *location, None, None, "RIÑA", "SIN DATO", 3)
    assert collect_sorted_rows(ingest.csv_ingest(spark, data_dir, data_dir)) == [
        expected_row
    ]
    quarantine_df = read_table(spark, data_dir, "records").filter(
        "destination = 'quarantine'"
    )
    assert collect_sorted_rows(quarantine_df, "file_id", "reason", "record") == [
        (0, "superseded", None),
        (1, "ragged", f"{CSV_LINE},"),
        (1, "undated", undated_line),
        (2, "bad_header", None),
        (3, "empty", None),
    ]
