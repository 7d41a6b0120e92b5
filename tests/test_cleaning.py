"""Tests for lenient and strict parsing of dates and counts. The invalid values are synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from atalaya.functions.parsing import day_first_date, whole_number, year_first_date
from atalaya.operators.cleaning import clean_incidents, coerce_count
from atalaya.operators.quality import UnparseableValuesError
from atalaya.plans import ingest
from atalaya.schemas import PUBLISHED_HEADERS, REPORT_COLUMNS, MissingColumnError
from atalaya.sinks.tables import read_table
from tests.compare import collect_sorted_rows
from tests.made_up import make_api_record, make_df, write_inputs

SAMPLE_DATE = date(2024, 3, 7)


def _parse_texts(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(col("text"))).collect())


def test_parses_year_first_dates(spark):
    valid = [
        "2024-03-07",
        "2024/3/7",
        " 2024-3-07 ",
        "2024-03-07T25:61",
        "2024/03/07 a/b",
    ]
    invalid = [
        "2024",
        "2024-03",
        "07/03/2024",
        "2023-02-29",
        "2024-03/07",
        "2024-03-077",
        "24-03-07",
    ]
    invalid += [
        "\t2024-03-07",
        "2024-03-07\n",
        "2024-03-07x",
        "+2024-03-07",
        "0000-03-07",
        "",
        None,
    ]
    actual = _parse_texts(spark, year_first_date, valid + invalid)
    assert actual == dict.fromkeys(valid, SAMPLE_DATE) | dict.fromkeys(invalid)


def test_parses_day_first_dates(spark):
    valid = ["07/03/2024", "7/3/2024", " 7/03/2024 "]
    invalid = [
        "2024-03-07",
        "31/02/2024",
        "7/3/24",
        "7-3-2024",
        "07/03/2024 10:00",
        "",
        None,
    ]
    assert _parse_texts(spark, day_first_date, valid + invalid) == dict.fromkeys(
        valid, SAMPLE_DATE
    ) | dict.fromkeys(invalid)


def test_counts_are_rounded_half_away_from_zero_without_floating_point(spark):
    expected = {
        "2.5": 3,
        "-0.5": -1,
        "+2": 2,
        " 02 ": 2,
        "0": 0,
        "1.4": 1,
        ".5": 1,
        "2.": 2,
    }
    expected |= {"2.4" + "9" * 50: 2, "0" * 50 + "7": 7, "2147483647.4": 2**31 - 1}
    expected |= dict.fromkeys(
        ["2147483647.5", "9" * 50, "1,5", "1e2", "NaN", "DOS", ".", "", None]
    )
    assert _parse_texts(spark, whole_number, expected) == expected


def test_numeric_counts_are_coerced_like_string_counts(spark):
    counts_df = spark.createDataFrame(
        [(2.5,), (float("nan"),), (1e20,), (None,)], "cantidad double"
    )
    assert [row.cantidad for row in coerce_count(counts_df).collect()] == [3, 1, 1, 1]


def test_lenient_cleaning_preserves_duplicates_and_raw_text(spark):
    dirty_record = make_api_record(
        "2024/3/7", zona=" rural", spoa_caracterizacion=None, cantidad="x"
    )
    raw_df = make_df(
        spark, "api_records", [dirty_record, dirty_record, make_api_record("2024")]
    )
    for input_df in (raw_df, raw_df.toDF(*PUBLISHED_HEADERS)):
        clean_df = clean_incidents(input_df)
        assert tuple(clean_df.columns) == REPORT_COLUMNS
        actual = collect_sorted_rows(
            clean_df, "fecha_hecho", "zona", "spoa_caracterizacion", "cantidad"
        )
        assert actual == [(SAMPLE_DATE, " rural", "SIN DATO", 1)] * 2


def test_missing_column_error_includes_column_name(spark):
    raw_df = make_df(spark, "api_records", [make_api_record()]).drop(
        "_modalidad_presunta"
    )
    with pytest.raises(MissingColumnError, match="'_modalidad_presunta'"):
        clean_incidents(raw_df)


@pytest.mark.parametrize(
    "record, complaint",
    [
        (make_api_record("ayer"), "fecha_hecho 'ayer'"),
        (make_api_record(cantidad=""), "cantidad ''"),
    ],
)
def test_strict_cleaning_raises_on_unparseable_values(spark, record, complaint):
    with pytest.raises(SparkRuntimeException, match=complaint):
        clean_incidents(make_df(spark, "api_records", [record]), strict=True).collect()


def test_strict_load_rejects_unparseable_values_without_writing_output(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, api_records=[make_api_record(), make_api_record(None, cantidad="DOS")]
    )
    with pytest.raises(UnparseableValuesError, match="cantidad 'DOS'"):
        ingest.strict_load(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_strict_load_tolerates_nulls(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, api_records=[make_api_record(cantidad=None), make_api_record(None)]
    )
    violations_df = ingest.strict_load_check(spark, input_dir, str(tmp_path))
    assert (violations_df.columns, violations_df.count()) == (
        ["column_name", "raw_value", "records"],
        0,
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "clean_records"), "cantidad"
    ) == [(1,)]
