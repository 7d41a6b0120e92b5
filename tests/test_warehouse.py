"""Tests for building, reusing, rebuilding and validating the persisted star schema."""

import pytest
from pyspark.sql.functions import lit, raise_error

from atalaya.cli import JOBS
from atalaya.operators import joins, olap
from atalaya.operators.cleaning import clean_incidents
from atalaya.plans import warehouse as jobs
from atalaya.plans.inputs import read_api_incidents
from atalaya.sinks.results import read_results
from atalaya.sinks.tables import read_table
from atalaya.warehouse.star import (
    IntegrityError,
    StarSchema,
    build_dimensions,
    build_facts,
)
from atalaya.warehouse.store import Warehouse
from tests.compare import collect_sorted_rows
from tests.made_up import make_api_record, make_df, make_response, write_inputs

# Synthetic records covering a null weapon and one municipality code with two names.
RECORDS = [
    make_api_record("2024-03-03", cantidad="2"),
    make_api_record("2024-05-01", arma_medio=None),
    make_api_record("2024-12-31", cod_muni="76001", municipio="BETA", cantidad="3"),
    make_api_record(
        "2025-01-01", cod_muni="76001", municipio="BETA NUEVA", cantidad="4"
    ),
]


@pytest.fixture
def clean(spark):
    return clean_incidents(make_df(spark, "api_records", RECORDS))


def _get_file_mtimes(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def _raise_connection_error():
    raise ConnectionError("The source is down")


def test_join_on_codes_drops_and_duplicates_facts_but_lossless_join_does_not(clean):
    dimensions = build_dimensions(clean)
    assert collect_sorted_rows(dimensions["dim_arma"]) == [
        (1, "PROYECTIL", 3),
        (2, None, 1),
    ]
    assert collect_sorted_rows(dimensions["dim_tiempo"], "tiempo_id", "dia_semana")[
        0
    ] == (1, 0)
    for lossless, expected_counts in ((True, [1, 2, 3, 4]), (False, [2, 3, 3, 4, 4])):
        facts_df = build_facts(clean, dimensions, lossless)
        assert sorted(row.cantidad for row in facts_df.collect()) == expected_counts


def test_lossless_star_schema_analyses_match_flat_table(spark, awkward_dir, tmp_path):
    flat_df = read_api_incidents(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.ensure(lambda: flat_df)
    for analysis in olap.WAREHOUSE_REPORT:
        assert collect_sorted_rows(
            analysis(warehouse.star().join(analysis.keys))
        ) == collect_sorted_rows(analysis(flat_df))


def test_unforced_rerun_does_not_read_source_or_write_files(spark, clean, tmp_path):
    assert Warehouse(spark, str(tmp_path)).ensure(lambda: clean) == "built"
    original_mtimes = _get_file_mtimes(tmp_path)
    assert Warehouse(spark, str(tmp_path)).ensure(_raise_connection_error) == "skipped"
    assert _get_file_mtimes(tmp_path) == original_mtimes


def test_forced_run_replaces_all_tables_atomically(spark, clean, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def get_row_counts():
        star = warehouse.star()
        return [df.count() for df in (*star.dimensions.values(), star.facts)]

    warehouse.ensure(lambda: clean.limit(1))
    with pytest.raises(ConnectionError):
        warehouse.ensure(_raise_connection_error, force=True)
    failing_measure_df = clean.withColumn("cantidad", raise_error("broken").cast("int"))
    with pytest.raises(Exception, match="broken"):
        warehouse.ensure(lambda: failing_measure_df, force=True)
    assert get_row_counts() == [1, 1, 1, 1, 1]
    assert warehouse.ensure(lambda: clean, force=True) == "rebuilt"
    assert get_row_counts() == [4, 3, 2, 1, 4]


def test_restarted_build_matches_uninterrupted_build(spark, clean, tmp_path):
    restarted, uninterrupted = (
        Warehouse(spark, str(tmp_path / name)) for name in ("stopped", "steady")
    )
    stale_dimensions = build_dimensions(
        clean.withColumn("arma_medio", lit("LEFT OVER"))
    )
    Warehouse(spark, str(tmp_path / "stopped")).write_dimensions(stale_dimensions)
    assert not restarted.is_built()
    assert [
        warehouse.ensure(lambda: clean) for warehouse in (restarted, uninterrupted)
    ] == ["built", "built"]
    assert collect_sorted_rows(restarted.star().facts) == collect_sorted_rows(
        uninterrupted.star().facts
    )
    for name, expected_df in uninterrupted.star().dimensions.items():
        assert collect_sorted_rows(
            restarted.star().dimensions[name]
        ) == collect_sorted_rows(expected_df)
    assert sum(path.is_dir() for path in tmp_path.glob("stopped/v*/*")) == 5


def test_seeded_tables_can_be_queried_with_sql(spark, tmp_path):
    for delivery_count in (1, 2):
        data_dir = write_inputs(tmp_path, api_records=RECORDS)
        jobs.warehouse_seed(spark, data_dir, data_dir, force=True, database="seeded")
        assert len(spark.catalog.listTables("seeded")) == 5
        assert spark.table("seeded.dim_arma").columns == ["arma_id", "arma_medio"]
        totals_df = spark.sql("""SELECT anio, sum(cantidad) FROM seeded.fact_homicidios
            JOIN seeded.dim_tiempo USING (tiempo_id) GROUP BY anio""")
        assert collect_sorted_rows(totals_df) == [
            (2024, 8 * delivery_count),
            (2025, 8 * delivery_count),
        ]


def test_skipped_seed_reregisters_its_tables_in_catalog(spark, tmp_path):
    first_dir = write_inputs(tmp_path / "first", api_records=[make_api_record()])
    second_dir = write_inputs(tmp_path / "second", api_records=[make_api_record()] * 2)
    for data_dir, expected_count in ((first_dir, 1), (second_dir, 2), (first_dir, 1)):
        jobs.warehouse_seed(spark, data_dir, data_dir, database="repointed")
        assert spark.table("repointed.fact_homicidios").count() == expected_count


@pytest.mark.parametrize(
    "name",
    ["warehouse_seed", "cold_start_report", "api_pages_ingest", "api_paged_download"],
)
def test_load_job_cleans_up_intermediates(spark, tmp_path, new_intermediates, name):
    data_dir = write_inputs(
        tmp_path, api_records=RECORDS, api_pages=[make_response(1, 1)]
    )
    assert JOBS[name](spark, data_dir, data_dir).count() > 0
    assert not new_intermediates()


def test_report_scans_facts_once_when_dimension_is_too_large_to_broadcast(
    spark, monkeypatch
):
    records = [
        make_api_record(modalidad_presunta=f"note {n % 50} " * 20) for n in range(100)
    ]
    clean_df = clean_incidents(make_df(spark, "api_records", records))
    dimensions = build_dimensions(clean_df)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    facts_df = build_facts(clean_df, dimensions)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    star = StarSchema(facts_df.mapInArrow(count_rows, facts_df.schema), dimensions)
    totals = star.totals_by_each(olap.get_groupings(olap.WAREHOUSE_REPORT))
    for analysis in olap.WAREHOUSE_REPORT:
        assert collect_sorted_rows(totals[analysis.name]) == collect_sorted_rows(
            olap.totals_by(clean_df, *analysis.keys)
        )
    assert rows_read.value == 100


def test_integrity_checks_detect_orphaned_ids_duplicate_ids_and_missing_facts(clean):
    dimensions = build_dimensions(clean)
    facts_df = build_facts(clean, dimensions)
    weapons_df = dimensions["dim_arma"]
    with pytest.raises(IntegrityError, match="arma_id 2 names 0"):
        StarSchema(
            facts_df, dimensions | {"dim_arma": weapons_df.filter("arma_id = 1")}
        ).check_ids()
    with pytest.raises(IntegrityError, match="names 2"):
        StarSchema(
            facts_df, dimensions | {"dim_arma": weapons_df.union(weapons_df)}
        ).check_ids()
    with pytest.raises(IntegrityError, match=r"\(3, 9\) in the facts, \(4, 10\)"):
        StarSchema(facts_df.filter("cantidad > 1"), dimensions).check_totals(clean)


def test_report_reuses_warehouse_and_publishes_nothing_on_failure(
    spark, tmp_path, caplog
):
    output_dir = str(tmp_path)
    report_dir = f"{tmp_path}/warehouse_report"
    with pytest.raises(Exception, match="api_records"):
        jobs.olap_report_export(spark, f"{tmp_path}/nowhere", output_dir)
    assert "nothing was published" in caplog.text and not read_results(
        spark, report_dir
    )
    jobs.warehouse_seed(spark, write_inputs(tmp_path, api_records=RECORDS), output_dir)
    jobs.olap_report_export(spark, f"{tmp_path}/nowhere", output_dir)
    assert set(read_results(spark, report_dir)) == {
        analysis.name for analysis in olap.WAREHOUSE_REPORT
    }


def test_cold_start_quarantines_invalid_responses(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, api_pages=[make_response(1, 2), make_response(2, "{}", offset=2)]
    )
    assert collect_sorted_rows(jobs.cold_start_report(spark, data_dir, data_dir)) == [
        ("NORTE", 2020, 2)
    ]
    assert collect_sorted_rows(read_table(spark, data_dir, "quarantine"), "reason") == [
        ("not_array",)
    ]
