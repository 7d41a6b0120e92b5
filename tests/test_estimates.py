"""Tests that approximate counts and percentiles stay within their stated error bounds."""

from atalaya.plans import dashboard, series
from atalaya.plans.inputs_sql import FILE_ROWS, TOTAL
from atalaya.sources.tables import INCIDENTS
from tests.compare import assert_approx_percentile, collect_sorted_rows, run_sql

EXACT_DISTRIBUTION_SQL = f"""
WITH {FILE_ROWS}
SELECT anio, count(*), count(DISTINCT cod_muni), count(DISTINCT (cod_muni, fecha_hecho))
FROM file_rows WHERE cod_muni IS NOT NULL GROUP BY ROLLUP (anio) ORDER BY anio
"""


def test_approx_distinct_counts_are_within_tolerance(spark, medium_dir, awkward_dir):
    for input_dir in (medium_dir, awkward_dir):
        exact_rows = [
            tuple(row.values())
            for row in run_sql(input_dir, EXACT_DISTRIBUTION_SQL).to_pylist()
        ]
        approx_rows = collect_sorted_rows(
            dashboard.approx_distinct_kpis(spark, input_dir)
        )
        for actual, expected in zip(approx_rows, exact_rows, strict=True):
            assert actual[:2] == expected[:2]
            assert all(
                abs(a - b) <= max(2, 0.05 * b) for a, b in zip(actual[2:], expected[2:])
            )


def test_duplicates_and_row_order_do_not_change_distinct_counts(
    spark, medium_dir, tmp_path
):
    df = INCIDENTS.read(spark, medium_dir)
    df.union(df).repartition(5).write.parquet(INCIDENTS.path(str(tmp_path)))
    baseline_counts, counts_with_duplicates = (
        collect_sorted_rows(
            dashboard.approx_distinct_kpis(spark, input_dir).drop("reports")
        )
        for input_dir in (medium_dir, str(tmp_path))
    )
    assert baseline_counts == counts_with_duplicates


def test_national_percentiles_are_within_tolerance(spark, data_dir):
    sql = f"WITH {FILE_ROWS} SELECT {TOTAL} FROM file_rows GROUP BY anio, mes ORDER BY anio, mes"
    totals = run_sql(data_dir, sql)["total"].to_pylist()[12:]
    actual = collect_sorted_rows(series.approx_monthly_cuts(spark, data_dir))
    assert [row[:2] for row in actual] == [(33, len(totals)), (66, len(totals))]
    for percentile, _, estimate in actual:
        assert_approx_percentile(estimate, percentile, totals)


def test_department_percentiles_are_within_tolerance(spark, data_dir, many_partitions):
    sql = f"""
    WITH {FILE_ROWS} SELECT departamento, list(total) AS totals
    FROM (SELECT departamento, cod_muni, anio, mes, {TOTAL} FROM file_rows GROUP BY ALL) GROUP BY 1
    """
    totals = dict(zip(*run_sql(data_dir, sql).to_pydict().values()))
    actual = collect_sorted_rows(series.approx_municipality_cuts(spark, data_dir))
    assert len(actual) == 2 * len(totals)
    for department, percentile, n, estimate in actual:
        assert n == len(totals[department])
        assert_approx_percentile(estimate, percentile, totals[department])


def test_approx_jobs_handle_empty_input(spark, empty_dir):
    for job in (series.approx_monthly_cuts, series.approx_municipality_cuts):
        assert job(spark, empty_dir).count() == 0
    assert collect_sorted_rows(dashboard.approx_distinct_kpis(spark, empty_dir)) == [
        (None, 0, 0, 0)
    ]
