"""DuckDB SQL equivalents of the report jobs."""

from atalaya.plans.inputs_sql import FILE_ROWS, TOTAL


def _ranked_totals_sql(source: str, keys: str, order_by: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS row_no, *
    FROM (SELECT {keys}, {TOTAL} FROM {source} GROUP BY ALL)"""


def _top_n_sql(source: str, keys: str, limit: int) -> str:
    return f"{_ranked_totals_sql(source, keys, f'total DESC, {keys}')} QUALIFY row_no <= {limit}"


def _department_year_totals_sql(source: str) -> str:
    return _ranked_totals_sql(
        source, "departamento, anio", "anio DESC, total DESC, departamento"
    )


def report_sql(
    source: str, ranking_name: str, ranking_keys: str, ranking_limit: int
) -> str:
    """Return SQL that unions the three analyses common to both reports with a top-N ranking."""
    queries = {
        "por_departamento_anio": _department_year_totals_sql(source),
        "tendencia_mensual": _ranked_totals_sql(source, "anio, mes", "anio, mes"),
        "arma_zona_top10": _top_n_sql(source, "arma_medio, zona", 10),
        ranking_name: _top_n_sql(source, ranking_keys, ranking_limit),
    }
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS result_name, row_no, a::VARCHAR AS key_1, b::VARCHAR AS key_2, total
        FROM ({query}) r(row_no, a, b, total)""" for name, query in queries.items())


TOTALS_BY_DEPARTMENT_YEAR = f"""
WITH {FILE_ROWS}
SELECT departamento, anio, {TOTAL} FROM file_rows GROUP BY ALL
ORDER BY anio DESC, total DESC, departamento
"""

TOP_WEAPON_ZONE = f"WITH {FILE_ROWS} {_top_n_sql('file_rows', 'arma_medio, zona', 10)}"

TOP_MUNICIPALITIES = (
    f"WITH {FILE_ROWS} {_top_n_sql('file_rows', 'municipio, departamento', 20)}"
)

TOP_MUNICIPALITIES_BY_CODE = f"""
WITH {FILE_ROWS}, places AS (
    SELECT cod_depto, cod_muni, departamento, municipio,
        (sum(sum(cantidad)) OVER code)::BIGINT AS total,
        (sum(sum(cantidad)) OVER code - sum(cantidad))::BIGINT AS elsewhere
    FROM file_rows WHERE cod_muni IS NOT NULL
    GROUP BY cod_depto, cod_muni, departamento, municipio
    WINDOW code AS (PARTITION BY cod_muni)
    QUALIFY 1 = row_number() OVER (
        code ORDER BY cod_depto IS NULL OR departamento IS NULL OR municipio IS NULL, count(*) DESC,
            cod_depto NULLS FIRST, departamento NULLS FIRST, municipio NULLS FIRST
    )
)
SELECT (row_number() OVER (ORDER BY total DESC, cod_muni))::INT AS row_no, *
FROM places QUALIFY row_no <= 20
"""

TOP_SEX_MODALITY = f"""
WITH {FILE_ROWS}
SELECT row_no, sexo, modalidad_presunta, left(sexo, 1) || ' — ' || modalidad_presunta AS label,
    total
FROM ({_top_n_sql("file_rows", "sexo, modalidad_presunta", 15)})
"""

MONTHLY_TREND = f"""
WITH {FILE_ROWS}
SELECT anio, mes, strftime(fecha_hecho, '%Y-%m') AS fecha, {TOTAL} FROM file_rows GROUP BY ALL
ORDER BY anio, mes
"""

LEADING_MUNICIPALITIES = f"""
WITH {FILE_ROWS}
SELECT departamento, anio,
    (row_number() OVER (place ORDER BY total DESC, municipio))::INT AS row_no,
    municipio, total, total / nullif(sum(total) OVER place, 0) AS share
FROM (SELECT departamento, anio, municipio, {TOTAL} FROM file_rows GROUP BY ALL)
WINDOW place AS (PARTITION BY departamento, anio)
QUALIFY row_no <= 3
"""

DEPARTMENT_YEAR_CHANGE = f"""
WITH {FILE_ROWS}, years AS (SELECT departamento, anio, {TOTAL} FROM file_rows GROUP BY ALL)
SELECT y.*, p.total AS previous_total, (y.total - p.total) / nullif(p.total, 0) AS change_rate,
    (SELECT 1 + count(*) FROM years o WHERE o.anio = y.anio AND o.total > y.total)::INT AS year_rank
FROM years y
LEFT JOIN years p ON p.departamento IS NOT DISTINCT FROM y.departamento AND p.anio = y.anio - 1
"""

RESULT_PAGE = f"""
WITH {FILE_ROWS}
SELECT row_no::BIGINT AS row_no, departamento, anio, total, count(*) OVER () AS total_rows,
    (count(*) OVER () + 19) // 20 AS total_pages
FROM ({_department_year_totals_sql("file_rows")})
QUALIFY row_no BETWEEN 41 AND 60
"""

FILE_ANALYSIS_REPORT = f"""
WITH {FILE_ROWS} {report_sql("file_rows", "top_municipios", "municipio, departamento", 20)}
"""

STORED_RESULTS_REPLAY = f"""
WITH {FILE_ROWS}
SELECT cod_muni, municipio, anio, {TOTAL}, max(fecha_hecho) AS last_date FROM file_rows GROUP BY ALL
"""
