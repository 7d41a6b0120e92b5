"""DuckDB SQL equivalents of the dashboard jobs."""

from atalaya.plans.inputs_sql import FILE_ROWS, TOTAL

_KPIS = """count(fecha_hecho) AS reports, coalesce(sum(cantidad), 0)::BIGINT AS total,
    min(fecha_hecho) AS first_date, max(fecha_hecho) AS last_date,
    count(DISTINCT cod_depto) AS departments, count(DISTINCT cod_muni) AS municipalities"""

_FILTERED_ROWS = """selected AS (
    SELECT filter_id, file_rows.* FROM file_rows JOIN dashboard_filters
    ON coalesce(fecha_hecho >= date_from, true) AND coalesce(fecha_hecho <= date_to, true)
        AND (coalesce(len(departamentos), 0) = 0 OR list_contains(departamentos, departamento))
        AND (coalesce(len(zonas), 0) = 0 OR list_contains(zonas, zona))
        AND (coalesce(len(sexos), 0) = 0 OR list_contains(sexos, sexo))
        AND (coalesce(len(armas), 0) = 0 OR list_contains(armas, arma_medio))
)"""

HEADLINE_KPIS = f"WITH {FILE_ROWS} SELECT {_KPIS} FROM file_rows"

DASHBOARD_REFRESH = f"""
WITH {FILE_ROWS}
SELECT breakdown, member, count(*) AS reports, {TOTAL},
    sum(cantidad) / (SELECT nullif(sum(cantidad), 0) FROM file_rows) AS share
FROM (
    SELECT cantidad,
        unnest(['departamento', 'zona', 'sexo', 'arma_medio', 'anio', 'mes', 'fecha']) AS breakdown,
        unnest([departamento, zona, sexo, arma_medio, day[:4], day[:7], day]) AS member
    FROM (SELECT *, fecha_hecho::VARCHAR AS day FROM file_rows)
)
GROUP BY breakdown, member
"""

DASHBOARD_CUBE = f"""
WITH {FILE_ROWS}
SELECT grouping(anio, departamento, zona, sexo, arma_medio)::INT AS rolled_up,
    anio, departamento, zona, sexo, arma_medio, count(*) AS reports, {TOTAL}
FROM file_rows GROUP BY CUBE (anio, departamento, zona, sexo, arma_medio) HAVING count(*) > 0
"""

INCIDENT_SLICE = f"""
WITH {FILE_ROWS}
SELECT * EXCLUDE (anio, mes) FROM file_rows
WHERE anio BETWEEN 2015 AND 2019 AND zona = 'RURAL' AND arma_medio IN ('PROYECTIL', 'FILO O PUNTA')
"""

FILTERED_KPIS = f"""
WITH {FILE_ROWS}, {_FILTERED_ROWS}
SELECT filter_id, {_KPIS} FROM dashboard_filters LEFT JOIN selected USING (filter_id) GROUP BY ALL
"""

FILTERED_MONTHLY_TREND = f"""
WITH {FILE_ROWS}, {_FILTERED_ROWS}
SELECT filter_id, strftime(fecha_hecho, '%Y-%m') AS fecha, {TOTAL},
    sum(cantidad) / nullif(any_value(whole), 0) AS share
FROM selected
JOIN (SELECT anio, mes, sum(cantidad) AS whole FROM file_rows GROUP BY ALL) USING (anio, mes)
GROUP BY 1, 2
"""

GEOGRAPHIC_DRILLDOWN = f"""
WITH {FILE_ROWS}, nodes AS (
    SELECT [departamento, municipio, zona][:depth] AS path, count(*) AS reports, {TOTAL}
    FROM (SELECT *, unnest(range(4)) AS depth FROM file_rows) GROUP BY 1
)
SELECT len(n.path)::INT AS depth, n.path[1] AS departamento, n.path[2] AS municipio,
    n.path[3] AS zona, n.reports, n.total,
    if(len(n.path) > 0, n.total / nullif(p.total, 0), NULL) AS parent_share
FROM nodes n JOIN nodes p ON p.path IS NOT DISTINCT FROM array_pop_back(n.path)
"""

WEEKDAY_MONTH_CROSSTAB = f"""
WITH {FILE_ROWS}, cells AS (
    SELECT departamento, unnest(range(84)) AS cell, NULL AS cantidad
    FROM (SELECT DISTINCT departamento FROM file_rows)
    UNION ALL
    SELECT departamento, isodow(fecha_hecho) % 7 * 12 + mes - 1, cantidad FROM file_rows
)
SELECT departamento, (cell // 12)::INT AS dia_semana, (cell % 12 + 1)::INT AS mes,
    count(cantidad) AS reports, coalesce(sum(cantidad), 0)::BIGINT AS total
FROM cells GROUP BY ALL
"""

APPROX_FREQUENT_PROFILES = f"""
WITH {FILE_ROWS}
SELECT cod_muni, zona, sexo, arma_medio, modalidad_presunta, count(*) AS reports
FROM file_rows GROUP BY ALL HAVING 1000 * count(*) >= (SELECT count(*) FROM file_rows)
"""
