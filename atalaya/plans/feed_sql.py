"""DuckDB SQL equivalents of the change feed batch jobs."""

from atalaya.plans.inputs_sql import LIVE_REPORTS, TOTAL

_LOCATION_COLUMNS = "cod_depto, departamento, cod_muni, municipio, zona"

FEED_UPSERT = f"WITH {LIVE_REPORTS} SELECT * FROM live_reports"

WAREHOUSE_INCREMENTAL_LOAD = f"""
WITH {LIVE_REPORTS}, mentions AS (
    SELECT {_LOCATION_COLUMNS}, year(published_at)::INT AS batch, NULL AS cantidad
    FROM incident_feed WHERE NOT withdrawn AND fecha_hecho IS NOT NULL
    UNION ALL
    SELECT {_LOCATION_COLUMNS}, NULL, cantidad FROM live_reports
)
SELECT
    row_number() OVER (ORDER BY min(batch), cod_depto, cod_muni, zona, departamento, municipio)
        AS ubicacion_id,
    {_LOCATION_COLUMNS}, min(batch) AS first_batch, count(cantidad) AS facts,
    coalesce(sum(cantidad), 0)::BIGINT AS total
FROM mentions GROUP BY {_LOCATION_COLUMNS}
"""

MONTH_COMPLETENESS = f"""
WITH {LIVE_REPORTS}, messages AS (
    SELECT DISTINCT report_id, revision, published_at, withdrawn, coalesce(cantidad, 1) AS cantidad,
        strftime(fecha_hecho, '%Y-%m') AS fecha, last_day(fecha_hecho) + 1 AS deadline
    FROM incident_feed
), at_month_end AS (
    SELECT fecha, {TOTAL} FROM messages m
    WHERE NOT withdrawn AND published_at < deadline AND NOT EXISTS (
        SELECT 1 FROM messages later
        WHERE later.report_id = m.report_id AND later.revision > m.revision
            AND later.published_at < m.deadline
    )
    GROUP BY fecha
), at_last AS (SELECT strftime(fecha_hecho, '%Y-%m') AS fecha, {TOTAL} FROM live_reports GROUP BY 1)
SELECT fecha, coalesce(at_month_end.total, 0) AS known_total,
    coalesce(at_last.total, 0) AS final_total, known_total / nullif(final_total, 0) AS completeness
FROM (SELECT DISTINCT fecha FROM messages WHERE fecha IS NOT NULL)
LEFT JOIN at_month_end USING (fecha) LEFT JOIN at_last USING (fecha)
"""
