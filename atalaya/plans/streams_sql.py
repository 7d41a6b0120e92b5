"""DuckDB SQL for the streaming jobs' stored results after all input has been processed."""

from atalaya.plans.classifiers_sql import FEATURE_LIST, LABELLED, model, scored_ctes
from atalaya.plans.inputs_sql import API_ROWS, FILE_ROWS, LIVE_REPORTS, TOTAL

STREAM_CLEAN_RECORDS = f"WITH {API_ROWS} SELECT * FROM api_rows"

STREAM_MONTHLY_TREND = f"""
WITH {FILE_ROWS}
SELECT departamento, anio, mes, count(*) AS reports, {TOTAL} FROM file_rows GROUP BY ALL
"""

STREAM_TOP_MUNICIPALITIES = f"""
WITH {FILE_ROWS}
SELECT anio,
    (row_number() OVER (PARTITION BY anio ORDER BY total DESC, municipio, departamento))::INT
        AS row_no,
    municipio, departamento, total
FROM (SELECT anio, municipio, departamento, {TOTAL} FROM file_rows GROUP BY ALL)
QUALIFY row_no <= 20
"""

STREAM_CORRECTED_TOTALS = f"""
WITH {LIVE_REPORTS}
SELECT departamento, year(fecha_hecho)::INT AS anio, count(*) AS reports, {TOTAL}
FROM live_reports GROUP BY ALL
"""

STREAM_PUBLICATION_DELAYS = """
SELECT date_trunc('week', published_at)::DATE AS week_start, count(*) AS messages,
    count(*) FILTER (revision > 1) AS corrections, count(*) FILTER (withdrawn) AS withdrawals,
    count(*) FILTER (delay > 30) AS overdue, max(delay)::INT AS max_delay
FROM (
    SELECT DISTINCT ON (report_id, revision) *, published_at::DATE - fecha_hecho AS delay
    FROM incident_feed
)
GROUP BY 1
"""

STREAM_CLASSIFY_REPORTS = f"""
WITH {LABELLED}, {model("labelled")}, unclassified AS (
    SELECT DISTINCT report_id, revision, {FEATURE_LIST} FROM incident_feed
    WHERE NOT withdrawn AND coalesce(spoa_caracterizacion, 'SIN DATO') = 'SIN DATO'
), {scored_ctes("unclassified")}
SELECT report_id, revision, predicted, probability FROM scored
"""
