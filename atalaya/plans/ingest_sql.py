"""DuckDB SQL equivalents of the ingest jobs."""

from atalaya.plans.inputs_sql import (
    API_ROWS,
    FILE_ROWS,
    FILLED_CLASS,
    TEXT_FIELDS,
    parse_int_sql,
    parse_date_sql,
)
from atalaya.schemas import API_KEYS, PUBLISHED_HEADERS, REPORT_COLUMNS

RESPONSE_VERDICTS = """verdicts AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc) <> 'ARRAY' THEN 'not_array'
        WHEN NOT list_has_all(['OBJECT'], json_type(doc, '$[*]')) THEN 'bad_record'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_pages)
)"""

_LATEST_PAGES = f"""{RESPONSE_VERDICTS}, latest_pages AS (
    SELECT *, json_array_length(doc)::BIGINT AS size FROM verdicts WHERE verdict = 'ok'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY pull_id, page_offset)
)"""

PAGE_RECORDS = f"""{_LATEST_PAGES}, page_records AS (
    SELECT pull_id, page_offset, record_no::INT AS record_no,
        {", ".join(f"record ->> '{key}' AS {name}" for key, name in API_KEYS.items())}
    FROM (
        SELECT pull_id, page_offset, unnest(range(size)) AS record_no,
            unnest(json_extract(doc, '$[*]')) AS record
        FROM latest_pages
    )
)"""

API_RESPONSE_AUDIT = f"""
WITH {RESPONSE_VERDICTS}
SELECT response_id, pull_id, verdict,
    CASE WHEN verdict = 'ok' THEN json_array_length(doc)::INT END AS records
FROM verdicts
"""

API_PAGES_INGEST = f"WITH {PAGE_RECORDS} SELECT * FROM page_records"

# Recursively follow page offsets to find each pull's reachable pages. Requires ``latest_pages``.
PAGINATION_CTES = """steps AS MATERIALIZED (
    SELECT pull_id, page_offset, size, size = 0 OR size < page_size AS ends FROM latest_pages
),
walk AS (
    SELECT * FROM steps WHERE page_offset = 0
    UNION ALL
    SELECT s.* FROM walk w
    JOIN steps s ON s.pull_id = w.pull_id AND s.page_offset = w.page_offset + w.size
    WHERE NOT w.ends
)"""

API_PAGED_DOWNLOAD = f"""
WITH RECURSIVE {_LATEST_PAGES}, {PAGINATION_CTES}
SELECT pull_id, if(bool_or(ends), 'complete', 'failed') AS status, count(size) AS pages,
    coalesce(sum(size), 0)::BIGINT AS records
FROM (SELECT DISTINCT pull_id FROM api_pages) LEFT JOIN walk USING (pull_id)
GROUP BY pull_id
"""

# Tokenize each file into fields, keeping each field's trailing comma or line terminator.
CSV_RECORDS = rf"""tokens AS (
    SELECT file_id, unnest(parts) AS token, unnest(range(len(parts))) AS place
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(csv_text, '^\x{{FEFF}}', '') || chr(10),
            '(?:"(?:[^"]|"")*"|[^,\n]*?)(?:,|\r?\n)'
        ) AS parts
        FROM csv_files
    )
), lines AS (
    SELECT file_id, list(field ORDER BY place) AS fields,
        row_number() OVER (PARTITION BY file_id ORDER BY line) AS line_no
    FROM (
        SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS bare,
            nullif(if(bare LIKE '"%"', replace(bare[2:-2], '""', '"'), bare), '') AS field,
            count_if(NOT ends_with(token, ',')) OVER (PARTITION BY file_id ORDER BY place)
                + ends_with(token, ',')::INT AS line
        FROM tokens
    )
    GROUP BY file_id, line
    HAVING count(*) > 1 OR max(bare) <> ''
), files AS (
    SELECT file_id, CASE
        WHEN file_id < max(file_id) OVER (PARTITION BY file_name) THEN 'superseded'
        WHEN fields IS NULL THEN 'empty'
        WHEN fields IS DISTINCT FROM {list(PUBLISHED_HEADERS)} THEN 'bad_header'
        ELSE 'ok' END AS status
    FROM csv_files LEFT JOIN (SELECT * FROM lines WHERE line_no = 1) USING (file_id)
), csv_records AS (
    SELECT file_id, len(fields) <> 11 AS is_ragged,
        CASE WHEN regexp_full_match(fields[1], ' *\d\d?/\d\d?/\d{{4}} *')
            AND NOT contains(fields[1], '/0000')
            THEN try_strptime(trim(fields[1]), '%d/%m/%Y')::DATE END AS fecha_hecho,
        {", ".join(f"fields[{idx}] AS {name}" for idx, name in enumerate(REPORT_COLUMNS[1:], 2))}
    FROM lines JOIN files USING (file_id)
    WHERE status = 'ok' AND line_no > 1
)"""

CSV_INGEST = f"""
WITH {CSV_RECORDS}
SELECT file_id, fecha_hecho, {TEXT_FIELDS}, {FILLED_CLASS},
    coalesce({parse_int_sql("r.cantidad")}, 1) AS cantidad
FROM csv_records r WHERE NOT is_ragged AND fecha_hecho IS NOT NULL
"""

CSV_FILE_AUDIT = f"""
WITH {CSV_RECORDS}
SELECT file_id, status,
    if(status = 'ok', count(is_ragged), NULL) AS records,
    if(status = 'ok', count(*) FILTER (is_ragged), NULL) AS ragged,
    if(status = 'ok', count(*) FILTER (NOT is_ragged AND fecha_hecho IS NULL), NULL) AS undated,
    if(status = 'ok', count(fecha_hecho) FILTER (NOT is_ragged), NULL) AS loaded
FROM files LEFT JOIN csv_records USING (file_id)
GROUP BY file_id, status
"""

CLEAN_API_RECORDS = f"WITH {API_ROWS} SELECT * FROM api_rows"

STRICT_LOAD_CHECK = f"""
SELECT 'fecha_hecho' AS column_name, fecha_hecho AS raw_value, count(*) AS records
FROM api_records WHERE fecha_hecho IS NOT NULL AND {parse_date_sql("fecha_hecho")} IS NULL
GROUP BY fecha_hecho
UNION ALL
SELECT 'cantidad', cantidad, count(*)
FROM api_records WHERE cantidad IS NOT NULL AND {parse_int_sql("cantidad")} IS NULL
GROUP BY cantidad
"""

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS records,
        count(*) - count({name}) AS null_count, avg(({name} IS NULL)::INT) AS null_rate
    FROM {source}"""
    for source, names in (("incidents", REPORT_COLUMNS), ("api_records", API_KEYS))
    for name in names
)

LOCATION_NAME_CONFLICTS = f"""
WITH {FILE_ROWS}
SELECT cod_depto, cod_muni, departamento, municipio,
    (count(*) OVER (PARTITION BY cod_depto, cod_muni))::INT AS spellings,
    count(*) AS reports, min(fecha_hecho) AS first_date, max(fecha_hecho) AS last_date
FROM file_rows WHERE cod_depto IS NOT NULL AND cod_muni IS NOT NULL
GROUP BY cod_depto, cod_muni, departamento, municipio
QUALIFY spellings > 1
"""
