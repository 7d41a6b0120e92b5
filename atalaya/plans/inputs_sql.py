"""DuckDB common table expressions for the cleaned inputs, shared by the other SQL modules."""

TEXT_FIELDS = """cod_depto, departamento, cod_muni, municipio, zona, sexo, arma_medio,
    modalidad_presunta"""
FILLED_CLASS = "coalesce(spoa_caracterizacion, 'SIN DATO') AS spoa_caracterizacion"


def parse_date_sql(column: str) -> str:
    """Build SQL that parses a year-first date string, returning null if invalid."""
    date_part = f"split_part(split_part(trim({column}, ' '), ' ', 1), 'T', 1)"
    return rf"""CASE
        WHEN regexp_full_match({date_part}, '\d{{4}}(-\d\d?-\d\d?|/\d\d?/\d\d?)') AND {date_part} >= '0001'
        THEN try_strptime(replace({date_part}, '/', '-'), '%Y-%m-%d')::DATE END"""


def parse_int_sql(column: str) -> str:
    """Build SQL that rounds a decimal string to the nearest integer, returning null if invalid."""
    trimmed = f"trim({column}, ' ')"
    integer_part = rf"try_cast('0' || regexp_extract({trimmed}, '^[+-]?(\d*)', 1) AS BIGINT)::HUGEINT"
    carry = rf"regexp_matches({trimmed}, '\.[5-9]')::INT"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(if({trimmed} LIKE '-%', -1, 1) * ({integer_part} + {carry}) AS INT) END"""


def clean_incidents_sql(relation: str) -> str:
    """Build a query that selects cleaned incidents from a relation of string columns."""
    return f"""SELECT * FROM (
        SELECT {parse_date_sql("r.fecha_hecho")} AS fecha_hecho, {TEXT_FIELDS}, {FILLED_CLASS},
            coalesce({parse_int_sql("r.cantidad")}, 1) AS cantidad
        FROM {relation} r
    ) WHERE fecha_hecho IS NOT NULL"""


FILE_ROWS = """file_rows AS (
    SELECT * REPLACE (fecha_hecho::DATE AS fecha_hecho, coalesce(cantidad, 1) AS cantidad),
        year(fecha_hecho)::INT AS anio, month(fecha_hecho)::INT AS mes
    FROM incidents WHERE fecha_hecho IS NOT NULL
)"""

API_ROWS = f"""api_rows AS (
    {clean_incidents_sql("(SELECT *, _modalidad_presunta AS modalidad_presunta FROM api_records)")}
)"""

LIVE_REPORTS = f"""live_reports AS (
    SELECT report_id, revision, fecha_hecho, {TEXT_FIELDS}, {FILLED_CLASS},
        coalesce(cantidad, 1) AS cantidad
    FROM (
        SELECT * FROM incident_feed
        QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY revision DESC) = 1
    )
    WHERE NOT withdrawn AND fecha_hecho IS NOT NULL
)"""

TOTAL = "sum(cantidad)::BIGINT AS total"
