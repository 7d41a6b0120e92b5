"""DuckDB SQL equivalents of the warehouse jobs."""

from atalaya.plans.ingest_sql import PAGE_RECORDS
from atalaya.plans.inputs_sql import API_ROWS, FILE_ROWS, TOTAL, clean_incidents_sql
from atalaya.plans.reports_sql import report_sql

_TIME_ID = "dense_rank() OVER (ORDER BY fecha_hecho) AS tiempo_id"
_LOCATION_ID = """dense_rank() OVER (ORDER BY cod_depto, cod_muni, zona, departamento, municipio)
    AS ubicacion_id"""
_WEAPON_ID = "dense_rank() OVER (ORDER BY arma_medio) AS arma_id"
_MODALITY_ID = """dense_rank() OVER (ORDER BY modalidad_presunta, sexo, spoa_caracterizacion)
    AS modalidad_id"""
_IDS = f"{_TIME_ID}, {_LOCATION_ID}, {_WEAPON_ID}, {_MODALITY_ID}"
_HAS_REQUIRED_ATTRIBUTES = (
    "arma_medio IS NOT NULL AND sexo IS NOT NULL AND modalidad_presunta IS NOT NULL"
)


def code_matched_facts_sql(source: str) -> str:
    """Return SQL for facts joined on location codes, with attributes instead of surrogate keys."""
    return f"""
    SELECT year(fecha_hecho)::INT AS anio, month(fecha_hecho)::INT AS mes, place.departamento,
        zona, arma_medio, sexo, modalidad_presunta, cantidad
    FROM {source}
    JOIN (SELECT DISTINCT cod_depto, cod_muni, zona, departamento, municipio FROM {source}) place
        USING (cod_depto, cod_muni, zona)
    WHERE {_HAS_REQUIRED_ATTRIBUTES}"""


DIM_TIME = f"""
WITH {API_ROWS}
SELECT DISTINCT {_TIME_ID}, fecha_hecho, year(fecha_hecho)::INT AS anio,
    month(fecha_hecho)::INT AS mes, quarter(fecha_hecho)::INT AS trimestre,
    (isodow(fecha_hecho) % 7)::INT AS dia_semana
FROM api_rows
"""

DIM_LOCATION = f"""
WITH {API_ROWS}
SELECT DISTINCT {_LOCATION_ID}, cod_depto, departamento, cod_muni, municipio, zona FROM api_rows
"""

DIM_WEAPON = f"WITH {API_ROWS} SELECT DISTINCT {_WEAPON_ID}, arma_medio FROM api_rows"

DIM_MODALITY = f"""
WITH {API_ROWS}
SELECT DISTINCT {_MODALITY_ID}, modalidad_presunta, sexo, spoa_caracterizacion FROM api_rows
"""

WAREHOUSE_LOSSLESS = f"WITH {API_ROWS} SELECT {_IDS}, cantidad FROM api_rows"

WAREHOUSE_SEED = f"""
WITH {API_ROWS}, numbered AS (SELECT *, {_IDS} FROM api_rows)
SELECT tiempo_id, place.ubicacion_id, arma_id, modalidad_id, cantidad
FROM numbered
JOIN (SELECT DISTINCT cod_depto, cod_muni, zona, ubicacion_id FROM numbered) place
    USING (cod_depto, cod_muni, zona)
WHERE {_HAS_REQUIRED_ATTRIBUTES}
"""

WAREHOUSE_RESTART = f"""
WITH {API_ROWS}, stored AS (SELECT count(*) AS facts, {TOTAL} FROM ({code_matched_facts_sql("api_rows")}))
SELECT 1 AS run, 'stopped' AS outcome, NULL::BIGINT AS facts, NULL::BIGINT AS total
UNION ALL SELECT 2, 'built', * FROM stored
UNION ALL SELECT 3, 'skipped', * FROM stored
"""

OLAP_REPORT_EXPORT = f"""
WITH {API_ROWS}, facts AS ({code_matched_facts_sql("api_rows")})
{report_sql("facts", "sexo_modalidad_top15", "sexo, modalidad_presunta", 15)}
"""

COLD_START_REPORT = f"""
WITH {PAGE_RECORDS}, page_rows AS ({clean_incidents_sql("page_records")})
SELECT departamento, anio, {TOTAL} FROM ({code_matched_facts_sql("page_rows")}) GROUP BY ALL
"""

STAR_CROSS_ANALYSIS = f"""
WITH {FILE_ROWS}
SELECT anio, quarter(fecha_hecho)::INT AS trimestre, departamento, arma_medio, sexo,
    count(*) AS facts, {TOTAL}
FROM file_rows GROUP BY ALL
"""

STAR_RECONCILIATION = f"""
WITH {API_ROWS}, counted AS (
    SELECT *, CASE
        WHEN {_HAS_REQUIRED_ATTRIBUTES} AND cod_depto IS NOT NULL AND cod_muni IS NOT NULL AND zona IS NOT NULL
        THEN count(DISTINCT (departamento, municipio)) OVER (PARTITION BY cod_depto, cod_muni, zona)
        ELSE 0 END AS facts
    FROM api_rows
)
SELECT departamento, year(fecha_hecho)::INT AS anio, sum(cantidad)::BIGINT AS flat_total,
    count(*) FILTER (facts = 0) AS lost_records,
    sum(if(facts = 0, cantidad, 0))::BIGINT AS lost_total,
    sum(greatest(facts - 1, 0))::BIGINT AS extra_facts,
    sum(greatest(facts - 1, 0) * cantidad)::BIGINT AS extra_total,
    sum(facts * cantidad)::BIGINT AS fact_total
FROM counted GROUP BY ALL
"""
