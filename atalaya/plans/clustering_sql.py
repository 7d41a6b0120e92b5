"""DuckDB SQL equivalents of the clustering jobs that require no model fitting."""

from atalaya.plans.inputs_sql import FILE_ROWS, TOTAL
from atalaya.plans.series_sql import band, exact_percentile_sql


def _z_score_sql(column: str) -> str:
    stddev = f"nullif(stddev_samp({column}) OVER (), 0)"
    return f"coalesce(({column} - avg({column}) OVER ()) / {stddev}, 0) AS {column}_z"


_POINTS = f"""{FILE_ROWS}, points AS (
    SELECT *, {_z_score_sql("anio")}, {_z_score_sql("total")}
    FROM (SELECT departamento, anio, {TOTAL} FROM file_rows GROUP BY ALL)
)"""

DEPARTMENT_YEAR_PROFILES = f"WITH {_POINTS} SELECT * FROM points"

BAND_SILHOUETTES = f"""
WITH {_POINTS}, banded AS (
    SELECT *, {band("total")} AS band FROM (
        SELECT *, (SELECT {exact_percentile_sql(33)} FROM points) AS q33,
            (SELECT {exact_percentile_sql(66)} FROM points) AS q66
        FROM points
    )
), means AS (
    SELECT p.departamento, p.anio, p.total, p.band, o.band AS other,
        avg(sqrt((p.anio_z - o.anio_z) ** 2 + (p.total_z - o.total_z) ** 2)) AS distance
    FROM banded p
    LEFT JOIN banded o ON p.anio <> o.anio OR p.departamento IS DISTINCT FROM o.departamento
    GROUP BY ALL
)
SELECT departamento, anio, total, band,
    coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
FROM (
    SELECT departamento, anio, total, band, min(distance) FILTER (other = band) AS a,
        min(distance) FILTER (other <> band) AS b
    FROM means GROUP BY departamento, anio, total, band
)
"""
