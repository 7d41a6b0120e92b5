"""DuckDB SQL equivalents of the monthly time series jobs."""

from atalaya.plans.inputs_sql import FILE_ROWS, TOTAL


def _filled(key: str) -> str:
    """Return the CTEs that define ``series``, a gap-filled monthly series per key.

    ``place`` is a month's 1-based position, and ``remain`` is the number of months after it.
    """
    return f"""{FILE_ROWS}, observed AS (
        SELECT {key}, anio * 12 + mes - 1 AS month_no, count(*) AS reports, {TOTAL}
        FROM file_rows GROUP BY ALL
    ), series AS (
        SELECT {key}, make_date(month_no // 12, month_no % 12 + 1, 1) AS month_start,
            coalesce(reports, 0) AS reports, coalesce(total, 0) AS total,
            month_no - first_no + 1 AS place, last_no - month_no AS remain
        FROM (
            SELECT *, unnest(range(first_no, last_no + 1)) AS month_no
            FROM (
                SELECT {key}, min(month_no) AS first_no, max(max(month_no)) OVER () AS last_no
                FROM observed GROUP BY {key}
            )
            WHERE {key} IS NOT NULL
        ) LEFT JOIN observed USING ({key}, month_no)
    )"""


def exact_percentile_sql(percentile: int) -> str:
    """Return a SQL aggregate for the exact nearest-rank percentile of ``total``."""
    return f"list_sort(list(total))[(count(*) * {percentile} + 99) // 100]"


def band(value: str) -> str:
    """Return a CASE expression that bins a value using the ``q33`` and ``q66`` columns."""
    return f"CASE WHEN {value} <= q33 THEN 'Bajo' WHEN {value} <= q66 THEN 'Medio' ELSE 'Alto' END"


_MONTH_INDEX = "strftime(month_start, '%Y%m')::INT"
_FEATURES = f"""
    {", ".join(f"(lag(total, {n}) OVER past)::DOUBLE AS lag_{n}" for n in (1, 2, 3, 6, 12))},
    round(sin(radians(30 * month(month_start))), 9) + 0 AS mes_sin,
    round(cos(radians(30 * month(month_start))), 9) + 0 AS mes_cos,
    ({_MONTH_INDEX} - first({_MONTH_INDEX}) OVER past) / 100 AS t, total::DOUBLE AS total, {_MONTH_INDEX} AS t_idx,
    year(month_start)::INT AS anio, month(month_start)::INT AS mes"""

_ERROR_METRICS = """sqrt(avg((total - predicted) ** 2)) AS rmse, avg(abs(total - predicted)) AS mae,
    avg(100 * abs(total - predicted) / greatest(total, 1)) AS mape,
    round(greatest(100 - mape, 0), 6) AS accuracy"""

_DEPARTMENT_PERCENTILES = f"""cuts AS (
    SELECT departamento, {exact_percentile_sql(33)} AS q33, {exact_percentile_sql(66)} AS q66
    FROM series WHERE place > 12 GROUP BY departamento
)"""


def _baseline_predictions_cte(key: str) -> str:
    return f"""tested AS (
        SELECT {key}, total, lag(total, 12) OVER (PARTITION BY {key} ORDER BY place) AS predicted
        FROM series QUALIFY remain < 24 AND place + remain >= 37
    )"""


MUNICIPALITY_MONTHLY_SERIES = f"""
WITH {_filled("cod_muni")}
SELECT cod_muni, month_start, {_MONTH_INDEX} AS t_idx, reports, total FROM series
"""

FORECAST_FEATURES = f"""
WITH {FILE_ROWS}
SELECT {_FEATURES}
FROM (SELECT make_date(anio, mes, 1) AS month_start, {TOTAL} FROM file_rows GROUP BY ALL)
WINDOW past AS (ORDER BY month_start)
QUALIFY row_number() OVER past > 12
"""

FORECAST_HISTORY = f"""
WITH {FILE_ROWS}
SELECT strftime(fecha_hecho, '%Y-%m') AS fecha, {TOTAL} FROM file_rows GROUP BY 1
ORDER BY fecha OFFSET 12
"""

MUNICIPALITY_FORECAST_FEATURES = f"""
WITH {_filled("cod_muni")}
SELECT cod_muni, {_FEATURES}, if(remain < 24, 'test', 'train') AS split
FROM series
WINDOW past AS (PARTITION BY cod_muni ORDER BY month_start)
QUALIFY place > 12
"""

DEPARTMENT_LEVEL_BANDS = f"""
WITH {_filled("departamento")}, {_DEPARTMENT_PERCENTILES}
SELECT departamento, strftime(month_start, '%Y-%m') AS fecha, total, q33, q66,
    {band("total")} AS band
FROM series JOIN cuts USING (departamento) WHERE place > 12 AND remain < 36
"""

EMERGING_HOTSPOTS = f"""
WITH {_filled("cod_muni")}, periods AS (
    SELECT cod_muni, (sum(total) FILTER (remain BETWEEN 1 AND 12))::BIGINT AS recent_total,
        sum(total) FILTER (remain BETWEEN 13 AND 48) AS earlier
    FROM series GROUP BY cod_muni HAVING count(*) > 48
)
SELECT cod_muni, recent_total,
    earlier * (sum(recent_total) OVER () / nullif(sum(earlier) OVER (), 0)) AS expected_total,
    (recent_total - expected_total) / sqrt(greatest(expected_total, 1)) AS score
FROM periods QUALIFY score >= 2
"""

BASELINE_ERRORS = f"""
WITH {_filled("cod_muni")}, {_baseline_predictions_cte("cod_muni")}
SELECT cod_muni, {_ERROR_METRICS} FROM tested GROUP BY cod_muni
"""

BASELINE_BAND_CONFUSION = f"""
WITH {_filled("departamento")}, {_DEPARTMENT_PERCENTILES}, {_baseline_predictions_cte("departamento")}
SELECT departamento, actual_band, predicted_band,
    count(*) FILTER ({band("total")} = actual_band AND {band("predicted")} = predicted_band)
        AS months
FROM (
    SELECT *, unnest(['Bajo', 'Medio', 'Alto']) AS predicted_band
    FROM (SELECT *, unnest(['Bajo', 'Medio', 'Alto']) AS actual_band FROM tested)
) JOIN cuts USING (departamento)
GROUP BY departamento, actual_band, predicted_band
"""

# Three-step recursive forecast from ``v``, a list of previous totals ordered newest first.
_THREE_STEP_FORECAST = """greatest((v[1] + v[2] + v[3] + v[6] + v[12]) / 5, 0) AS p1,
    greatest((p1 + v[1] + v[2] + v[5] + v[11]) / 5, 0) AS p2,
    greatest((p2 + p1 + v[1] + v[4] + v[10]) / 5, 0) AS p3"""

BASELINE_RECURSIVE_FORECAST = f"""
WITH {_filled("cod_muni")}, ahead AS (
    SELECT cod_muni, latest, {_THREE_STEP_FORECAST}
    FROM (
        SELECT cod_muni, max(month_start) AS latest, list(total ORDER BY remain) AS v
        FROM series GROUP BY cod_muni HAVING count(*) >= 12
    )
)
SELECT cod_muni, step, strftime(latest + to_months(step), '%Y-%m') AS fecha, prediction,
    round_even(prediction, 0)::BIGINT AS total
FROM (SELECT *, unnest([1, 2, 3]) AS step, unnest([p1, p2, p3]) AS prediction FROM ahead)
"""

BASELINE_HORIZON_ERRORS = f"""
WITH {_filled("departamento")}, origins AS (
    SELECT departamento, place, list_reverse(list(total) OVER (
        PARTITION BY departamento ORDER BY place ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    )) AS v
    FROM series QUALIFY remain < 24 AND place + remain >= 37
), steps AS (
    SELECT departamento, unnest([1, 2, 3]) AS step, place + unnest([0, 1, 2]) AS place,
        unnest([p1, p2, p3]) AS predicted
    FROM (SELECT *, {_THREE_STEP_FORECAST} FROM origins)
)
SELECT departamento, step, {_ERROR_METRICS}
FROM steps JOIN series USING (departamento, place) GROUP BY departamento, step
"""
