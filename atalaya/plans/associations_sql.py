"""DuckDB reference queries for the association rule mining jobs."""

from atalaya.plans.inputs_sql import FILE_ROWS

_ITEMS = "list_sort(list_filter([a, b, c, d, e], lambda item: item IS NOT NULL))"
_NATIONAL_SCOPE = "NULL::VARCHAR"


def _baskets(scope: str) -> str:
    return f"""{FILE_ROWS}, baskets AS (
        SELECT {scope} AS scope, 'zona=' || zona AS a, 'sexo=' || sexo AS b,
            'arma_medio=' || arma_medio AS c, 'era=' || anio // 5 * 5 AS d,
            'spoa_caracterizacion=' || coalesce(spoa_caracterizacion, 'SIN DATO') AS e
        FROM file_rows
    )"""


def _itemsets_ctes(scope: str) -> str:
    """Build CTEs that enumerate itemsets with CUBE, excluding groups with a null grouping value."""
    return f"""{_baskets(scope)}, itemsets AS (
        SELECT scope, {_ITEMS} AS items, count(*) AS baskets,
            max(count(*)) OVER (PARTITION BY scope) AS everything
        FROM baskets GROUP BY scope, CUBE (a, b, c, d, e)
        HAVING len({_ITEMS}) + bit_count(grouping(a, b, c, d, e)) = 5
    )"""


def _rules_ctes(scope: str) -> str:
    return f"""{_itemsets_ctes(scope)}, rules AS (
        SELECT r.scope, array_to_string(given.items, ' | ') AS antecedent, consequent, r.baskets,
            r.baskets / r.everything AS support, r.baskets / given.baskets AS confidence,
            confidence / (alone.baskets / r.everything) AS lift
        FROM (SELECT *, unnest(items) AS consequent FROM itemsets WHERE len(items) > 1) r
        JOIN itemsets given ON given.scope IS NOT DISTINCT FROM r.scope
            AND given.items = list_filter(r.items, lambda item: item <> consequent)
        JOIN itemsets alone ON alone.scope IS NOT DISTINCT FROM r.scope
            AND alone.items = [consequent]
        WHERE 100 * r.baskets >= r.everything AND 10 * r.baskets >= 4 * given.baskets
    )"""


INCIDENT_BASKETS = f"""
WITH {_baskets(_NATIONAL_SCOPE)}
SELECT array_to_string({_ITEMS}, ' | ') AS items, len({_ITEMS})::INT AS item_count,
    count(*) AS baskets
FROM baskets GROUP BY a, b, c, d, e
"""

FREQUENT_ITEMSETS = f"""
WITH {_itemsets_ctes(_NATIONAL_SCOPE)}
SELECT array_to_string(s.items, ' | ') AS items, len(s.items)::INT AS item_count, baskets,
    baskets / everything AS support
FROM itemsets s WHERE len(s.items) BETWEEN 2 AND 4 AND 100 * baskets >= 3 * everything
"""

ASSOCIATION_RULES = (
    f"WITH {_rules_ctes(_NATIONAL_SCOPE)} SELECT * EXCLUDE (scope) FROM rules"
)

ASSOCIATION_STUDY = (
    f"{ASSOCIATION_RULES} WHERE consequent = 'spoa_caracterizacion=FEMINICIDIO'"
)

DEPARTMENT_RULES = f"""
WITH {_rules_ctes("departamento")} SELECT scope AS departamento, * EXCLUDE (scope) FROM rules
"""

RULE_FLAGGED_REPORTS = f"""
WITH {_rules_ctes(_NATIONAL_SCOPE)}, others AS MATERIALIZED (
    SELECT row_number() OVER () AS report, *, [
        'zona=' || zona, 'sexo=' || sexo, 'arma_medio=' || arma_medio, 'era=' || anio // 5 * 5
    ] AS items
    FROM file_rows WHERE spoa_caracterizacion IS DISTINCT FROM 'FEMINICIDIO'
)
SELECT fecha_hecho, cod_muni, zona, sexo, arma_medio, spoa_caracterizacion,
    (count(*) OVER (PARTITION BY report))::INT AS rules, antecedent, confidence
FROM others JOIN rules ON list_has_all(items, string_split(antecedent, ' | '))
WHERE consequent = 'spoa_caracterizacion=FEMINICIDIO'
QUALIFY row_number() OVER (PARTITION BY report ORDER BY confidence DESC, antecedent) = 1
"""
