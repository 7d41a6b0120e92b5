"""DuckDB reference queries for the train/test split and the naive Bayes jobs."""

from atalaya.models.classification import FEATURES
from atalaya.plans.inputs_sql import FILE_ROWS

FEATURE_LIST = ", ".join(FEATURES)
_UNPIVOT_FEATURES = (
    f"unnest({list(FEATURES)}) AS feature, unnest([{FEATURE_LIST}]) AS feature_value"
)

LABELLED = f"""{FILE_ROWS}, labelled AS (
    SELECT fecha_hecho, {FEATURE_LIST}, spoa_caracterizacion AS label,
        if(right(fecha_hecho::VARCHAR, 1) IN ('3', '6', '9'), 'test', 'train') AS split
    FROM file_rows WHERE spoa_caracterizacion <> 'SIN DATO'
)"""
_TRAIN_TEST_CTES = f"""{LABELLED},
train AS (SELECT * FROM labelled WHERE split = 'train'),
test AS (SELECT * EXCLUDE (split) FROM labelled WHERE split = 'test')"""


def model(table: str) -> str:
    """Build the training CTEs: ``counts`` per class and value, ``terms`` per class and feature."""
    return f"""counts AS (
        SELECT label, feature, feature_value, count(*) AS reports
        FROM (SELECT label, {_UNPIVOT_FEATURES} FROM {table}) GROUP BY ALL
    ), vocabulary AS (SELECT DISTINCT feature, feature_value FROM counts), terms AS (
        SELECT label, feature, sum(reports) / (SELECT count(*) FROM {table}) AS prior,
            sum(reports) + any_value(size) AS denominator
        FROM counts
        JOIN (SELECT feature, count(*) AS size FROM vocabulary GROUP BY feature) USING (feature)
        GROUP BY label, feature
    )"""


def scored_ctes(table: str) -> str:
    """Build the ``scored`` CTE, adding predictions and the target class probability ``chance``."""
    return f"""profiled AS (SELECT *, to_json([{FEATURE_LIST}]) AS profile FROM {table}), scores AS (
        SELECT profile, t.label,
            any_value(prior) * product((coalesce(reports, 0) + 1) / denominator) AS score
        FROM (SELECT profile, {_UNPIVOT_FEATURES} FROM (SELECT DISTINCT ON (profile) * FROM profiled)) v
        JOIN terms t USING (feature)
        LEFT JOIN counts c ON c.label = t.label AND c.feature = v.feature
            AND c.feature_value IS NOT DISTINCT FROM v.feature_value
        GROUP BY profile, t.label
    ), scored AS (
        SELECT * EXCLUDE (profile) FROM profiled LEFT JOIN (
            SELECT profile, first(label ORDER BY round(share, 12) DESC, label) AS predicted,
                max(share) AS probability,
                max(if(label = 'FEMINICIDIO', round(share, 12), 0)) AS chance
            FROM (SELECT *, score / sum(score) OVER (PARTITION BY profile) AS share FROM scores)
            GROUP BY profile
        ) USING (profile)
    )"""


CLASSIFICATION_SPLIT = f"""
WITH {LABELLED}
SELECT split, label, count(*) AS reports,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM labelled GROUP BY split, label
"""

NAIVE_BAYES_MODEL = f"""
WITH {_TRAIN_TEST_CTES}, {model("train")}
SELECT t.label, v.feature, v.feature_value, coalesce(c.reports, 0) AS reports,
    (coalesce(c.reports, 0) + 1) / denominator AS likelihood, prior
FROM vocabulary v JOIN terms t USING (feature)
LEFT JOIN counts c ON c.label = t.label AND c.feature = v.feature
    AND c.feature_value IS NOT DISTINCT FROM v.feature_value
"""

NAIVE_BAYES_PREDICTIONS = f"""
WITH {_TRAIN_TEST_CTES}, {model("train")}, {scored_ctes("test")}
SELECT * EXCLUDE (chance) FROM scored
"""

NAIVE_BAYES_THRESHOLD_CURVE = f"""
WITH {_TRAIN_TEST_CTES}, {model("train")}, {scored_ctes("test")}, trials AS (
    SELECT unnest(range(0, 100, 5)) AS percent, label = 'FEMINICIDIO' AS target,
        coalesce(chance, 0) AS chance
    FROM scored
)
SELECT percent::INT AS percent, count(*) FILTER (chance >= percent / 100) AS flagged,
    count(*) FILTER (chance >= percent / 100 AND target) AS hits,
    hits / nullif(flagged, 0) AS precision, hits / nullif(count(*) FILTER (target), 0) AS recall,
    (flagged - hits) / nullif(count(*) FILTER (NOT target), 0) AS false_alarm_rate
FROM range(0, 100, 5) thresholds(percent) LEFT JOIN trials USING (percent)
GROUP BY percent
"""
