"""DuckDB SQL reference queries for scoring with the saved models."""

from rarecast.plans.cohort_sql import AGE_GROUP, MEASURES, TEXT_COLUMNS
from rarecast.plans.evaluation_sql import FAMILY_ORDER, metrics_ctes
from rarecast.plans.exports_sql import UNLABELLED_EXPORT_CTES

_INPUT_COLUMNS = ", ".join(
    (MEASURES, "hypertension", "heart_disease", *TEXT_COLUMNS, "age_group")
)


def _scoring_ctes(table: str, key: str) -> str:
    """Build the logistic_scores and tree_scores CTEs from term values, keyed by record_id."""
    return f"""
sources AS (
    SELECT record_id, source_column, given
    FROM (
        SELECT {key} AS record_id, COLUMNS(*)::VARCHAR, '' AS unused
        FROM (SELECT *, {AGE_GROUP} AS age_group FROM {table}))
    UNPIVOT INCLUDE NULLS (given FOR source_column IN ({_INPUT_COLUMNS}, unused))),
term_values AS (
    SELECT record_id, term, weight, CASE
        WHEN kind = 'intercept' THEN 1
        WHEN kind = 'indicator' THEN (given IS NOT DISTINCT FROM source_value)::INT
        WHEN isfinite(try_cast(given AS DOUBLE)) THEN (given::DOUBLE - center) / spread
        ELSE 0 END AS v
    FROM sources s
    JOIN saved_terms t ON s.source_column = if(kind = 'intercept', 'unused', t.source_column)),
logistic_scores AS (
    SELECT 'logistic_regression' AS model_family, record_id,
        1 / (1 + exp(-sum(weight * v ORDER BY term))) AS score
    FROM term_values GROUP BY record_id),
walk AS (
    SELECT {key} AS record_id, unnest(
        (SELECT list({{model_family: model_family, tree_no: tree_no, node_no: node_no}})
        FROM saved_nodes WHERE node_no = 1), recursive := true)
    FROM {table}
    UNION ALL
    SELECT record_id, model_family, tree_no, 2 * node_no + (v > threshold)::INT
    FROM walk JOIN saved_nodes USING (model_family, tree_no, node_no)
    JOIN term_values USING (record_id, term)),
tree_scores AS (
    SELECT model_family, record_id,
        if(model_family = 'random_forest', favg(leaf_value), 1 / (1 + exp(-fsum(leaf_value))))
        AS score
    FROM walk JOIN saved_nodes USING (model_family, tree_no, node_no)
    WHERE term = '' GROUP BY 1, 2)"""


SCORED_REQUEST_CTES = f"""RECURSIVE requests AS (SELECT DISTINCT * FROM score_requests),
{_scoring_ctes("requests", "request_id")},
scored AS (
    SELECT requests.*, score, (score > 0.5)::INT AS prediction
    FROM requests JOIN logistic_scores ON record_id = request_id)"""

LOGISTIC_SCORES = f"""WITH {SCORED_REQUEST_CTES}
SELECT request_id, patient_id, score, prediction FROM scored"""

TREE_SCORES = f"""WITH {SCORED_REQUEST_CTES}
SELECT model_family, record_id AS request_id, score, (score > 0.5)::INT AS prediction
FROM tree_scores"""

EXPORT_SCORES = f"""WITH RECURSIVE {UNLABELLED_EXPORT_CTES},
keyed AS (SELECT *, file_id || ':' || line_no AS origin FROM records),
{_scoring_ctes("keyed", "origin")},
scores AS (FROM logistic_scores UNION ALL FROM tree_scores)
SELECT file_id, line_no, coalesce(reason, 'scored') AS status, keyed.id,
    max(score) FILTER (model_family = 'logistic_regression') AS logistic_score,
    max(score) FILTER (model_family = 'random_forest') AS forest_score,
    max(score) FILTER (model_family = 'gradient_boosting') AS boosting_score
FROM judged LEFT JOIN keyed USING (file_id, line_no) LEFT JOIN scores ON record_id = origin
GROUP BY ALL"""

SAVED_MODEL_QUALITY = f"""WITH RECURSIVE
included AS (SELECT * FROM patients WHERE gender IS DISTINCT FROM 'Other'),
{_scoring_ctes("included", "id")},
labelled AS (
    SELECT model_family, stroke AS label, round(score, 9) AS score
    FROM (FROM logistic_scores UNION ALL FROM tree_scores) JOIN included ON id = record_id),
{metrics_ctes("labelled", "model_family")}
SELECT model_family, scored_rows, tp, fp, fn, tn, roc_auc,
    coalesce(roc_auc > 0, false)
        AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, {FAMILY_ORDER}) = 1 AS is_best
FROM quality"""
