"""DuckDB reference queries for the evaluation jobs."""

from rarecast.plans.cohort_sql import AGE_GROUP

FAMILY_ORDER = "list_position(['logistic_regression', 'random_forest', 'gradient_boosting'], model_family)"
_MODEL_KEYS = "run_id, model_family"
_FINITE_SCORES_CTE = "counted AS (SELECT * FROM holdout_scores WHERE isfinite(score))"


def metrics_ctes(table: str, group_keys: str) -> str:
    """Build the ``quality`` CTE of per-model metrics, with ROC AUC from the sum of mid-ranks."""
    return f"""
quality AS (
    SELECT {group_keys}, count(*) AS scored_rows, sum(label)::BIGINT AS positives,
        count(*) FILTER (label = 1 AND score > 0.5) AS tp,
        count(*) FILTER (label = 0 AND score > 0.5) AS fp,
        positives - tp AS fn, scored_rows - positives - fp AS tn,
        (tp + tn) / scored_rows AS accuracy,
        if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / positives) AS recall,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score,
        (sum(label * mid_rank) - positives * (positives + 1) / 2)
            / nullif(positives * (scored_rows - positives), 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank FROM {table}
        WINDOW by_score AS (PARTITION BY {group_keys} ORDER BY score))
    GROUP BY {group_keys})"""


MODEL_METRICS_CTES = f"{_FINITE_SCORES_CTE}, {metrics_ctes('counted', _MODEL_KEYS)}"

MODEL_METRICS = f"""WITH {MODEL_METRICS_CTES}
SELECT {_MODEL_KEYS}, scored_rows, positives, accuracy, "precision", recall, f1_score, roc_auc
FROM quality"""

CONFUSION_MATRICES = f"""WITH {MODEL_METRICS_CTES}
SELECT {_MODEL_KEYS}, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([tn, fp, fn, tp]) AS row_count
FROM quality"""

CLASS_REPORTS = f"""WITH {MODEL_METRICS_CTES},
classes AS (
    SELECT {_MODEL_KEYS}, class::VARCHAR AS entry,
        coalesce(avg((label = class)::INT) FILTER (guess = class), 0) AS p,
        coalesce(avg((guess = class)::INT) FILTER (label = class), 0) AS r,
        if(p = 0, 0, 2 * p * r / (p + r)) AS f, count(*) FILTER (label = class) AS s
    FROM (SELECT *, (score > 0.5)::INT AS guess, unnest([0, 1]) AS class FROM counted)
    GROUP BY {_MODEL_KEYS}, class)
SELECT {_MODEL_KEYS}, entry, p AS "precision", r AS recall, f AS f1_score, s AS support FROM classes
UNION ALL
SELECT {_MODEL_KEYS}, 'macro avg', avg(p), avg(r), avg(f), sum(s)::BIGINT FROM classes GROUP BY 1, 2
UNION ALL
SELECT {_MODEL_KEYS}, 'weighted avg', sum(p * s) / sum(s), sum(r * s) / sum(s), sum(f * s) / sum(s),
    sum(s)::BIGINT
FROM classes GROUP BY 1, 2
UNION ALL
SELECT {_MODEL_KEYS}, 'accuracy', NULL, NULL, accuracy, scored_rows FROM quality"""

ROC_CURVES = f"""WITH {_FINITE_SCORES_CTE},
steps AS (SELECT {_MODEL_KEYS}, score, sum(1 - label) AS n, sum(label) AS p FROM counted GROUP BY ALL),
kept AS (
    SELECT {_MODEL_KEYS}, score, sum(n) OVER falling / nullif(sum(n) OVER model, 0) AS fpr,
        sum(p) OVER falling / nullif(sum(p) OVER model, 0) AS tpr
    FROM steps
    WINDOW model AS (PARTITION BY {_MODEL_KEYS}), falling AS (PARTITION BY {_MODEL_KEYS} ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1 OR lead([n, p]) OVER falling IS DISTINCT FROM [n, p])
SELECT {_MODEL_KEYS}, row_number() OVER (PARTITION BY {_MODEL_KEYS} ORDER BY score DESC) AS point_no,
    score AS threshold, fpr, tpr
FROM kept
UNION ALL
SELECT {_MODEL_KEYS}, 0, NULL, 0 * max(fpr), 0 * max(tpr) FROM kept GROUP BY 1, 2"""

METRICS_BY_AGE_GROUP = f"""WITH {_FINITE_SCORES_CTE},
aged AS (
    SELECT counted.*, if(id IS NULL, 'unmatched', coalesce({AGE_GROUP}, 'none')) AS age_group
    FROM counted LEFT JOIN patients ON id = patient_id),
{metrics_ctes("aged", f"{_MODEL_KEYS}, age_group")}
SELECT {_MODEL_KEYS}, age_group, scored_rows, positives, "precision", recall, roc_auc FROM quality"""

METRICS_BY_CLINIC = f"""WITH {_FINITE_SCORES_CTE},
placed AS (SELECT counted.*, clinic_id FROM counted JOIN patients ON id = patient_id),
{metrics_ctes("placed", "clinic_id, model_family")}
SELECT clinic_id, model_family, scored_rows, positives, accuracy, f1_score, roc_auc FROM quality"""

BEST_FAMILIES = f"""WITH {MODEL_METRICS_CTES},
winners AS (
    SELECT run_id, count(roc_auc) OVER (PARTITION BY run_id) AS compared, model_family, roc_auc
    FROM quality
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id ORDER BY round(roc_auc, 9) DESC NULLS LAST, {FAMILY_ORDER}))
SELECT run_id, coalesce(compared, 0)::INT AS families_compared,
    if(roc_auc > 0, model_family, NULL) AS best_family, nullif(roc_auc, 0) AS best_auc
FROM (SELECT DISTINCT run_id FROM holdout_scores) LEFT JOIN winners USING (run_id)"""

CANDIDATE_RANKS = f"""WITH
intact AS (
    SELECT * FROM fold_scores
    QUALIFY bool_and(coalesce(isfinite(score), false)) OVER (PARTITION BY candidate_id, fold)),
{metrics_ctes("intact", "candidate_id, fold")},
means AS (
    SELECT candidate_id, model_family, settings, count(roc_auc)::INT AS good_folds,
        if(good_folds = 5, avg(roc_auc), NULL) AS mean_auc
    FROM grid_candidates LEFT JOIN quality USING (candidate_id) GROUP BY 1, 2, 3)
SELECT *,
    if(mean_auc IS NULL, NULL, row_number() OVER (
        PARTITION BY model_family ORDER BY round(mean_auc, 9) DESC NULLS LAST, candidate_id)
    )::INT AS rank_no,
    rank_no IS NOT DISTINCT FROM 1 AS is_best
FROM means"""
