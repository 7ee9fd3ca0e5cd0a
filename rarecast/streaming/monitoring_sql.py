"""DuckDB reference queries for the final output of the monitoring streams."""

from rarecast.plans.cohort_sql import (
    AGE_GROUP,
    BMI_FILL,
    MEASURES,
    PATIENT_CTES,
    TEXT_COLUMNS,
    unpivot_text_columns,
)
from rarecast.plans.evaluation_sql import MODEL_METRICS_CTES

SCALER_STATISTICS = f"""WITH {PATIENT_CTES},
gapped AS (
    SELECT measure, given, if(measure = 'bmi', {BMI_FILL}, NULL) AS fill_value
    FROM included UNPIVOT INCLUDE NULLS (given FOR measure IN ({MEASURES}))),
filled AS (SELECT *, coalesce(given, fill_value) AS v FROM gapped)
SELECT measure, fill_value, count(*) - count(given) AS missing_values, count(v) AS value_count,
    avg(v) AS fit_mean, if(min(v) = max(v), 1, stddev_pop(v)) AS fit_scale
FROM filled GROUP BY 1, 2"""

CATEGORY_COUNTS = f"""WITH {PATIENT_CTES}, grouped AS (SELECT *, {AGE_GROUP} AS age_group FROM included)
SELECT column_name, level_value, sum(1 - stroke)::BIGINT AS negatives,
    sum(stroke)::BIGINT AS positives
FROM {unpivot_text_columns("grouped", (*TEXT_COLUMNS, "age_group"))}
WHERE level_value IS NOT NULL GROUP BY 1, 2"""

THRESHOLD_METRICS = f"""WITH {MODEL_METRICS_CTES}
SELECT run_id, model_family, tp, fp, fn, tn, accuracy, "precision", recall, f1_score FROM quality"""
