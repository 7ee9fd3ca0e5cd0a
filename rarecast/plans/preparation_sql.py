"""DuckDB reference queries for the cleaning jobs."""

from rarecast.plans.cohort_sql import (
    AGE_GROUP,
    CLEANING_CTES,
    GENDER_CODE,
    IS_GENDER_ENCODED,
    MEASURES,
    PATIENT_CTES,
    encoding_ctes,
    active_indicators,
)
from rarecast.plans.exports_sql import EXPORT_CTES

_STAGE_COLUMNS = f"""id, CASE WHEN {IS_GENDER_ENCODED} THEN {GENDER_CODE} END AS gender, age, hypertension,
    heart_disease, avg_glucose_level, bmi, stroke, {active_indicators()} AS ones"""

PREPROCESSED_EXPORTS = f"""WITH {EXPORT_CTES}, {CLEANING_CTES}, {encoding_ctes("cleaned")}
SELECT {_STAGE_COLUMNS} FROM cleaned"""

FINAL_STAGE = f"""WITH {PATIENT_CTES}, {encoding_ctes("cleaned")}
SELECT {_STAGE_COLUMNS}, {AGE_GROUP} AS age_group FROM cleaned"""

ROWS_AFTER_RESTARTS = f"""WITH {PATIENT_CTES}
SELECT unnest(['raw', 'preprocessed', 'final']) AS start_stage, id, {MEASURES}, stroke,
    {AGE_GROUP} AS age_group
FROM cleaned"""

CLEANING_AUDIT = f"""WITH {PATIENT_CTES}, {encoding_ctes("cleaned")}
SELECT count(*) AS rows_in, count(*) - count(bmi) AS bmi_missing, avg(bmi) AS bmi_fill,
    count(*) FILTER (gender = 'Other') AS rows_removed,
    (SELECT count(*) FROM cleaned) AS rows_out,
    {IS_GENDER_ENCODED} AS gender_mapped,
    (SELECT count(*) FROM indicators) AS indicator_columns,
    (SELECT count(*) FROM cleaned WHERE age + avg_glucose_level IS NULL) AS rows_incomplete
FROM records"""

MEAN_FILLED_BMI = f"""WITH {PATIENT_CTES}
SELECT id, coalesce(bmi, avg(bmi) OVER ()) AS bmi, bmi IS NULL AS was_missing FROM records"""

MEDIAN_FILLED_BMI = f"""WITH {PATIENT_CTES}
SELECT id, coalesce(bmi, median(bmi) OVER ()) AS bmi, bmi IS NULL AS was_missing FROM records"""
