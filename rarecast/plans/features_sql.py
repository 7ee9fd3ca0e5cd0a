"""DuckDB reference queries for the feature jobs."""

from rarecast.plans.cohort_sql import (
    AGE_GROUP,
    BMI_FILL,
    CATEGORIES,
    FINITE_MEASURES,
    GENDER_CODE,
    IS_GENDER_ENCODED,
    PATIENT_CTES,
    TEXT_COLUMNS,
    encoding_ctes,
    active_indicators,
    unpivot_text_columns,
    z_score,
)


def _with_age_group(table: str) -> str:
    return f"(SELECT *, coalesce({AGE_GROUP}, 'none') AS age_group FROM {table})"


def _z_scores(training_table: str) -> str:
    measures_by_alias = {
        "age_z": "age",
        "glucose_z": "avg_glucose_level",
        "bmi_z": "bmi",
    }
    return ", ".join(
        f"{z_score(measure, training_table)} AS {alias}"
        for alias, measure in measures_by_alias.items()
    )


def _one_hot_encode(column: str) -> str:
    return f"[(v IS NOT DISTINCT FROM {column})::INT FOR v IN coalesce(encoded['{column}'], [])]"


FEATURE_MATRIX = f"""WITH {PATIENT_CTES}, known AS {_with_age_group("complete")},
{encoding_ctes("known", (*TEXT_COLUMNS, "age_group"))},
listed AS (SELECT column_name, list_sort(list(level_value)) AS own FROM indicators GROUP BY 1)
SELECT id, stroke, {_z_scores("known")},
    {_one_hot_encode("age_group")} || if({IS_GENDER_ENCODED}, [{GENDER_CODE}], []) || [hypertension, heart_disease]
    || {" || ".join(_one_hot_encode(column) for column in TEXT_COLUMNS)} AS bits
FROM (SELECT *, (SELECT map(list(column_name), list(own)) FROM listed) AS encoded FROM known)"""

TRANSFORMED_REQUESTS = f"""WITH {PATIENT_CTES}, known AS {_with_age_group("cleaned")},
{encoding_ctes("known", (*CATEGORIES, "age_group"))},
requests AS (
    SELECT * REPLACE (coalesce(bmi, {BMI_FILL}) AS bmi)
    FROM (SELECT DISTINCT {FINITE_MEASURES} FROM score_requests))
SELECT request_id, {_z_scores("known")}, {GENDER_CODE} AS gender,
    {active_indicators((*CATEGORIES, "age_group"))} AS ones
FROM {_with_age_group("requests")}"""

UNSEEN_VALUES = f"""WITH {PATIENT_CTES}, {encoding_ctes("included")}
SELECT column_name, level_value AS unseen_value, count(DISTINCT request_id) AS requests,
    count(DISTINCT clinic_id) AS clinics, min(requested_at) AS first_requested_at
FROM {unpivot_text_columns("score_requests")} ANTI JOIN levels USING (column_name, level_value)
WHERE level_value IS NOT NULL GROUP BY 1, 2"""
