"""Common table expressions shared by the jobs' DuckDB reference queries."""

MEASURES = "age, avg_glucose_level, bmi"
CATEGORIES = ("ever_married", "work_type", "residence_type", "smoking_status")
TEXT_COLUMNS = ("gender", *CATEGORIES)

AGE_GROUP = """CASE WHEN age >= 0 AND age < 18 THEN 'Child'
    WHEN age >= 18 AND age < 45 THEN 'Adult'
    WHEN age >= 45 AND age < 65 THEN 'Middle-aged'
    WHEN age >= 65 AND age < 100 THEN 'Senior' END"""

FINITE_MEASURES = """* REPLACE (
    CASE WHEN isfinite(age) THEN age END AS age,
    CASE WHEN isfinite(avg_glucose_level) THEN avg_glucose_level END AS avg_glucose_level,
    CASE WHEN isfinite(bmi) THEN bmi END AS bmi)"""

# Avoid avg() on a constant column: floating-point error in the imputed value would add variance.
BMI_FILL = "(SELECT if(min(bmi) = max(bmi), min(bmi), avg(bmi)) FROM records)"

# The cleaning steps. They expect an input table named records.
CLEANING_CTES = f"""
included AS (SELECT * FROM records WHERE gender IS DISTINCT FROM 'Other'),
cleaned AS (SELECT * REPLACE (coalesce(bmi, {BMI_FILL}) AS bmi) FROM included),
complete AS (SELECT * FROM cleaned WHERE age + avg_glucose_level + bmi IS NOT NULL),
measured AS (SELECT * FROM cleaned UNPIVOT (v FOR measure IN ({MEASURES})))"""

PATIENT_CTES = f"records AS (SELECT {FINITE_MEASURES} FROM patients), {CLEANING_CTES}"

GENDER_CODE = "CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 END"
IS_GENDER_ENCODED = "(SELECT coded FROM coding)"


def unpivot_text_columns(table: str, columns: tuple[str, ...] = TEXT_COLUMNS) -> str:
    column_list = ", ".join(columns)
    return f"{table} UNPIVOT INCLUDE NULLS (level_value FOR column_name IN ({column_list}))"


def encoding_ctes(table: str, columns: tuple[str, ...] = TEXT_COLUMNS) -> str:
    """Build the CTEs ``coding`` (whether gender is binary-encoded), ``levels`` and ``indicators``."""
    return f"""
coding AS (SELECT count(*) = count({GENDER_CODE}) AS coded FROM {table}),
levels AS (SELECT DISTINCT column_name, level_value FROM {unpivot_text_columns(table, columns)}),
indicators AS (
    SELECT *, column_name || '_' || level_value AS indicator FROM levels
    WHERE NOT (column_name = 'gender' AND {IS_GENDER_ENCODED})
    QUALIFY level_value > min(level_value) OVER (PARTITION BY column_name))"""


def active_indicators(columns: tuple[str, ...] = TEXT_COLUMNS) -> str:
    indicator_exprs = ", ".join(f"'{name}_' || {name}" for name in columns)
    known_indicators = "(SELECT coalesce(list(indicator), []) FROM indicators)"
    return f"list_sort(list_intersect([{indicator_exprs}], {known_indicators}))"


def z_score(measure: str, training_table: str) -> str:
    scale = (
        f"(SELECT coalesce(nullif(stddev_pop({measure}), 0), 1) FROM {training_table})"
    )
    return f"({measure} - (SELECT avg({measure}) FROM {training_table})) / {scale}"


def correlation(x: str, y: str) -> str:
    return f"CASE WHEN isfinite(corr({x}, {y})) THEN corr({x}, {y}) END"
