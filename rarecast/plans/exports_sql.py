"""DuckDB reference queries for the export jobs."""

from rarecast.functions.csv_text import MISSING_MARKERS
from rarecast.plans.cohort_sql import PATIENT_CTES, TEXT_COLUMNS
from rarecast.sources.tables import RECORD_TYPES

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_DECIMAL_PATTERN = r"-?[0-9]{1,18}(\.[0-9]+)?"


def _null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_MARKERS} THEN {expr} END"


_COLUMNS_BY_HEADER = ", ".join(
    _null_if_missing(f"fields[list_position(lower_names, '{name}')]") + f" AS {name}"
    for name in RECORD_TYPES
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in RECORD_TYPES.items()
)
_TARGET_RULE = "WHEN (stroke IN ('0', '1')) IS NOT TRUE THEN 'bad_target'"

EXPORT_CTES = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
    FROM export_lines WHERE line <> ''),
headers AS (
    SELECT file_id, fields AS names, [
        translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR field IN fields] AS lower_names
    FROM split WHERE line_no = 1),
body AS (SELECT *, {_COLUMNS_BY_HEADER} FROM split LEFT JOIN headers USING (file_id) WHERE line_no > 1),
judged AS (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN len(fields) > coalesce(len(names), 0) THEN 'too_many_fields'
        WHEN regexp_full_match(id, '[0-9]{{1,18}}') IS NOT TRUE THEN 'bad_id'
        {_TARGET_RULE}
        WHEN (hypertension IN ('0', '1') AND heart_disease IN ('0', '1')) IS NOT TRUE
            THEN 'bad_flag'
        WHEN NOT (regexp_full_match(age, '{_DECIMAL_PATTERN}') AND regexp_full_match(bmi, '{_DECIMAL_PATTERN}')
            AND regexp_full_match(avg_glucose_level, '{_DECIMAL_PATTERN}')) THEN 'bad_measure'
        END AS reason
    FROM body),
records AS (SELECT file_id, line_no, clinic_id, {_TYPED_COLUMNS} FROM judged WHERE reason IS NULL)"""

UNLABELLED_EXPORT_CTES = EXPORT_CTES.replace(_TARGET_RULE, "")

VALID_RECORDS = f"WITH {EXPORT_CTES} SELECT * FROM records"

REJECTED_LINES = f"""WITH {EXPORT_CTES}
SELECT file_id, line_no, reason, line FROM judged WHERE reason IS NOT NULL"""

FILE_AUDIT = f"""WITH {EXPORT_CTES},
files AS (
    SELECT file_id, coalesce(len(any_value(h.names)), 0)::INT AS header_columns,
        count(line) AS data_lines, count(line) - count(reason) AS valid_records,
        coalesce(any_value(h.lower_names), []) AS found
    FROM (SELECT DISTINCT file_id FROM export_lines)
    LEFT JOIN headers h USING (file_id) LEFT JOIN judged USING (file_id)
    GROUP BY file_id)
SELECT file_id,
    CASE WHEN header_columns = 0 THEN 'empty'
        WHEN NOT list_contains(found, 'stroke') THEN 'no_target'
        WHEN data_lines = 0 THEN 'no_rows' ELSE 'ok' END AS status,
    header_columns, data_lines, valid_records,
    [n FOR n IN {sorted(RECORD_TYPES)} IF NOT list_contains(found, n)] AS absent_columns
FROM files"""

_TYPE_INFERENCE_CTES = f"""{EXPORT_CTES},
cells AS (
    SELECT file_id, line_no, gender, column_no::INT AS column_no, names[column_no] AS column_name,
        lower_names[column_no] AS lower_name, {_null_if_missing("fields[column_no]")} AS cell
    FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM body)
    WHERE len(fields) <= len(names)),
typed AS (
    SELECT file_id, column_no, column_name,
        CASE WHEN count(*) = count_if(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')) IS NOT FALSE THEN 'double'
            ELSE 'text' END AS inferred_type,
        count(*) - count(cell) AS missing_values
    FROM cells GROUP BY ALL)"""

COLUMN_TYPES = f"WITH {_TYPE_INFERENCE_CTES} SELECT * FROM typed"

PATIENTS_AFTER_CSV = f"""WITH {PATIENT_CTES}
SELECT * REPLACE ({", ".join(f"{_null_if_missing(name)} AS {name}" for name in TEXT_COLUMNS)}) FROM records"""
