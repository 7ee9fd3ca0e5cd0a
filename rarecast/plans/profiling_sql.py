"""DuckDB SQL reference queries for the profiling jobs."""

from rarecast.plans.cohort_sql import (
    AGE_GROUP,
    GENDER_CODE,
    IS_GENDER_ENCODED,
    MEASURES,
    PATIENT_CTES,
    TEXT_COLUMNS,
    correlation,
    encoding_ctes,
    unpivot_text_columns,
)

_NUMERIC_COLUMNS = f"{MEASURES}, hypertension, heart_disease"
_QUARTILES = (
    "quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3"
)

FEATURE_SUMMARY = f"""WITH {PATIENT_CTES},
numbers AS (SELECT * FROM cleaned UNPIVOT INCLUDE NULLS (v FOR feature IN ({_NUMERIC_COLUMNS})))
SELECT feature, stroke, count(*) AS class_rows,
    100 * count(*) / (SELECT count(*) FROM cleaned) AS class_percent,
    count(v) AS value_count, min(v) AS minimum, {_QUARTILES}, max(v) AS maximum,
    any_value(r) AS target_correlation
FROM numbers
JOIN (SELECT feature, {correlation("v", "stroke")} AS r FROM numbers GROUP BY 1) USING (feature)
GROUP BY feature, stroke"""

MISSING_VALUES = f"""WITH {PATIENT_CTES}
SELECT column_name, stroke::INT AS stroke, count(*) AS class_rows,
    count(*) - count(v) AS missing_values, 100 * missing_values / class_rows AS missing_percent
FROM (SELECT COLUMNS(*)::VARCHAR FROM records)
UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_NUMERIC_COLUMNS}, {", ".join(TEXT_COLUMNS)}))
GROUP BY 1, 2"""

CATEGORY_LEVELS = f"""WITH {PATIENT_CTES}, {encoding_ctes("included")}
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY level_value NULLS LAST)::INT AS level_no,
    level_value, count(*) AS row_count, indicator
FROM {unpivot_text_columns("included")} LEFT JOIN indicators USING (column_name, level_value)
GROUP BY column_name, level_value, indicator"""

CLASS_BALANCE = f"""WITH {PATIENT_CTES}
SELECT stroke, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS "percent"
FROM included GROUP BY stroke"""

AGE_GROUP_COUNTS = f"""WITH {PATIENT_CTES}
SELECT coalesce({AGE_GROUP}, 'none') AS age_group, count(*) AS row_count,
    sum(stroke)::BIGINT AS positives, sum(1 - stroke)::BIGINT AS negatives,
    100 * avg(stroke) AS positive_percent
FROM included GROUP BY 1"""

_FEATURE_CTES = f"""{PATIENT_CTES}, {encoding_ctes("cleaned")},
features AS (
    SELECT id, stroke, feature, v FROM cleaned UNPIVOT INCLUDE NULLS (v FOR feature IN ({_NUMERIC_COLUMNS}))
    UNION ALL
    SELECT id, stroke, 'gender', {GENDER_CODE} FROM cleaned WHERE {IS_GENDER_ENCODED}
    UNION ALL
    SELECT id, stroke, indicator, (own.level_value IS NOT DISTINCT FROM i.level_value)::INT
    FROM {unpivot_text_columns("cleaned")} own JOIN indicators i USING (column_name)),
ranked AS (
    SELECT feature, {correlation("v", "stroke")} AS correlation,
        row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature)::INT AS rank_no
    FROM features GROUP BY feature)"""

INDICATOR_COUNTS = f"""WITH {_FEATURE_CTES}
SELECT feature, v::INT AS feature_value, stroke, count(*) AS row_count FROM features
WHERE feature IN ('hypertension', 'heart_disease', 'gender') OR feature IN (
    SELECT indicator FROM indicators WHERE column_name <> 'gender' AND level_value <> 'Other')
GROUP BY ALL"""

TARGET_CORRELATIONS = f"WITH {_FEATURE_CTES} SELECT * FROM ranked"

TOP_CORRELATION_MATRIX = f"""WITH {_FEATURE_CTES},
chosen AS (
    SELECT id, feature, v FROM features JOIN ranked USING (feature) WHERE rank_no <= 10
    UNION ALL SELECT id, 'stroke', stroke FROM cleaned)
SELECT a.feature AS feature_a, b.feature AS feature_b, {correlation("a.v", "b.v")} AS correlation
FROM chosen a JOIN chosen b USING (id) GROUP BY 1, 2"""

HISTOGRAMS = f"""WITH {PATIENT_CTES},
layouts AS (
    SELECT measure, max(v) - min(v) AS r, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
        if(r = 0, min(v) - 0.5, min(v)) AS low,
        if(r = 0, 1, greatest(
            ceil(log2(count(*)) + 1), ceil(r * count(*) ** (1 / 3) / nullif(2 * iqr, 0)))) AS k
    FROM measured GROUP BY measure),
binned AS (
    SELECT *, if(r = 0, 0, least(k - 1, floor(k * (v - low) / r + 1e-9))) AS b
    FROM measured JOIN layouts USING (measure))
SELECT measure, b::BIGINT AS bin_no, k::BIGINT AS bin_count, low + b * r / k AS lower_edge,
    low + if(r = 0, 1, (b + 1) * r / k) AS upper_edge, count(*) AS row_count
FROM binned GROUP BY ALL"""

DENSITIES = f"""WITH {PATIENT_CTES},
curves AS (
    SELECT measure, min(v) AS low, max(v) - min(v) AS r, stddev_samp(v) * count(*) ** -0.2 AS h
    FROM measured GROUP BY measure HAVING r > 0),
points AS (
    SELECT *, low + point_no * r / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves)),
estimates AS (
    SELECT measure, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS d
    FROM points JOIN measured USING (measure) GROUP BY ALL)
SELECT measure, point_no, x, if(d < 1e-12, 0, d) AS density FROM estimates"""

_OUTLIER_CTES = f"""{PATIENT_CTES},
sided AS (
    SELECT *, CASE WHEN v < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN v > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM measured
    JOIN (SELECT measure, stroke, {_QUARTILES} FROM measured GROUP BY ALL) USING (measure, stroke))
"""

BOX_STATISTICS = f"""WITH {_OUTLIER_CTES}
SELECT measure, stroke, count(*) AS value_count, q1, median, q3,
    least(q1, min(v) FILTER (side IS NULL)) AS lower_whisker,
    greatest(q3, max(v) FILTER (side IS NULL)) AS upper_whisker, count(side) AS outliers
FROM sided GROUP BY measure, stroke, q1, median, q3"""

BOX_OUTLIERS = f"""WITH {_OUTLIER_CTES}
SELECT id, measure, stroke, v AS measure_value, side FROM sided WHERE side IS NOT NULL"""

CLINIC_PROFILES = f"""WITH {PATIENT_CTES},
profiles AS (
    SELECT clinic_id, measure, count(*) AS clinic_rows, 100 * avg(stroke) AS positive_percent,
        count(*) - count(v) AS missing_values, {_QUARTILES}, {correlation("v", "stroke")} AS r
    FROM included UNPIVOT INCLUDE NULLS (v FOR measure IN ({MEASURES})) GROUP BY 1, 2)
SELECT * EXCLUDE (r), if(abs(r) < 1e-9, 0, r) AS target_correlation FROM profiles"""
