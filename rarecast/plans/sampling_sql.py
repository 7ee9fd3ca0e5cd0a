"""DuckDB SQL reference queries for the splitting and weighting jobs."""

from rarecast.plans.cohort_sql import MEASURES, PATIENT_CTES

SPLIT_CLASS_COUNTS = f"""WITH {PATIENT_CTES},
classes AS (
    SELECT stroke, count(*) AS m, sum(count(*)) OVER () AS n, (n + 4) // 5 AS t
    FROM included GROUP BY stroke),
dealt AS (
    SELECT stroke, m AS "all", (m * t // n + (
        row_number() OVER (ORDER BY m * t % n DESC, stroke) <= t - sum(m * t // n) OVER ()
    )::INT)::BIGINT AS test, m - test AS train
    FROM classes)
SELECT subset, stroke, row_count,
    100 * row_count / sum(row_count) OVER (PARTITION BY subset) AS "percent"
FROM dealt UNPIVOT (row_count FOR subset IN ("all", train, test)) WHERE row_count > 0"""


def _stratified_fold_ctes(table: str) -> str:
    """Build CTEs that size the folds round-robin, then assign each class's rows in id order."""
    return f"""
dealt AS (SELECT stroke, (row_number() OVER (ORDER BY stroke) - 1) % 5 AS fold FROM {table}),
folded AS (
    SELECT own.*, fold::INT AS fold
    FROM (SELECT *, row_number() OVER (ORDER BY stroke, id) AS place FROM {table}) own
    JOIN (SELECT fold, row_number() OVER (ORDER BY stroke, fold) AS place FROM dealt) USING (place))
"""


STRATIFIED_FOLDS = f"WITH {PATIENT_CTES}, {_stratified_fold_ctes('included')} SELECT id, stroke, fold FROM folded"

CLASS_WEIGHTS = f"""WITH {PATIENT_CTES}
SELECT id, stroke,
    count(*) OVER () / (count(DISTINCT stroke) OVER () * count(*) OVER (PARTITION BY stroke))
    AS weight
FROM included"""

FOLD_SET_STATISTICS = f"""WITH {PATIENT_CTES}, {_stratified_fold_ctes("complete")},
uses AS (
    SELECT *, unnest(range(5))::INT AS fit FROM folded UNPIVOT (v FOR measure IN ({MEASURES})))
SELECT fit AS fold, measure, count(*) FILTER (uses.fold <> fit) AS fitting_rows,
    count(*) FILTER (uses.fold = fit) AS validation_rows,
    abs(sum(2 * stroke - 1) FILTER (uses.fold <> fit))::BIGINT AS synthetic_rows,
    avg(v) FILTER (uses.fold <> fit) AS fit_mean,
    coalesce(nullif(stddev_pop(v) FILTER (uses.fold <> fit), 0), 1) AS fit_scale
FROM uses GROUP BY fit, measure"""
