"""DuckDB reference queries for the final output of the request streams."""

from rarecast.plans.scoring_sql import SCORED_REQUEST_CTES

REQUEST_SCORES = f"""WITH {SCORED_REQUEST_CTES}
SELECT request_id, patient_id, requested_at, score, prediction FROM scored"""

LATEST_RISK = f"""WITH {SCORED_REQUEST_CTES}
SELECT patient_id, request_id, requested_at, score, prediction FROM scored
WHERE patient_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY patient_id ORDER BY requested_at DESC, request_id DESC)
"""

DAILY_PREDICTIONS = f"""WITH {SCORED_REQUEST_CTES}
SELECT clinic_id, make_timestamp(epoch_us(requested_at))::DATE AS request_day,
    count(*) AS requests, sum(prediction)::BIGINT AS predicted_positive, avg(score) AS mean_score
FROM scored GROUP BY 1, 2"""
