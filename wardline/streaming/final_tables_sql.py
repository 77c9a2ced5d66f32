"""DuckDB reference queries that compute each streaming job's expected output from its full input, for use in tests."""

from wardline.plans.admissions_sql import LATEST_PER_ADMISSION, parse_date_strict
from wardline.plans.encounters_sql import ENCOUNTERS_MIN
from wardline.plans.evaluation_sql import BRIER, LABELLED_SCORES
from wardline.plans.outcomes_sql import PATIENT_WINDOW, MORTALITY_AGGS

_CURRENT_ADMISSIONS = f"""(
    SELECT * FROM (
        SELECT * REPLACE (
            {parse_date_strict("admission_date")} AS admission_date, {parse_date_strict("discharge_date")} AS discharge_date
        ) FROM admission_feed
    ) WHERE admission_id IS NOT NULL AND patient_id IS NOT NULL AND admission_date IS NOT NULL {LATEST_PER_ADMISSION}
)"""

HOSPITAL_SUMMARY = f"""
SELECT hospital, count(*) AS admissions_count, {MORTALITY_AGGS}
FROM (SELECT * FROM admission_feed WHERE admission_id IS NOT NULL {LATEST_PER_ADMISSION}) GROUP BY hospital
"""

LATEST_ADMISSION = f"""
SELECT patient_id, admission_id, admission_date, discharge_date, outcome, hospital
FROM {_CURRENT_ADMISSIONS} {PATIENT_WINDOW} QUALIFY lead(admission_id) OVER timeline IS NULL
"""

READMISSION_ALERTS = f"""
SELECT admission_id, patient_id, lag(admission_id) OVER timeline AS previous_admission_id,
    (admission_date - lag(discharge_date) OVER timeline)::INT AS days_between
FROM {_CURRENT_ADMISSIONS} {PATIENT_WINDOW}
QUALIFY days_between BETWEEN 0 AND 30 AND lag(outcome) OVER timeline IS DISTINCT FROM 'Deceased'
"""

INGESTED_ENCOUNTERS = f"SELECT DISTINCT * FROM ({ENCOUNTERS_MIN})"

DAILY_SCORES = f"""
SELECT model_name, scored_at::DATE AS day,
    count(*) FILTER (y_pred = 1 AND y_true = 1) AS tp, count(*) FILTER (y_pred = 1 AND y_true = 0) AS fp,
    count(*) FILTER (y_pred = 0 AND y_true = 1) AS fn, count(*) FILTER (y_pred = 0 AND y_true = 0) AS tn, {BRIER}
FROM ({LABELLED_SCORES}) GROUP BY 1, 2
"""
