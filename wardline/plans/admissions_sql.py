"""DuckDB reference queries used to test the admission load and update jobs."""

from wardline.plans.outcomes_sql import PATIENT_WINDOW


def parse_date_strict(expr: str) -> str:
    """Build SQL that parses ``expr`` as a date, yielding null unless it is a valid date in exact YYYY-MM-DD format."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d') = {expr} AND year({parsed}) >= 1 THEN {parsed}::DATE END"


LATEST_PER_ADMISSION = "QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY sent_at DESC, message_id DESC) = 1"

LOAD_OUTCOME_TABLES = """
WITH people AS (
    SELECT patient_id, CASE
        WHEN gender NOT IN ('M', 'F', 'Other') THEN 'bad_value'
        WHEN length(first_name) > 50 OR length(last_name) > 50 THEN 'too_long'
        ELSE 'loaded' END AS status
    FROM patients
), stays AS (
    SELECT admission_id, CASE
        WHEN outcome NOT IN ('Recovered', 'Readmitted', 'Deceased') THEN 'bad_value'
        WHEN length(hospital) > 100 THEN 'too_long'
        WHEN patient_id NOT IN (SELECT patient_id FROM people WHERE status = 'loaded') THEN 'no_parent'
        ELSE 'loaded' END AS status
    FROM admissions
), codes AS (
    SELECT CASE
        WHEN length(icd_code) > 10 THEN 'too_long'
        WHEN admission_id NOT IN (SELECT admission_id FROM stays WHERE status = 'loaded') THEN 'no_parent'
        ELSE 'loaded' END AS status
    FROM diagnoses
)
SELECT 'patients' AS table_name, status, count(*) AS n FROM people GROUP BY status
UNION ALL SELECT 'admissions', status, count(*) FROM stays GROUP BY status
UNION ALL SELECT 'diagnoses', status, count(*) FROM codes GROUP BY status
"""

RELABEL_OUTCOMES = f"""
SELECT admission_id, patient_id, admission_date, discharge_date,
    CASE WHEN outcome = 'Deceased' THEN outcome
        WHEN lead(admission_id) OVER timeline IS NULL THEN 'Recovered' ELSE 'Readmitted' END AS outcome,
    hospital
FROM admissions {PATIENT_WINDOW}
"""

_VALIDATED_MESSAGES = f"""(
    SELECT *, {parse_date_strict("admission_date")} AS first_day, {parse_date_strict("discharge_date")} AS last_day, CASE
        WHEN admission_id IS NULL OR patient_id IS NULL THEN 'null_id'
        WHEN patient_id NOT IN (SELECT patient_id FROM patients) THEN 'unknown_patient'
        WHEN first_day IS NULL OR (discharge_date IS NOT NULL AND last_day IS NULL) THEN 'bad_date'
        WHEN outcome IN ('Recovered', 'Readmitted', 'Deceased') IS NOT TRUE THEN 'bad_outcome'
        WHEN length(hospital) > 100 THEN 'too_long'
        ELSE 'ok' END AS status
    FROM (SELECT DISTINCT * FROM admission_feed)
)"""

VALIDATE_ADMISSION_FEED = f"""
SELECT message_id, admission_id, status,
    if(status = 'ok', first_day, NULL) AS admission_date, if(status = 'ok', last_day, NULL) AS discharge_date
FROM {_VALIDATED_MESSAGES}
"""

UPSERT_ADMISSIONS = f"""
WITH winners AS (SELECT * FROM {_VALIDATED_MESSAGES} WHERE status = 'ok' {LATEST_PER_ADMISSION})
SELECT *, NULL::BIGINT AS message_id FROM admissions WHERE admission_id NOT IN (SELECT admission_id FROM winners)
UNION ALL
SELECT admission_id, patient_id, first_day, last_day, outcome, hospital, message_id FROM winners
"""
