"""DuckDB reference queries for the data quality checks, using the same table names. Tests compare job output to them."""

from wardline.plans.outcomes_sql import PATIENT_WINDOW

ORPHANS = """
SELECT 'admissions' AS table_name, admission_id AS row_id, patient_id AS missing_id
FROM admissions WHERE patient_id NOT IN (SELECT patient_id FROM patients)
UNION ALL
SELECT 'diagnoses', diagnosis_id, admission_id
FROM diagnoses WHERE admission_id NOT IN (SELECT admission_id FROM admissions)
"""

PRIMARY_COUNT = """
SELECT admission_id, count(*) FILTER (is_primary) AS primary_count, count(diagnosis_id) AS diagnosis_count
FROM admissions LEFT JOIN diagnoses USING (admission_id) GROUP BY admission_id HAVING primary_count <> 1
"""

OVERLAPPING_STAYS = f"""
SELECT admission_id, patient_id, admission_date,
    max(discharge_date) OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until,
    (busy_until - admission_date)::INT AS days_early
FROM admissions {PATIENT_WINDOW} QUALIFY admission_date < busy_until
"""

AFTER_DEATH = f"""
WITH deaths AS (SELECT * FROM admissions WHERE outcome = 'Deceased' {PATIENT_WINDOW} QUALIFY row_number() OVER timeline = 1)
SELECT later.admission_id, patient_id, later.admission_date,
    deaths.admission_id AS death_admission_id, deaths.admission_date AS death_admission_date
FROM admissions later JOIN deaths USING (patient_id)
WHERE (later.admission_date, later.admission_id) > (deaths.admission_date, deaths.admission_id)
"""

ACCEPTED_VALUES = """
SELECT 'patients' AS table_name, 'gender' AS column_name, gender AS value, count(*) AS n
FROM patients WHERE gender NOT IN ('M', 'F', 'Other') GROUP BY gender
UNION ALL
SELECT 'admissions', 'outcome', outcome, count(*)
FROM admissions WHERE outcome IN ('Recovered', 'Readmitted', 'Deceased') IS NOT TRUE GROUP BY outcome
UNION ALL
SELECT 'admission_feed', 'outcome', outcome, count(*)
FROM admission_feed WHERE outcome IN ('Recovered', 'Readmitted', 'Deceased') IS NOT TRUE GROUP BY outcome
"""

_NOT_NULL = ("not_null", "count(*) - count({})")
_UNIQUE = ("unique", "count(*) - count(DISTINCT {})")
_COLUMN_CHECKS = (
    ("admission_feed", "admission_id", *_NOT_NULL),
    ("admission_feed", "patient_id", *_NOT_NULL),
    ("admission_feed", "admission_date", *_NOT_NULL),
    ("admission_feed", "outcome", *_NOT_NULL),
    ("patients", "patient_id", *_UNIQUE),
    ("admissions", "admission_id", *_UNIQUE),
    ("diagnoses", "diagnosis_id", *_UNIQUE),
    ("admission_feed", "message_id", *_UNIQUE),
    ("encounters_raw", "encounter_id", *_UNIQUE),
    ("patients", "first_name", "max_length", "count(*) FILTER (length({}) > 50)"),
    ("patients", "last_name", "max_length", "count(*) FILTER (length({}) > 50)"),
    ("admissions", "hospital", "max_length", "count(*) FILTER (length({}) > 100)"),
    ("admission_feed", "hospital", "max_length", "count(*) FILTER (length({}) > 100)"),
    ("diagnoses", "icd_code", "max_length", "count(*) FILTER (length({}) > 10)"),
)

COLUMN_RULES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
        count(*) AS rows_checked, {violations.format(column)} AS violations FROM {table}"""
    for table, column, rule, violations in _COLUMN_CHECKS
)

DUPLICATE_ADMISSIONS = """
WITH people AS (
    SELECT patient_id, min(patient_id) OVER person AS original_id, count(*) OVER person AS group_size
    FROM patients WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND birth_date IS NOT NULL
    WINDOW person AS (PARTITION BY lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), birth_date)
), entries AS (
    SELECT 'patients' AS table_name, patient_id AS row_id, original_id, group_size FROM people
    UNION ALL
    SELECT 'admissions', admission_id, min(admission_id) OVER stay, count(*) OVER stay
    FROM admissions LEFT JOIN people USING (patient_id)
    WINDOW stay AS (
        PARTITION BY coalesce(original_id, patient_id), admission_date, discharge_date, lower(trim(hospital, ' '))
    )
)
SELECT * FROM entries WHERE row_id <> original_id
"""

INVALID_DATES = """
SELECT * FROM (
    SELECT admission_id, unnest(['discharge_before_admission', 'admission_before_birth']) AS rule,
        patient_id, birth_date, admission_date, discharge_date,
        unnest([admission_date - discharge_date, birth_date - admission_date])::INT AS days_early
    FROM admissions LEFT JOIN patients USING (patient_id)
) WHERE days_early >= 1
"""
