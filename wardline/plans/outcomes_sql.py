"""The outcome analyses in plain DuckDB SQL, over tables of the same names. Tests compare the jobs with these."""


def percent(part: str, whole: str) -> str:
    """A percentage, rounded half up to two decimals."""
    return f"floor(10000 * ({part})::DOUBLE / nullif({whole}, 0) + 0.5) / 100"


_DEATH_COUNT = "count(*) FILTER (outcome = 'Deceased')"
MORTALITY_AGGS = f"{_DEATH_COUNT} AS deaths, {percent(_DEATH_COUNT, 'count(*)')} AS mortality_rate_pct"
_AVG_LENGTH_OF_STAY = "avg(discharge_date - admission_date) AS avg_los_days"
_ELIGIBLE_COUNT = "count(*) FILTER (eligible)"
_READMITTED_30D_COUNT = "count(*) FILTER (eligible AND days_between <= 30)"
_READMISSION_COUNT_AGGS = f"{_ELIGIBLE_COUNT} AS eligible_admissions, {_READMITTED_30D_COUNT} AS readmitted_30d"
PATIENT_WINDOW = (
    "WINDOW timeline AS (PARTITION BY patient_id ORDER BY admission_date, admission_id)"
)

_ADMISSIONS_WITH_NEXT = f"""(
    SELECT *,
        lead(admission_id) OVER timeline AS next_admission_id,
        lead(admission_date) OVER timeline AS next_admission_date,
        (next_admission_date - discharge_date)::INT AS days_between,
        outcome <> 'Deceased' AND days_between >= 0 AS eligible
    FROM admissions {PATIENT_WINDOW}
)"""

MORTALITY_BY_DIAGNOSIS = f"""
SELECT icd_code, count(*) AS admissions_count, {MORTALITY_AGGS}
FROM diagnoses JOIN admissions USING (admission_id) WHERE is_primary GROUP BY icd_code
"""

MORTALITY_BY_ANY_DIAGNOSIS = f"""
SELECT icd_code, count(*) AS admissions_count, {MORTALITY_AGGS}
FROM (SELECT DISTINCT admission_id, icd_code, outcome FROM diagnoses JOIN admissions USING (admission_id))
GROUP BY icd_code
"""

AVG_STAY_BY_HOSPITAL_DIAGNOSIS = f"""
SELECT hospital, icd_code, {_AVG_LENGTH_OF_STAY}
FROM diagnoses JOIN admissions USING (admission_id) WHERE is_primary GROUP BY hospital, icd_code
"""

READMISSION_KPIS = f"""
SELECT count(*) AS eligible_admissions,
    sum((outcome = 'Readmitted')::INT)::BIGINT AS readmitted_any_time,
    sum((days_between <= 30)::INT)::BIGINT AS readmitted_30d,
    {percent("readmitted_any_time", "count(*)")} AS readmitted_any_time_pct,
    {percent("readmitted_30d", "count(*)")} AS readmitted_30d_pct
FROM {_ADMISSIONS_WITH_NEXT} WHERE eligible
"""

HOSPITAL_SUMMARY = f"""
SELECT hospital, count(*) AS admissions_count, {MORTALITY_AGGS}
FROM admissions WHERE hospital = 'Quillmere General' GROUP BY hospital
"""

NEXT_ADMISSION_GAP = f"""
SELECT admission_id, patient_id, discharge_date, next_admission_id, next_admission_date, days_between FROM {_ADMISSIONS_WITH_NEXT}
"""

LATEST_ADMISSION = """
SELECT * FROM admissions
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY admission_date DESC, admission_id DESC) = 1
"""

HOSPITAL_SCORECARD = f"""
SELECT lower(hospital) AS hospital, count(*) AS admissions_count, count(DISTINCT patient_id) AS patients,
    {MORTALITY_AGGS}, {_AVG_LENGTH_OF_STAY}, {_READMISSION_COUNT_AGGS}, {percent(_READMITTED_30D_COUNT, _ELIGIBLE_COUNT)} AS readmitted_30d_pct
FROM {_ADMISSIONS_WITH_NEXT} GROUP BY 1
"""

READMISSION_BY_DIAGNOSIS = f"""
SELECT icd_code, {_READMISSION_COUNT_AGGS}, {percent(_READMITTED_30D_COUNT, _ELIGIBLE_COUNT)} AS readmitted_30d_pct
FROM {_ADMISSIONS_WITH_NEXT} JOIN diagnoses USING (admission_id) WHERE is_primary AND eligible GROUP BY icd_code
"""

MONTHLY_OUTCOME_TREND = f"""
SELECT date_trunc('month', admission_date)::DATE AS month, count(*) AS admissions_count,
    {MORTALITY_AGGS}, {_AVG_LENGTH_OF_STAY}, {_READMISSION_COUNT_AGGS}
FROM {_ADMISSIONS_WITH_NEXT} GROUP BY 1
"""

OUTCOMES_BY_AGE_GENDER = f"""
SELECT CASE WHEN birth_date <= admission_date
        THEN (strftime(admission_date, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 100000 * 10
    END AS age_band,
    gender, count(*) AS admissions_count, count(DISTINCT patient_id) AS patients, {MORTALITY_AGGS}, {_AVG_LENGTH_OF_STAY}
FROM admissions JOIN patients USING (patient_id) GROUP BY 1, 2
"""

COMORBIDITY_OUTCOMES = f"""
WITH codes AS (
    SELECT DISTINCT admission_id, icd_code, is_primary FROM diagnoses
), combinations AS (
    SELECT DISTINCT admission_id, main.icd_code AS primary_code, other.icd_code AS secondary_code
    FROM codes main JOIN codes other USING (admission_id)
    WHERE main.is_primary AND NOT other.is_primary AND main.icd_code <> other.icd_code
)
SELECT primary_code, secondary_code, count(*) AS admissions_count, {MORTALITY_AGGS}
FROM combinations JOIN admissions USING (admission_id) GROUP BY 1, 2
"""

CASE_MIX_MORTALITY = f"""
WITH rated AS (
    SELECT hospital, outcome, avg((outcome = 'Deceased')::INT) OVER (PARTITION BY icd_code) AS death_rate
    FROM diagnoses JOIN admissions USING (admission_id) WHERE is_primary
)
SELECT hospital, count(*) AS admissions_count, {_DEATH_COUNT} AS deaths, sum(death_rate) AS expected_deaths,
    deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM rated GROUP BY hospital
"""

READMISSION_CHAINS = f"""
WITH marked AS (
    SELECT *, lag(outcome) OVER timeline <> 'Deceased'
        AND admission_date - lag(discharge_date) OVER timeline BETWEEN 0 AND 30 AS continues
    FROM admissions {PATIENT_WINDOW}
), numbered AS (
    SELECT *, row_number() OVER timeline AS place, sum((continues IS NOT TRUE)::INT) OVER timeline AS chain
    FROM marked {PATIENT_WINDOW}
)
SELECT first(admission_id ORDER BY place) AS first_admission_id, patient_id,
    last(admission_id ORDER BY place) AS last_admission_id, min(admission_date) AS start_date,
    last(discharge_date ORDER BY place) AS end_date, count(*) AS admissions_count,
    last(outcome ORDER BY place) AS last_outcome
FROM numbered GROUP BY patient_id, chain
"""

PATIENT_HISTORY = f"""
WITH stays AS (
    SELECT patient_id, count(*) AS n, sum(discharge_date - admission_date) AS days, min(admission_date) AS first_day
    FROM admissions GROUP BY patient_id
), codes AS (
    SELECT patient_id, count(DISTINCT icd_code) AS n FROM admissions JOIN diagnoses USING (admission_id) GROUP BY 1
), latest AS ({LATEST_ADMISSION})
SELECT patient_id, coalesce(stays.n, 0) AS admissions_count, coalesce(days, 0)::BIGINT AS days_in_hospital,
    coalesce(codes.n, 0) AS distinct_codes, first_day AS first_admission_date, admission_date AS last_admission_date,
    outcome AS last_outcome, hospital AS last_hospital
FROM patients LEFT JOIN stays USING (patient_id) LEFT JOIN codes USING (patient_id) LEFT JOIN latest USING (patient_id)
"""

CONSISTENT_TIMELINE = f"""
WITH RECURSIVE stays AS MATERIALIZED (
    SELECT *, row_number() OVER timeline AS place,
        greatest(coalesce(discharge_date - admission_date, 1), 1)::INT AS days
    FROM admissions {PATIENT_WINDOW}
), placed AS (
    SELECT *, greatest(admission_date, DATE '2018-01-01') AS start_date FROM stays WHERE place = 1
    UNION ALL
    SELECT stays.*, greatest(stays.admission_date, placed.start_date + placed.days + 1)
    FROM placed JOIN stays ON stays.patient_id = placed.patient_id AND stays.place = placed.place + 1
    WHERE placed.outcome <> 'Deceased' AND placed.start_date <= DATE '2024-12-15'
)
SELECT admission_id, patient_id, start_date, start_date + days AS end_date, outcome,
    (start_date - admission_date)::INT AS shift_days
FROM placed WHERE start_date <= DATE '2024-12-15'
"""

OUTCOMES_REPORT = f"""
SELECT 'mortality' AS section, NULL::VARCHAR AS hospital, icd_code, mortality_rate_pct AS value
FROM ({MORTALITY_BY_DIAGNOSIS})
UNION ALL SELECT 'stay', hospital, icd_code, avg_los_days FROM ({AVG_STAY_BY_HOSPITAL_DIAGNOSIS})
UNION ALL SELECT 'readmission', NULL, NULL, readmitted_30d_pct FROM ({READMISSION_KPIS})
UNION ALL SELECT 'latest', NULL, NULL, count(*) FROM ({LATEST_ADMISSION})
UNION ALL SELECT 'hospital', hospital, NULL, mortality_rate_pct FROM ({HOSPITAL_SUMMARY})
"""

TIME_TO_READMISSION = f"""
WITH followed AS (
    SELECT icd_code, next_admission_id IS NOT NULL AS returned,
        (coalesce(next_admission_date, (SELECT max(admission_date) FROM admissions)) - discharge_date)::INT AS days
    FROM {_ADMISSIONS_WITH_NEXT} JOIN diagnoses USING (admission_id) WHERE is_primary AND outcome <> 'Deceased'
), steps AS (
    SELECT DISTINCT icd_code, days, count(*) OVER (PARTITION BY icd_code ORDER BY days DESC) AS at_risk,
        count(*) FILTER (returned) OVER (PARTITION BY icd_code, days) AS readmitted
    FROM followed WHERE days >= 0
)
SELECT *, 1 - product(1 - readmitted / at_risk) OVER (PARTITION BY icd_code ORDER BY days) AS readmitted_share
FROM steps WHERE readmitted > 0
"""

HOSPITAL_DAILY_CENSUS = """
WITH stays AS (SELECT * FROM admissions WHERE (discharge_date < admission_date) IS NOT TRUE),
spans AS (SELECT hospital AS name, min(admission_date) AS opening FROM stays GROUP BY 1),
days AS (
    SELECT name, unnest(generate_series(opening, (SELECT max(admission_date) FROM stays), INTERVAL 1 DAY))::DATE AS day
    FROM spans
)
SELECT name AS hospital, day, count(*) FILTER (admission_date = day) AS admitted,
    count(*) FILTER (discharge_date = day) AS discharged,
    count(*) FILTER (discharge_date > day OR discharge_date IS NULL) AS occupied,
    count(*) FILTER (discharge_date IS NULL) AS open_stays
FROM days JOIN stays ON hospital IS NOT DISTINCT FROM name AND admission_date <= day GROUP BY name, day
"""
