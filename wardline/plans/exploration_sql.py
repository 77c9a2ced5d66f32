"""The exact exploratory analyses in plain DuckDB SQL. Tests compare the jobs with these."""

from wardline.plans.encounters_sql import CLEAN_ENCOUNTERS

_ENCOUNTERS_CTE = f"WITH encounters AS ({CLEAN_ENCOUNTERS})"
_RATE_AGGS = "count(*) AS n, avg(readmission_30d) AS readmit_rate_30d"

ENCOUNTER_TOTALS = f"""{_ENCOUNTERS_CTE}
SELECT count(*) AS n_encounters, count(DISTINCT patient_nbr) AS n_patients,
    count(*) FILTER (readmission_30d = 1) AS n_readmit_30d, count(*) FILTER (readmission_any = 1) AS n_readmit_any,
    avg(readmission_30d) AS readmit_rate_30d
FROM encounters
"""

STATUS_COUNTS = f"{_ENCOUNTERS_CTE} SELECT readmitted, count(*) AS n FROM encounters GROUP BY readmitted"

MISSINGNESS_PROFILE = _ENCOUNTERS_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS missing, avg(({name} IS NULL)::INT) AS missing_pct
        FROM encounters"""
    for name in "race gender age medical_specialty payer_code diag_1 diag_2 diag_3 max_glu_serum a1cresult".split()
)

TOP_READMIT_DIAGNOSES = f"""{_ENCOUNTERS_CTE}
SELECT diag_1 AS diag_code, count(*) AS n_readmit_30d FROM encounters WHERE readmission_30d = 1 AND diag_1 IS NOT NULL
GROUP BY diag_1 ORDER BY n_readmit_30d DESC, diag_code LIMIT 15
"""

DIAGNOSIS_RANK = f"""{_ENCOUNTERS_CTE}
SELECT diag_1 AS diag_code, {_RATE_AGGS}, (row_number() OVER (ORDER BY readmit_rate_30d DESC, diag_1))::INT AS rank_by_rate
FROM encounters WHERE diag_1 IS NOT NULL GROUP BY diag_1 HAVING n >= 200 QUALIFY rank_by_rate <= 20
"""

FREQUENT_PATIENTS = f"""{_ENCOUNTERS_CTE}
SELECT patient_nbr, count(*) AS n_encounters, avg(readmission_30d) AS readmit_rate_30d FROM encounters
GROUP BY patient_nbr HAVING n_encounters >= 3 ORDER BY n_encounters DESC, readmit_rate_30d DESC, patient_nbr LIMIT 20
"""

TOP_DIAGNOSES_BY_AGE = f"""{_ENCOUNTERS_CTE}
SELECT age, diag_1 AS diag_code, {_RATE_AGGS},
    (dense_rank() OVER (PARTITION BY age ORDER BY readmit_rate_30d DESC))::INT AS rnk
FROM encounters WHERE diag_1 IS NOT NULL GROUP BY age, diag_1 HAVING n >= 150 QUALIFY rnk <= 3
"""

READMISSION_RATES = f"""{_ENCOUNTERS_CTE}
SELECT 'overall' AS factor, 'all' AS level, {_RATE_AGGS} FROM encounters HAVING n > 0
UNION ALL SELECT 'age', age, {_RATE_AGGS} FROM encounters GROUP BY 2
UNION ALL SELECT 'gender', gender, {_RATE_AGGS} FROM encounters GROUP BY 2
UNION ALL SELECT 'race', race, {_RATE_AGGS} FROM encounters GROUP BY 2
UNION ALL SELECT 'num_procedures', num_procedures::VARCHAR, {_RATE_AGGS} FROM encounters GROUP BY 2
UNION ALL SELECT 'time_in_hospital', time_in_hospital::VARCHAR, {_RATE_AGGS} FROM encounters GROUP BY 2
UNION ALL SELECT 'meds_bin',
    CASE WHEN num_medications < 10 THEN '0-9' WHEN num_medications < 20 THEN '10-19'
        WHEN num_medications < 30 THEN '20-29' WHEN num_medications < 40 THEN '30-39' ELSE '40+' END,
    {_RATE_AGGS} FROM encounters GROUP BY 2
"""
