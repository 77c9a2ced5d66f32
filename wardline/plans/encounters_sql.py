"""DuckDB reference queries used to test the encounter cleaning and reshaping jobs."""

from wardline.schema import ENCOUNTER_TYPES

_MARKERS_TO_NULL = ", ".join(
    f"if({name} IN ('', '?', 'NA', 'N/A', 'NULL', 'None', 'nan'), NULL, {name}) AS {name}"
    for name, dtype in ENCOUNTER_TYPES.items()
    if dtype == "string"
)

CLEAN_ENCOUNTERS = f"""
SELECT * REPLACE ({_MARKERS_TO_NULL}),
    if(readmitted = '<30', 1, 0) AS readmission_30d, if(readmitted = 'NO', 0, 1) AS readmission_any
FROM encounters_raw
"""

DISTINCT_ENCOUNTERS = f"SELECT DISTINCT * FROM ({CLEAN_ENCOUNTERS})"

ENCOUNTERS_MIN = f"""
SELECT encounter_id, patient_nbr, race, gender, age, time_in_hospital, num_lab_procedures, num_procedures,
    num_medications, number_diagnoses, readmitted, readmission_30d, readmission_any
FROM ({CLEAN_ENCOUNTERS})
"""

PATIENT_DEMOGRAPHICS = (
    f"SELECT DISTINCT patient_nbr, race, gender, age FROM ({CLEAN_ENCOUNTERS})"
)

DIAGNOSES_LONG = f"""
SELECT * FROM (
    SELECT encounter_id, patient_nbr, unnest([1, 2, 3]) AS diag_position, unnest([diag_1, diag_2, diag_3]) AS diag_code
    FROM ({CLEAN_ENCOUNTERS})
) WHERE diag_code IS NOT NULL
"""
