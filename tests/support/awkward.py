"""Small test tables with ties, nulls, duplicates and skewed keys. All people, hospitals and codes are synthetic."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path
from random import Random

from tests.support.tables import append_rows
from wardline.plans.features_sql import (
    UPLOAD_NUMERIC_COLUMNS,
    UPLOAD_CATEGORICAL_COLUMNS,
)
from wardline.schema import ENCOUNTER_FEATURES

SKEWED_PATIENT_ID = 1
HOSPITALS = [
    "Quillmere General",
    "QUILLMERE GENERAL",
    " Quillmere General",
    "Évreux",
    "évreux",
    "",
    None,
    "H" * 101,
]
OUTCOMES = (
    ["Recovered"] * 30
    + ["Readmitted"] * 12
    + ["Deceased"] * 2
    + ["deceased", "Deceased ", ""]
)
DIAGNOSIS_CODES = [
    "I10",
    "I10",
    "I10",
    "i10",
    " I10",
    "E11",
    "J18",
    "",
    "C34.1234567",
    "😀" * 10,
]
EDGE_CASE_TEXTS = [
    *(None, "", "?", "NA", "N/A", "NULL", "None", "nan"),
    *(
        " ?",
        "none",
        "?,NA",
        "NA,",
        'say "no", twice',
        "back\\slash",
        "it's ${x}",
        "#1",
        " ",
        "～",
        "😀",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
        '"',
        '""',
        'a""b',
        "nul\x00",
        "\ufeff",
        "ends\\",
    ),
]
EDGE_CASE_DATES = [
    *(None, "", "2025-02-30", "2025-1-05", "0000-01-01"),
    *("0001-01-01", "1582-10-10", " 2025-01-05", "2025-01-05\n"),
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "3.0",
    "-2",
    "007",
    "three",
    "12,5",
    "1e3",
    " 4",
    "4.",
    ".5",
    "+1",
    "٣",
    "NaN",
    "5\n",
]


def _generate_patients(rng: Random) -> list[tuple]:
    names = ["Ada", "", None, "x" * 50, "😀" * 50] * 4 + ["x" * 51]
    birth_dates = [
        None,
        dt.date(1900, 1, 1),
        dt.date(2030, 1, 1),
        dt.date(2012, 2, 29),
        dt.date(1992, 3, 1),
    ]
    genders = ["M", "F", "Other", None] * 4 + ["f", ""]
    other_patients = [
        (n, *map(rng.choice, (names, names, birth_dates, genders)))
        for n in range(2, 70)
    ]
    return [
        (SKEWED_PATIENT_ID, "Unknown", "Unknown", dt.date(1992, 2, 29), None),
        *other_patients,
    ]


def _generate_admissions(rng: Random) -> list[tuple]:
    rows = []
    for admission_id in rng.sample(range(-50, 2_000), 600):
        patient_id = SKEWED_PATIENT_ID if rng.random() < 0.34 else rng.randrange(10, 80)
        period_start = rng.choice(
            [dt.date(2017, 12, 1), dt.date(2022, 2, 1), dt.date(2024, 11, 1)]
        )
        admission_date = period_start + dt.timedelta(rng.randrange(60))
        length_of_stay = rng.choice([None, -2, 0, 0, 1, 1, 2, 3, 5, 9, 30])
        discharge_date = (
            None
            if length_of_stay is None
            else admission_date + dt.timedelta(length_of_stay)
        )
        force_recovered = patient_id == SKEWED_PATIENT_ID and period_start.year < 2024
        outcome = "Recovered" if force_recovered else rng.choice(OUTCOMES)
        rows.append(
            (
                admission_id,
                patient_id,
                admission_date,
                discharge_date,
                outcome,
                rng.choice(HOSPITALS),
            )
        )
    return rows


def _generate_diagnoses(rng: Random, admissions: list[tuple]) -> list[tuple]:
    admission_ids = (
        [row[0] for row in admissions] + [admissions[0][0]] * 300 + [9_999] * 20
    )
    return [
        (n, rng.choice(admission_ids), rng.choice(DIAGNOSIS_CODES), rng.random() < 0.5)
        for n in range(1_500)
    ]


def _generate_admission_feed(rng: Random, admissions: list[tuple]) -> list[tuple]:
    def generate_date_string() -> str | None:
        if rng.random() < 0.2:
            return rng.choice(EDGE_CASE_DATES)
        return f"2025-0{rng.randint(1, 3)}-{rng.randint(10, 28)}"

    admission_ids = (
        [row[0] for row in admissions[:40]]
        + list(range(5_000, 5_120))
        + [None] * 5
        + [5_000] * 60
    )
    patient_ids = [SKEWED_PATIENT_ID] * 12 + list(range(55, 75)) + [None]
    rows = [
        (
            message_id,
            dt.datetime(2025, 3, 1) + dt.timedelta(hours=rng.randrange(12)),
            rng.choice(admission_ids),
            rng.choice(patient_ids),
            generate_date_string(),
            generate_date_string(),
            rng.choice([*OUTCOMES, "Deceased", None]),
            rng.choice(HOSPITALS),
        )
        for message_id in range(500)
    ]
    return rows + rng.choices(rows, k=40) + rows[:1] * 200


def _generate_encounters(rng: Random) -> list[dict]:
    rows = []
    for encounter_id in rng.sample(range(-100, 10**12), 900):
        row = {
            name: rng.choice([None, -1, 999, *range(8), *range(8)])
            for name in ENCOUNTER_FEATURES.numbers
        }
        row |= {
            name: rng.choice(["No", "No", "No", "Steady"])
            for name in ENCOUNTER_FEATURES.texts
        }
        row |= {
            name: rng.choice(EDGE_CASE_TEXTS)
            for name in ("medical_specialty", "diag_3")
        }
        row |= {
            "examide": "No",
            "weight": "?",
            "admission_type_id": 3,
            "admission_source_id": None,
        }
        row |= {
            "encounter_id": encounter_id,
            "patient_nbr": rng.choice([7] * 50 + list(range(100, 200))),
            "gender": rng.choice(["Female"] * 9 + ["Male", "?"]),
            "race": rng.choice(["Other"] * 9 + ["other", None]),
            "age": rng.choice(["[60-70)"] * 5 + [None, "?"] * 2 + ["[0-10)"]),
            "diag_1": rng.choice(["428"] * 6 + ["250.80"] * 3 + ["250.8", "038", "?"]),
            "diag_2": rng.choice([f"V{n}" for n in range(45)] + EDGE_CASE_TEXTS[8:]),
            "number_inpatient": rng.randrange(5),
        }
        is_readmitted_30d = rng.random() < 0.05 + 0.12 * row["number_inpatient"]
        status = (
            "<30"
            if is_readmitted_30d
            else rng.choice(["NO", "NO", ">30", "no", "<30 ", "?", None])
        )
        rows.append(row | {"readmitted": status})
    return rows + rng.choices(rows, k=50) + rows[:1] * 450


def _generate_scores(rng: Random, encounters: list[dict]) -> list[tuple]:
    boundary_scores = [
        0.0,
        -0.0,
        1.0,
        0.21,
        0.20999999999999996,
        0.36,
        0.45,
        0.4499999999999999,
        0.6,
        0.05,
        0.95,
    ]
    scorers = {
        "logreg": lambda label: min(1.0, rng.random() * 0.8 + 0.25 * (label == 1)),
        "rf": lambda label: rng.choice(
            [*boundary_scores, None, math.nan, -1.0, 1.5, math.inf]
        ),
        "Logreg ": lambda label: 0.3,
        "": lambda label: 0.9 if label == 1 else 0.1,
    }
    rows = []
    for encounter_id in [row["encounter_id"] for row in encounters[:900]] + [-999]:
        scored_at = dt.datetime(2025, 1, 30, 23) + dt.timedelta(
            minutes=rng.randrange(0, 4_000, 30)
        )
        label = rng.choice([0] * 12 + [1] * 5 + [None, 2])
        rows += [
            (encounter_id, name, scored_at, scorer(label), label)
            for name, scorer in scorers.items()
        ]
    rows += [(n, "no/positives", dt.datetime(2025, 1, 1), n / 10, 0) for n in range(5)]
    rows += [
        (1, "single", dt.datetime(2025, 1, 1), 0.5, 1),
        (1, "unlabelled", dt.datetime(2025, 1, 1), 0.5, None),
    ]
    return rows + rng.choices(rows[:3_000], k=100)


def _generate_weights(rng: Random) -> list[tuple]:
    keys = [
        ("__INTERCEPT__", "__VALUE__"),
        ("no_feature", "__VALUE__"),
        ("diag_1", "428"),
        ("diag_1", "250.8"),
    ]
    keys += [
        (name, level)
        for name in ENCOUNTER_FEATURES.numbers
        for level in ("__VALUE__", "__MISSING__")
    ]
    levels = (
        "No",
        "?",
        "Female",
        "it's ${x}",
        "back\\slash",
        "true",
        "__MISSING__",
        "__OTHER__",
    )
    keys += [
        (name, level) for name in ENCOUNTER_FEATURES.texts[:-2] for level in levels
    ]
    sampled_keys = keys[:4] + [key for key in keys[4:] if rng.random() < 0.8]
    return [
        (name, level, rng.gauss(0, 0.002 if level == "__VALUE__" else 0.2))
        for name, level in sampled_keys
    ]


def _generate_upload_rows(rng: Random) -> list[dict]:
    return [
        {"row_id": row_id, "ward": "B", "note": rng.choice(EDGE_CASE_TEXTS)}
        | {
            name: rng.choice([*EDGE_CASE_TEXTS, "No", "428", "Female", "__OTHER__"])
            for name in UPLOAD_CATEGORICAL_COLUMNS
        }
        | {
            name: rng.choice(EDGE_CASE_NUMBERS + ["1", "2", "3"] * 20)
            for name in UPLOAD_NUMERIC_COLUMNS
        }
        for row_id in range(1, 150)
    ]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write every table as three files, with its rows in random order."""
    rng = Random(7)
    admissions = _generate_admissions(rng)
    encounters = _generate_encounters(rng)
    tables = {
        "patients": _generate_patients(rng),
        "admissions": admissions,
        "diagnoses": _generate_diagnoses(rng, admissions),
        "admission_feed": _generate_admission_feed(rng, admissions),
        "encounters_raw": encounters,
        "risk_scores": _generate_scores(rng, encounters),
        "model_weights": _generate_weights(rng),
        "upload_rows": _generate_upload_rows(rng),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        for file_index in range(3):
            append_rows(data_dir, name, shuffled[file_index::3])
