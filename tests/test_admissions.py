"""Tests for outcome analyses against hand-computed results, and for loading and updating stored admissions."""

import datetime as dt

import pytest

from tests.support.faults import stopped_at_commit
from tests.support.tables import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
)
from wardline.plans import admissions, admissions_sql, outcomes, quality
from wardline.sources.tables import read_table

parse_date = dt.date.fromisoformat

REJECTED_MESSAGES_SQL = f"""
SELECT DISTINCT feed.*, status FROM admission_feed feed
JOIN ({admissions_sql.VALIDATE_ADMISSION_FEED}) USING (message_id) WHERE status <> 'ok'
"""


@pytest.fixture
def ward(tmp_path):
    """Create three synthetic patients. Patient 1 is readmitted after 30 days and again after 31; patient 3 dies."""
    append_rows(
        tmp_path,
        "patients",
        [(n, "Pat", "Example", parse_date("1980-02-29"), "F") for n in (1, 2, 3)],
    )
    stays = [
        (
            1,
            1,
            parse_date("2023-01-01"),
            parse_date("2023-01-05"),
            "Recovered",
            "North",
        ),
        (
            2,
            1,
            parse_date("2023-02-04"),
            parse_date("2023-02-06"),
            "Readmitted",
            "North",
        ),
        (3, 1, parse_date("2023-03-09"), None, "Readmitted", "South"),
        (
            4,
            2,
            parse_date("2020-02-28"),
            parse_date("2020-03-02"),
            "Recovered",
            "north",
        ),
        (5, 3, parse_date("2020-02-29"), parse_date("2020-03-10"), "Deceased", "North"),
    ]
    append_rows(tmp_path, "admissions", stays)
    codes = [(1, "I50"), (1, "N18"), (2, "I50"), (3, "I50"), (4, "J44"), (5, "J44")]
    append_rows(
        tmp_path,
        "diagnoses",
        [
            (n, admission_id, code, code != "N18")
            for n, (admission_id, code) in enumerate(codes)
        ],
    )
    return tmp_path


def test_outcomes_report_matches_hand_computed_values(spark, ward):
    expected = [
        ("mortality", None, "I50", 0.0),
        ("mortality", None, "J44", 50.0),
        ("stay", "North", "I50", 3.0),
        ("stay", "South", "I50", None),
        ("stay", "north", "J44", 3.0),
        ("stay", "North", "J44", 10.0),
        ("readmission", None, None, 50.0),
        ("latest", None, None, 3.0),
        ("hospital", "North", None, 33.33),
    ]
    assert_rows_equal(
        outcomes.outcomes_report(spark, ward, ward / "report", hospital="North"),
        expected,
    )
    assert_rows_equal(
        read_table(spark, ward / "report", "readmission"), [(2, 1, 1, 50.0, 50.0)]
    )
    assert_rows_equal(
        spark.sql("SELECT admission_id FROM latest_admission"), [(3,), (4,), (5,)]
    )


def test_hospital_names_match_exactly_unless_ignore_case_is_set(spark, ward):
    assert_rows_equal(outcomes.hospital_summary(spark, ward, "NORTH"), [])
    assert_rows_equal(outcomes.hospital_summary(spark, ward, "x' OR 'a' = 'a"), [])
    assert_rows_equal(
        outcomes.hospital_summary(spark, ward, "NORTH", ignore_case=True),
        [("NORTH", 4, 1, 25.0)],
    )


def test_readmission_chain_ends_when_gap_exceeds_30_days(spark, ward):
    chains_df = outcomes.readmission_chains(spark, ward).select(
        "first_admission_id", "last_admission_id"
    )
    assert_rows_equal(chains_df, [(1, 2), (3, 3), (4, 4), (5, 5)])


def test_age_increments_on_birthday(spark, ward):
    assert_rows_equal(
        outcomes.outcomes_by_age_gender(spark, ward).select("age_band", "patients"),
        [(30, 1), (40, 2)],
    )


def test_load_rejects_duplicate_keys_and_their_child_rows(spark, ward):
    append_rows(
        ward,
        "patients",
        [(3, "Other", "Example", None, None), (None, "No", "Key", None, None)],
    )
    append_rows(ward, "diagnoses", [(9, 1, None, True)])
    admissions.load_outcome_tables(spark, ward, ward / "loaded")
    expected_rejections = {
        "patients": [(3, "repeated_key"), (3, "repeated_key"), (None, "missing_value")],
        "admissions": [(5, "no_parent")],
        "diagnoses": [(5, "no_parent"), (9, "missing_value")],
    }
    for table, expected in expected_rejections.items():
        rejected_df = read_table(spark, ward / "loaded", f"{table}_rejected")
        assert_rows_equal(
            rejected_df.select(rejected_df.columns[0], "status"), expected
        )
    assert_rows_equal(
        outcomes.mortality_by_diagnosis(spark, ward / "loaded"),
        [("I50", 3, 0, 0.0), ("J44", 1, 0, 0.0)],
    )


def test_relabelling_is_atomic_and_idempotent(spark, ward):
    def read_stored_outcomes():
        return [
            row.outcome
            for row in read_table(spark, ward / "stored", "admissions")
            .sort("admission_id")
            .collect()
        ]

    append_rows(ward, "admission_feed", [])
    admissions.upsert_admissions(spark, ward, ward / "stored")
    with stopped_at_commit():
        admissions.relabel_outcomes(spark, ward, ward / "stored")
    assert read_stored_outcomes() == [
        "Recovered",
        "Readmitted",
        "Readmitted",
        "Recovered",
        "Deceased",
    ]
    for _ in range(2):
        admissions.relabel_outcomes(spark, ward, ward / "stored")
        assert read_stored_outcomes() == [
            "Readmitted",
            "Readmitted",
            "Recovered",
            "Recovered",
            "Deceased",
        ]


def test_late_and_replayed_messages_do_not_overwrite_newer_records(
    spark, awkward, tmp_path
):
    messages = read_rows(awkward, "admission_feed")
    for run, batch_index in enumerate((0, 1, 2, 0)):
        append_rows(tmp_path / str(run), "admission_feed", messages[batch_index::3])
        data_dirs = [tmp_path / str(run), awkward]
        if run == 1:
            with stopped_at_commit():
                admissions.upsert_admissions(spark, data_dirs, tmp_path / "stored")
        merged_df = admissions.upsert_admissions(spark, data_dirs, tmp_path / "stored")
    assert_matches_sql(merged_df, awkward, admissions_sql.UPSERT_ADMISSIONS)
    admissions.relabel_outcomes(spark, awkward, tmp_path / "stored")
    assert_matches_sql(
        read_table(spark, tmp_path / "stored", "quarantine"),
        awkward,
        REJECTED_MESSAGES_SQL,
    )


def test_rejected_messages_are_quarantined_unchanged(spark, awkward, tmp_path):
    admissions.validate_admission_feed(spark, awkward, tmp_path)
    assert_matches_sql(
        read_table(spark, tmp_path, "quarantine"), awkward, REJECTED_MESSAGES_SQL
    )


def test_detects_duplicates_and_impossible_dates_in_skewed_data(
    spark, tmp_path, as_if_large
):
    birth_date = parse_date("1980-05-05")
    start = parse_date("2020-01-10")
    # Synthetic patients: the first two are duplicates. Blank names and names that differ by an accent do not match.
    names = [
        ("Éva", "Example"),
        (" éVA ", "EXAMPLE"),
        ("Eva", "Example"),
        (" ", "Example"),
        (" ", "Example"),
    ]
    append_rows(
        tmp_path,
        "patients",
        [
            (patient_id, *name, birth_date, "F")
            for patient_id, name in enumerate(names, 1)
        ],
    )
    stays = [
        (1, 2, start, None, "North"),
        (2, 1, start, None, " NORTH"),
        (3, 3, start, None, "North"),
    ]
    stays += [
        (4, 3, start, None, ""),
        (5, 3, start, None, None),
        (6, 9, start, parse_date("2020-01-07"), None),
    ]
    stays += [
        (7, 3, parse_date("1980-05-04"), parse_date("1980-05-02"), None),
        (8, 3, birth_date, birth_date, None),
    ]
    stays += [(admission_id, 4, start, start, None) for admission_id in range(100, 400)]
    append_rows(
        tmp_path, "admissions", [(*stay[:4], "Recovered", stay[4]) for stay in stays]
    )
    duplicates = [
        ("patients", 2, 1, 2),
        ("admissions", 2, 1, 2),
        *(("admissions", n, 100, 300) for n in range(101, 400)),
    ]
    assert_rows_equal(quality.dq_duplicate_stays(spark, tmp_path), duplicates)
    violations = [
        (6, "discharge_before_admission", 3),
        (7, "discharge_before_admission", 2),
    ]
    violations += [(7, "admission_before_birth", 1)]
    assert_rows_equal(
        quality.dq_impossible_dates(spark, tmp_path).select(
            "admission_id", "rule", "days_early"
        ),
        violations,
    )


def test_time_to_readmission_includes_censored_patients(spark, ward):
    append_rows(ward, "diagnoses", [(9, 4, "I50", True)])
    assert_rows_equal(
        outcomes.time_to_readmission(spark, ward),
        [("I50", 30, 3, 1, 1 / 3), ("I50", 31, 2, 1, 2 / 3)],
    )


def test_daily_census_covers_every_day_since_first_admission(spark, ward):
    days = (
        outcomes.hospital_daily_census(spark, ward)
        .filter("hospital <> 'North'")
        .sort("hospital", "day")
        .collect()
    )
    assert tuple(days[0]) == ("South", parse_date("2023-03-09"), 1, 0, 1, 1)
    assert [row[2:] for row in days[1:6]] == [
        (1, 0, 1, 0),
        (0, 0, 1, 0),
        (0, 0, 1, 0),
        (0, 1, 0, 0),
        (0, 0, 0, 0),
    ]
    assert len(days) == 2 + (parse_date("2023-03-09") - parse_date("2020-02-28")).days
