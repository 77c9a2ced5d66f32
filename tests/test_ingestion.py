"""Tests for encounter ingestion from CSV exports and delivered files."""

import csv
import datetime as dt

import pytest

from tests.support.brute_force import parse_deliveries
from tests.support.faults import stopped_at_commit
from tests.support.tables import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
)
from wardline.plans import (
    encounters,
    encounters_sql,
    exploration,
    features,
    features_sql,
)
from wardline.schema import DIAGNOSIS_COLUMNS, ENCOUNTER_TYPES
from wardline.sources.copies import deduplicate_by_key, with_row_location
from wardline.sources.csv import read_csv
from wardline.sources.store import Store
from wardline.sources.tables import read_table

# Synthetic files with deliberately malformed headers and lines. Delivery dates descend: day 9, 8, 7 and so on.
FILES = [
    [
        'Readmitted,"Patient-Nbr",extra,ENCOUNTER_ID,num_medications,diag_2,DIAG-2,medical_specialty',
        '<30,1,x,10,5,038,other,"Ward ""B"", east"',
        '"NO",1,,"11",2147483648,?,,a"b',
        "",
        "no,-2,,-9223372036854775808,-0, 250 ,,None",
        '?,3,,12,3.0,"",",",é',
        "NO,3,,12,+1,V45,,",
        *(
            "NO,3,,9223372036854775808,1,,,",
            "NO,,,13,1,,,",
            "NO,3,, 13,1,,,",
            "NO,3.0,,13,1,,,",
        ),
        *("NO,3,,13", "NO,3,,13,1,,,,", 'NO,3,,13,1,,,"open', 'NO,3,,13,1,,,"a"b', " "),
        "readmitted,patient_nbr,extra,encounter_id,num_medications,diag_2,diag_2,medical_specialty",
    ],
    [
        "encounter_id,patient_nbr,readmitted,diag_1,diag_3,A1Cresult",
        *("10,1,NO,428,401,>7", "11,1,>30,V1,V2,", "14,2,,,,"),
    ],
    ["encounter_id,patient_nbr,age", "10,1,[0-10)"],
    ['"encounter_id,patient_nbr,readmitted', "10,1,NO"],
    ["", "10,1,NO"],
]


@pytest.fixture(scope="module")
def tricky(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("deliveries")
    for file_id, lines in enumerate(FILES):
        day = dt.datetime(2025, 1, 9 - file_id)
        append_rows(
            data_dir,
            "encounter_lines",
            [(file_id, line_no, day, line) for line_no, line in enumerate(lines, 1)],
        )
    append_rows(
        data_dir, "encounter_lines", [(99, 2, dt.datetime(2025, 2, 1), "10,1,NO")]
    )
    return data_dir


@pytest.fixture(params=["sample", "tricky", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_records_equal(actual_df, records):
    assert_rows_equal(
        actual_df,
        ([record.get(name) for name in actual_df.columns] for record in records),
    )


def get_latest_encounters(lines):
    valid_lines = (line for line in parse_deliveries(lines) if line["status"] == "ok")
    sorted_lines = sorted(
        valid_lines,
        key=lambda line: (line["delivered_at"], line["file_id"], line["line_no"]),
    )
    return list({line["encounter_id"]: line for line in sorted_lines}.values())


def test_delivered_lines_are_loaded_or_quarantined(spark, folder, tmp_path):
    expected = parse_deliveries(read_rows(folder, "encounter_lines"))
    assert_records_equal(
        encounters.ingest_encounter_files(spark, folder, tmp_path), expected
    )
    loaded_df = read_table(spark, tmp_path, "encounters").select(*ENCOUNTER_TYPES)
    assert_records_equal(
        loaded_df, [line for line in expected if line["status"] == "ok"]
    )
    assert_records_equal(
        read_table(spark, tmp_path, "quarantine"),
        [line for line in expected if line["status"] != "ok"],
    )


def test_upsert_keeps_latest_record_per_encounter(spark, folder):
    expected = get_latest_encounters(read_rows(folder, "encounter_lines"))
    assert_records_equal(encounters.upsert_encounters(spark, folder), expected)


@pytest.mark.parametrize("order", [(1, 0, 1), (0, 1)])
def test_upsert_handles_out_of_order_files_and_restarts(spark, tricky, tmp_path, order):
    lines = read_rows(tricky, "encounter_lines")
    output_dir = tmp_path / "stored"
    for run, file_id in enumerate(order):
        append_rows(
            tmp_path / str(run),
            "encounter_lines",
            [line for line in lines if line["file_id"] == file_id],
        )
        if run == 1:
            with stopped_at_commit():
                encounters.upsert_encounters(spark, tmp_path / str(run), output_dir)
        stored_df = encounters.upsert_encounters(spark, tmp_path / str(run), output_dir)
    expected = get_latest_encounters(lines)
    assert_records_equal(stored_df, expected)
    expected_diagnoses = [
        (line["encounter_id"], line["patient_nbr"], position, line[name])
        for line in expected
        for position, name in enumerate(DIAGNOSIS_COLUMNS, 1)
        if line[name] is not None
    ]
    assert_rows_equal(
        read_table(spark, output_dir, "diagnoses_long"), expected_diagnoses
    )
    rejected = [
        line
        for line in parse_deliveries(lines)
        if line["status"] != "ok" and line["file_id"] in order
    ]
    assert_records_equal(read_table(spark, output_dir, "quarantine"), rejected)
    assert exploration.encounter_totals(spark, output_dir).first().n_encounters == len(
        expected
    )


@pytest.mark.parametrize("order", [(1, 2, 0), (2, 1, 0, 2)])
def test_upsert_handles_files_split_across_runs_and_late_headers(
    spark, tricky, tmp_path, order
):
    lines = read_rows(tricky, "encounter_lines")
    output_dir = tmp_path / "stored"
    for run, part in enumerate(order):
        append_rows(
            tmp_path / str(run),
            "encounter_lines",
            [line for line in lines if line["line_no"] % 3 == part],
        )
        stored_df = encounters.upsert_encounters(spark, tmp_path / str(run), output_dir)
    assert_records_equal(stored_df, get_latest_encounters(lines))
    rejected = [line for line in parse_deliveries(lines) if line["status"] != "ok"]
    assert_records_equal(read_table(spark, output_dir, "quarantine"), rejected)


def write_export(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)


def test_export_round_trips_through_csv_and_feeds_downstream_jobs(
    spark, awkward, tmp_path
):
    rows = read_rows(awkward, "encounters_raw")
    output_dir = tmp_path / "published"
    header = [
        name.replace("a1c", "A1C").replace("_metformin", "-metformin")
        for name in ENCOUNTER_TYPES
    ]
    write_export(
        tmp_path / "raw/nested" / encounters.EXPORT_FILE_NAME,
        [header, *(row.values() for row in rows)],
    )
    write_export(tmp_path / "raw/code_list.csv", [["code"], ["1"]])
    for _ in range(2):
        stored_df = encounters.ingest_encounters(spark, tmp_path / "raw", output_dir)
    assert_matches_sql(stored_df, awkward, encounters_sql.CLEAN_ENCOUNTERS)
    assert_matches_sql(
        read_table(spark, output_dir, "diagnoses_long"),
        awkward,
        encounters_sql.DIAGNOSES_LONG,
    )
    assert_matches_sql(
        read_table(spark, output_dir, "patient_demographics"),
        awkward,
        encounters_sql.PATIENT_DEMOGRAPHICS,
    )
    assert_matches_sql(
        spark.table("encounters_min"), awkward, encounters_sql.ENCOUNTERS_MIN
    )
    assert_matches_sql(
        features.training_frame(spark, output_dir), awkward, features_sql.TRAINING_FRAME
    )
    summary = Store(spark, output_dir).latest().json("summary")
    assert (summary["n_rows"], summary["positives_30d"]) == (
        len(rows),
        sum(row["readmitted"] == "<30" for row in rows),
    )


def test_ingest_accepts_column_subset_and_any_file_name(spark, tmp_path):
    write_export(
        tmp_path / "any.csv",
        [["encounter_id", "patient_nbr", "diag_2", "readmitted"], [1, 2, "038", "?"]],
    )
    assert_rows_equal(
        encounters.ingest_encounters(spark, tmp_path), [(1, 2, "038", None, 0, 1)]
    )
    assert "race" not in spark.table("encounters_min").columns


def test_ingest_raises_on_missing_export_or_required_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        encounters.ingest_encounters(spark, tmp_path)
    write_export(tmp_path / "export.csv", [["encounter_id", "age"], [1, "[0-10)"]])
    with pytest.raises(ValueError, match="patient_nbr, readmitted"):
        encounters.ingest_encounters(spark, tmp_path / "export.csv")


def test_ingest_quarantines_invalid_ids_and_counts_unparseable_numbers(spark, tmp_path):
    header = ["encounter_id", "patient_nbr", "num_medications", "readmitted"]
    valid_id_rows = [
        ["1.0", "1", "3.0", "NO"],
        ["2", "1", "3.5", "NO"],
        ["3", "1", "?", "NO"],
        ["4", "1", "many", "NO"],
    ]
    invalid_id_rows = [["x", "1", "few", "NO"], ["5", None, "1", "NO"]]
    write_export(tmp_path / "export.csv", [header, *valid_id_rows, *invalid_id_rows])
    stored_df = encounters.ingest_encounters(
        spark, tmp_path / "export.csv", tmp_path / "out"
    )
    assert_rows_equal(
        stored_df.select("encounter_id", "num_medications"),
        [(1, 3), (2, None), (3, None), (4, None)],
    )
    assert_rows_equal(
        read_table(spark, tmp_path / "out", "quarantine"), invalid_id_rows
    )
    summary = Store(spark, tmp_path / "out").latest().json("summary")
    assert (
        summary["n_rows"],
        summary["rows_without_id"],
        summary["unreadable_numbers"],
    ) == (4, 2, 2)


@pytest.mark.parametrize("is_large", [False, True])
def test_deduplication_keeps_rows_with_null_keys(spark, request, tmp_path, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    append_rows(
        tmp_path,
        "encounters_raw",
        [{"encounter_id": key} for key in (1, 1, 2, None, None, None)],
    )
    deduped_df = deduplicate_by_key(
        with_row_location(read_table(spark, tmp_path, "encounters_raw")), "encounter_id"
    )
    assert_rows_equal(
        deduped_df.select("encounter_id"), [(1,), (2,), (None,), (None,), (None,)]
    )


def test_only_multiline_csv_files_are_read_by_a_single_task(spark, tmp_path):
    def count_tasks_and_notes():
        notes_pdf = (
            read_csv(spark, tmp_path)
            .selectExpr("spark_partition_id() AS task", "note")
            .toPandas()
        )
        return notes_pdf.task.nunique(), notes_pdf.note.value_counts().to_dict()

    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        (tmp_path / "stray quotes.csv").write_text("id,note\n" + '1,5" tall\n' * 1_000)
        assert count_tasks_and_notes() == (4, {'5" tall': 1_000})
        (tmp_path / "wrapped cells.csv").write_text(
            "id,note\r\n" + '2,"two\nlines"\r\n' * 1_000
        )
        assert count_tasks_and_notes() == (5, {'5" tall': 1_000, "two\nlines": 1_000})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
