"""Check that streaming jobs produce the same final tables regardless of micro-batch boundaries and restarts."""

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.faults import stopped_at_commit
from tests.support.tables import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
)
from wardline.plans.encounters_sql import DIAGNOSES_LONG
from wardline.sources import store
from wardline.sources.incremental import KeyedTable
from wardline.sources.tables import read_table
from wardline.streaming import admissions, encounters, final_tables_sql, scoring
from wardline.streaming.runner import MAX_BATCH_BYTES_KEY

STREAMS = {
    admissions.stream_hospital_summary: (
        "admission_feed",
        final_tables_sql.HOSPITAL_SUMMARY,
    ),
    admissions.stream_latest_admission: (
        "admission_feed",
        final_tables_sql.LATEST_ADMISSION,
    ),
    admissions.stream_readmission_alerts: (
        "admission_feed",
        final_tables_sql.READMISSION_ALERTS,
    ),
    encounters.stream_ingest_encounters: (
        "encounters_raw",
        final_tables_sql.INGESTED_ENCOUNTERS,
    ),
    scoring.stream_score_monitor: ("risk_scores", final_tables_sql.DAILY_SCORES),
}


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Run a job over five micro-batches with compaction, injecting one failure before a commit and one after."""
    monkeypatch.setattr(store, "COMPACT_EVERY", 3)
    spark.conf.set(MAX_BATCH_BYTES_KEY, "1")

    def run(job, table, rows):
        input_dir = tmp_path / "input"
        output_dir = tmp_path / "output"
        append_rows(input_dir, table, rows[0::5])
        job(spark, input_dir, output_dir)
        append_rows(input_dir, table, rows[1::5])
        for after_commit in (False, True):
            with stopped_at_commit(after_commit):
                job(spark, input_dir, output_dir)
        for batch_index in (2, 3, 4):
            append_rows(input_dir, table, rows[batch_index::5])
        result_df = job(spark, input_dir, output_dir)
        assert len(store.Store(spark, output_dir).versions) == 5
        return result_df

    yield run
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_output_is_invariant_to_batching_and_restarts(
    spark, awkward, tmp_path, run_with_stops, job
):
    table, sql = STREAMS[job]
    assert_matches_sql(
        run_with_stops(job, table, read_rows(awkward, table)), awkward, sql
    )
    if table == "encounters_raw":
        diagnoses_df = read_table(spark, tmp_path / "output", "diagnoses_long")
        assert_matches_sql(
            diagnoses_df, awkward, f"SELECT DISTINCT * FROM ({DIAGNOSES_LONG})"
        )


def make_retried_requests():
    """Return three synthetic requests, each repeated to simulate retries in later batches."""
    bodies = [
        '{"features": {"age": "[0-10)", "race": null}}',
        '{"features": {"height": 1}}',
        "{",
    ]
    return [
        (n, dt.datetime(2025, 1, 1, 23, n), body) for n, body in enumerate(bodies)
    ] * 3


def test_retried_requests_are_scored_once(spark, tmp_path, run_with_stops):
    append_rows(
        tmp_path / "input", "model_weights", [("__INTERCEPT__", "__VALUE__", 0.0)]
    )
    responses_df = run_with_stops(
        scoring.stream_score_requests, "scoring_requests", make_retried_requests()
    )
    assert_rows_equal(
        responses_df,
        [
            (0, "ok", 0.5, 1),
            (1, "unknown_keys", None, None),
            (2, "malformed", None, None),
        ],
    )
    quarantine_df = read_table(spark, tmp_path / "output", "quarantine")
    assert_rows_equal(
        quarantine_df.select("request_id", "extra_keys"), [(1, ["height"]), (2, None)]
    )


def test_retried_requests_are_counted_once(run_with_stops):
    hourly_df = run_with_stops(
        scoring.stream_request_log, "scoring_requests", make_retried_requests()
    )
    expected_metrics = [
        ("ok", 1, 2.0, 46.0),
        ("unknown_keys", 1, None, None),
        ("malformed", 1, None, None),
    ]
    assert_rows_equal(
        hourly_df, [(dt.date(2025, 1, 1), 23, *row) for row in expected_metrics]
    )


def test_corrected_admission_retracts_alert(spark, tmp_path):
    def send_message(
        message_id, admission_id, patient_id, admission_date, discharge_date
    ):
        sent_at = dt.datetime(2025, 2, message_id)
        append_rows(
            tmp_path,
            "admission_feed",
            [
                (
                    message_id,
                    sent_at,
                    admission_id,
                    patient_id,
                    admission_date,
                    discharge_date,
                    None,
                    None,
                )
            ],
        )

    send_message(1, 10, 1, "2025-01-01", "2025-01-05")
    send_message(2, 11, 1, "2025-01-20", None)
    assert_rows_equal(
        admissions.stream_readmission_alerts(spark, tmp_path, tmp_path / "alerts"),
        [(11, 1, 10, 15)],
    )
    send_message(3, 11, 2, "2025-01-20", None)
    assert_rows_equal(
        admissions.stream_readmission_alerts(spark, tmp_path, tmp_path / "alerts"), []
    )


@pytest.fixture
def small_pages(spark):
    """Lower the Parquet page row limit so a small table has as many pages as a large one."""
    spark.conf.set("parquet.page.row.count.limit", "500")
    yield
    spark.conf.unset("parquet.page.row.count.limit")


def count_scanned_rows(df):
    """Execute the query and return the number of rows decoded by the Parquet reader."""

    def sum_scan_rows(node):
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    "job", [admissions.stream_latest_admission, admissions.stream_readmission_alerts]
)
def test_small_batch_avoids_full_scan_of_large_store(
    spark, tmp_path, monkeypatch, small_pages, job
):
    date_expr = "string(date_add(DATE'2018-01-01', pmod(hash(id), 2000)))"
    spark.range(200_000).selectExpr(
        *(
            "id AS message_id",
            "TIMESTAMP_NTZ'2025-01-01' AS sent_at",
            "id AS admission_id",
        ),
        *(
            "IF(id % 3 = 0, 0, pmod(hash(id, 1), 50000)) AS patient_id",
            f"{date_expr} AS admission_date",
        ),
        *(
            f"{date_expr} AS discharge_date",
            "'Recovered' AS outcome",
            "md5(string(id)) AS hospital",
        ),
    ).write.parquet(str(tmp_path / "admission_feed.parquet"))
    job(spark, tmp_path, tmp_path / "store")

    upserts = [(3, "2019-06-01"), (400_000, "2023-06-25")]
    sent_at = dt.datetime(2025, 2, 1)
    append_rows(
        tmp_path,
        "admission_feed",
        [(10**6 + n, sent_at, n, 0, day, day, None, None) for n, day in upserts],
    )
    original_current = KeyedTable._current
    read_dfs = []
    monkeypatch.setattr(
        KeyedTable,
        "_current",
        lambda *args: read_dfs.append(original_current(*args)) or read_dfs[-1],
    )
    result_df = job(spark, tmp_path, tmp_path / "store")
    assert (
        0
        < sum(count_scanned_rows(df) for df in read_dfs if df is not result_df)
        < 15_000
    )
    assert_matches_sql(result_df, tmp_path, STREAMS[job][1])


def test_tiered_compaction_never_rewrites_base_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_EVERY", 2)
    table = KeyedTable("counts", "id bigint, n bigint", key=("id",))
    table_store = store.Store(spark, tmp_path)
    for batch_index in range(8):
        with table_store.commit(incremental=True) as version:
            upserts_df = (
                spark.range(20)
                if batch_index == 0
                else spark.range(batch_index, batch_index + 2)
            )
            deletes_df = spark.range(20 - batch_index, 21 - batch_index)
            table.replace(
                table_store,
                version,
                upserts_df.selectExpr("id", f"{batch_index}L AS n"),
                cleared=deletes_df,
            )
    assert [(version.number, version.is_full) for version in table_store.live()] == [
        (0, 1),
        (4, 0),
        (6, 0),
        (7, 0),
    ]
    assert_rows_equal(
        table.read(table_store),
        [(key, min(key, 7) if key <= 8 else 0) for key in range(13)],
    )


def test_stream_rejects_existing_output_without_recorded_progress(
    spark, awkward, tmp_path
):
    with store.Store(spark, tmp_path).commit() as version:
        version.write_json("author", "another job")
    with pytest.raises(ValueError, match="no record"):
        scoring.stream_score_monitor(spark, awkward, tmp_path)


def test_follow_mode_processes_files_as_they_arrive(spark, tmp_path):
    def deliver_file_and_wait(file_number):
        append_rows(
            tmp_path / "staged",
            "risk_scores",
            [(file_number, "rf", dt.datetime(2025, 1, 1), 0.5, 1)],
        )
        [file] = (tmp_path / "staged/risk_scores.parquet").iterdir()
        file.rename(tmp_path / "risk_scores.parquet" / file.name)
        deadline = time.monotonic() + 60
        while (
            len(store.Store(spark, tmp_path / "daily").versions) < file_number
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    (tmp_path / "risk_scores.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            scoring.stream_score_monitor,
            spark,
            tmp_path,
            tmp_path / "daily",
            follow=True,
        )
        try:
            deliver_file_and_wait(1)
            deliver_file_and_wait(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result(), [("rf", dt.date(2025, 1, 1), 2, 0, 0, 0, 0.25)])
