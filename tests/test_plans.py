"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from wardline.operators import outcomes as outcome_operators
from wardline.operators import quality
from wardline.plans import evaluation, exploration, features, outcomes


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_executed_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.roc_auc,
        outcomes.hospital_scorecard,
        outcomes.readmission_chains,
        outcomes.consistent_timeline,
    ],
)
def test_sliced_windows_scan_input_once(spark, awkward, as_if_large, job):
    plan = get_executed_plan(job(spark, awkward))
    assert "_slice" in plan and plan.count("FileScan") == 1


def test_isotonic_calibration_result_does_not_recompute_pooling(
    spark, awkward, as_if_large
):
    assert "Arrow" not in get_executed_plan(
        evaluation.isotonic_calibration(spark, awkward)
    )


def test_group_diagnostics_shuffle_each_table_once(spark, awkward, as_if_large):
    plan = get_executed_plan(evaluation.group_diagnostics(spark, awkward, min_rows=1))
    assert plan.count("hashpartitioning(encounter_id") == 2


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, capsys):
    assert "ReadSchema: struct<readmitted:string>" in get_explain_output(
        exploration.status_counts(spark, sample), capsys
    )
    assert "EqualTo(hospital,North)" in get_explain_output(
        outcomes.hospital_summary(spark, sample, "North"), capsys
    )


def test_deduplication_does_not_shuffle_wide_rows(spark, awkward, capsys):
    assert "hashpartitioning" not in get_explain_output(
        features.training_frame(spark, awkward), capsys
    )


@pytest.mark.parametrize(
    "job",
    [features.training_frame, features.reduce_categories, features.top_categories],
)
def test_codegen_methods_stay_under_jit_size_limit(spark, sample, capsys, job):
    df = job(spark, sample)
    df.toArrow()
    df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


@pytest.fixture
def hot(spark, as_if_large):
    """Yield patients, admissions and diagnoses where half the foreign keys are 0, with AQE skew thresholds scaled to fit."""
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for key, value in skew_conf.items():
        spark.conf.set(key, value)
    ids_df = spark.range(0, 40_000, numPartitions=8)
    foreign_key_expr = "id * (id % 2)"
    date_expr = "date_add(DATE'2020-01-01', pmod(hash(id), 999))"
    yield (
        ids_df.selectExpr(
            "id AS patient_id", "DATE'1970-01-01' AS birth_date", "'F' AS gender"
        ),
        ids_df.selectExpr(
            "id AS admission_id",
            f"{foreign_key_expr} AS patient_id",
            f"{date_expr} AS admission_date",
            f"{date_expr} AS discharge_date",
            "'Recovered' AS outcome",
            "md5(string(id)) AS hospital",
        ),
        ids_df.selectExpr(
            "id AS diagnosis_id",
            f"{foreign_key_expr} AS admission_id",
            "hex(id) AS icd_code",
            "true AS is_primary",
        ),
    )
    for key in skew_conf:
        spark.conf.unset(key)


def test_joins_split_skewed_partitions(hot, capsys):
    patients_df, admissions_df, diagnoses_df = hot
    joined_dfs = [
        outcome_operators.summarize_by_age_and_gender(admissions_df, patients_df),
        outcome_operators.mortality_by_diagnosis(admissions_df, diagnoses_df),
        outcome_operators.patient_history(patients_df, admissions_df, diagnoses_df),
        quality.find_orphans(admissions_df, patients_df, quality.ADMISSION_RULES),
        quality.with_load_status(admissions_df, quality.ADMISSION_RULES, patients_df),
    ]
    for df in joined_dfs:
        df.toArrow()
        assert "skew=true" in get_explain_output(df, capsys)
