"""Tests for the outputs that reporting jobs publish in addition to the DataFrame they return."""

import pytest

from tests.support.tables import assert_matches_sql, run_duckdb_query
from wardline.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    outcomes,
    outcomes_sql,
)
from wardline.schema import ENCOUNTER_FEATURES, FeatureSet
from wardline.sources.store import Store
from wardline.sources.tables import read_table


def test_outcomes_report_publishes_all_five_tables(spark, awkward, tmp_path):
    outcomes.outcomes_report(spark, awkward, tmp_path)
    expected = {
        "mortality": outcomes_sql.MORTALITY_BY_DIAGNOSIS,
        "stay": outcomes_sql.AVG_STAY_BY_HOSPITAL_DIAGNOSIS,
        "readmission": outcomes_sql.READMISSION_KPIS,
        "latest": outcomes_sql.LATEST_ADMISSION,
        "hospital": outcomes_sql.HOSPITAL_SUMMARY,
    }
    for name, sql in expected.items():
        assert_matches_sql(read_table(spark, tmp_path, name), awkward, sql)


def test_eda_report_publishes_all_tables_and_replaces_previous_version(
    spark, awkward, empty, tmp_path
):
    exploration.eda_report(spark, empty, tmp_path)
    exploration.eda_report(spark, awkward, tmp_path)
    expected = {
        "totals": exploration_sql.ENCOUNTER_TOTALS,
        "status_counts": exploration_sql.STATUS_COUNTS,
        "missingness": exploration_sql.MISSINGNESS_PROFILE,
        "frequent_patients": exploration_sql.FREQUENT_PATIENTS,
        "top_readmit_diagnoses": exploration_sql.TOP_READMIT_DIAGNOSES,
        "diagnosis_rank": exploration_sql.DIAGNOSIS_RANK,
        "top_diagnoses_by_age": exploration_sql.TOP_DIAGNOSES_BY_AGE,
    }
    for name, sql in expected.items():
        assert_matches_sql(read_table(spark, tmp_path, name), awkward, sql)


def test_leaderboard_is_published_in_rank_order_with_best_model(
    spark, sample, tmp_path
):
    evaluation.model_leaderboard(spark, sample, tmp_path)
    expected = run_duckdb_query(
        sample,
        f"SELECT model_name, threshold FROM ({evaluation_sql.MODEL_LEADERBOARD}) ORDER BY rank",
    )
    model_names, thresholds = zip(*expected.fetchall())
    latest_version = Store(spark, tmp_path).latest()
    assert (
        tuple(row.model_name for row in latest_version.report("leaderboard").collect())
        == model_names
    )
    assert latest_version.json("decision") == {
        "model_name": model_names[0],
        "threshold": thresholds[0],
    }


def test_threshold_sweep_is_partitioned_by_model(spark, awkward, tmp_path):
    evaluation.threshold_sweep(spark, awkward, tmp_path)
    for model_name in ("logreg", "rf"):
        thresholds_df = (
            Store(spark, tmp_path)
            .latest()
            .report(f"thresholds/model_name={model_name}")
        )
        assert [int(row.step) for row in thresholds_df.collect()] == list(range(91))


def test_feature_list_is_published_in_order(spark, awkward, tmp_path):
    features.training_frame(spark, awkward, tmp_path)
    assert (
        FeatureSet.from_json(Store(spark, tmp_path).latest().json("features"))
        == ENCOUNTER_FEATURES
    )


def test_missing_columns_are_skipped_but_target_is_required(spark, awkward, tmp_path):
    subset_df = read_table(spark, awkward, "encounters_raw").select(
        "encounter_id", "patient_nbr", "race"
    )
    subset_df.write.parquet(str(tmp_path / "encounters_raw.parquet"))
    assert [
        row.column_name
        for row in exploration.missingness_profile(spark, tmp_path).collect()
    ] == ["race"]
    with pytest.raises(ValueError, match="readmitted"):
        features.training_frame(spark, tmp_path)
