"""Check each job that has a reference SQL query against DuckDB on realistic, edge-case and empty tables."""

import pytest

from tests.support.tables import assert_matches_sql
from wardline.plans import (
    admissions,
    admissions_sql,
    encounters,
    encounters_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    outcomes,
    outcomes_sql,
    quality,
    quality_sql,
)
from wardline.streaming import admissions as admission_streams
from wardline.streaming import encounters as encounter_streams
from wardline.streaming import final_tables_sql
from wardline.streaming import scoring as scoring_streams

SQL_BY_JOB = {
    admissions.load_outcome_tables: admissions_sql.LOAD_OUTCOME_TABLES,
    admissions.relabel_outcomes: admissions_sql.RELABEL_OUTCOMES,
    admissions.validate_admission_feed: admissions_sql.VALIDATE_ADMISSION_FEED,
    admissions.upsert_admissions: admissions_sql.UPSERT_ADMISSIONS,
    encounters.encounters_min: encounters_sql.ENCOUNTERS_MIN,
    encounters.patient_demographics: encounters_sql.PATIENT_DEMOGRAPHICS,
    encounters.diagnoses_long: encounters_sql.DIAGNOSES_LONG,
    outcomes.outcomes_report: outcomes_sql.OUTCOMES_REPORT,
    outcomes.mortality_by_diagnosis: outcomes_sql.MORTALITY_BY_DIAGNOSIS,
    outcomes.mortality_by_any_diagnosis: outcomes_sql.MORTALITY_BY_ANY_DIAGNOSIS,
    outcomes.avg_stay_by_hospital_diagnosis: outcomes_sql.AVG_STAY_BY_HOSPITAL_DIAGNOSIS,
    outcomes.readmission_kpis: outcomes_sql.READMISSION_KPIS,
    outcomes.hospital_summary: outcomes_sql.HOSPITAL_SUMMARY,
    outcomes.next_admission_gap: outcomes_sql.NEXT_ADMISSION_GAP,
    outcomes.latest_admission: outcomes_sql.LATEST_ADMISSION,
    outcomes.hospital_scorecard: outcomes_sql.HOSPITAL_SCORECARD,
    outcomes.readmission_by_diagnosis: outcomes_sql.READMISSION_BY_DIAGNOSIS,
    outcomes.monthly_outcome_trend: outcomes_sql.MONTHLY_OUTCOME_TREND,
    outcomes.outcomes_by_age_gender: outcomes_sql.OUTCOMES_BY_AGE_GENDER,
    outcomes.comorbidity_outcomes: outcomes_sql.COMORBIDITY_OUTCOMES,
    outcomes.case_mix_mortality: outcomes_sql.CASE_MIX_MORTALITY,
    outcomes.readmission_chains: outcomes_sql.READMISSION_CHAINS,
    outcomes.patient_history: outcomes_sql.PATIENT_HISTORY,
    outcomes.consistent_timeline: outcomes_sql.CONSISTENT_TIMELINE,
    outcomes.time_to_readmission: outcomes_sql.TIME_TO_READMISSION,
    outcomes.hospital_daily_census: outcomes_sql.HOSPITAL_DAILY_CENSUS,
    quality.dq_duplicate_stays: quality_sql.DUPLICATE_ADMISSIONS,
    quality.dq_impossible_dates: quality_sql.INVALID_DATES,
    quality.dq_orphans: quality_sql.ORPHANS,
    quality.dq_primary_count: quality_sql.PRIMARY_COUNT,
    quality.dq_overlapping_stays: quality_sql.OVERLAPPING_STAYS,
    quality.dq_after_death: quality_sql.AFTER_DEATH,
    quality.dq_accepted_values: quality_sql.ACCEPTED_VALUES,
    quality.dq_column_rules: quality_sql.COLUMN_RULES,
    exploration.eda_report: exploration_sql.READMISSION_RATES,
    exploration.missingness_profile: exploration_sql.MISSINGNESS_PROFILE,
    exploration.encounter_totals: exploration_sql.ENCOUNTER_TOTALS,
    exploration.status_counts: exploration_sql.STATUS_COUNTS,
    exploration.top_readmit_diagnoses: exploration_sql.TOP_READMIT_DIAGNOSES,
    exploration.diagnosis_rank: exploration_sql.DIAGNOSIS_RANK,
    exploration.frequent_patients: exploration_sql.FREQUENT_PATIENTS,
    exploration.top_diagnoses_by_age: exploration_sql.TOP_DIAGNOSES_BY_AGE,
    features.training_frame: features_sql.TRAINING_FRAME,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.numeric_feature_stats: features_sql.NUMERIC_FEATURE_STATS,
    features.impute_median: features_sql.IMPUTE_MEDIAN,
    features.scale_numeric_features: features_sql.SCALE_NUMERIC_FEATURES,
    features.top_categories: features_sql.TOP_CATEGORIES,
    features.reduce_categories: features_sql.REDUCE_CATEGORIES,
    features.impute_mode: features_sql.IMPUTE_MODE,
    features.encode_upload_features: features_sql.ENCODE_UPLOAD_FEATURES,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.pr_curve: evaluation_sql.PR_CURVE,
    evaluation.calibration_curve: evaluation_sql.CALIBRATION_CURVE,
    evaluation.score_summary: evaluation_sql.SCORE_SUMMARY,
    evaluation.group_diagnostics: evaluation_sql.GROUP_DIAGNOSTICS,
    evaluation.monthly_model_performance: evaluation_sql.MONTHLY_MODEL_PERFORMANCE,
    evaluation.risk_level_outcomes: evaluation_sql.RISK_LEVEL_OUTCOMES,
    evaluation.saved_threshold_evaluation: evaluation_sql.SAVED_THRESHOLD_EVALUATION,
    admission_streams.stream_hospital_summary: final_tables_sql.HOSPITAL_SUMMARY,
    admission_streams.stream_latest_admission: final_tables_sql.LATEST_ADMISSION,
    admission_streams.stream_readmission_alerts: final_tables_sql.READMISSION_ALERTS,
    encounter_streams.stream_ingest_encounters: final_tables_sql.INGESTED_ENCOUNTERS,
    scoring_streams.stream_score_monitor: final_tables_sql.DAILY_SCORES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), tables, SQL_BY_JOB[job])
