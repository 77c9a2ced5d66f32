"""Exploratory analysis of encounters: totals, missing values and 30-day readmission breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from wardline.execution import cached
from wardline.ml.dataset import get_feature_set
from wardline.operators import profile, sketches
from wardline.operators.encounters import get_existing_columns
from wardline.schema import DIAGNOSIS_COLUMNS
from wardline.sources.store import Store
from wardline.sources.tables import DataDir, read_encounters

PERCENTILES = (1, 25, 50, 75, 99)
HIGH_CARDINALITY_FEATURES = (*DIAGNOSIS_COLUMNS, "medical_specialty", "payer_code")


def encounter_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return encounter, patient and readmission counts and the 30-day rate, to sanity-check a load."""
    return profile.compute_totals(
        profile.aggregate_by_patient(read_encounters(spark, data_dir))
    )


def status_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count rows per readmission status to show the class balance and any misspelt statuses."""
    return profile.status_counts(read_encounters(spark, data_dir))


def missingness_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return null counts and rates for the most informative columns."""
    return profile.compute_missingness(read_encounters(spark, data_dir))


def top_readmit_diagnoses(
    spark: SparkSession, data_dir: DataDir, top: int = 15
) -> DataFrame:
    """Return the primary diagnoses with the most 30-day readmissions."""
    return profile.common_readmission_diagnoses(
        profile.aggregate_by_diagnosis(read_encounters(spark, data_dir)), top
    )


def diagnosis_rank(
    spark: SparkSession, data_dir: DataDir, min_encounters: int = 200, top: int = 20
) -> DataFrame:
    """Rank primary diagnoses by 30-day readmission rate, excluding those too rare for a reliable rate."""
    return profile.rank_diagnoses_by_rate(
        profile.aggregate_by_diagnosis(read_encounters(spark, data_dir)),
        min_encounters,
        top,
    )


def frequent_patients(
    spark: SparkSession, data_dir: DataDir, min_encounters: int = 3, top: int = 20
) -> DataFrame:
    """Return the patients with the most encounters and their 30-day readmission rates."""
    return profile.frequent_patients(
        profile.aggregate_by_patient(read_encounters(spark, data_dir)),
        min_encounters,
        top,
    )


def top_diagnoses_by_age(
    spark: SparkSession, data_dir: DataDir, min_encounters: int = 150, top: int = 3
) -> DataFrame:
    """Return the common primary diagnoses with the highest 30-day readmission rates in each age band."""
    counts = profile.aggregate_by_diagnosis(
        read_encounters(spark, data_dir), by=["age"]
    )
    return profile.rank_diagnoses_per_age_band(counts, min_encounters, top)


def eda_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish the full EDA report and return the 30-day readmission rates, overall and by six factors."""
    encounters = read_encounters(spark, data_dir)
    with (
        Store(spark, output_dir).commit() as version,
        cached(profile.aggregate_by_patient(encounters)) as patient_counts,
        cached(
            profile.aggregate_by_diagnosis(encounters, by=["age"])
        ) as diagnosis_counts,
    ):
        written_tables = version.write_tables(
            rates=profile.readmission_rates_by_factor(encounters).sort(
                "factor", expr("try_cast(level AS int)"), "level"
            ),
            status_counts=profile.status_counts(encounters).sort(
                desc("n"), "readmitted"
            ),
            missingness=profile.compute_missingness(encounters).sort(
                desc("missing"), "column_name"
            ),
            totals=profile.compute_totals(patient_counts),
            frequent_patients=profile.frequent_patients(patient_counts),
            top_readmit_diagnoses=profile.common_readmission_diagnoses(
                diagnosis_counts
            ),
            diagnosis_rank=profile.rank_diagnoses_by_rate(diagnosis_counts),
            top_diagnoses_by_age=profile.rank_diagnoses_per_age_band(
                diagnosis_counts
            ).sort("age", "rnk", "diag_code"),
        )
    return written_tables["rates"]


def approx_patient_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct patient counts per primary diagnosis and overall, without shuffling patient IDs."""
    return sketches.estimate_patient_counts(read_encounters(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each numeric feature's quartiles and 1st and 99th percentiles in one scan, to detect outliers."""
    encounters = read_encounters(spark, data_dir)
    return sketches.estimate_quantiles(
        encounters, get_feature_set(encounters).numbers, PERCENTILES
    )


def approx_frequent_categories(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate counts for the diagnoses, specialties and payers that appear in about 1% of rows or more."""
    encounters = read_encounters(spark, data_dir)
    return sketches.estimate_frequent_categories(
        encounters, get_existing_columns(encounters, HIGH_CARDINALITY_FEATURES)
    )
