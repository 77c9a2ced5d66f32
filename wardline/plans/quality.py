"""Data quality checks for constraint violations and logical inconsistencies in stored tables."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import quality, timeline
from wardline.operators.quality import (
    ADMISSION_FEED_RULES,
    ADMISSION_RULES,
    DIAGNOSIS_RULES,
    PATIENT_RULES,
    RAW_ENCOUNTER_RULES,
)
from wardline.sources.tables import DataDir, read_table


def dq_orphans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find admissions with no matching patient and diagnoses with no matching admission."""
    orphan_dfs = (
        quality.find_orphans(
            read_table(spark, data_dir, rules.name),
            read_table(spark, data_dir, rules.parent.name),
            rules,
        )
        for rules in (ADMISSION_RULES, DIAGNOSIS_RULES)
    )
    return reduce(DataFrame.union, orphan_dfs)


def dq_primary_count(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find admissions with zero or multiple primary diagnoses, which per-diagnosis analyses omit or double-count."""
    admissions = read_table(spark, data_dir, "admissions")
    return quality.find_invalid_primary_counts(
        admissions, read_table(spark, data_dir, "diagnoses")
    )


def dq_overlapping_stays(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find stays that start while the patient is still in hospital."""
    return timeline.find_overlapping_stays(read_table(spark, data_dir, "admissions"))


def dq_after_death(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find admissions recorded after the patient's death."""
    return timeline.find_stays_after_death(read_table(spark, data_dir, "admissions"))


def dq_duplicate_stays(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find patients and admissions duplicated under different IDs, which distort every readmission rate."""
    return quality.find_duplicate_records(
        read_table(spark, data_dir, "patients"),
        read_table(spark, data_dir, "admissions"),
    )


def dq_impossible_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find stays where discharge precedes admission, or admission precedes the patient's birth."""
    return quality.find_date_order_violations(
        read_table(spark, data_dir, "patients"),
        read_table(spark, data_dir, "admissions"),
    )


def dq_accepted_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count occurrences of each gender and outcome value that is not in the accepted values."""
    invalid_counts = (
        quality.count_invalid_values(
            read_table(spark, data_dir, rules.name), rules, column
        )
        for rules in (PATIENT_RULES, ADMISSION_RULES, ADMISSION_FEED_RULES)
        for column in rules.accepted
    )
    return reduce(DataFrame.union, invalid_counts)


def dq_column_rules(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count unique-key and length violations in all tables, and required-column violations in the feed."""
    stored_table_rules = [
        replace(rules, required=())
        for rules in (PATIENT_RULES, ADMISSION_RULES, DIAGNOSIS_RULES)
    ]
    violation_counts = (
        quality.count_rule_violations(read_table(spark, data_dir, rules.name), rules)
        for rules in (*stored_table_rules, ADMISSION_FEED_RULES, RAW_ENCOUNTER_RULES)
    )
    return reduce(DataFrame.union, violation_counts)
