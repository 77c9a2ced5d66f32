"""Outcome analyses over the patients, admissions and diagnoses tables."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wardline.execution import cached
from wardline.functions.sql import literal, to_named_columns
from wardline.operators import census, outcomes, timeline
from wardline.sources.store import Store
from wardline.sources.tables import DataDir, read_table

DEFAULT_HOSPITAL = "Quillmere General"
STUDY_START = datetime.date(2018, 1, 1)
STUDY_END = datetime.date(2024, 12, 15)
LATEST_ADMISSION_VIEW = "latest_admission"

_STAY_COLUMNS = ("hospital", "icd_code", "avg_los_days")

# Maps each report section to the SQL expressions for its (hospital, icd_code, value) summary columns.
_REPORT_SECTIONS = {
    "mortality": ("NULL", "icd_code", "mortality_rate_pct"),
    "stay": _STAY_COLUMNS,
    "readmission": ("NULL", "NULL", "readmitted_30d_pct"),
    "latest": ("NULL", "NULL", "count(*)"),
    "hospital": ("hospital", "NULL", "mortality_rate_pct"),
}


def _read_admissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "admissions")


def _read_admissions_and_diagnoses(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    return _read_admissions(spark, data_dir), read_table(spark, data_dir, "diagnoses")


def _compute_case_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return outcomes.case_mix(*_read_admissions_and_diagnoses(spark, data_dir))


def mortality_by_diagnosis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the admission count, death count and mortality rate per primary diagnosis."""
    return outcomes.mortality_by_diagnosis(
        *_read_admissions_and_diagnoses(spark, data_dir)
    )


def mortality_by_any_diagnosis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute mortality per primary or secondary diagnosis, to include high-risk conditions that are rarely primary."""
    return outcomes.mortality_by_any_diagnosis(
        *_read_admissions_and_diagnoses(spark, data_dir)
    )


def avg_stay_by_hospital_diagnosis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute mean length of stay per hospital and primary diagnosis, to compare hospitals on similar cases."""
    return _compute_case_mix(spark, data_dir).select(*_STAY_COLUMNS)


def readmission_kpis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the 30-day and any-time readmission KPIs."""
    return outcomes.readmission_kpis(_read_admissions(spark, data_dir))


def hospital_summary(
    spark: SparkSession,
    data_dir: DataDir,
    hospital: str = DEFAULT_HOSPITAL,
    ignore_case: bool = False,
) -> DataFrame:
    """Return the admission count, death count and mortality rate for one hospital."""
    return outcomes.hospital_summary(
        _read_admissions(spark, data_dir), hospital, ignore_case
    )


def next_admission_gap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each admission with the patient's next admission and the gap in days (negative if they overlap)."""
    return timeline.with_next_admission(_read_admissions(spark, data_dir)).drop(
        "admission_date", "outcome", "hospital"
    )


def latest_admission(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each patient's latest admission and register the result as the ``latest_admission`` temp view."""
    latest_df = timeline.get_latest_admissions(_read_admissions(spark, data_dir))
    latest_df.createOrReplaceTempView(LATEST_ADMISSION_VIEW)
    return latest_df


def hospital_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize volume, mortality, length of stay and 30-day readmissions per hospital."""
    return outcomes.hospital_scorecard(_read_admissions(spark, data_dir))


def readmission_by_diagnosis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the 30-day readmission rate per primary diagnosis from dates rather than recorded outcomes."""
    return outcomes.readmission_by_diagnosis(
        *_read_admissions_and_diagnoses(spark, data_dir)
    )


def time_to_readmission(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate Kaplan-Meier readmission curves per primary diagnosis, censoring patients not yet readmitted."""
    return outcomes.time_to_readmission(
        *_read_admissions_and_diagnoses(spark, data_dir)
    )


def hospital_daily_census(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count daily admissions, discharges and occupied beds per hospital, to show peak occupancy."""
    return census.daily_census(_read_admissions(spark, data_dir))


def monthly_outcome_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize volume, mortality, length of stay and readmissions by admission month."""
    return outcomes.monthly_trend(_read_admissions(spark, data_dir))


def outcomes_by_age_gender(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize mortality and length of stay for registered patients by age at admission and gender."""
    return outcomes.summarize_by_age_and_gender(
        _read_admissions(spark, data_dir), read_table(spark, data_dir, "patients")
    )


def comorbidity_outcomes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute mortality for each pair of primary and secondary diagnoses."""
    return outcomes.comorbidity_mortality(
        *_read_admissions_and_diagnoses(spark, data_dir)
    )


def case_mix_mortality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each hospital's observed-to-expected mortality ratio, so treating sicker patients is not penalized."""
    return outcomes.case_mix_mortality(_compute_case_mix(spark, data_dir))


def readmission_chains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group consecutive admissions linked by 30-day readmissions into episodes of care."""
    return timeline.build_care_episodes(_read_admissions(spark, data_dir))


def patient_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each registered patient's admissions, days in hospital, diagnosis codes and latest outcome."""
    patients = read_table(spark, data_dir, "patients")
    return outcomes.patient_history(
        patients, *_read_admissions_and_diagnoses(spark, data_dir)
    )


def consistent_timeline(
    spark: SparkSession,
    data_dir: DataDir,
    first_day: datetime.date = STUDY_START,
    last_day: datetime.date = STUDY_END,
) -> DataFrame:
    """Shift stays to start within the study window without overlapping, and drop any after the patient's death."""
    return timeline.resolve_overlaps(
        _read_admissions(spark, data_dir), first_day, last_day
    )


def outcomes_report(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    hospital: str = DEFAULT_HOSPITAL,
) -> DataFrame:
    """Publish the five core outcome analyses in one commit, and return key metrics from the written tables."""
    admissions = _read_admissions(spark, data_dir)
    with Store(spark, output_dir).commit() as version, cached(
        _compute_case_mix(spark, data_dir)
    ) as case_mix:
        written_tables = version.write_tables(
            mortality=outcomes.roll_up_mortality_by_diagnosis(case_mix).sort(
                desc("mortality_rate_pct")
            ),
            stay=case_mix.select(*_STAY_COLUMNS).sort(desc("avg_los_days")),
            readmission=outcomes.readmission_kpis(admissions),
            latest=timeline.get_latest_admissions(admissions),
            hospital=outcomes.hospital_summary(admissions, hospital),
        )
    written_tables["latest"].createOrReplaceTempView(LATEST_ADMISSION_VIEW)
    sections = (
        written_tables[name].select(
            *to_named_columns(
                section=literal(name),
                hospital=f"string({hospital_expr})",
                icd_code=f"string({code_expr})",
                value=value_expr,
            )
        )
        for name, (hospital_expr, code_expr, value_expr) in _REPORT_SECTIONS.items()
    )
    return reduce(DataFrame.union, sections)
