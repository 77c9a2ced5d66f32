"""Mortality, length-of-stay and readmission metrics by diagnosis, hospital, month and patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from wardline.execution import broadcast_if_small, checkpoint
from wardline.functions.rates import percent
from wardline.functions.sql import literal, to_named_columns
from wardline.operators.keyed import join_null_safe
from wardline.operators.timeline import (
    IS_DECEASED,
    STAY_DAYS,
    compute_follow_up_times,
    with_readmission_flags,
)

_NUM_SALT_BUCKETS = 64

_VOLUME_AGGS = {"admissions_count": "count(*)"}
_PATIENT_COUNT_AGGS = {"patients": "count(DISTINCT patient_id)"}
_DEATH_COUNT_AGGS = {"deaths": f"count_if({IS_DECEASED})"}
_MORTALITY_AGGS = {
    **_DEATH_COUNT_AGGS,
    "mortality_rate_pct": percent(f"count_if({IS_DECEASED})", "count(*)"),
}
_ROLLUP_AGGS = {"admissions_count": "sum(admissions_count)", "deaths": "sum(deaths)"}
_LENGTH_OF_STAY_AGGS = {"avg_los_days": f"avg({STAY_DAYS})"}
_READMISSION_COUNT_AGGS = {
    "eligible_admissions": "count_if(eligible)",
    "readmitted_30d": "count_if(readmitted_soon)",
}
_READMISSION_RATE_AGGS = {
    "readmitted_30d_pct": percent("count_if(readmitted_soon)", "count_if(eligible)")
}


def _join_primary_diagnoses(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return one row per primary diagnosis that has a matching admission."""
    return (
        diagnoses.filter("is_primary")
        .select("admission_id", "icd_code")
        .join(admissions, "admission_id")
    )


def mortality_by_diagnosis(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute mortality per primary ICD code. An admission counts once for each of its primary diagnoses."""
    return (
        _join_primary_diagnoses(admissions, diagnoses)
        .groupBy("icd_code")
        .agg(*to_named_columns(**_VOLUME_AGGS, **_MORTALITY_AGGS))
    )


def mortality_by_any_diagnosis(
    admissions: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Compute mortality per ICD code, primary or not. An admission counts once per distinct code."""
    joined_df = (
        diagnoses.select("admission_id", "icd_code")
        .distinct()
        .join(admissions, "admission_id")
    )
    return joined_df.groupBy("icd_code").agg(
        *to_named_columns(**_VOLUME_AGGS, **_MORTALITY_AGGS)
    )


def case_mix(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute admissions, deaths and the mean length of completed stays per hospital and primary diagnosis."""
    grouped = _join_primary_diagnoses(admissions, diagnoses).groupBy(
        "hospital", "icd_code"
    )
    return grouped.agg(
        *to_named_columns(**_VOLUME_AGGS, **_DEATH_COUNT_AGGS, **_LENGTH_OF_STAY_AGGS)
    )


def roll_up_mortality_by_diagnosis(case_mix_df: DataFrame) -> DataFrame:
    """Derive ``mortality_by_diagnosis`` from an existing ``case_mix`` result to avoid joining admissions again."""
    rate_expr = percent("sum(deaths)", "sum(admissions_count)")
    return case_mix_df.groupBy("icd_code").agg(
        *to_named_columns(**_ROLLUP_AGGS, mortality_rate_pct=rate_expr)
    )


def readmission_kpis(admissions: DataFrame) -> DataFrame:
    """Return one row of readmission counts and rates for eligible admissions.

    The 30-day metric is derived from dates; the any-time metric uses the outcome recorded by the hospital.
    """
    eligible_df = with_readmission_flags(admissions).filter("eligible")
    return eligible_df.selectExpr(
        "count(*) AS eligible_admissions",
        "sum(int(outcome <=> 'Readmitted')) AS readmitted_any_time",
        "sum(int(readmitted_soon)) AS readmitted_30d",
    ).selectExpr(
        "*",
        f"{percent('readmitted_any_time', 'eligible_admissions')} AS readmitted_any_time_pct",
        f"{percent('readmitted_30d', 'eligible_admissions')} AS readmitted_30d_pct",
    )


def time_to_readmission(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier cumulative readmission probability per primary code for each day with a readmission.

    Patients who are not readmitted are censored at the end of follow-up. The windows process one row per day.
    """
    follow_up_df = _join_primary_diagnoses(
        compute_follow_up_times(admissions), diagnoses
    )
    daily_df = follow_up_df.groupBy("icd_code", "days").agg(
        *to_named_columns(ended="count(*)", readmitted="count_if(returned)")
    )
    at_risk = to_named_columns(
        at_risk="sum(ended) OVER (PARTITION BY icd_code ORDER BY days DESC)"
    )
    events_df = daily_df.select("icd_code", "days", *at_risk, "readmitted").filter(
        "readmitted > 0"
    )
    survival_prob = product(expr("1 - readmitted / at_risk")).over(
        Window.partitionBy("icd_code").orderBy("days")
    )
    return events_df.withColumn("readmitted_share", 1 - survival_prob)


def hospital_summary(
    admissions: DataFrame, hospital: str, ignore_case: bool = False
) -> DataFrame:
    """Compute admission volume and mortality for one hospital. The result is empty if it has no admissions."""
    name_literal = literal(hospital)
    hospital_df = admissions.filter(
        f"lower(hospital) = lower({name_literal})"
        if ignore_case
        else f"hospital = {name_literal}"
    )
    return hospital_df.groupBy(
        *to_named_columns(hospital=f"string({name_literal})")
    ).agg(*to_named_columns(**_VOLUME_AGGS, **_MORTALITY_AGGS))


def hospital_scorecard(admissions: DataFrame) -> DataFrame:
    """Compute all metrics per lowercased hospital name. Readmissions are attributed to the discharging hospital."""
    by_hospital = with_readmission_flags(admissions).groupBy(
        *to_named_columns(hospital="lower(hospital)")
    )
    return by_hospital.agg(
        *to_named_columns(
            **_VOLUME_AGGS,
            **_PATIENT_COUNT_AGGS,
            **_MORTALITY_AGGS,
            **_LENGTH_OF_STAY_AGGS,
            **_READMISSION_COUNT_AGGS,
            **_READMISSION_RATE_AGGS,
        )
    )


def readmission_by_diagnosis(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute the 30-day readmission rate per primary code. A readmission counts even if it has no diagnosis."""
    eligible_df = with_readmission_flags(admissions).filter("eligible")
    return (
        _join_primary_diagnoses(eligible_df, diagnoses)
        .groupBy("icd_code")
        .agg(*to_named_columns(**_READMISSION_COUNT_AGGS, **_READMISSION_RATE_AGGS))
    )


def monthly_trend(admissions: DataFrame) -> DataFrame:
    """Compute metrics per admission month. Readmissions are attributed to the month of the index admission."""
    by_month = with_readmission_flags(admissions).groupBy(
        *to_named_columns(month="trunc(admission_date, 'month')")
    )
    return by_month.agg(
        *to_named_columns(
            **_VOLUME_AGGS,
            **_MORTALITY_AGGS,
            **_LENGTH_OF_STAY_AGGS,
            **_READMISSION_COUNT_AGGS,
        )
    )


def summarize_by_age_and_gender(
    admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Aggregate outcomes by ten-year age band at admission and gender. The band is null if the age is unknown."""
    is_before_birthday = "month(admission_date) * 100 + day(admission_date) < month(birth_date) * 100 + day(birth_date)"
    age_expr = f"year(admission_date) - year(birth_date) - int({is_before_birthday})"
    band_expr = (
        f"CASE WHEN birth_date <= admission_date THEN int(({age_expr}) div 10 * 10) END"
    )
    grouped = join_null_safe(admissions, patients, ["patient_id"]).groupBy(
        *to_named_columns(age_band=band_expr), "gender"
    )
    return grouped.agg(
        *to_named_columns(
            **_VOLUME_AGGS,
            **_PATIENT_COUNT_AGGS,
            **_MORTALITY_AGGS,
            **_LENGTH_OF_STAY_AGGS,
        )
    )


def _join_code_pairs(
    primary_df: DataFrame, secondary_df: DataFrame, hot_keys_df: DataFrame
) -> DataFrame:
    """Join each admission's primary and secondary codes, salting the keys in ``hot_keys_df`` to mitigate skew."""
    if not (hot_key_count := hot_keys_df.count()):
        return primary_df.join(secondary_df, "admission_id")
    salt_counts_df = broadcast_if_small(
        hot_keys_df.selectExpr("admission_id", f"{_NUM_SALT_BUCKETS} AS salts"),
        row_bytes=64,
        count=hot_key_count,
    )
    salted_df = primary_df.join(salt_counts_df, "admission_id", "left").selectExpr(
        *primary_df.columns, "pmod(hash(primary_code), coalesce(salts, 1)) AS salt"
    )
    replicated_df = secondary_df.join(
        salt_counts_df, "admission_id", "left"
    ).selectExpr(
        *secondary_df.columns, "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
    )
    return salted_df.join(replicated_df, ["admission_id", "salt"])


def comorbidity_mortality(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute mortality for each pair of differing primary and secondary codes on the same admission.

    Codes are deduplicated first, so an admission counts at most once per pair.
    """
    primary_df = diagnoses.filter("is_primary").selectExpr(
        "admission_id", "icd_code AS primary_code"
    )
    secondary_df = diagnoses.filter("NOT is_primary").selectExpr(
        "admission_id", "icd_code AS secondary_code"
    )
    hot_keys_df = checkpoint(
        primary_df.groupBy("admission_id")
        .count()
        .filter(f"count >= {_NUM_SALT_BUCKETS}")
    )
    pairs_df = _join_code_pairs(
        primary_df.distinct().join(admissions, "admission_id"),
        secondary_df.distinct(),
        hot_keys_df,
    )
    by_code_pair = pairs_df.filter("primary_code <> secondary_code").groupBy(
        "primary_code", "secondary_code"
    )
    return by_code_pair.agg(*to_named_columns(**_VOLUME_AGGS, **_MORTALITY_AGGS))


def case_mix_mortality(case_mix_df: DataFrame) -> DataFrame:
    """Compare observed and expected deaths per hospital, applying overall per-diagnosis rates to its ``case_mix``."""
    rates_df = case_mix_df.groupBy("icd_code").agg(
        *to_named_columns(death_rate="sum(deaths) / sum(admissions_count)")
    )
    aggs = to_named_columns(
        **_ROLLUP_AGGS, expected_deaths="sum(admissions_count * death_rate)"
    )
    hospital_totals_df = (
        case_mix_df.join(rates_df, "icd_code").groupBy("hospital").agg(*aggs)
    )
    return hospital_totals_df.selectExpr(
        "*", "try_divide(deaths, expected_deaths) AS mortality_ratio"
    )


def patient_history(
    patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Return one row per registered patient. Admissions and codes are aggregated separately to avoid join fan-out."""
    admission_stats_df = admissions.groupBy("patient_id").agg(
        *to_named_columns(
            **_VOLUME_AGGS,
            days=f"sum({STAY_DAYS})",
            first_admission_date="min(admission_date)",
            latest="max(struct(admission_date, admission_id, outcome, hospital))",
        )
    )
    joined_df = diagnoses.join(admissions, "admission_id")
    code_counts_df = joined_df.groupBy("patient_id").agg(
        *to_named_columns(codes="count(DISTINCT icd_code)")
    )
    history_df = (
        patients.select("patient_id")
        .join(admission_stats_df, "patient_id", "left")
        .join(code_counts_df, "patient_id", "left")
    )
    return history_df.selectExpr(
        "patient_id",
        "coalesce(admissions_count, 0) AS admissions_count",
        "coalesce(days, 0) AS days_in_hospital",
        "coalesce(codes, 0) AS distinct_codes",
        "first_admission_date",
        "latest.admission_date AS last_admission_date",
        "latest.outcome AS last_outcome",
        "latest.hospital AS last_hospital",
    )
