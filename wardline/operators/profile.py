"""Exact descriptive statistics for cleaned encounters. All rows are counted, including duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wardline.execution import create_literal_df
from wardline.functions.sql import first_match, literal, to_named_columns, quote
from wardline.operators.encounters import get_existing_columns

# Columns where missing values most affect the readmission analysis.
PROFILED_COLUMNS = (
    "race",
    "gender",
    "age",
    "medical_specialty",
    "payer_code",
    "diag_1",
    "diag_2",
    "diag_3",
    "max_glu_serum",
    "a1cresult",
)

# Medication counts in bands of ten. Negative counts fall into the first band and nulls into the last.
MEDICATION_BAND = first_match(
    {f"{low}-{low + 9}": f"num_medications < {low + 10}" for low in range(0, 40, 10)},
    "40+",
)

RATE_FACTORS = {
    "overall": "'all'",
    "age": "age",
    "gender": "gender",
    "race": "race",
    "meds_bin": MEDICATION_BAND,
    "num_procedures": "num_procedures",
    "time_in_hospital": "time_in_hospital",
}

_COUNT_AGGS = {"n": "count(*)", "n_readmit_30d": "sum(readmission_30d)"}
_ROLLUP_RATE_AGGS = {"n": "sum(n)", "readmit_rate_30d": "sum(n_readmit_30d) / sum(n)"}


def status_counts(encounters: DataFrame) -> DataFrame:
    """Count rows per value of ``readmitted``."""
    return encounters.groupBy("readmitted").agg(*to_named_columns(n="count(*)"))


def compute_missingness(
    encounters: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute the null count and fraction (0 to 1) for each requested column that exists, in a single scan."""
    struct_exprs = ", ".join(
        f"struct({literal(name)} AS column_name, count(*) - count({quote(name)}) AS missing)"
        for name in get_existing_columns(encounters, columns)
    )
    if not struct_exprs:
        return create_literal_df(
            encounters.sparkSession,
            [],
            "column_name string, missing bigint, missing_pct double",
        )
    counts_df = encounters.selectExpr(
        "count(*) AS n", f"array({struct_exprs}) AS results"
    ).selectExpr("n", "inline(results)")
    return counts_df.selectExpr(
        "column_name", "missing", "try_divide(missing, n) AS missing_pct"
    )


def readmission_rates_by_factor(
    encounters: DataFrame, factors: Mapping[str, str] = RATE_FACTORS
) -> DataFrame:
    """Compute the 30-day readmission rate per factor level in a single scan. Factors are named SQL expressions."""
    stack_args = ", ".join(
        f"{literal(name)}, string({expr})" for name, expr in factors.items()
    )
    unpivoted_df = encounters.selectExpr(
        "readmission_30d", f"stack({len(factors)}, {stack_args}) AS (factor, level)"
    )
    return unpivoted_df.groupBy("factor", "level").agg(
        *to_named_columns(n="count(*)", readmit_rate_30d="avg(readmission_30d)")
    )


def aggregate_by_diagnosis(encounters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count encounters and 30-day readmissions per primary diagnosis, as input to the diagnosis rankings."""
    diagnosed_df = encounters.filter("diag_1 IS NOT NULL")
    return (
        diagnosed_df.groupBy(*by, "diag_1")
        .agg(*to_named_columns(**_COUNT_AGGS))
        .withColumnRenamed("diag_1", "diag_code")
    )


def common_readmission_diagnoses(counts_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the primary diagnoses with the most 30-day readmissions."""
    totals_df = counts_df.groupBy("diag_code").agg(
        *to_named_columns(n_readmit_30d="sum(n_readmit_30d)")
    )
    return (
        totals_df.filter("n_readmit_30d > 0")
        .orderBy(desc("n_readmit_30d"), "diag_code")
        .limit(top_n)
    )


def rank_diagnoses_by_rate(
    counts_df: DataFrame, min_encounters: int = 200, top_n: int = 20
) -> DataFrame:
    """Rank primary diagnoses with at least ``min_encounters`` by 30-day readmission rate and keep the ``top_n``."""
    rates_df = counts_df.groupBy("diag_code").agg(
        *to_named_columns(**_ROLLUP_RATE_AGGS)
    )
    top_df = (
        rates_df.filter(f"n >= {literal(min_encounters)}")
        .orderBy(desc("readmit_rate_30d"), "diag_code")
        .limit(top_n)
    )
    return top_df.selectExpr(
        "*",
        "row_number() OVER (ORDER BY readmit_rate_30d DESC, diag_code) AS rank_by_rate",
    )


def rank_diagnoses_per_age_band(
    counts_df: DataFrame, min_encounters: int = 150, top_n: int = 3
) -> DataFrame:
    """Return the frequent primary diagnoses with the ``top_n`` highest rates per age band. Ties share a rank."""
    rates_df = counts_df.groupBy("age", "diag_code").agg(
        *to_named_columns(**_ROLLUP_RATE_AGGS)
    )
    frequent_df = rates_df.filter(f"n >= {literal(min_encounters)}")
    ranked_df = frequent_df.selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY age ORDER BY readmit_rate_30d DESC) AS rnk",
    )
    return ranked_df.filter(f"rnk <= {literal(top_n)}")


def aggregate_by_patient(encounters: DataFrame) -> DataFrame:
    """Count encounters and readmissions per patient, as input to ``compute_totals`` and ``frequent_patients``."""
    return encounters.groupBy("patient_nbr").agg(
        *to_named_columns(**_COUNT_AGGS, n_readmit_any="sum(readmission_any)")
    )


def compute_totals(patient_counts_df: DataFrame) -> DataFrame:
    """Return one row with the total encounter, patient and readmission counts."""
    return patient_counts_df.selectExpr(
        "coalesce(sum(n), 0) AS n_encounters",
        "count(patient_nbr) AS n_patients",
        "coalesce(sum(n_readmit_30d), 0) AS n_readmit_30d",
        "coalesce(sum(n_readmit_any), 0) AS n_readmit_any",
        "sum(n_readmit_30d) / sum(n) AS readmit_rate_30d",
    )


def frequent_patients(
    patient_counts_df: DataFrame, min_encounters: int = 3, top_n: int = 20
) -> DataFrame:
    """Return the patients with the most encounters, along with their 30-day readmission rates."""
    frequent_df = patient_counts_df.filter(f"n >= {literal(min_encounters)}")
    rates_df = frequent_df.selectExpr(
        "patient_nbr", "n AS n_encounters", "n_readmit_30d / n AS readmit_rate_30d"
    )
    return rates_df.orderBy(
        desc("n_encounters"), desc("readmit_rate_30d"), "patient_nbr"
    ).limit(top_n)
