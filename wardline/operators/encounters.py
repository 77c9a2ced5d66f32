"""Cleaning encounters and deriving their side tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardline.functions.cleaning import TARGETS, null_if_missing
from wardline.functions.parsing import parse_lenient_integer
from wardline.functions.rates import percent
from wardline.functions.sql import to_named_columns, quote
from wardline.schema import (
    DIAGNOSIS_COLUMNS,
    ENCOUNTER_TYPES,
    REQUIRED_ENCOUNTER_COLUMNS,
)

DEMOGRAPHIC_COLUMNS = ("patient_nbr", "race", "gender", "age")
HAS_VALID_IDS = " AND ".join(
    f"{parse_lenient_integer(name)} IS NOT NULL"
    for name in ("encounter_id", "patient_nbr")
)

# The columns of the narrow analysis view.
NARROW_COLUMNS = (
    "encounter_id",
    *DEMOGRAPHIC_COLUMNS,
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_diagnoses",
    "readmitted",
    *TARGETS,
)


def get_existing_columns(rows: DataFrame, wanted: Iterable[str]) -> list[str]:
    """Those of the wanted columns that the table has."""
    present = set(rows.columns)
    return [name for name in wanted if name in present]


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Fail before any job runs if a column is absent."""
    absent = sorted(set(required) - set(rows.columns))
    if absent:
        raise ValueError(f"Required columns are absent: {', '.join(absent)}")


def normalize_column_names(cells: DataFrame) -> DataFrame:
    """A CSV export's columns in lower case and with '-' as '_'; fails if a required one is absent."""
    names = {name.lower().replace("-", "_"): name for name in cells.columns}
    renamed = cells.selectExpr(
        *(f"{quote(source)} AS {quote(name)}" for name, source in names.items())
    )
    require_columns(renamed, REQUIRED_ENCOUNTER_COLUMNS)
    return renamed


def _get_numeric_columns(cells: DataFrame) -> list[str]:
    return [
        name
        for name in cells.columns
        if ENCOUNTER_TYPES.get(name, "string") != "string"
    ]


def cast_export_columns(cells: DataFrame) -> DataFrame:
    """Give an export's standard columns their types. A number cell that holds no whole number becomes null."""
    numbers = {
        name: expr(parse_lenient_integer(name, ENCOUNTER_TYPES[name]))
        for name in _get_numeric_columns(cells)
    }
    return cells.withColumns(numbers)


def export_error_aggs(cells: DataFrame) -> list[Column]:
    """Aggregates that count an export's rows without ids, and the filled number cells that the others will lose."""
    lost = (
        f"int({parse_lenient_integer(name, ENCOUNTER_TYPES[name])} IS NULL AND {null_if_missing(name)} IS NOT NULL)"
        for name in _get_numeric_columns(cells)
    )
    return to_named_columns(
        rows_without_id=f"count_if(NOT ({HAS_VALID_IDS}))",
        unreadable_numbers=f"coalesce(sum(IF({HAS_VALID_IDS}, {' + '.join(lost)}, 0)), 0)",
    )


def clean_encounter_rows(encounters: DataFrame) -> DataFrame:
    """Turn missing markers into null and derive both targets from ``readmitted``. Cleaning twice changes nothing."""
    columns = {
        name: null_if_missing(quote(name)) if kind == "string" else quote(name)
        for name, kind in encounters.dtypes
    }
    if "readmitted" in columns:
        columns.update(TARGETS)
    return encounters.selectExpr(
        *(f"{value} AS {quote(name)}" for name, value in columns.items())
    )


def summarize_load(encounters: DataFrame) -> DataFrame:
    """One row by which to check a load: its rows and its 30-day positives."""
    positives = "count_if(readmission_30d = 1)"
    return encounters.selectExpr(
        "count(*) AS n_rows",
        f"{positives} AS positives_30d",
        f"{percent(positives, 'count(*)')} AS positives_30d_pct",
    )


def select_narrow_columns(encounters: DataFrame) -> DataFrame:
    """Those of the ``NARROW_COLUMNS`` that the table has."""
    return encounters.selectExpr(*get_existing_columns(encounters, NARROW_COLUMNS))


def get_distinct_demographics(encounters: DataFrame) -> DataFrame:
    """The distinct demographic records. A patient whose age band changed has several."""
    return encounters.selectExpr(
        *get_existing_columns(encounters, DEMOGRAPHIC_COLUMNS)
    ).distinct()


def unpivot_diagnoses(encounters: DataFrame) -> DataFrame:
    """One row per cleaned encounter and diagnosis, numbered by the column that it came from."""
    present = get_existing_columns(encounters, DIAGNOSIS_COLUMNS)
    slots = ", ".join(
        f"{position}, {name if name in present else 'string(NULL)'}"
        for position, name in enumerate(DIAGNOSIS_COLUMNS, start=1)
    )
    stacked = f"stack({len(DIAGNOSIS_COLUMNS)}, {slots}) AS (diag_position, diag_code)"
    return encounters.selectExpr("encounter_id", "patient_nbr", stacked).filter(
        "diag_code IS NOT NULL"
    )
