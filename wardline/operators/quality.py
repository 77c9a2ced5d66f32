"""Declarative table constraints, with the data quality audits and load validation derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wardline.functions.parsing import parse_iso_date
from wardline.functions.sql import (
    any_of,
    first_match,
    literal,
    literals,
    to_named_columns,
)
from wardline.operators.keyed import join_null_safe
from wardline.schema import (
    GENDERS,
    MAX_CODE_LENGTH,
    MAX_HOSPITAL_LENGTH,
    MAX_NAME_LENGTH,
    OUTCOMES,
)


@dataclass(frozen=True)
class TableRules:
    """Constraints for a table. The foreign key to ``parent`` has the same name as the parent's primary key."""

    name: str
    key: str
    required: tuple[str, ...] = ()
    accepted: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    max_length: Mapping[str, int] = field(default_factory=dict)
    parent: TableRules | None = None

    def unaccepted(self, column: str) -> str:
        """Return a SQL predicate for values outside the accepted list. Null is invalid only in a required column."""
        return f"coalesce({column} NOT IN ({literals(self.accepted[column])}), {column in self.required})"

    def too_long(self, column: str) -> str:
        return f"length({column}) > {self.max_length[column]}"


PATIENT_RULES = TableRules(
    "patients",
    key="patient_id",
    accepted={"gender": GENDERS},
    max_length={"first_name": MAX_NAME_LENGTH, "last_name": MAX_NAME_LENGTH},
)
ADMISSION_RULES = TableRules(
    "admissions",
    key="admission_id",
    required=("patient_id", "admission_date", "outcome"),
    accepted={"outcome": OUTCOMES},
    max_length={"hospital": MAX_HOSPITAL_LENGTH},
    parent=PATIENT_RULES,
)
DIAGNOSIS_RULES = TableRules(
    "diagnoses",
    key="diagnosis_id",
    required=("admission_id", "icd_code", "is_primary"),
    max_length={"icd_code": MAX_CODE_LENGTH},
    parent=ADMISSION_RULES,
)
ADMISSION_FEED_RULES = TableRules(
    "admission_feed",
    key="message_id",
    required=(ADMISSION_RULES.key, *ADMISSION_RULES.required),
    accepted=ADMISSION_RULES.accepted,
    max_length=ADMISSION_RULES.max_length,
    parent=PATIENT_RULES,
)
RAW_ENCOUNTER_RULES = TableRules("encounters_raw", key="encounter_id")


def find_orphans(rows: DataFrame, parent_df: DataFrame, rules: TableRules) -> DataFrame:
    """Return the rows whose foreign key has no match in the parent table."""
    foreign_key = rules.parent.key
    unmatched_df = rows.join(parent_df.select(foreign_key), foreign_key, "left_anti")
    return unmatched_df.select(
        *to_named_columns(
            table_name=literal(rules.name), row_id=rules.key, missing_id=foreign_key
        )
    )


def count_invalid_values(rows: DataFrame, rules: TableRules, column: str) -> DataFrame:
    """Count the rows for each value of ``column`` that is not in its accepted list."""
    counts_df = rows.filter(rules.unaccepted(column)).groupBy(column).count()
    return counts_df.select(
        *to_named_columns(
            table_name=literal(rules.name),
            column_name=literal(column),
            value=column,
            n="count",
        )
    )


def count_rule_violations(rows: DataFrame, rules: TableRules) -> DataFrame:
    """Count uniqueness, not-null and max-length violations in a single scan, returning one row per rule."""
    checks = [
        (rules.key, "unique", f"count(*) - count(DISTINCT {rules.key})"),
        *(
            (column, "not_null", f"count_if({column} IS NULL)")
            for column in rules.required
        ),
        *(
            (column, "max_length", f"count_if({rules.too_long(column)})")
            for column in rules.max_length
        ),
    ]
    struct_exprs = ", ".join(
        f"struct({literal(column)} AS column_name, {literal(rule)} AS rule, "
        f"count(*) AS rows_checked, {violations_expr} AS violations)"
        for column, rule, violations_expr in checks
    )
    counts_df = rows.selectExpr(f"array({struct_exprs}) AS results")
    return counts_df.selectExpr(
        f"{literal(rules.name)} AS table_name", "inline(results)"
    )


def find_invalid_primary_counts(
    admissions: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Return admissions that do not have exactly one primary diagnosis, including those with no diagnoses."""
    counts_df = diagnoses.groupBy("admission_id").agg(
        *to_named_columns(primaries="count_if(is_primary)", codes="count(*)")
    )
    joined_df = admissions.join(counts_df, "admission_id", "left").selectExpr(
        "admission_id",
        "coalesce(primaries, 0) AS primary_count",
        "coalesce(codes, 0) AS diagnosis_count",
    )
    return joined_df.filter("primary_count <> 1")


def repeated_keys(rows: DataFrame, rules: TableRules) -> DataFrame:
    """Return the primary key values that occur more than once."""
    return rows.groupBy(rules.key).count().filter("count > 1").select(rules.key)


def _flag_matches(
    rows: DataFrame, unique_keys_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's ``key`` exists in ``unique_keys_df``."""
    joined_df = join_null_safe(
        rows, unique_keys_df.selectExpr(key, f"true AS {flag_column}"), [key], "left"
    )
    return joined_df.selectExpr(
        *rows.columns, f"{flag_column} IS NOT NULL AS {flag_column}"
    )


def with_load_status(
    rows: DataFrame,
    rules: TableRules,
    parent_df: DataFrame | None = None,
    duplicate_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``status`` column with the first constraint the row violates, or 'loaded' if it is valid.

    ``parent_df`` holds the loaded rows of the parent table. All rows with a key in ``duplicate_keys_df`` are
    rejected, since there is no way to tell which one is correct.
    """
    flagged_df = rows
    reject_conditions = {
        "bad_value": any_of(map(rules.unaccepted, rules.accepted)),
        "too_long": any_of(map(rules.too_long, rules.max_length)),
        "missing_value": any_of(
            f"{column} IS NULL" for column in (rules.key, *rules.required)
        ),
    }
    if duplicate_keys_df is not None:
        flagged_df = _flag_matches(
            flagged_df, duplicate_keys_df, rules.key, "is_repeated"
        )
        reject_conditions["repeated_key"] = "is_repeated"
    if parent_df is not None:
        flagged_df = _flag_matches(
            flagged_df, parent_df, rules.parent.key, "has_parent"
        )
        reject_conditions["no_parent"] = "NOT has_parent"
    return flagged_df.selectExpr(
        *rows.columns, f"{first_match(reject_conditions, 'loaded')} AS status"
    )


def with_message_status(messages: DataFrame, patients: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first admissions constraint the message violates, or 'ok' if it is valid."""
    reject_conditions = {
        "null_id": "admission_id IS NULL OR patient_id IS NULL",
        "unknown_patient": "NOT is_registered",
        "bad_date": (
            f"{parse_iso_date('admission_date')} IS NULL "
            f"OR (discharge_date IS NOT NULL AND {parse_iso_date('discharge_date')} IS NULL)"
        ),
        "bad_outcome": ADMISSION_FEED_RULES.unaccepted("outcome"),
        "too_long": ADMISSION_FEED_RULES.too_long("hospital"),
    }
    flagged_df = _flag_matches(messages, patients, "patient_id", "is_registered")
    return flagged_df.selectExpr(
        *messages.columns, f"{first_match(reject_conditions, 'ok')} AS status"
    )


def with_typed_dates(messages: DataFrame) -> DataFrame:
    """Parse the messages' admission and discharge dates. Values that are not valid yyyy-MM-dd dates become null."""
    date_columns = ("admission_date", "discharge_date")
    return messages.selectExpr(
        *(
            f"{parse_iso_date(name)} AS {name}" if name in date_columns else name
            for name in messages.columns
        )
    )


def _find_duplicate_rows(rows: DataFrame, table_name: str) -> DataFrame:
    """Return rows that match a row with a lower ``row_id`` on all other columns, using null-safe equality."""
    keys = rows.drop("row_id").columns
    groups_df = (
        rows.groupBy(*keys)
        .agg(*to_named_columns(original_id="min(row_id)", group_size="count(*)"))
        .filter("group_size > 1")
    )
    duplicates_df = join_null_safe(rows, groups_df, keys).filter(
        "row_id <> original_id"
    )
    return duplicates_df.selectExpr(
        f"{literal(table_name)} AS table_name", "row_id", "original_id", "group_size"
    )


def find_duplicate_records(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return patients and admissions duplicated under a new ID, each with the ID of the original record.

    Patients match on first name, last name and birth date, all of which must be present. Admissions match on the
    deduplicated patient, both dates and hospital. Strings are trimmed and lowercased before comparison.
    """
    normalized_names = {
        name: f"lower(trim({name}))" for name in ("first_name", "last_name")
    }
    normalized_df = patients.select(
        *to_named_columns(row_id="patient_id", **normalized_names), "birth_date"
    )
    duplicate_patients_df = _find_duplicate_rows(
        normalized_df.filter(
            "first_name <> '' AND last_name <> '' AND birth_date IS NOT NULL"
        ),
        "patients",
    )
    resolved_df = admissions.join(
        duplicate_patients_df.selectExpr("row_id AS patient_id", "original_id"),
        "patient_id",
        "left",
    )
    admission_columns = to_named_columns(
        row_id="admission_id",
        person="nvl(original_id, patient_id)",
        hospital="lower(trim(hospital))",
    )
    return duplicate_patients_df.union(
        _find_duplicate_rows(
            resolved_df.select(*admission_columns, "admission_date", "discharge_date"),
            "admissions",
        )
    )


def find_date_order_violations(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return one row per admission and violated ``rule``. ``days_early`` is how far the dates are out of order."""
    rules = {
        "discharge_before_admission": "datediff(admission_date, discharge_date)",
        "admission_before_birth": "datediff(birth_date, admission_date)",
    }
    stack_args = ", ".join(
        f"{literal(rule)}, {days_expr}" for rule, days_expr in rules.items()
    )
    joined_df = admissions.join(
        patients.select("patient_id", "birth_date"), "patient_id", "left"
    )
    violations_df = joined_df.selectExpr(
        "*", f"stack({len(rules)}, {stack_args}) AS (rule, days_early)"
    ).filter("days_early > 0")
    date_columns = ("birth_date", "admission_date", "discharge_date")
    return violations_df.select(
        "admission_id", "rule", "patient_id", *date_columns, "days_early"
    )
