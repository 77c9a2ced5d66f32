"""Patient timeline operators: readmissions, overlapping stays, episodes of care and deaths.

Stays are ordered by ``admission_date``, then ``admission_id``. All operators handle skew on ``patient_id``, such as
the placeholder record for unidentified patients, which accounts for a large share of the table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.functions.sql import literal, to_named_columns
from wardline.operators.keyed import get_latest_per_key
from wardline.operators.ordered import (
    SlicedWindow,
    max_before,
    min_before,
    next_row,
    previous_row,
    sum_before,
)

STAY_ORDER = ("admission_date", "admission_id")
READMISSION_DAYS = 30
IS_DECEASED = "outcome <=> 'Deceased'"
STAY_DAYS = "datediff(discharge_date, admission_date)"


def _build_patient_window(admissions: DataFrame) -> SlicedWindow:
    return SlicedWindow.fitted_to(admissions, ["patient_id"], STAY_ORDER)


def get_max_admission_date(admissions: DataFrame) -> str:
    """Return the latest admission date (the table's completeness cutoff) as a SQL literal; null for an empty table."""
    return f"date({literal(admissions.selectExpr('max(admission_date)').first()[0])})"


def get_latest_admissions(admissions: DataFrame) -> DataFrame:
    """Return each patient's most recent stay, with all its columns."""
    return get_latest_per_key(admissions, "patient_id", STAY_ORDER)


def with_next_admission(admissions: DataFrame) -> DataFrame:
    """Add ``next_admission_id``, ``next_admission_date`` and ``days_between`` (discharge to next admission)."""
    with_next = _build_patient_window(admissions).apply(
        admissions, successor=next_row(*STAY_ORDER)
    )
    return with_next.selectExpr(
        *admissions.columns,
        "successor.admission_id AS next_admission_id",
        "successor.admission_date AS next_admission_date",
        "datediff(successor.admission_date, discharge_date) AS days_between",
    )


def with_readmission_flags(admissions: DataFrame) -> DataFrame:
    """Add flags for the denominator and numerator of the 30-day readmission rate.

    A stay is ``eligible`` if the patient was discharged alive and readmitted on or after the discharge date, which
    excludes each patient's last stay. It is ``readmitted_soon`` if that readmission was within 30 days.
    """
    return with_next_admission(admissions).selectExpr(
        *admissions.columns,
        f"(NOT {IS_DECEASED} AND days_between >= 0) IS TRUE AS eligible",
        f"(NOT {IS_DECEASED} AND days_between BETWEEN 0 AND {READMISSION_DAYS}) IS TRUE AS readmitted_soon",
    )


def compute_follow_up_times(admissions: DataFrame) -> DataFrame:
    """Compute the ``days`` from each live discharge to readmission.

    Stays without a readmission (``returned`` is false) are right-censored at the table's latest admission date.
    """
    end_date = f"nvl(next_admission_date, {get_max_admission_date(admissions)})"
    cohort = with_next_admission(admissions.drop("hospital")).filter(
        f"NOT {IS_DECEASED} AND discharge_date <= {end_date}"
    )
    follow_up_cols = to_named_columns(
        days=f"datediff({end_date}, discharge_date)",
        returned="next_admission_date IS NOT NULL",
    )
    return cohort.select("admission_id", *follow_up_cols)


def readmission_alerts(admissions: DataFrame) -> DataFrame:
    """Return one row per stay that starts within 30 days of a live discharge from the patient's previous stay."""
    readmissions = with_next_admission(admissions).filter(
        f"NOT {IS_DECEASED} AND days_between BETWEEN 0 AND {READMISSION_DAYS}"
    )
    return readmissions.selectExpr(
        "next_admission_id AS admission_id",
        "patient_id",
        "admission_id AS previous_admission_id",
        "days_between",
    )


def derive_outcomes(admissions: DataFrame) -> DataFrame:
    """Set the outcome to 'Readmitted' if another stay follows, otherwise 'Recovered'. 'Deceased' is left unchanged."""
    outcome = f"CASE WHEN {IS_DECEASED} THEN outcome WHEN next_admission_id IS NULL THEN 'Recovered' ELSE 'Readmitted' END"
    return (
        with_next_admission(admissions)
        .withColumn("outcome", expr(outcome))
        .select(*admissions.columns)
    )


def build_care_episodes(admissions: DataFrame) -> DataFrame:
    """Sessionize stays into one row per episode of care: consecutive stays linked by 30-day readmissions."""
    window = _build_patient_window(admissions)
    is_readmission = (
        "NOT predecessor.outcome <=> 'Deceased' "
        f"AND datediff(admission_date, predecessor.discharge_date) BETWEEN 0 AND {READMISSION_DAYS}"
    )
    episode_start = f"IF({is_readmission}, NULL, struct(admission_date, admission_id))"
    with_previous = window.apply(
        admissions, predecessor=previous_row("outcome", "discharge_date")
    )
    with_start = window.apply(with_previous, earlier_opening=max_before(episode_start))
    episodes = with_start.groupBy(
        "patient_id",
        *to_named_columns(head=f"coalesce({episode_start}, earlier_opening)"),
    ).agg(
        *to_named_columns(
            tail="max(struct(admission_date, admission_id, discharge_date, outcome))",
            admissions_count="count(*)",
        )
    )
    return episodes.selectExpr(
        "head.admission_id AS first_admission_id",
        "patient_id",
        "tail.admission_id AS last_admission_id",
        "head.admission_date AS start_date",
        "tail.discharge_date AS end_date",
        "admissions_count",
        "tail.outcome AS last_outcome",
    )


def resolve_overlaps(
    admissions: DataFrame, min_date: datetime.date, max_date: datetime.date
) -> DataFrame:
    """Shift stays forward to remove overlaps, dropping those that start after ``max_date`` or follow a death.

    Each start depends on the previous end, but a running maximum avoids iteration. With ``used`` as the cumulative days
    occupied by earlier stays, a stay starts at ``used`` plus the maximum of ``wanted - used`` through the current row,
    where ``wanted`` is the admission date clamped to ``min_date``.
    """
    window = _build_patient_window(admissions)
    stays = admissions.selectExpr(
        "*",
        f"bigint(greatest({STAY_DAYS}, 1)) AS days",
        f"unix_date(greatest(admission_date, {literal(min_date)})) AS wanted",
    )
    cumulative = window.apply(
        stays,
        used=sum_before("days + 1"),
        earlier_deaths=sum_before(f"int({IS_DECEASED})"),
    )
    with_offset = window.apply(cumulative, idle=max_before("wanted - used"))
    shifted = with_offset.selectExpr("*", "greatest(wanted, used + idle) AS start_day")
    return shifted.filter(
        f"earlier_deaths = 0 AND start_day <= unix_date({literal(max_date)})"
    ).selectExpr(
        "admission_id",
        "patient_id",
        "date_from_unix_date(start_day) AS start_date",
        "date_from_unix_date(start_day + days) AS end_date",
        "outcome",
        "int(start_day - unix_date(admission_date)) AS shift_days",
    )


def find_overlapping_stays(admissions: DataFrame) -> DataFrame:
    """Return stays that start before an earlier stay of the same patient has ended."""
    with_max_discharge = _build_patient_window(admissions).apply(
        admissions, busy_until=max_before("discharge_date")
    )
    return with_max_discharge.filter("admission_date < busy_until").selectExpr(
        "admission_id",
        "patient_id",
        "admission_date",
        "busy_until",
        "datediff(busy_until, admission_date) AS days_early",
    )


def find_stays_after_death(admissions: DataFrame) -> DataFrame:
    """Return stays that follow the patient's first stay with the outcome 'Deceased'."""
    fatal_stay = f"IF({IS_DECEASED}, struct({', '.join(STAY_ORDER)}), NULL)"
    with_prior_death = _build_patient_window(admissions).apply(
        admissions, death=min_before(fatal_stay)
    )
    return with_prior_death.filter("death IS NOT NULL").selectExpr(
        "admission_id",
        "patient_id",
        "admission_date",
        "death.admission_id AS death_admission_id",
        "death.admission_date AS death_admission_date",
    )
