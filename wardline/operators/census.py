"""Daily bed occupancy per hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.functions.sql import to_named_columns
from wardline.operators.timeline import get_max_admission_date

_HOSPITAL_WINDOW = "OVER (PARTITION BY hospital ORDER BY changed)"


def daily_census(admissions_df: DataFrame) -> DataFrame:
    """Return one row per hospital and day, from its first admission to the latest admission at any hospital.

    Each stay produces two events regardless of length. Events are aggregated by day before sorting, so large hospitals
    do not cause skew. Stays with discharge before admission are dropped, and same-day stays occupy no bed.
    """
    stays_df = admissions_df.filter(
        "discharge_date IS NULL OR discharge_date >= admission_date"
    )
    end_date = get_max_admission_date(stays_df)
    stack_expr = (
        "stack(2, admission_date, 1, int(discharge_date IS NULL), discharge_date, 0, 0)"
    )
    events_df = stays_df.selectExpr(
        "hospital", f"{stack_expr} AS (changed, arrives, stays_on)"
    )
    aggs = to_named_columns(
        admitted="sum(arrives)", discharged="sum(1 - arrives)", opened="sum(stays_on)"
    )
    window_cols = to_named_columns(
        occupied=f"sum(admitted - discharged) {_HOSPITAL_WINDOW}",
        open_stays=f"sum(opened) {_HOSPITAL_WINDOW}",
        holds_until=f"nvl(date_sub(lead(changed) {_HOSPITAL_WINDOW}, 1), {end_date})",
    )
    changes_df = (
        events_df.filter(f"changed <= {end_date}")
        .groupBy("hospital", "changed")
        .agg(*aggs)
        .select("*", *window_cols)
    )
    daily_df = changes_df.selectExpr(
        "*", "explode(sequence(changed, holds_until)) AS day"
    )
    event_cols = to_named_columns(
        **{name: f"IF(day = changed, {name}, 0)" for name in ("admitted", "discharged")}
    )
    return daily_df.select("hospital", "day", *event_cols, "occupied", "open_stays")
