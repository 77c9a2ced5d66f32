"""Tables maintained from the admission feed, where any message may correct any field of an earlier one.

Each job stores the current state of every admission alongside its output. A micro-batch is compared with the stored
records for its admissions, and only the affected results are recomputed.

Patient timeline jobs also index admissions by *patient-day* (a patient and an admission date) and maintain daily
admission counts per patient. An update then reads only a few days of admissions, even with heavy skew, such as one
patient accounting for a third of all admissions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import cached, checkpoint, run_concurrently
from wardline.functions.rates import percent
from wardline.functions.sql import to_named_columns
from wardline.operators import timeline
from wardline.operators.keyed import get_latest_per_key, find_upserts
from wardline.operators.quality import with_typed_dates
from wardline.schema import (
    ADMISSION_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    STORED_ADMISSION_SCHEMA,
    TABLE_SCHEMAS,
)
from wardline.sources.incremental import KeyedTable
from wardline.sources.store import Store, Version
from wardline.sources.tables import DataDir
from wardline.streaming.runner import BatchWriter, read_stream, run_stream
from wardline.streaming.totals import add_to_totals

ADMISSIONS = KeyedTable("stays", STORED_ADMISSION_SCHEMA, key=("admission_id",))
ADMISSIONS_BY_DAY = KeyedTable(
    "stays_by_day",
    f"day bigint, {TABLE_SCHEMAS['admissions']}",
    key=("day", "admission_id"),
)
PATIENT_DAILY_COUNTS = KeyedTable(
    "calendar",
    "patient_id bigint, admission_date date, stays bigint",
    key=("patient_id", "admission_date"),
)
HOSPITAL_TOTALS = KeyedTable(
    "hospitals",
    "hospital string, admissions_count bigint, deaths bigint",
    key=("hospital",),
)
LATEST_ADMISSIONS = KeyedTable(
    "latest_admissions",
    "patient_id bigint, admission_id bigint, admission_date date, discharge_date date, outcome string, hospital string",
    key=("patient_id",),
)
ALERTS = KeyedTable(
    "alerts",
    "admission_id bigint, patient_id bigint, previous_admission_id bigint, days_between int",
    key=("admission_id",),
)

_HAS_PATIENT_AND_DATE = "patient_id IS NOT NULL AND admission_date IS NOT NULL"
_PATIENT_DAY_KEY_EXPR = "xxhash64(patient_id, admission_date) AS day"


def _read_admission_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return with_typed_dates(
        read_stream(spark, data_dir, "admission_feed").filter(
            "admission_id IS NOT NULL"
        )
    )


def _upsert_admissions(
    follow_up: BatchWriter, store: Store, version: Version, messages: DataFrame
) -> None:
    """Upsert new and corrected admissions, and pass them to ``follow_up`` with their prior values in ``replaced``."""
    latest_messages = get_latest_per_key(
        messages, "admission_id", MESSAGE_ORDER_COLUMNS
    )
    with cached(
        find_upserts(
            ADMISSIONS.lookup(store, messages),
            latest_messages,
            "admission_id",
            MESSAGE_ORDER_COLUMNS,
        )
    ) as revised:
        run_concurrently(
            store.spark,
            (
                partial(writer, store, version, revised)
                for writer in (ADMISSIONS.replace, follow_up)
            ),
        )


def _get_replaced_records(revised: DataFrame) -> DataFrame:
    return revised.filter("replaced IS NOT NULL").select("replaced.*")


def _update_hospital_totals(store: Store, version: Version, revised: DataFrame) -> None:
    additions = revised.selectExpr(
        "hospital",
        "1L AS admissions_count",
        f"bigint({timeline.IS_DECEASED}) AS deaths",
    )
    retractions = _get_replaced_records(revised).selectExpr(
        "hospital", "-1L", f"-bigint({timeline.IS_DECEASED})"
    )
    add_to_totals(HOSPITAL_TOTALS, store, version, additions.union(retractions))


@dataclass(frozen=True)
class _TimelineBatch:
    """A micro-batch's upserted admissions (``revised``) and all current daily counts for their patients (``days``).

    A patient-day is flagged as ``touched`` if one of its admissions was added, removed or updated.
    """

    store: Store
    version: Version
    revised: DataFrame
    days: DataFrame

    def stays_on(self, days: DataFrame) -> DataFrame:
        """Return the post-batch admissions for the given distinct patient-days, joined with the columns of ``days``."""
        unchanged_df = ADMISSIONS_BY_DAY.lookup(
            self.store, days.selectExpr(_PATIENT_DAY_KEY_EXPR)
        ).join(self.revised, "admission_id", "left_anti")
        admissions = unchanged_df.drop("day").unionByName(
            self.revised.select(*ADMISSION_COLUMNS)
        )
        return admissions.join(days, list(PATIENT_DAILY_COUNTS.key))


def _update_timelines(
    update: Callable[[_TimelineBatch], None],
    store: Store,
    version: Version,
    revised: DataFrame,
) -> None:
    replaced_df = _get_replaced_records(revised)
    count_deltas = revised.selectExpr(*PATIENT_DAILY_COUNTS.key, "1L AS stays").union(
        replaced_df.selectExpr(*PATIENT_DAILY_COUNTS.key, "-1L")
    )
    combined_counts = count_deltas.selectExpr("*", "true AS touched").union(
        PATIENT_DAILY_COUNTS.lookup(store, count_deltas).selectExpr("*", "false")
    )
    daily_counts = checkpoint(
        combined_counts.groupBy(*PATIENT_DAILY_COUNTS.key).agg(
            *to_named_columns(stays="sum(stays)", touched="bool_or(touched)")
        )
    )
    index_upserts, index_deletes = (
        df.selectExpr("*", _PATIENT_DAY_KEY_EXPR) for df in (revised, replaced_df)
    )
    write_tasks = [
        partial(
            PATIENT_DAILY_COUNTS.replace, store, version, daily_counts.filter("touched")
        ),
        partial(
            ADMISSIONS_BY_DAY.replace,
            store,
            version,
            index_upserts,
            cleared=index_deletes,
        ),
        partial(update, _TimelineBatch(store, version, revised, daily_counts)),
    ]
    run_concurrently(store.spark, write_tasks)


def _update_latest_admissions(batch: _TimelineBatch) -> None:
    latest_dates = batch.days.groupBy("patient_id").agg(
        *to_named_columns(admission_date="max(IF(stays > 0, admission_date, NULL))")
    )
    latest_admissions = timeline.get_latest_admissions(batch.stays_on(latest_dates))
    LATEST_ADMISSIONS.replace(
        batch.store, batch.version, latest_admissions, cleared=latest_dates
    )


def _update_alerts(batch: _TimelineBatch) -> None:
    """Recompute alerts for each changed patient-day and the next one, as an alert depends on the previous admission.

    The patient-day preceding each recomputed one is also loaded as lookback.
    """
    over_clause = "OVER (PARTITION BY patient_id ORDER BY admission_date)"
    recompute_flag = to_named_columns(
        redone=f"touched OR lag(touched, 1, false) {over_clause}"
    )
    nonempty_days = (
        batch.days.filter("touched OR stays > 0")
        .select("*", *recompute_flag)
        .filter("stays > 0")
    )
    flagged_days = nonempty_days.select(
        *PATIENT_DAILY_COUNTS.key,
        "redone",
        *to_named_columns(needed=f"redone OR lead(redone) {over_clause}"),
    )
    admissions = checkpoint(batch.stays_on(flagged_days.filter("needed")))
    recomputed_ids = admissions.filter("redone").select("admission_id")
    alerts = timeline.readmission_alerts(admissions).join(
        recomputed_ids, "admission_id", "left_semi"
    )
    ALERTS.replace(batch.store, batch.version, alerts, cleared=recomputed_ids)


def stream_hospital_summary(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain admission counts, deaths and mortality rate per hospital. Corrections retract the values they replace."""
    store = run_stream(
        _read_admission_stream(spark, data_dir),
        partial(_upsert_admissions, _update_hospital_totals),
        output_dir,
        follow,
    )
    totals = HOSPITAL_TOTALS.read(store).filter("admissions_count > 0")
    return totals.selectExpr(
        "*", f"{percent('deaths', 'admissions_count')} AS mortality_rate_pct"
    )


def stream_latest_admission(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each patient's latest admission, falling back to the next most recent if a correction displaces it."""
    batch_writer = partial(
        _upsert_admissions, partial(_update_timelines, _update_latest_admissions)
    )
    return LATEST_ADMISSIONS.read(
        run_stream(
            _read_admission_stream(spark, data_dir).filter(_HAS_PATIENT_AND_DATE),
            batch_writer,
            output_dir,
            follow,
        )
    )


def stream_readmission_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain one alert per 30-day readmission, retracting alerts invalidated by late messages or corrections."""
    batch_writer = partial(
        _upsert_admissions, partial(_update_timelines, _update_alerts)
    )
    return ALERTS.read(
        run_stream(
            _read_admission_stream(spark, data_dir).filter(_HAS_PATIENT_AND_DATE),
            batch_writer,
            output_dir,
            follow,
        )
    )
