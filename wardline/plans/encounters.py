"""Jobs that ingest encounters from CSV exports and delivered files, and build the derived tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from wardline.execution import cached, run_concurrently, staged
from wardline.operators import deliveries, encounters
from wardline.operators.keyed import get_latest_per_key, find_upserts
from wardline.schema import (
    ENCOUNTER_SCHEMA,
    LONG_DIAGNOSIS_SCHEMA,
    LINEAGE_COLUMNS,
    TABLE_SCHEMAS,
)
from wardline.sources.csv import read_csv
from wardline.sources.incremental import KeyedTable, ProcessedKeyIndex
from wardline.sources.store import Store
from wardline.sources.tables import DataDir, read_encounters, read_table

log = logging.getLogger(__name__)

# Default export file name. The same directory may contain other CSV files, such as code lists.
EXPORT_FILE_NAME = "diabetic_data.csv"
NARROW_VIEW = "encounters_min"
DELIVERED_ENCOUNTERS = KeyedTable(
    "encounters",
    f"{ENCOUNTER_SCHEMA}, delivered_at timestamp_ntz, file_id bigint, line_no int",
    key=("encounter_id",),
)
DELIVERED_DIAGNOSES = KeyedTable(
    "diagnoses_long", LONG_DIAGNOSIS_SCHEMA, key=("encounter_id",)
)
HEADERS = KeyedTable("headers", TABLE_SCHEMAS["encounter_lines"], key=("file_id",))
REJECTED_LINES = KeyedTable(
    "quarantine", f"{HEADERS.schema}, status string", key=("file_id", "line_no")
)
LOADED_LINES = ProcessedKeyIndex("loaded_lines", "file_id bigint, line_no int")


def encounters_min(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the cleaned encounters with only the columns that most analyses need."""
    return encounters.select_narrow_columns(read_encounters(spark, data_dir))


def patient_demographics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the distinct combinations of patient, race, gender and age band."""
    return encounters.get_distinct_demographics(read_encounters(spark, data_dir))


def diagnoses_long(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Unpivot the three diagnosis columns into one row per encounter and diagnosis, for joins and counts by code."""
    return encounters.unpivot_diagnoses(read_encounters(spark, data_dir))


def ingest_encounters(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    file_name: str = EXPORT_FILE_NAME,
    multiline: bool | None = None,
) -> DataFrame:
    """Load the CSV export and publish ``encounters``, ``patient_demographics`` and ``diagnoses_long``.

    ``csv_path`` is a file, or a directory to search for files named ``file_name``, falling back to any CSV.
    Setting ``multiline`` skips the scan for embedded line breaks. Rows with an unparseable id are written unchanged to
    ``quarantine``, and the summary counts unparseable numeric values. Registers the narrow projection as the temp view
    ``encounters_min``. Returns the encounters as written.
    """
    raw = encounters.normalize_column_names(
        read_csv(spark, csv_path, file_name, multiline)
    )
    error_metrics = Observation()
    valid = raw.observe(error_metrics, *encounters.export_error_aggs(raw)).filter(
        encounters.HAS_VALID_IDS
    )
    with Store(spark, output_dir).commit() as version:
        stored = version.write_table(
            "encounters",
            encounters.clean_encounter_rows(encounters.cast_export_columns(valid)),
        )
        rejected = raw.filter(
            f"NOT ({encounters.HAS_VALID_IDS})"
            if error_metrics.get["rows_without_id"]
            else "false"
        )
        tasks = [
            encounters.summarize_load(stored).first,
            partial(
                version.write_table,
                "patient_demographics",
                encounters.get_distinct_demographics(stored),
            ),
            partial(
                version.write_table,
                "diagnoses_long",
                encounters.unpivot_diagnoses(stored),
            ),
            partial(version.write_table, "quarantine", rejected),
        ]
        summary = run_concurrently(spark, tasks)[0].asDict() | error_metrics.get
        version.write_json("summary", summary)
    log.info("Published encounters in %s: %s", version.path, summary)
    encounters.select_narrow_columns(stored).createOrReplaceTempView(NARROW_VIEW)
    return stored


def ingest_encounter_files(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines from the delivered files to ``encounters`` and invalid lines to ``quarantine``.

    Returns the load status of every line, along with the main columns of the accepted ones.
    """
    lines = read_table(spark, data_dir, "encounter_lines")
    with Store(spark, output_dir).commit() as version, cached(
        deliveries.validate_lines(lines)
    ) as validated:
        accepted, rejected = version.write_tables(
            encounters=deliveries.get_accepted_encounters(validated),
            quarantine=deliveries.get_rejected_lines(validated),
        ).values()
    accepted_statuses = accepted.selectExpr(
        "file_id",
        "line_no",
        "'ok' AS status",
        "encounter_id",
        "patient_nbr",
        "age",
        "medical_specialty",
        "num_medications",
        "diag_3",
        "a1cresult",
        "glyburide_metformin",
        "readmitted",
        "readmission_30d",
    )
    return accepted_statuses.unionByName(
        rejected.select("file_id", "line_no", "status"), allowMissingColumns=True
    )


def _get_lines_awaiting_header(store: Store, headers: DataFrame) -> DataFrame:
    """Return lines that earlier runs quarantined only because they arrived before these headers."""
    return REJECTED_LINES.lookup(store, headers).drop("status")


def upsert_encounters(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered files into ``encounters`` and ``diagnoses_long``, keeping the latest delivery per encounter.

    Previously loaded lines are skipped, and invalid lines are added to ``quarantine``. All tables are updated in one
    commit, and each row tracks its source line, so arrival order, batching and replays do not affect the result.
    Returns the main columns of the stored encounters.
    """
    store = Store(spark, output_dir)
    new_lines = LOADED_LINES.unseen(
        store, read_table(spark, data_dir, "encounter_lines")
    )
    headers = new_lines.filter("line_no = 1")
    retry_lines = _get_lines_awaiting_header(store, headers)
    to_parse = new_lines.unionByName(retry_lines).unionByName(
        HEADERS.lookup(store, new_lines)
    )
    with store.commit(incremental=True) as version, cached(
        deliveries.validate_lines(to_parse)
    ) as validated:
        accepted = deliveries.get_accepted_encounters(validated)
        stored_lineage = DELIVERED_ENCOUNTERS.lookup(store, accepted).select(
            "encounter_id", *LINEAGE_COLUMNS
        )
        latest = get_latest_per_key(accepted, "encounter_id", LINEAGE_COLUMNS)
        upserts = staged(
            find_upserts(stored_lineage, latest, "encounter_id", LINEAGE_COLUMNS)
        )
        diagnoses = encounters.unpivot_diagnoses(upserts)
        updates = upserts.filter("replaced IS NOT NULL")
        tasks = [
            partial(DELIVERED_ENCOUNTERS.replace, store, version, upserts),
            partial(
                DELIVERED_DIAGNOSES.replace, store, version, diagnoses, cleared=updates
            ),
            partial(
                REJECTED_LINES.replace,
                store,
                version,
                deliveries.get_rejected_lines(validated),
                cleared=retry_lines,
            ),
            partial(HEADERS.replace, store, version, headers),
            partial(LOADED_LINES.add, store, version, new_lines),
        ]
        run_concurrently(spark, tasks)
    return DELIVERED_ENCOUNTERS.read(store).selectExpr(
        "encounter_id",
        "file_id",
        "line_no",
        "patient_nbr",
        "num_medications",
        "diag_2",
        "diag_3",
        "readmitted",
        "readmission_30d",
    )
