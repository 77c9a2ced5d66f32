"""Streaming ingestion of encounter files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import run_concurrently
from wardline.operators import encounters
from wardline.schema import (
    ENCOUNTER_SCHEMA,
    LONG_DIAGNOSIS_SCHEMA,
    RAW_ENCOUNTER_SCHEMA,
)
from wardline.sources.copies import deduplicate_by_key, with_row_location
from wardline.sources.incremental import AppendTable, ProcessedKeyIndex
from wardline.sources.store import Store, Version
from wardline.sources.tables import DataDir
from wardline.streaming.runner import read_stream, run_stream

PROCESSED_ENCOUNTER_IDS = ProcessedKeyIndex("seen_encounters", "encounter_id bigint")
ENCOUNTERS = AppendTable("encounters", ENCOUNTER_SCHEMA)
DIAGNOSES = AppendTable("diagnoses_long", LONG_DIAGNOSIS_SCHEMA)


def _append_new_encounters(store: Store, version: Version, batch: DataFrame) -> None:
    new_encounters = ENCOUNTERS.append(
        version,
        encounters.clean_encounter_rows(
            PROCESSED_ENCOUNTER_IDS.unseen(
                store, deduplicate_by_key(batch, "encounter_id")
            )
        ),
    )
    diagnoses = encounters.unpivot_diagnoses(new_encounters)
    run_concurrently(
        store.spark,
        [
            partial(DIAGNOSES.append, version, diagnoses),
            partial(PROCESSED_ENCOUNTER_IDS.add, store, version, new_encounters),
        ],
    )


def stream_ingest_encounters(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Deduplicate, clean and append incoming encounters and their diagnoses.

    Return the narrow projection of all stored encounters.
    """
    raw_stream = with_row_location(
        read_stream(spark, data_dir, "encounters_raw", RAW_ENCOUNTER_SCHEMA)
    )
    return encounters.select_narrow_columns(
        ENCOUNTERS.read(
            run_stream(raw_stream, _append_new_encounters, output_dir, follow)
        )
    )
