"""Locate and read input tables.

A *data directory* either stores each table as ``<name>.parquet`` (a file or a directory) or is the output directory
of an upstream job. ``data_dir`` always also accepts a list of directories; the first one containing the table is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import staged
from wardline.operators.encounters import clean_encounter_rows, get_existing_columns
from wardline.operators.keyed import get_latest_per_key
from wardline.schema import LINEAGE_COLUMNS, TABLE_SCHEMAS, column_names
from wardline.sources import files
from wardline.sources.copies import deduplicate_by_key, with_row_location
from wardline.sources.incremental import read_published
from wardline.sources.store import Store

DataDir = str | Sequence[str]


def _normalize_data_dirs(data_dir: DataDir) -> list[str]:
    return (
        [str(directory) for directory in data_dir]
        if isinstance(data_dir, (list, tuple))
        else [str(data_dir)]
    )


def _table_not_found_error(data_dir: DataDir, name: str) -> FileNotFoundError:
    return FileNotFoundError(
        f"Table '{name}' is absent from {', '.join(_normalize_data_dirs(data_dir))}"
    )


def _read_parquet_table(
    spark: SparkSession, directory: str, name: str
) -> DataFrame | None:
    path = files.join(directory, f"{name}.parquet")
    if not files.exists(spark, path):
        return None
    return (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    ).parquet(path)


def get_table_path(spark: SparkSession, data_dir: DataDir, name: str) -> str:
    """Return the path of an unversioned Parquet table. Raises ``FileNotFoundError`` if it doesn't exist."""
    for directory in _normalize_data_dirs(data_dir):
        if files.exists(spark, path := files.join(directory, f"{name}.parquet")):
            return path
    raise _table_not_found_error(data_dir, name)


def _read_table_if_exists(
    spark: SparkSession, directory: str, name: str
) -> DataFrame | None:
    if (df := _read_parquet_table(spark, directory, name)) is not None:
        return df
    df = read_published(Store(spark, directory), name)
    return (
        df.select(*column_names(TABLE_SCHEMAS[name]))
        if df is not None and name in TABLE_SCHEMAS
        else df
    )


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table with its declared schema, or its stored schema if none is declared. Fails if it doesn't exist."""
    for directory in _normalize_data_dirs(data_dir):
        if (df := _read_table_if_exists(spark, directory, name)) is not None:
            return df
    raise _table_not_found_error(data_dir, name)


def _find_encounters(
    spark: SparkSession, data_dir: DataDir, table: str | None = None
) -> DataFrame:
    for directory, name in product(
        _normalize_data_dirs(data_dir),
        [table] if table else ["encounters_raw", "encounters"],
    ):
        if (df := _read_table_if_exists(spark, directory, name)) is not None:
            return df
    raise _table_not_found_error(data_dir, table or "encounters")


def read_encounters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read and clean the ``encounters_raw`` export, or the ``encounters`` table published by an ingestion job."""
    return clean_encounter_rows(
        _find_encounters(spark, data_dir).drop(*LINEAGE_COLUMNS)
    )


def read_distinct_encounters(
    spark: SparkSession,
    data_dir: DataDir,
    many_passes: bool = False,
    table: str | None = None,
) -> DataFrame:
    """Read cleaned, deduplicated encounters. Set ``many_passes`` if the result is reused, to avoid repeated shuffles.

    In an export, rows with the same id are duplicates. In ingested files they may be corrections, so the latest is
    kept. ``table`` overrides the default inputs, ``encounters_raw`` and ``encounters``.
    """
    df = _find_encounters(spark, data_dir, table)
    if not get_existing_columns(df, LINEAGE_COLUMNS):
        return clean_encounter_rows(
            deduplicate_by_key(with_row_location(df), "encounter_id", many_passes)
        )
    latest_df = get_latest_per_key(df, "encounter_id", LINEAGE_COLUMNS).drop(
        *LINEAGE_COLUMNS
    )
    return staged(latest_df) if many_passes else latest_df
