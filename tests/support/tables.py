"""Helpers to read and write small Parquet tables without Spark and to compare results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wardline.plans.features_sql import (
    UPLOAD_NUMERIC_COLUMNS,
    UPLOAD_CATEGORICAL_COLUMNS,
)
from wardline.schema import RAW_ENCOUNTER_SCHEMA, TABLE_SCHEMAS

_UPLOAD_COLUMNS = (*UPLOAD_CATEGORICAL_COLUMNS, *UPLOAD_NUMERIC_COLUMNS, "ward", "note")
SCHEMAS = {
    **TABLE_SCHEMAS,
    "encounters_raw": RAW_ENCOUNTER_SCHEMA,
    "upload_rows": ", ".join(
        ["row_id bigint", *(f"{name} string" for name in _UPLOAD_COLUMNS)]
    ),
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def append_rows(data_dir: Path, table: str, rows: Iterable[Sequence | dict]) -> None:
    """Append rows to a table as one new file. Each row is a tuple in column order, or a dict (omitted columns are null)."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), path / f"{uuid.uuid4().hex}.parquet"
    )


def read_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in (*SCHEMAS, "documents"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
    return connection.sql(sql)


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_key, [cell for cell in row if isinstance(cell, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    expected = run_duckdb_query(data_dir, sql)
    types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    assert actual.dtypes == list(
        zip(expected.columns, types)
    ), f"{actual.dtypes} instead of {expected.types}"
    assert_rows_equal(actual, expected.fetchall())
