"""Parse and validate delivered CSV files whose headers vary between files."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from wardline.execution import (
    broadcast_if_small,
    checkpoint,
    with_columns_no_pushdown,
    repartition_small_input,
)
from wardline.functions.cleaning import TARGETS, null_if_missing
from wardline.functions.parsing import parse_csv_line, parse_integer
from wardline.functions.sql import (
    first_match,
    literals,
    to_named_columns,
    without_codegen,
)
from wardline.schema import ENCOUNTER_TYPES, LINEAGE_COLUMNS, REQUIRED_ENCOUNTER_COLUMNS

_COLUMN_POSITIONS = {name: index for index, name in enumerate(ENCOUNTER_TYPES)}


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the field count and each schema column's index (-1 if absent) for every file with a valid header."""
    normalised_header = f"translate(line, '{ascii_uppercase}-', '{ascii_lowercase}_')"
    headers_df = with_columns_no_pushdown(
        lines_df.filter("line_no = 1"), names=parse_csv_line(normalised_header)
    )
    valid_df = headers_df.filter(
        f"size(array_except(array({literals(REQUIRED_ENCOUNTER_COLUMNS)}), names)) = 0"
    )
    return valid_df.selectExpr(
        "file_id",
        "size(names) AS width",
        f"transform(array({literals(ENCOUNTER_TYPES)}), name -> int(array_position(names, name)) - 1) AS places",
    )


def _parse_column(name: str) -> str:
    field = f"get(cells, get(places, {_COLUMN_POSITIONS[name]}))"
    return (
        null_if_missing(field)
        if ENCOUNTER_TYPES[name] == "string"
        else parse_integer(field, ENCOUNTER_TYPES[name])
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Split each non-empty data line into fields and assign a validation ``status``.

    'bad_file': the header is absent or lacks a required column. 'bad_line': the field count differs from the header's.
    'bad_id': an id is not an integer. Otherwise 'ok'. Lines are joined to their header rather than grouped by file,
    so a single large file is parsed in parallel.
    """
    headers_df = broadcast_if_small(checkpoint(_parse_headers(lines_df)), row_bytes=320)
    joined_df = repartition_small_input(
        lines_df.filter("line_no > 1 AND line <> ''")
    ).join(headers_df, "file_id", "left")
    reject_rules = {
        "bad_file": "width IS NULL",
        "bad_line": "NOT array_size(cells) <=> width",
        "bad_id": f"{_parse_column('encounter_id')} IS NULL OR {_parse_column('patient_nbr')} IS NULL",
    }
    return with_columns_no_pushdown(joined_df, cells=parse_csv_line("line")).selectExpr(
        "*", f"{first_match(reject_rules, 'ok')} AS status"
    )


def get_accepted_encounters(validated_df: DataFrame) -> DataFrame:
    """Convert 'ok' lines to cleaned encounters with lineage columns (delivery, file and line)."""
    exprs = {name: _parse_column(name) for name in ENCOUNTER_TYPES} | {
        "encounter_id": without_codegen(_parse_column("encounter_id"))
    }
    typed_df = validated_df.filter("status = 'ok'").select(
        *to_named_columns(**exprs), *LINEAGE_COLUMNS
    )
    return typed_df.select("*", *to_named_columns(**TARGETS))


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return lines that failed validation, with their raw text and rejection reason."""
    return validated_df.filter("status <> 'ok'").select(
        *LINEAGE_COLUMNS, "line", "status"
    )
