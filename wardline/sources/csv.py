"""Read and write CSV files with a header and standard double-quoting, preserving field values exactly."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from wardline.functions.parsing import has_unclosed_quote
from wardline.functions.sql import literal, literals, quote
from wardline.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Set lineSep explicitly: when auto-detecting it, Spark also normalizes line breaks inside fields.
_MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}
_FILE_PATH_COLUMN = "_metadata.file_path"
_GLOB_CHARACTER = re.compile(r"[\[\]{}*?\\]")


def _get_file_filter_options(
    spark: SparkSession, path: str, preferred_name: str | None
) -> dict[str, str]:
    """Return the reader options that select the CSV files at ``path``."""
    if files.is_file(spark, path):
        return {}
    if files.exists(spark, path):
        for pattern in filter(None, (preferred_name, "*.csv")):
            options = {"recursiveFileLookup": "true", "pathGlobFilter": pattern}
            if spark.read.options(**options).text(path).inputFiles():
                return options
    raise FileNotFoundError(f"No CSV file at {path}")


def read_csv(
    spark: SparkSession,
    path: str,
    preferred_name: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of them recursively, with all columns as strings and empty fields as null.

    If any files are named ``preferred_name``, only those are read. All files must have the same header.

    Files read in multiline mode aren't splittable, so that mode is used only where needed. Set ``multiline`` to choose
    the mode for all files, or leave it unset to detect multiline files by scanning for lines with an unclosed quote.
    """
    path = str(path)
    filter_options = _get_file_filter_options(spark, path, preferred_name)

    def build_reader(is_multiline: bool) -> DataFrameReader:
        return spark.read.options(
            **_CSV_OPTIONS,
            **filter_options,
            **(_MULTILINE_OPTIONS if is_multiline else {}),
            enforceSchema=False,
        )

    if multiline is not None:
        return _strip_carriage_returns(build_reader(multiline).csv(path))
    unclosed_quote_lines = (
        spark.read.options(**filter_options)
        .text(path)
        .filter(has_unclosed_quote("value"))
    )
    # Safe to collect: at most one row per file, and the driver already holds the full file listing.
    if not (
        multiline_uris := [
            uri
            for (uri,) in unclosed_quote_lines.select(_FILE_PATH_COLUMN)
            .distinct()
            .collect()
        ]
    ):
        return build_reader(False).csv(path)
    multiline_df = build_reader(True).csv(
        [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in multiline_uris]
    )
    splittable_df = (
        build_reader(False)
        .csv(path)
        .filter(f"{_FILE_PATH_COLUMN} NOT IN ({literals(multiline_uris)})")
    )
    return _strip_carriage_returns(multiline_df).unionByName(splittable_df)


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Strip the trailing carriage return that CRLF line endings leave in the last column's name and values."""
    *other_columns, last_column = df.columns
    if not last_column.endswith("\r"):
        return df
    trimmed_expr = (
        f"nullif(regexp_replace({quote(last_column)}, {literal(r'\r\z')}, ''), '')"
    )
    return df.selectExpr(
        *map(quote, other_columns), f"{trimmed_expr} AS {quote(last_column[:-1])}"
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new directory of CSV files."""
    df.write.options(**_CSV_OPTIONS).partitionBy(list(partition_by)).csv(str(path))


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_csv`` using the schema it was written with."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_MULTILINE_OPTIONS)
        .csv(str(path))
    )
