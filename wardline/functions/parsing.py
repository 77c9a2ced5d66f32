"""Strict parsers for numbers, dates and CSV lines. Each returns null for invalid input.

Spark's casts are lenient: they trim whitespace and accept '1e3' or '2024-1-5', so input is validated by regex first.
"""

from __future__ import annotations

from wardline.functions.sql import literal

_INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_ZERO_FRACTION_PATTERN = r"\.0+\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"


def parse_integer(text: str, sql_type: str = "int") -> str:
    """Parse digits with an optional minus sign as an integer within the range of ``sql_type``."""
    return f"CASE WHEN {matches(text, _INTEGER_PATTERN)} THEN try_cast({text} AS {sql_type}) END"


def parse_lenient_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse an integer using Spark's cast, also accepting values like '3.0' from exports of nullable columns."""
    stripped = f"regexp_replace({text}, {literal(_ZERO_FRACTION_PATTERN)}, '')"
    return f"try_cast(IF(contains({text}, '.'), {stripped}, {text}) AS {sql_type})"


def parse_decimal(text: str) -> str:
    """Parse digits with an optional minus sign and an optional fractional part as a double."""
    return f"CASE WHEN {matches(text, DECIMAL_PATTERN)} THEN try_cast({text} AS double) END"


def parse_iso_date(text: str) -> str:
    """Parse a valid date in exact yyyy-MM-dd format, for years 0001 to 9999."""
    return f"CASE WHEN {matches(text, _DATE_PATTERN)} THEN try_cast({text} AS date) END"


def has_unclosed_quote(line: str) -> str:
    """Check whether a CSV line has an unterminated quoted field. Quotes inside unquoted fields are ignored."""
    return f"""contains({line}, '"') AND {matches(line, f'(?:{_CSV_FIELD_PATTERN},)*+"(?:[^"]++|"")*+')}"""


def parse_csv_line(line: str) -> str:
    """Split a CSV line into any number of fields, honoring double quotes. Return null if the quoting is malformed."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(f'({_CSV_FIELD_PATTERN}),')}, 1)"
    unquoted = """IF(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') """
        f"WHEN {matches(line, f'{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+')} THEN transform({raw_fields}, cell -> {unquoted}) END"
    )
