"""Helpers for safely building Spark SQL expression strings."""

from __future__ import annotations

import datetime
import json
import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | float | datetime.date | None

# '$' is escaped because Spark substitutes ${...} variables before it parses an expression.
_UNSAFE_CHARACTER = re.compile(r"['\\$\x00-\x1f]")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a Spark SQL literal that round-trips exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _UNSAFE_CHARACTER.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    return str(int(value))


def literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def collection_literal(values: list | dict, sql_type: str) -> str:
    """Encode a nested list or dict as a single literal that Spark parses once during planning."""
    return f"from_json({literal(json.dumps(values, default=datetime.date.isoformat))}, {literal(sql_type)})"


def lookup(key: str, mapping: Mapping[str, Scalar], default: Scalar = None) -> str:
    """Look up ``key`` in a small constant map, falling back to ``default``."""
    if not mapping:
        return literal(default)
    entries = literals(part for entry in mapping.items() for part in entry)
    return f"coalesce(try_element_at(map({entries}), {key}), {literal(default)})"


def first_match(conditions: Mapping[str, str], otherwise: str) -> str:
    """Return the name of the first true condition, or ``otherwise``. Null conditions are treated as false."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. The result is false if there are none."""
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def without_codegen(expression: str) -> str:
    """Wrap an expression to exclude its entire projection from whole-stage codegen, without changing its value.

    A stage that computes fifty columns becomes one method that is too large to JIT. An excluded projection still uses
    generated code, but split into short methods. The wrapper is an identity lambda, so pass a cheap expression.
    """
    return f"transform(array({expression}), same -> same)[0]"


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]
