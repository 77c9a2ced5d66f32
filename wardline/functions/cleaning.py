"""Missing-value handling and readmission targets for encounters."""

from __future__ import annotations

from collections.abc import Iterable

from wardline.functions.sql import literal, without_codegen
from wardline.schema import MISSING, MISSING_MARKERS

# Both targets are null-safe: a null status is not a 30-day readmission, but counts as "any" since it isn't ruled out.
TARGETS = {
    "readmission_30d": "int(readmitted <=> '<30')",
    "readmission_any": "int(NOT readmitted <=> 'NO')",
}


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null. Matching is exact, so ' ?' and 'none' are preserved.

    ``find_in_set`` is a single call. Using ``IN`` on every string column makes the generated method too large to JIT.
    """
    return f"IF(find_in_set({text}, {literal(','.join(MISSING_MARKERS))}) = 0, {text}, NULL)"


def to_category(text: str) -> str:
    """Convert a string to a category, mapping null to the ``MISSING`` category."""
    return f"coalesce({text}, {literal(MISSING)})"


def count_nulls(expressions: Iterable[str]) -> str:
    """Count how many of the expressions are null in each row."""
    return " + ".join(
        [
            without_codegen("0"),
            *(f"int({expression} IS NULL)" for expression in expressions),
        ]
    )
