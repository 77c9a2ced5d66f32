"""Plain Python reference implementations of request validation, CSV parsing, scoring and ranking metrics."""

from __future__ import annotations

import csv
import json
import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from tests.support.tables import read_rows
from wardline.schema import ENCOUNTER_FEATURES, ENCOUNTER_TYPES

MISSING_MARKERS = {"", "?", "NA", "N/A", "NULL", "None", "nan"}


@dataclass
class ValidationResult:
    status: str
    extra_keys: list[str] | None = None
    bad_keys: list[str] | None = None
    values: dict | None = None
    provided: int | None = None

    @property
    def missing(self) -> int | None:
        return self.values and list(self.values.values()).count(None)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_json_object(text: str | None) -> dict | None:
    try:
        parsed = json.loads(text, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _is_number(value: object) -> bool:
    if isinstance(value, str):
        return re.fullmatch(
            r"-?[0-9]+(\.[0-9]+)?", value
        ) is not None and math.isfinite(float(value))
    return type(value) in (int, float) and math.isfinite(float(str(value)))


def _coerce_feature_value(name: str, value: object) -> object:
    if value is None or name in ENCOUNTER_FEATURES.numbers:
        return None if value is None else float(value)
    return (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def validate_features(features: object) -> ValidationResult:
    if not isinstance(features, dict):
        return ValidationResult("malformed")
    extra_keys = sorted(features.keys() - set(ENCOUNTER_FEATURES.names))
    provided_numeric_keys = (
        name for name in ENCOUNTER_FEATURES.numbers if features.get(name) is not None
    )
    bad_keys = sorted(
        name for name in provided_numeric_keys if not _is_number(features[name])
    )
    if extra_keys or bad_keys:
        return ValidationResult(
            "unknown_keys" if extra_keys else "bad_value", extra_keys, bad_keys
        )
    values = {
        name: _coerce_feature_value(name, features.get(name))
        for name in ENCOUNTER_FEATURES.names
    }
    return ValidationResult("ok", [], [], values, len(features))


def validate_request(body: str | None) -> ValidationResult:
    return validate_features((parse_json_object(body) or {}).get("features"))


def validate_form(entry: dict) -> ValidationResult:
    extra_fields = (
        parse_json_object(entry["extra_json"]) if entry["extra_json"].strip() else {}
    )
    fields = {
        name: value for name, value in entry.items() if name in ENCOUNTER_FEATURES.names
    }
    return validate_features(None if extra_fields is None else fields | extra_fields)


def read_weights(data_dir: Path) -> dict[tuple[str, str], float]:
    return {
        (row["feature"], row["category"]): row["weight"]
        for row in read_rows(data_dir, "model_weights")
    }


def probability(
    weights: Mapping[tuple[str, str], float], features: Mapping[str, object]
) -> float:
    log_odds = weights.get(("__INTERCEPT__", "__VALUE__"), 0)
    for name in ENCOUNTER_FEATURES.names:
        value = features.get(name)
        if name not in ENCOUNTER_FEATURES.numbers:
            log_odds += weights.get(
                (name, "__MISSING__" if value is None else value),
                weights.get((name, "__OTHER__"), 0),
            )
        elif value is None:
            log_odds += weights.get((name, "__MISSING__"), 0)
        else:
            log_odds += value * weights.get((name, "__VALUE__"), 0)
    return 1 / (1 + math.exp(min(-log_odds, 700)))


def _parse_csv_line(line: str) -> list[str]:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return []


def _parse_cell(text: str | None, dtype: str) -> object:
    if text is None or text in MISSING_MARKERS:
        return None
    if dtype == "string":
        return text
    limit = 2**63 if dtype == "bigint" else 2**31
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def parse_deliveries(lines: Iterable[dict]) -> list[dict]:
    """Return each CSV data line with its validation status and, if valid, its parsed values."""
    headers = {
        row["file_id"]: _parse_csv_line(row["line"].lower().replace("-", "_"))
        for row in lines
        if row["line_no"] == 1
    }
    parsed = []
    for row in lines:
        if row["line_no"] <= 1 or not row["line"]:
            continue
        columns = headers.get(row["file_id"], [])
        cells = _parse_csv_line(row["line"])
        first_cell_by_column = dict(reversed(list(zip(columns, cells))))
        values = {
            name: _parse_cell(first_cell_by_column.get(name), dtype)
            for name, dtype in ENCOUNTER_TYPES.items()
        }
        if not {"encounter_id", "patient_nbr", "readmitted"} <= set(columns):
            parsed.append(row | {"status": "bad_file"})
        elif len(cells) != len(columns):
            parsed.append(row | {"status": "bad_line"})
        elif values["encounter_id"] is None or values["patient_nbr"] is None:
            parsed.append(row | {"status": "bad_id"})
        else:
            parsed.append(
                row
                | values
                | {
                    "status": "ok",
                    "readmission_30d": int(values["readmitted"] == "<30"),
                }
            )
    return parsed


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def average_precision(labels: Iterable[int], scores: Iterable[float]) -> float:
    labels = np.asarray(labels)
    negated_scores = -np.asarray(scores)
    positives = np.sort(negated_scores[labels == 1])
    return (
        positives.searchsorted(positives, "right")
        / np.sort(negated_scores).searchsorted(positives, "right")
    ).mean()
