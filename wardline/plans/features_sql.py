"""Feature preparation in plain DuckDB SQL. Tests compare the jobs with these."""

from collections.abc import Mapping

from wardline.plans.encounters_sql import DISTINCT_ENCOUNTERS
from wardline.schema import ENCOUNTER_FEATURES

_NAMES = ENCOUNTER_FEATURES.names
_NUMBERS = ENCOUNTER_FEATURES.numbers
_TEXTS = ENCOUNTER_FEATURES.texts

# The features that the table of uploaded rows has a column for.
UPLOAD_CATEGORICAL_COLUMNS = (
    "age",
    "gender",
    "race",
    "diag_1",
    "medical_specialty",
    "insulin",
)
UPLOAD_NUMERIC_COLUMNS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_medications",
    "number_inpatient",
    "number_emergency",
    "discharge_disposition_id",
)


def unpivot_sql(table: str, key: str, values: Mapping[str, str]) -> str:
    """One row (id, feature, value) per row of the table and feature."""
    listed = ", ".join(values.values())
    return f"(SELECT {key} AS id, unnest({list(values)}) AS feature, unnest([{listed}]) AS value FROM {table})"


def parse_decimal_sql(text: str) -> str:
    """The number in a text cell, if it is written plainly."""
    return rf"if(regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?'), try_cast({text} AS DOUBLE), NULL)"


ENCOUNTER_NUMERIC_VALUES = unpivot_sql(
    "encounters", "encounter_id", {name: f"{name}::DOUBLE" for name in _NUMBERS}
)
ENCOUNTER_CATEGORICAL_VALUES = unpivot_sql(
    "encounters", "encounter_id", {name: name for name in _TEXTS}
)
UPLOAD_NUMERIC_VALUES = unpivot_sql(
    "upload_rows",
    "row_id",
    {
        name: parse_decimal_sql(name) if name in UPLOAD_NUMERIC_COLUMNS else "NULL"
        for name in _NUMBERS
    },
)
UPLOAD_CATEGORICAL_VALUES = unpivot_sql(
    "upload_rows",
    "row_id",
    {name: name if name in UPLOAD_CATEGORICAL_COLUMNS else "NULL" for name in _TEXTS},
)

_PREPROCESSING_CTES = f"""
WITH encounters AS ({DISTINCT_ENCOUNTERS}),
scales AS (
    SELECT feature, count(*) - count(value) AS n_missing, any_value(middle) AS median,
        avg(coalesce(value, middle)) AS mean, stddev_pop(coalesce(value, middle)) AS std
    FROM (SELECT *, median(value) OVER (PARTITION BY feature) AS middle FROM {ENCOUNTER_NUMERIC_VALUES}) GROUP BY feature
),
ranked AS (
    SELECT feature, coalesce(value, '__MISSING__') AS category, count(*) AS n,
        (row_number() OVER (PARTITION BY feature ORDER BY n DESC, category))::INT AS rank
    FROM {ENCOUNTER_CATEGORICAL_VALUES} GROUP BY 1, 2
),
kept AS (SELECT * FROM ranked WHERE rank <= 30)
"""


def _scale_numeric_sql(numbers: str) -> str:
    value = "coalesce((coalesce(value, median) - mean) / if(std = 0, 1, std), 0)"
    return f"(SELECT id, feature, {value} AS value FROM {numbers} LEFT JOIN scales USING (feature))"


def _pool_categories_sql(texts: str) -> str:
    return f"""(
        SELECT id, cell.feature, coalesce(category, '__OTHER__') AS value
        FROM {texts} cell LEFT JOIN kept ON kept.feature = cell.feature AND category = coalesce(value, '__MISSING__')
    )"""


def _pivot_sql(long_table: str, names: tuple[str, ...]) -> str:
    columns = ", ".join(
        f"any_value(value) FILTER (feature = '{name}') AS {name}" for name in names
    )
    return f"SELECT id AS encounter_id, {columns} FROM {long_table} GROUP BY id"


TRAINING_FRAME = f"""
SELECT encounter_id, {", ".join(_NAMES)}, readmission_30d AS label,
    {" + ".join(f"({name} IS NULL)::INT" for name in _NAMES)} AS missing_features
FROM ({DISTINCT_ENCOUNTERS})
"""

CLASS_WEIGHTS = f"""
SELECT readmission_30d AS label, count(*) AS n, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({DISTINCT_ENCOUNTERS}) GROUP BY readmission_30d
"""

NUMERIC_FEATURE_STATS = f"""{_PREPROCESSING_CTES}
SELECT feature, coalesce(n_missing, 0) AS n_missing, median, mean, std
FROM (SELECT unnest({list(_NUMBERS)}) AS feature) LEFT JOIN scales USING (feature)
"""

IMPUTE_MEDIAN = f"""{_PREPROCESSING_CTES},
filled AS (SELECT id, feature, coalesce(value, median) AS value FROM {ENCOUNTER_NUMERIC_VALUES} JOIN scales USING (feature))
{_pivot_sql("filled", _NUMBERS)}
"""

SCALE_NUMERIC_FEATURES = _PREPROCESSING_CTES + _pivot_sql(
    _scale_numeric_sql(ENCOUNTER_NUMERIC_VALUES), _NUMBERS
)

TOP_CATEGORIES = f"{_PREPROCESSING_CTES} SELECT * FROM kept"

REDUCE_CATEGORIES = _PREPROCESSING_CTES + _pivot_sql(
    _pool_categories_sql(ENCOUNTER_CATEGORICAL_VALUES), _TEXTS
)

IMPUTE_MODE = f"""{_PREPROCESSING_CTES},
modes AS (
    SELECT feature, value AS commonest FROM {ENCOUNTER_CATEGORICAL_VALUES} WHERE value IS NOT NULL GROUP BY feature, value
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) = 1
),
filled AS (
    SELECT id, feature, coalesce(value, commonest) AS value FROM {ENCOUNTER_CATEGORICAL_VALUES} LEFT JOIN modes USING (feature)
)
{_pivot_sql("filled", _TEXTS)}
"""

ENCODE_UPLOAD_FEATURES = f"""{_PREPROCESSING_CTES}
SELECT id AS row_id, feature, NULL::VARCHAR AS category, value FROM {_scale_numeric_sql(UPLOAD_NUMERIC_VALUES)}
UNION ALL
SELECT id, feature, value, 1 FROM {_pool_categories_sql(UPLOAD_CATEGORICAL_VALUES)} SEMI JOIN {_pool_categories_sql(ENCOUNTER_CATEGORICAL_VALUES)} USING (feature, value)
"""
