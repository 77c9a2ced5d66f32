"""DuckDB reference queries for scoring with the model weights table. Tests compare job output to them."""

from wardline.plans import features_sql
from wardline.plans.encounters_sql import DISTINCT_ENCOUNTERS


def probabilities(numeric_values: str, categorical_values: str) -> str:
    """Build an (id, probability) subquery from numeric and categorical features in (id, feature, value) format."""
    return f"""(
        WITH terms AS (
            SELECT id, coalesce(value, 1) * weight AS term FROM {numeric_values} cell
            LEFT JOIN model_weights own
                ON own.feature = cell.feature AND own.category = if(value IS NULL, '__MISSING__', '__VALUE__')
            UNION ALL
            SELECT id, coalesce(own.weight, other.weight) FROM {categorical_values} cell
            LEFT JOIN model_weights own ON own.feature = cell.feature AND own.category = coalesce(value, '__MISSING__')
            LEFT JOIN model_weights other ON other.feature = cell.feature AND other.category = '__OTHER__'
        ), intercept AS (
            SELECT coalesce(sum(weight), 0) FROM model_weights
            WHERE feature = '__INTERCEPT__' AND category = '__VALUE__'
        )
        SELECT id, 1 / (1 + exp(-coalesce(sum(term), 0) - (SELECT * FROM intercept))) AS probability
        FROM terms GROUP BY id
    )"""


SCORE_ENCOUNTERS = f"""
WITH encounters AS ({DISTINCT_ENCOUNTERS})
SELECT encounter_id, patient_nbr, probability, (probability >= 0.45)::INT AS label,
    CASE WHEN probability < 0.45 THEN 'Low' WHEN probability < 0.6 THEN 'Medium' ELSE 'High' END AS risk_level
FROM encounters JOIN {probabilities(features_sql.ENCOUNTER_NUMERIC_VALUES, features_sql.ENCOUNTER_CATEGORICAL_VALUES)} ON id = encounter_id
"""
