"""DuckDB reference queries used to test the exact model evaluation jobs."""

from wardline.plans.encounters_sql import DISTINCT_ENCOUNTERS

# Check NaN explicitly: Parquet min/max statistics exclude it, and DuckDB drops range filters that they appear to satisfy.
_IS_PROBABILITY = "y_proba BETWEEN 0 AND 1 AND NOT isnan(y_proba)"

LABELLED_SCORES = f"""
SELECT *, date_trunc('month', scored_at)::DATE AS month, if(model_name = 'logreg', 0.45, 0.21)::DOUBLE AS threshold,
    (y_proba >= threshold)::INT AS y_pred
FROM risk_scores WHERE y_true IN (0, 1) AND {_IS_PROBABILITY}
"""

_SCORES_CTE = f"WITH scores AS ({LABELLED_SCORES})"
_PRECISION = "coalesce(sum(y_pred * y_true) / nullif(sum(y_pred), 0), 0) AS precision"
_RECALL = "coalesce(sum(y_pred * y_true) / nullif(sum(y_true), 0), 0) AS recall"
_F1 = "coalesce(2 * sum(y_pred * y_true) / nullif(sum(y_pred + y_true), 0), 0) AS f1"
_ROC_AUC = "sum(y_true * negatives_beaten) / nullif(sum(y_true) * sum(1 - y_true), 0) AS roc_auc"
_PR_AUC = "avg(precision_here) FILTER (y_true = 1) AS pr_auc"
BRIER = "avg((y_proba - y_true) ** 2) AS brier"


def _ranked_scores_sql(partition_keys: str) -> str:
    return f"""(
        SELECT *, avg(y_true) OVER (PARTITION BY {partition_keys} ORDER BY y_proba DESC) AS precision_here,
            sum(1 - y_true) OVER (PARTITION BY {partition_keys} ORDER BY y_proba)
                - sum(1 - y_true) OVER (PARTITION BY {partition_keys}, y_proba) / 2 AS negatives_beaten
        FROM scores
    )"""


ROC_AUC = f"""{_SCORES_CTE}
SELECT model_name, sum(y_true)::BIGINT AS n_positive, sum(1 - y_true)::BIGINT AS n_negative, {_ROC_AUC}
FROM {_ranked_scores_sql("model_name")} GROUP BY model_name
"""

AVERAGE_PRECISION = f"""{_SCORES_CTE}
SELECT model_name, count(*) AS n, avg(y_true) AS base_rate, {_PR_AUC} FROM {_ranked_scores_sql("model_name")} GROUP BY model_name
"""

MONTHLY_MODEL_PERFORMANCE = f"""{_SCORES_CTE}
SELECT model_name, month, count(*) AS n, avg(y_true) AS base_rate, avg(y_proba) AS mean_proba,
    {_ROC_AUC}, {_PR_AUC}, {BRIER}
FROM {_ranked_scores_sql("model_name, month")} GROUP BY model_name, month
"""

SCORE_SUMMARY = f"""{_SCORES_CTE}
SELECT model_name, count(*) AS n, threshold, avg(y_true) AS base_rate, avg(y_pred) AS predicted_positive_rate,
    {_ROC_AUC}, {_PR_AUC}, {BRIER}, avg((y_pred = y_true)::INT) AS accuracy, {_PRECISION}, {_RECALL}, {_F1}
FROM {_ranked_scores_sql("model_name")} GROUP BY model_name, threshold
"""

_SWEEP_CTES = f"""steps AS (SELECT model_name, y_true, y_proba, unnest(range(91))::INT AS step FROM scores),
decided AS (
    SELECT *, 0.05::DOUBLE + step * ((0.95::DOUBLE - 0.05::DOUBLE) / 90) AS threshold,
        (y_proba >= threshold)::INT AS y_pred
    FROM steps
),
sweep AS (SELECT model_name, step, threshold, {_PRECISION}, {_RECALL}, {_F1} FROM decided GROUP BY 1, 2, 3),
chosen AS (
    SELECT * EXCLUDE step FROM sweep
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY recall < 0.7, f1 DESC, precision DESC, step) = 1
)"""

THRESHOLD_SWEEP = f"{_SCORES_CTE}, {_SWEEP_CTES} SELECT * FROM sweep"

MODEL_LEADERBOARD = f"""{_SCORES_CTE}, {_SWEEP_CTES},
models AS (SELECT model_name, {_ROC_AUC}, {_PR_AUC} FROM {_ranked_scores_sql("model_name")} GROUP BY model_name)
SELECT *, (row_number() OVER (ORDER BY pr_auc DESC NULLS LAST, roc_auc DESC NULLS LAST, model_name))::INT AS rank
FROM models JOIN chosen USING (model_name)
"""

SAVED_THRESHOLD_EVALUATION = f"""
WITH scores AS (SELECT * FROM ({LABELLED_SCORES}) WHERE scored_at < '2025-01-01'), {_SWEEP_CTES},
later AS (
    SELECT model_name, y_true, y_proba, threshold, (y_proba >= threshold)::INT AS y_pred,
        unnest(['overall', 'gender', 'race']) AS attribute, unnest(['all', gender, race]) AS group_value
    FROM (SELECT * EXCLUDE (threshold, y_pred) FROM ({LABELLED_SCORES}) WHERE scored_at >= '2025-01-01')
    JOIN chosen USING (model_name) LEFT JOIN ({DISTINCT_ENCOUNTERS}) USING (encounter_id)
)
SELECT model_name, attribute, group_value, threshold, count(*) AS n,
    count(*) FILTER (y_pred = 1 AND y_true = 1) AS tp, count(*) FILTER (y_pred > y_true) AS fp,
    count(*) FILTER (y_pred < y_true) AS fn, count(*) FILTER (y_pred = 0 AND y_true = 0) AS tn,
    {_PRECISION}, {_RECALL}, {_F1}, count(*) FILTER (y_proba >= least(0.95, threshold + 0.15)) AS n_high
FROM later WHERE group_value IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING n >= 500 OR attribute = 'overall'
"""

CONFUSION_MATRIX = f"""{_SCORES_CTE},
cells AS (SELECT DISTINCT model_name, unnest([0, 0, 1, 1]) AS y_true, unnest([0, 1, 0, 1]) AS y_pred FROM scores)
SELECT model_name, y_true, y_pred, count(y_proba) AS n
FROM cells LEFT JOIN scores USING (model_name, y_true, y_pred) GROUP BY ALL
"""

ROC_CURVE = f"""{_SCORES_CTE},
points AS (
    SELECT DISTINCT model_name, y_proba AS threshold,
        (sum(y_true) OVER from_top)::BIGINT AS tp, (sum(1 - y_true) OVER from_top)::BIGINT AS fp
    FROM scores WINDOW from_top AS (PARTITION BY model_name ORDER BY y_proba DESC)
    UNION SELECT model_name, NULL, 0, 0 FROM scores
)
SELECT *, fp / nullif(max(fp) OVER model, 0) AS fpr, tp / nullif(max(tp) OVER model, 0) AS tpr
FROM points WINDOW model AS (PARTITION BY model_name)
"""

PR_CURVE = f"""
SELECT model_name, threshold,
    if(threshold IS NULL, 1, tp / (tp + fp)) AS precision, if(threshold IS NULL, 0, tpr) AS recall
FROM ({ROC_CURVE})
"""

CALIBRATION_CURVE = f"""{_SCORES_CTE},
sorted AS (SELECT model_name, list(y_proba ORDER BY y_proba) AS rising FROM scores GROUP BY model_name),
edges AS (SELECT model_name, [rising[k * (len(rising) - 1) // 10 + 1] FOR k IN range(1, 10)] AS cuts FROM sorted)
SELECT model_name, len([cut FOR cut IN cuts IF cut < y_proba])::INT AS bin,
    count(*) AS n, avg(y_proba) AS mean_proba, avg(y_true) AS observed_rate
FROM scores JOIN edges USING (model_name) GROUP BY 1, 2
"""

GROUP_DIAGNOSTICS = f"""{_SCORES_CTE},
members AS (
    SELECT encounter_id, unnest(['gender', 'race']) AS attribute, unnest([gender, race]) AS group_value
    FROM ({DISTINCT_ENCOUNTERS})
)
SELECT model_name, attribute, group_value, count(*) AS n, avg(y_true) AS base_rate,
    avg(y_pred) AS predicted_positive_rate, {_PRECISION}, {_RECALL}
FROM scores JOIN members USING (encounter_id) WHERE group_value IS NOT NULL GROUP BY 1, 2, 3 HAVING n >= 500
"""

RISK_LEVEL_OUTCOMES = f"""
SELECT model_name,
    CASE WHEN y_proba < if(model_name = 'logreg', 0.45, 0.21) THEN 'Low'
        WHEN y_proba < if(model_name = 'logreg', 0.6, 0.36) THEN 'Medium' ELSE 'High' END AS risk_level,
    count(*) AS n, count(*) FILTER (y_true IN (0, 1)) AS n_labelled, count(*) FILTER (y_true = 1) AS n_positive,
    n_positive / nullif(n_labelled, 0) AS observed_rate
FROM risk_scores WHERE {_IS_PROBABILITY} GROUP BY 1, 2
"""
