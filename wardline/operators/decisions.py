"""Decision threshold selection and classification metrics.

A ``threshold`` argument is a SQL expression over the grouping keys, so each model may have its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc, lit

from wardline.functions.rates import classification_metrics, risk_level
from wardline.functions.sql import literal, lookup, to_named_columns, quote
from wardline.operators import ranking
from wardline.operators.keyed import get_latest_per_key
from wardline.operators.ranking import MODEL_KEYS

# The thresholds at which the logged models were run.
LOGISTIC_THRESHOLD = 0.45
DEFAULT_THRESHOLD = 0.21
MODEL_THRESHOLDS = {"logreg": LOGISTIC_THRESHOLD}

# Candidate thresholds: 91 evenly spaced doubles from 0.05 to 0.95.
MIN_CANDIDATE_THRESHOLD = 0.05
MAX_CANDIDATE_THRESHOLD = 0.95
LAST_STEP = 90
RECALL_TARGET = 0.70

GROUP_ATTRIBUTES = ("gender", "race")

_THRESHOLD_STEP_SIZE = (MAX_CANDIDATE_THRESHOLD - MIN_CANDIDATE_THRESHOLD) / LAST_STEP
_DECISION_METRICS = classification_metrics("tp", "fp", "fn")
_GROUP_COLUMNS = ("attribute", "group_value")
_ROW_COUNT_EXPR = "(tp + fp + fn + tn)"


def threshold_by_model(
    thresholds: Mapping[str, float] = MODEL_THRESHOLDS,
    default: float = DEFAULT_THRESHOLD,
) -> str:
    """Return a SQL expression that looks up the threshold for a row's ``model_name``."""
    return lookup("model_name", thresholds, default)


def confusion_counts(threshold: str) -> dict[str, str]:
    """Return SQL aggregates for the confusion matrix. Scores at or above the threshold are predicted positive."""
    return {
        "tp": f"count_if(y_true = 1 AND y_proba >= {threshold})",
        "fp": f"count_if(y_true = 0 AND y_proba >= {threshold})",
        "fn": f"count_if(y_true = 1 AND y_proba < {threshold})",
        "tn": f"count_if(y_true = 0 AND y_proba < {threshold})",
    }


def confusion_matrix(
    scores_df: DataFrame, threshold: str, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the confusion matrix as four rows per group, including zero counts."""
    counts_df = scores_df.groupBy(*keys).agg(
        *to_named_columns(**confusion_counts(threshold))
    )
    return counts_df.selectExpr(
        *keys, "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (y_true, y_pred, n)"
    )


def _candidate_threshold(step: str) -> str:
    return f"({literal(MIN_CANDIDATE_THRESHOLD)} + {step} * {literal(_THRESHOLD_STEP_SIZE)})"


def threshold_sweep(
    scores_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute precision, recall and F1 at every candidate threshold.

    Each row is counted once, at the highest step that predicts it positive; the counts are then exploded to 91 steps.
    """
    nearest_step = f"int(rint((y_proba - {literal(MIN_CANDIDATE_THRESHOLD)}) / {literal(_THRESHOLD_STEP_SIZE)}))"
    max_positive_step = (
        f"{nearest_step} - int(y_proba < {_candidate_threshold(nearest_step)})"
    )
    label_aggs = to_named_columns(positives="sum(y_true)", negatives="sum(1 - y_true)")
    counts_df = scores_df.groupBy(
        *keys, *to_named_columns(reach=max_positive_step)
    ).agg(*label_aggs)
    confusion_aggs = to_named_columns(
        tp="sum(IF(reach >= step, positives, 0))",
        fp="sum(IF(reach >= step, negatives, 0))",
        fn="sum(IF(reach < step, positives, 0))",
    )
    steps_df = (
        counts_df.selectExpr("*", f"explode(sequence(0, {LAST_STEP})) AS step")
        .groupBy(*keys, "step")
        .agg(*confusion_aggs)
    )
    return steps_df.select(
        *keys,
        "step",
        *to_named_columns(threshold=_candidate_threshold("step"), **_DECISION_METRICS),
    )


def choose_thresholds(
    sweep_df: DataFrame, recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Select each model's highest-F1 threshold among those meeting the recall target, or among all if none does.

    Recall takes priority because a missed readmission costs more than a false positive. Ties are broken by highest
    precision, then lowest threshold.
    """
    candidates_df = sweep_df.selectExpr(
        "*", f"recall >= {literal(recall_target)} AS on_target", "-threshold AS lowness"
    )
    return get_latest_per_key(
        candidates_df, "model_name", ["on_target", "f1", "precision", "lowness"]
    ).select("model_name", "threshold", *_DECISION_METRICS)


def build_leaderboard(
    scores_df: DataFrame, sweep_df: DataFrame, recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Return one row per model with its selected threshold, ranked by average precision and then ROC-AUC."""
    models_df = ranking.metrics(scores_df, ["roc_auc", "pr_auc"]).join(
        choose_thresholds(sweep_df, recall_target), "model_name"
    )
    order_by = "pr_auc DESC NULLS LAST, roc_auc DESC NULLS LAST, model_name"
    return models_df.selectExpr("*", f"row_number() OVER (ORDER BY {order_by}) AS rank")


def summary(
    scores_df: DataFrame, threshold: str, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute one row of summary metrics per group in a single pass over its ranked scores."""
    aggs = to_named_columns(
        **{
            name: ranking.METRIC_AGGS[name]
            for name in ("n", "base_rate", "roc_auc", "pr_auc", "brier")
        },
        tp=f"sum(IF(y_proba >= {threshold}, positives, 0))",
        fp=f"sum(IF(y_proba >= {threshold}, n - positives, 0))",
        fn=f"sum(IF(y_proba < {threshold}, positives, 0))",
    )
    metric_cols = to_named_columns(
        n="n",
        threshold=threshold,
        base_rate="base_rate",
        predicted_positive_rate="(tp + fp) / n",
        roc_auc="roc_auc",
        pr_auc="pr_auc",
        brier="brier",
        accuracy="(n - fp - fn) / n",
        **_DECISION_METRICS,
    )
    return (
        ranking.compute_cumulative_counts(scores_df, keys)
        .groupBy(*keys)
        .agg(*aggs)
        .select(*keys, *metric_cols)
    )


def _group_by_attribute_value(
    scores_df: DataFrame, attributes: Sequence[str], keys: Sequence[str]
) -> GroupedData:
    stack_args = ", ".join(
        f"{literal(name)}, string({quote(name)})" for name in attributes
    )
    unpivoted_df = scores_df.selectExpr(
        "*", f"stack({len(attributes)}, {stack_args}) AS (attribute, group_value)"
    )
    return unpivoted_df.filter("group_value IS NOT NULL").groupBy(
        *keys, *_GROUP_COLUMNS
    )


def sort_by_recall_desc(diagnostics_df: DataFrame) -> DataFrame:
    """Sort subgroup diagnostics by descending recall within each model and attribute."""
    return diagnostics_df.sort(*MODEL_KEYS, "attribute", desc("recall"), "group_value")


def decisions_by_group(
    scores_df: DataFrame,
    attributes: Sequence[str],
    threshold: str,
    min_rows: int = 500,
    keys: Sequence[str] = MODEL_KEYS,
) -> DataFrame:
    """Compute confusion counts, metrics and high-risk counts, 'overall' and per subgroup of at least ``min_rows``."""
    is_high_risk = f"{risk_level('y_proba', threshold)} = 'High'"
    grouped = _group_by_attribute_value(
        scores_df.withColumn("overall", lit("all")), ["overall", *attributes], keys
    )
    counts_df = grouped.agg(
        *to_named_columns(
            **confusion_counts(threshold), n_high=f"count_if({is_high_risk})"
        )
    )
    eligible_df = counts_df.filter(
        f"attribute = 'overall' OR {_ROW_COUNT_EXPR} >= {literal(min_rows)}"
    )
    count_cols = ("tp", "fp", "fn", "tn")
    return eligible_df.select(
        *keys,
        *_GROUP_COLUMNS,
        *to_named_columns(threshold=threshold, n=_ROW_COUNT_EXPR),
        *count_cols,
        *to_named_columns(**_DECISION_METRICS),
        "n_high",
    )


def group_diagnostics(
    scores_df: DataFrame,
    attributes: Sequence[str],
    threshold: str,
    min_rows: int = 500,
    keys: Sequence[str] = MODEL_KEYS,
) -> DataFrame:
    """Compute precision and recall per attribute value to identify subgroups where a model underperforms.

    Null values and subgroups with fewer than ``min_rows`` rows are excluded.
    """
    counts_df = _group_by_attribute_value(scores_df, attributes, keys).agg(
        *to_named_columns(**confusion_counts(threshold))
    )
    metric_cols = to_named_columns(
        n=_ROW_COUNT_EXPR,
        base_rate=f"(tp + fn) / {_ROW_COUNT_EXPR}",
        predicted_positive_rate=f"(tp + fp) / {_ROW_COUNT_EXPR}",
        precision=_DECISION_METRICS["precision"],
        recall=_DECISION_METRICS["recall"],
    )
    return counts_df.filter(f"{_ROW_COUNT_EXPR} >= {literal(min_rows)}").select(
        *keys, *_GROUP_COLUMNS, *metric_cols
    )


def risk_level_outcomes(
    scores_df: DataFrame, threshold: str, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute the row count and observed readmission rate per risk level. The count includes unlabelled rows."""
    grouped = scores_df.filter(ranking.HAS_PROBABILITY).groupBy(
        *keys, *to_named_columns(risk_level=risk_level("y_proba", threshold))
    )
    counts_df = grouped.agg(
        *to_named_columns(
            n="count(*)",
            n_labelled=f"count_if({ranking.HAS_LABEL})",
            n_positive="count_if(y_true = 1)",
        )
    )
    return counts_df.selectExpr(
        "*", "try_divide(n_positive, n_labelled) AS observed_rate"
    )
