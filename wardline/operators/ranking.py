"""Ranking metrics for binary classifiers: ROC-AUC, average precision and their curves.

Input rows have a 0/1 label ``y_true`` and a probability ``y_proba``, and are grouped by ``keys`` such as the model.
Tied scores are aggregated before any shuffle and cumulative counts are sliced, so no task processes an entire model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.execution import broadcast_if_small, checkpoint
from wardline.functions.rates import log_odds
from wardline.functions.sql import literal, to_named_columns
from wardline.operators.keyed import join_null_safe
from wardline.operators.ordered import (
    WindowFunction,
    SlicedWindow,
    group_total,
    sum_before,
)

MODEL_KEYS = ("model_name",)
HAS_PROBABILITY = "y_proba BETWEEN 0D AND 1D"
HAS_LABEL = "y_true IN (0, 1)"

# Bins of width 1/1024 in log-odds keep high resolution near 0 and 1, with fewer than 67,000 bins in total.
SCORE_BIN = f"floor(1024 * {log_odds('y_proba')})"

_COUNT_AGGS = {"n": "count(*)", "positives": "sum(y_true)"}
_PAIR_COUNT_EXPR = "double(sum(positives)) * sum(n - positives)"
_PRECISION_EXPR = "((positives_above + positives) / (n_above + n))"

# Aggregate expressions over the output of ``compute_cumulative_counts``.
METRIC_AGGS = {
    "n": "sum(n)",
    "n_positive": "sum(positives)",
    "n_negative": "sum(n - positives)",
    "base_rate": "sum(positives) / sum(n)",
    "mean_proba": "sum(n * y_proba) / sum(n)",
    "roc_auc": f"try_divide(sum((n - positives) * (positives_above + positives / 2)), {_PAIR_COUNT_EXPR})",
    "pr_auc": f"try_divide(sum(positives * {_PRECISION_EXPR}), sum(positives))",
    "brier": "sum(positives * (1 - y_proba) * (1 - y_proba) + (n - positives) * y_proba * y_proba) / sum(n)",
}


def filter_labelled(scores: DataFrame) -> DataFrame:
    """Keep rows that have a label (follow-up is complete) and a valid probability."""
    return scores.filter(f"{HAS_LABEL} AND {HAS_PROBABILITY}")


def count_by_score(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Count rows (``n``) and ``positives`` for each distinct score in a group."""
    return scores.groupBy(*keys, "y_proba").agg(*to_named_columns(**_COUNT_AGGS))


def compute_cumulative_counts(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEYS, **extra_funcs: WindowFunction
) -> DataFrame:
    """Return per-score counts, plus rows (``n_above``) and positives (``positives_above``) scoring strictly higher."""
    window = SlicedWindow.fitted_to(scores, keys, ["-y_proba"])
    return window.apply(
        count_by_score(scores, keys),
        n_above=sum_before("n"),
        positives_above=sum_before("positives"),
        **extra_funcs,
    )


def metrics(
    scores: DataFrame, metric_names: Sequence[str], keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute exact values of the requested ``METRIC_AGGS`` for each group.

    ``roc_auc`` counts a tied pair as half, and is null unless both classes are present. ``pr_auc`` is average
    precision (stepwise, not trapezoidal), and is null if there are no positives.
    """
    return (
        compute_cumulative_counts(scores, keys)
        .groupBy(*keys)
        .agg(*to_named_columns(**{name: METRIC_AGGS[name] for name in metric_names}))
    )


def _curve_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count true and false positives at each distinct score, and at a null threshold with no predicted positives."""
    cumulative_df = compute_cumulative_counts(
        scores,
        keys,
        all_positives=group_total("positives"),
        all_negatives=group_total("n - positives"),
    )
    point = "struct(y_proba, positives_above + positives, n_above + n - positives_above - positives)"
    point_type = "struct<threshold: double, tp: bigint, fp: bigint>"
    point = f"CAST({point} AS {point_type})"
    origin = f"CAST(struct(NULL, 0, 0) AS {point_type})"
    points_expr = f"inline(IF(n_above = 0, array({origin}, {point}), array({point})))"
    return cumulative_df.selectExpr(
        *keys, "all_positives", "all_negatives", points_expr
    )


def roc_curve(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Return all points on the ROC curve, including the origin."""
    return _curve_points(scores, keys).selectExpr(
        *keys,
        "threshold",
        "tp",
        "fp",
        "try_divide(fp, all_negatives) AS fpr",
        "try_divide(tp, all_positives) AS tpr",
    )


def precision_recall_curve(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return all points on the precision-recall curve, including the conventional (precision 1, recall 0) endpoint."""
    return _curve_points(scores, keys).selectExpr(
        *keys,
        "threshold",
        "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
        "IF(threshold IS NULL, 0D, try_divide(tp, all_positives)) AS recall",
    )


def estimate_metrics(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEYS, tolerance: float = 0.002
) -> DataFrame:
    """Estimate ROC-AUC and average precision within ``tolerance``, scanning once and shuffling only histograms.

    Scores in the same bin are treated as ties. The best- and worst-case orderings within each bin bound the error.
    Groups whose error bound exceeds ``tolerance`` fall back to exact computation.
    """
    histogram_df = scores.groupBy(*keys, *to_named_columns(cell=SCORE_BIN)).agg(
        *to_named_columns(**_COUNT_AGGS, mixed="int(min(y_proba) < max(y_proba))")
    )
    cumulative_df = SlicedWindow(keys, ["-cell"]).apply(
        histogram_df, n_above=sum_before("n"), positives_above=sum_before("positives")
    )
    max_precision = "try_divide(positives_above + positives, n_above + positives)"
    min_precision = "(positives_above + 1) / (n_above + n - positives + 1)"
    precision_error = f"greatest({max_precision} - {_PRECISION_EXPR}, {_PRECISION_EXPR} - {min_precision})"
    error_bound = (
        f"greatest(0D, try_divide(sum(mixed * positives / 2 * (n - positives)), {_PAIR_COUNT_EXPR}), "
        f"try_divide(sum(mixed * positives * {precision_error}), sum(positives)))"
    )
    metric_names = ("n", "n_positive", "roc_auc", "pr_auc")
    aggs = to_named_columns(
        **{name: METRIC_AGGS[name] for name in metric_names},
        certain=f"{error_bound} <= {literal(tolerance)}",
    )
    estimates_df = checkpoint(cumulative_df.groupBy(*keys).agg(*aggs))
    within_tolerance_df = estimates_df.filter("certain").drop("certain")
    fallback_keys_df = estimates_df.filter("NOT certain").select(*keys)
    if not (fallback_count := fallback_keys_df.count()):
        return within_tolerance_df
    fallback_scores_df = join_null_safe(
        scores,
        broadcast_if_small(fallback_keys_df, row_bytes=256, count=fallback_count),
        keys,
        "left_semi",
    )
    return within_tolerance_df.unionByName(
        metrics(fallback_scores_df, metric_names, keys)
    )
