"""Calibration curves: predicted probabilities versus observed rates in equal-frequency bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.execution import broadcast_if_small, checkpoint
from wardline.functions.sql import literals, to_named_columns
from wardline.operators.keyed import join_null_safe
from wardline.operators.ordered import SlicedWindow, group_total, sum_before
from wardline.operators.ranking import MODEL_KEYS, count_by_score

_CUT_ACCURACY = 2_000


def calibration_curve(
    scores_df: DataFrame, num_bins: int = 10, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute mean score and observed rate per exact quantile bin. Ties share a bin, and empty bins are omitted.

    Cut point k is the score at position k * (N - 1) / num_bins, and a row's bin is the number of cut points strictly
    below its score. This is derived from the count of lower-scoring rows, so the cut points are never computed.
    """
    window = SlicedWindow.fitted_to(scores_df, keys, ["y_proba"])
    cumulative_df = window.apply(
        count_by_score(scores_df, keys), below=sum_before("n"), total=group_total("n")
    )
    bin_expr = f"IF(below = 0, 0, int(least({num_bins - 1}, ({num_bins} * below - 1) div (total - 1))))"
    return cumulative_df.groupBy(*keys, *to_named_columns(bin=bin_expr)).agg(
        *to_named_columns(
            n="sum(n)",
            mean_proba="sum(n * y_proba) / sum(n)",
            observed_rate="sum(positives) / sum(n)",
        )
    )


def estimated_calibration_curve(
    scores_df: DataFrame, num_bins: int = 10, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute the calibration curve from approximate quantiles, in two scans and without shuffling the scores.

    Cut points are checkpointed before use, so the metrics are exact for those bins even if tasks are retried.
    """
    quantiles = literals(i / num_bins for i in range(1, num_bins))
    cut_aggs = to_named_columns(
        cuts=f"approx_percentile(y_proba, array({quantiles}), {_CUT_ACCURACY})"
    )
    cuts_df = broadcast_if_small(
        checkpoint(scores_df.groupBy(*keys).agg(*cut_aggs)),
        row_bytes=256 + 8 * num_bins,
    )
    bin_expr = " + ".join(f"int(cuts[{i}] < y_proba)" for i in range(num_bins - 1))
    metric_aggs = to_named_columns(
        n="count(*)",
        min_proba="min(y_proba)",
        max_proba="max(y_proba)",
        mean_proba="avg(y_proba)",
        observed_rate="avg(y_true)",
    )
    return (
        join_null_safe(scores_df, cuts_df, keys)
        .groupBy(*keys, *to_named_columns(bin=bin_expr))
        .agg(*metric_aggs)
    )
