"""Platt calibration: fit a maximum-likelihood logistic curve mapping each model's scores to probabilities."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wardline.execution import broadcast_if_small, checkpoint
from wardline.functions.rates import sigmoid
from wardline.functions.sql import to_named_columns
from wardline.operators.ranking import SCORE_BIN

MAX_ITERATIONS = 200

# The logit is parameterised as slope * (score - centre) + level to keep the Hessian well conditioned.
# The safe_* columns hold the best fit evaluated so far; a step that increases the loss backtracks halfway towards it.
_FIXED_STATE_COLUMNS = ("model_name", "n", "brier_before", "centre")
_UPDATED_STATE_COLUMNS = ("slope", "level", "safe_slope", "safe_level", "safe_loss")
_STATE_SCHEMA = "model_name string, n bigint, " + ", ".join(
    f"{name} double" for name in (*_FIXED_STATE_COLUMNS[2:], *_UPDATED_STATE_COLUMNS)
)


def _fit_histogram(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, baseline_params: np.ndarray
) -> np.ndarray:
    """Fit slope and level to weighted points. Return ``baseline_params`` if Newton's method does not converge."""
    design = np.column_stack([x, np.ones_like(x)])
    params = baseline_params
    for _ in range(25):
        p = 0.5 + 0.5 * np.tanh(design @ params / 2)
        hessian = design.T @ (design * (weights * p * (1 - p))[:, None])
        if not np.linalg.det(hessian) > 0:
            break
        step = np.linalg.solve(hessian, design.T @ (weights * (y - p)))
        params = params + step
        if np.all(np.abs(step) <= 1e-9 * (1 + np.abs(params))):
            return params
    return baseline_params


def _estimate_initial_state(cells: pd.DataFrame) -> pd.DataFrame:
    """Estimate a model's initial state from its histogram. Parameters are null unless the classes' scores overlap."""
    n = cells["n"].to_numpy(float)
    y = cells["y_true"].to_numpy(float)
    centre = np.average(cells["mean"], weights=n)
    fixed_state = (
        cells["model_name"].iloc[0],
        cells["n"].sum(),
        cells["squared_error"].sum() / n.sum(),
        centre,
    )
    positives = cells[y == 1]
    negatives = cells[y == 0]
    solver_state = [None] * len(_UPDATED_STATE_COLUMNS)
    if (
        positives["high"].max() > negatives["low"].min()
        and negatives["high"].max() > positives["low"].min()
    ):
        base_rate = np.average(y, weights=n)
        baseline = np.array([0.0, np.log(base_rate / (1 - base_rate))])
        baseline_loss = -base_rate * np.log(base_rate) - (1 - base_rate) * np.log1p(
            -base_rate
        )
        solver_state = [
            *_fit_histogram(cells["mean"].to_numpy() - centre, y, n, baseline),
            *baseline,
            baseline_loss,
        ]
    return pd.DataFrame(
        [(*fixed_state, *solver_state)],
        columns=[*_FIXED_STATE_COLUMNS, *_UPDATED_STATE_COLUMNS],
    )


def _run_newton_iteration(scores_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Compute each model's loss, Newton step and convergence flag (``settled``) over all of its rows."""
    predictions_df = scores_df.join(
        state_df.select("model_name", "centre", "slope", "level"), "model_name"
    ).selectExpr(
        "model_name",
        "y_true",
        "y_proba - centre AS x",
        "slope * x + level AS z",
        f"{sigmoid('z')} AS p",
    )
    aggs = to_named_columns(
        loss="avg(greatest(z, 0D) + log1p(exp(-abs(z))) - y_true * z)",
        brier_after="avg((p - y_true) * (p - y_true))",
        g0="avg(y_true - p)",
        g1="avg((y_true - p) * x)",
        h0="avg(p * (1 - p))",
        h1="avg(p * (1 - p) * x)",
        h2="avg(p * (1 - p) * x * x)",
    )
    stats_df = (
        predictions_df.groupBy("model_name").agg(*aggs).join(state_df, "model_name")
    )
    return stats_df.selectExpr(
        *_FIXED_STATE_COLUMNS,
        *_UPDATED_STATE_COLUMNS,
        "loss",
        "brier_after",
        "level - slope * centre AS intercept",
        "try_divide(h0 * g1 - h1 * g0, h0 * h2 - h1 * h1) AS slope_step",
        "try_divide(h2 * g0 - h1 * g1, h0 * h2 - h1 * h1) AS level_step",
        "(loss <= safe_loss * (1 + 1e-9D) AND slope_step IS NOT NULL) IS TRUE AS improved",
        "slope IS NULL OR (improved AND abs(slope_step) <= 1e-5D * abs(slope) + 1e-10D "
        "AND abs(level_step - slope_step * centre) <= 1e-5D * abs(intercept) + 1e-10D) AS settled",
    )


def platt_calibration(scores_df: DataFrame) -> DataFrame:
    """Return each model's ``slope``, ``intercept``, and Brier score before and after calibration.

    A histogram fit provides a close initial estimate. Newton iterations over the exact scores then refine it, using
    one aggregation for all models; the first iteration usually just confirms convergence. A model with perfectly
    separated classes has no finite optimum and gets nulls.
    """
    aggs = to_named_columns(
        n="count(*)",
        mean="avg(y_proba)",
        low="min(y_proba)",
        high="max(y_proba)",
        squared_error="sum((y_proba - y_true) * (y_proba - y_true))",
    )
    histogram_df = scores_df.groupBy(
        "model_name", "y_true", *to_named_columns(cell=SCORE_BIN)
    ).agg(*aggs)
    state_df = checkpoint(
        histogram_df.groupBy("model_name").applyInPandas(
            _estimate_initial_state, _STATE_SCHEMA
        )
    )
    num_unconverged = state_df.count()
    result_df = None
    for _ in range(MAX_ITERATIONS):
        step_df = checkpoint(
            _run_newton_iteration(
                scores_df,
                broadcast_if_small(state_df, row_bytes=256, count=num_unconverged),
            )
        )
        converged_df = step_df.where("settled").select(
            "model_name", "n", "slope", "intercept", "brier_before", "brier_after"
        )
        result_df = converged_df if result_df is None else result_df.union(converged_df)
        state_df = step_df.where("NOT settled").selectExpr(
            *_FIXED_STATE_COLUMNS,
            "IF(improved, slope + slope_step, (slope + safe_slope) / 2) AS slope",
            "IF(improved, level + level_step, (level + safe_level) / 2) AS level",
            *(
                f"IF(improved, {name}, safe_{name}) AS safe_{name}"
                for name in ("slope", "level", "loss")
            ),
        )
        num_unconverged = state_df.count()
        if not num_unconverged:
            return result_df
    raise RuntimeError(
        f"Platt calibration did not converge within {MAX_ITERATIONS} passes"
    )
