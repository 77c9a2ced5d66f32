"""Reference feature preprocessing and logistic regression in pandas and NumPy, to verify the distributed versions."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd

from tests.support.tables import run_duckdb_query
from wardline.plans.features_sql import TRAINING_FRAME
from wardline.schema import ENCOUNTER_FEATURES


def load_training_table(data_dir: Path) -> pd.DataFrame:
    return (
        run_duckdb_query(data_dir, TRAINING_FRAME)
        .df()
        .set_index("encounter_id")
        .sort_index()
    )


def build_design_columns(
    train_df: pd.DataFrame, df: pd.DataFrame
) -> dict[tuple[str, str | None], np.ndarray]:
    """Return the intercept and feature columns for ``df``, with preprocessing fitted on ``train_df``."""
    columns = {("__INTERCEPT__", None): np.ones(len(df))}
    for name in ENCOUNTER_FEATURES.numbers:
        train_col, input_col = train_df[name].astype(float), df[name].astype(float)
        if train_col.isna().all():
            columns[name, None] = np.zeros(len(df))
            continue
        imputed = train_col.fillna(train_col.median())
        columns[name, None] = (
            (input_col.fillna(train_col.median()) - imputed.mean())
            / (imputed.std(ddof=0) or 1)
        ).to_numpy()
    for name in ENCOUNTER_FEATURES.texts:
        train_col, input_col = (
            table[name].astype("string").fillna("__MISSING__")
            for table in (train_df, df)
        )
        counts = Counter(train_col)
        top_levels = sorted(counts, key=lambda value: (-counts[value], value))[:30]
        train_col, input_col = (
            values.where(values.isin(top_levels), "__OTHER__")
            for values in (train_col, input_col)
        )
        columns |= {
            (name, level): input_col.isin([level]).to_numpy(float)
            for level in sorted(set(train_col))
        }
    return columns


def design_matrix(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    return np.column_stack(list(build_design_columns(train_df, df).values()))


def balanced_sample_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def regularized_log_loss(
    design: np.ndarray, labels: np.ndarray, beta: np.ndarray
) -> float:
    log_odds = design @ beta
    return (
        balanced_sample_weights(labels)
        @ (np.logaddexp(0, log_odds) - labels * log_odds)
        + beta[1:] @ beta[1:] / 2
    )


def fit_reference_model(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = balanced_sample_weights(labels)
    beta = np.zeros(design.shape[1])
    penalty = np.diag([0] + [1] * (len(beta) - 1))
    for _ in range(12):
        proba = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T * (weights * proba * (1 - proba)) @ design + penalty
        beta -= np.linalg.solve(
            hessian, design.T @ (weights * (proba - labels)) + penalty @ beta
        )
    return beta


def predict_reference_probabilities(
    train_df: pd.DataFrame, df: pd.DataFrame
) -> np.ndarray:
    beta = fit_reference_model(
        design_matrix(train_df, train_df), train_df.label.to_numpy()
    )
    return 1 / (1 + np.exp(-design_matrix(train_df, df) @ beta))
