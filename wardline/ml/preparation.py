"""Feature preprocessing: impute and standardise numeric features, and pool rare categories.

The fitted state has a fixed size (a few statistics or ``top_k`` categories per feature) and is inlined as literals in
a projection, so transforming rows needs neither a join nor a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wardline.execution import run_concurrently
from wardline.functions.cleaning import to_category
from wardline.functions.sql import literal, literals, to_named_columns, quote
from wardline.ml.encoding import FeatureEncoder
from wardline.ml.splits import NO_SEGMENTS, in_segments
from wardline.operators.statistics import (
    get_top_values,
    compute_numeric_stats,
    value_counts,
)
from wardline.schema import OTHER, FeatureSet

TOP_K = 30


class NumericScaler(NamedTuple):
    """Imputation and scaling statistics for one numeric feature; all None if it had no training values."""

    median: float | None = None
    mean: float | None = None
    std: float | None = None

    @property
    def divisor(self) -> float:
        return self.std or 1.0

    def fill(self, value: str) -> str:
        return f"coalesce(double({value}), {literal(self.median)})"

    def apply(self, value: str) -> str:
        """Return a SQL expression for the imputed, standardised value, or 0 if there were no training values."""
        return (
            "0D"
            if self.median is None
            else f"({self.fill(value)} - {literal(self.mean)}) / {literal(self.divisor)}"
        )


def pool_rare_categories(value: str, levels: Sequence[str]) -> str:
    """Return a SQL expression for the category, mapping unlisted values to ``OTHER`` if ``levels`` includes it."""
    if OTHER not in levels:
        return to_category(value)
    return f"IF({to_category(value)} IN ({literals(levels)}), {to_category(value)}, {literal(OTHER)})"


@dataclass(frozen=True)
class InputLayout:
    """Expands a matrix of encoded rows into ``width`` model inputs: numeric features, then one-hot indicators."""

    width: int
    medians: np.ndarray
    means: np.ndarray
    divisors: np.ndarray
    code_starts: np.ndarray
    input_of_code: np.ndarray

    @property
    def columns(self) -> np.ndarray:
        """Index of the encoded source column for each model input."""
        columns = np.arange(self.width + 1)
        codes = np.arange(len(self.input_of_code))
        columns[self.input_of_code] = (
            len(self.medians) + np.searchsorted(self.code_starts, codes, "right") - 1
        )
        return columns[:-1]

    def filled_numbers(self, encoded: np.ndarray) -> np.ndarray:
        numeric_values = encoded[:, : len(self.medians)]
        return np.where(np.isnan(numeric_values), self.medians, numeric_values)

    def set_indicators(self, encoded: np.ndarray) -> np.ndarray:
        """Return the active one-hot index per row and categorical feature, or ``width`` for unseen categories."""
        return self.input_of_code[
            encoded[:, len(self.medians) :].astype(np.intp) + self.code_starts
        ]

    def unscaled_matrix(self, encoded: np.ndarray) -> np.ndarray:
        """Build the float32 input matrix without scaling, since tree models are scale-invariant."""
        matrix = np.zeros((len(encoded), self.width + 1), np.float32)
        matrix[:, : len(self.medians)] = self.filled_numbers(encoded)
        np.put_along_axis(matrix, self.set_indicators(encoded), 1, axis=1)
        return matrix[:, :-1]

    def design_matrix(self, encoded: np.ndarray) -> np.ndarray:
        """Build the standardised input matrix with a trailing intercept column of ones."""
        design = np.zeros((len(encoded), self.width + 1))
        design[:, : len(self.medians)] = (
            self.filled_numbers(encoded) - self.means
        ) / self.divisors
        np.put_along_axis(design, self.set_indicators(encoded), 1, axis=1)
        design[:, -1] = 1
        return design


@dataclass(frozen=True)
class FittedPreprocessor:
    """Fitted preprocessing state. ``levels`` holds the training categories after pooling, most frequent first."""

    scales: dict[str, NumericScaler]
    levels: dict[str, tuple[str, ...]]

    @property
    def inputs(self) -> list[tuple[str, str | None]]:
        """The (feature, category) of each model input: numeric features (category None), then one-hot indicators."""
        indicators = [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]
        return [(name, None) for name in self.scales] + indicators

    def layout(self, encoder: FeatureEncoder) -> InputLayout:
        """Build the layout that executor tasks use to preprocess rows encoded by ``encoder``."""
        input_indices = {key: index for index, key in enumerate(self.inputs)}
        indices_by_code = [
            [
                input_indices.get((name, level), len(input_indices))
                for level in encoder.categories_by_code(name, kept=levels)
            ]
            for name, levels in self.levels.items()
        ]
        scalers = self.scales.values()
        return InputLayout(
            width=len(input_indices),
            medians=np.array([scaler.median or 0.0 for scaler in scalers]),
            means=np.array([scaler.mean or 0.0 for scaler in scalers]),
            divisors=np.array([scaler.divisor for scaler in scalers]),
            code_starts=np.cumsum([0, *map(len, indices_by_code)])[:-1],
            input_of_code=np.array(
                [index for indices in indices_by_code for index in indices], int
            ),
        )

    def sparse_matrix(
        self, rows: DataFrame, key: str, value_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Return preprocessed rows in long format (key, feature, category, value), omitting unseen categories."""
        entries = [
            *(
                f"{literal(name)}, string(NULL), {scaler.apply(value_exprs.get(name, 'NULL'))}"
                for name, scaler in self.scales.items()
            ),
            *(
                self._indicator_cell(name, value_exprs.get(name, "NULL"))
                for name in self.levels
            ),
        ]
        stack_expr = (
            f"stack({len(entries)}, {', '.join(entries)}) AS (feature, category, value)"
        )
        return rows.selectExpr(quote(key), stack_expr).filter("value IS NOT NULL")

    def _indicator_cell(self, name: str, value: str) -> str:
        levels = self.levels[name]
        is_known = (
            "true"
            if OTHER in levels
            else f"{to_category(value)} IN ({literals(levels or [None])})"
        )
        return f"{literal(name)}, {pool_rare_categories(value, levels)}, IF({is_known}, 1D, NULL)"

    def to_json(self) -> dict[str, Any]:
        return {
            "scales": {name: scaler._asdict() for name, scaler in self.scales.items()},
            "levels": self.levels,
        }

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> FittedPreprocessor:
        return cls(
            {name: NumericScaler(**stats) for name, stats in data["scales"].items()},
            {name: tuple(levels) for name, levels in data["levels"].items()},
        )


def numeric_value_exprs(names: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions that cast numeric columns to double for counting, treating NaN as null."""
    return {name: f"nanvl(double({quote(name)}), NULL)" for name in names}


def categorical_value_exprs(names: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions that convert string columns to categories for counting."""
    return {name: to_category(f"string({quote(name)})") for name in names}


def _count_values_per_fit(
    rows: DataFrame, value_exprs: Mapping[str, str], held_out: Sequence[range]
) -> DataFrame:
    """Count values for multiple training sets in one scan. The ``fit`` column is the index into ``held_out``."""
    if list(held_out) == [NO_SEGMENTS]:
        return value_counts(rows, value_exprs).selectExpr("0 AS fit", "*")
    fit_exprs = ", ".join(
        f"IF({in_segments(segments)}, NULL, {fit})"
        for fit, segments in enumerate(held_out)
    )
    counts_df = value_counts(rows, value_exprs, ["segment"]).selectExpr(
        "*", f"explode(array({fit_exprs})) AS fit"
    )
    return (
        counts_df.filter("fit IS NOT NULL")
        .groupBy("fit", "feature", "value")
        .agg(*to_named_columns(n="sum(n)"))
    )


def learn_scales(
    rows: DataFrame, names: Sequence[str], held_out: Sequence[range] = (NO_SEGMENTS,)
) -> list[dict[str, NumericScaler]]:
    """Fit the numeric feature scalers once per held-out segment range."""
    scalers = [dict.fromkeys(names, NumericScaler()) for _ in held_out]
    if names:
        for row in compute_numeric_stats(
            _count_values_per_fit(rows, numeric_value_exprs(names), held_out), ["fit"]
        ).collect():
            scalers[row.fit][row.feature] = NumericScaler(row.median, row.mean, row.std)
    return scalers


def learn_levels(
    rows: DataFrame,
    names: Sequence[str],
    top_k: int = TOP_K,
    held_out: Sequence[range] = (NO_SEGMENTS,),
) -> list[dict[str, tuple[str, ...]]]:
    """Return each feature's ``top_k`` most frequent categories, followed by ``OTHER`` if there are more."""
    levels = defaultdict(list)
    if names:
        top_values = get_top_values(
            _count_values_per_fit(rows, categorical_value_exprs(names), held_out),
            top_k + 1,
            ["fit"],
        ).collect()
        for row in sorted(top_values, key=lambda row: row.rank):
            levels[row.fit, row.feature].append(
                row.value if row.rank <= top_k else OTHER
            )
    return [
        {name: tuple(dict.fromkeys(levels[fit, name])) for name in names}
        for fit in range(len(held_out))
    ]


def compute_modes(rows: DataFrame, names: Sequence[str]) -> dict[str, str | None]:
    """Return the most frequent non-null value of each string column, or None if it has none."""
    counts_df = value_counts(rows, {name: quote(name) for name in names}).filter(
        "value IS NOT NULL"
    )
    return dict.fromkeys(names) | {
        row.feature: row.value for row in get_top_values(counts_df, 1).collect()
    }


def learn_preparations(
    rows: DataFrame,
    features: FeatureSet,
    held_out: Sequence[range] = (NO_SEGMENTS,),
    top_k: int = TOP_K,
) -> dict[range, FittedPreprocessor]:
    """Fit one preprocessor per held-out segment range, using only the rows outside that range.

    This prevents leakage from a fold into its own model while scanning each column once for any number of folds.
    """
    held_out = list(dict.fromkeys(held_out))
    scalers, levels = run_concurrently(
        rows.sparkSession,
        [
            partial(learn_scales, rows, features.numbers, held_out),
            partial(learn_levels, rows, features.texts, top_k, held_out),
        ],
    )
    return dict(zip(held_out, map(FittedPreprocessor, scalers, levels)))
