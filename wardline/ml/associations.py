"""Pairwise association measures between preprocessed features.

The Gram matrix of the model inputs contains every contingency table, covariance and per-category sum, so a single
pass that aggregates this fixed-size matrix covers all feature pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.execution import create_literal_df, repartition_small_input
from wardline.ml.arrays import as_matrix, tree_aggregate_sum
from wardline.ml.encoding import ENCODED_COLUMN, FeatureEncoder
from wardline.ml.preparation import TOP_K, learn_preparations
from wardline.ml.splits import NO_SEGMENTS
from wardline.schema import FeatureSet

# Indexed by the number of categorical features in the pair.
_MEASURES = ("pearson", "correlation_ratio", "cramers_v")
_SCHEMA = "feature_a string, feature_b string, measure string, association double"


def _compute_association(
    gram: np.ndarray, indices_a: list[int], indices_b: list[int], measure: str
) -> float:
    """Compute ``measure`` between two features, given their indices in the Gram matrix.

    Assumes that numeric inputs are centred and the last input is the constant 1.
    """
    cross_products = gram[np.ix_(indices_a, indices_b)]
    diagonal_products = np.outer(gram.diagonal()[indices_a], gram.diagonal()[indices_b])
    if measure == "pearson":
        return (cross_products / np.sqrt(diagonal_products)).item()
    if measure == "correlation_ratio":
        return np.sqrt((cross_products**2 / diagonal_products).sum())
    residuals = cross_products - diagonal_products / gram[-1, -1]
    return np.sqrt(
        (residuals**2 / diagonal_products).sum() / (min(cross_products.shape) - 1)
    )


def compute_associations(
    df: DataFrame, features: FeatureSet, top_k: int = TOP_K
) -> DataFrame:
    """Return one row per feature pair with its association, which is null if either feature is constant.

    Missing numeric values are imputed and rare categories are grouped, as in model training.
    """
    preprocessor = learn_preparations(df, features, top_k=top_k)[NO_SEGMENTS]
    encoder = FeatureEncoder.covering(features, preprocessor.levels)
    layout = preprocessor.layout(encoder)
    num_tasks = df.sparkSession.sparkContext.defaultParallelism

    def accumulate_gram(batches: Iterator[pa.RecordBatch], total: np.ndarray) -> None:
        for design in (
            layout.design_matrix(as_matrix(batch[ENCODED_COLUMN])) for batch in batches
        ):
            total += design.T @ design

    encoded_df = encoder.apply(repartition_small_input(df)).select(ENCODED_COLUMN)
    gram = tree_aggregate_sum(
        encoded_df,
        num_tasks,
        accumulate_gram,
        (layout.width + 1, layout.width + 1),
        float,
    )
    source_features = np.array([name for name, _ in preprocessor.inputs])
    input_indices = {
        name: np.flatnonzero(source_features == name).tolist()
        for name in features.names
    }
    non_constant = {name for name, scale in preprocessor.scales.items() if scale.std}
    non_constant |= {name for name in features.texts if len(input_indices[name]) > 1}
    results = []
    for pair in combinations(sorted(features.names), 2):
        measure = _MEASURES[sum(name in features.texts for name in pair)]
        value = (
            _compute_association(gram, *map(input_indices.get, pair), measure)
            if non_constant.issuperset(pair)
            else None
        )
        results.append((*pair, measure, value))
    return create_literal_df(df.sparkSession, results, _SCHEMA)
