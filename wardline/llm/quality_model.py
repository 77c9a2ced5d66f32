"""Score document quality by regularised quadratic discriminant analysis of text statistics (Friedman 1989).

High-quality texts have similar statistics, while each kind of low-quality text deviates in a different direction. A
linear boundary can't separate a class that is surrounded by the other, but two Gaussians with separate covariances can.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from wardline.execution import repartition_small_input
from wardline.functions import ragged
from wardline.llm.words import DictionaryEncodedWords, decode_utf8, iter_chunk_slices
from wardline.ml.arrays import as_matrix, tree_aggregate_sum

POOLING = 0.05
SHRINKAGE = 0.05

# Each pattern defines one feature: the fraction of a text's words that match it.
_WORD_PATTERNS = {
    "with_symbol": r"[#*$%&|<>{}\[\]=_~^\\]",
    "with_digit": r"[0-9]",
    "ending_clause": r"[.,;:]$",
    "exclaiming": r"[!?]$",
}
STATISTICS = (
    *("length", "word_length", "line_length", "vocabulary"),
    *("commonest_word", "doubled_words", "repeated_lines", "short_words", "upper_case"),
    *_WORD_PATTERNS,
)
_MIN_VARIANCE = 1e-4


def _count_distinct_and_max_frequency(
    items: DictionaryEncodedWords,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct items and the count of its most frequent item."""
    stride = max(len(items.distinct), 1)
    pair_keys, counts = np.unique(
        ragged.offsets_to_segment_ids(items.bounds) * stride + items.ids,
        return_counts=True,
    )
    offsets = np.searchsorted(pair_keys, np.arange(len(items.bounds)) * stride)
    return np.diff(offsets), ragged.reduce_segments(counts, offsets, np.maximum)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` for each text, with log sizes and arcsine square root ratios to make them more Gaussian."""
    words = DictionaryEncodedWords.split(texts)
    lines = DictionaryEncodedWords.split(texts, "\n")
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    inv_n_words = 1 / np.maximum(n_words, 1)
    inv_n_lines = 1 / np.maximum(n_lines, 1)
    vocabulary = decode_utf8(words.distinct)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    n_distinct, max_frequency = _count_distinct_and_max_frequency(words)
    repeats_previous = np.diff(words.ids, prepend=-1) == 0
    repeats_previous[words.bounds[:-1][n_words > 0]] = False
    word_masks = [
        pc.utf8_is_upper(vocabulary),
        *(
            pc.match_substring_regex(vocabulary, pattern)
            for pattern in _WORD_PATTERNS.values()
        ),
    ]

    log_sizes = np.log1p(
        [n_words, words.total(word_lengths) * inv_n_words, n_words * inv_n_lines]
    )
    lexical_diversity = np.log1p(n_distinct) / np.log1p(np.maximum(n_words, 1))
    ratios = [
        max_frequency * inv_n_words,
        ragged.reduce_segments(repeats_previous, words.bounds) * inv_n_words,
        (n_lines - _count_distinct_and_max_frequency(lines)[0]) * inv_n_lines,
        words.total(word_lengths <= 3) * inv_n_words,
        *(
            words.total(mask.to_numpy(zero_copy_only=False)) * inv_n_words
            for mask in word_masks
        ),
    ]
    return np.column_stack(
        [*log_sizes, lexical_diversity, *np.arcsin(np.sqrt(np.minimum(ratios, 1)))]
    )


def describe(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` of each row's full text. A null text is treated as empty (all zeros)."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                [],
                *(
                    compute_text_statistics(texts[batch_slice]).ravel()
                    for batch_slice in iter_chunk_slices(texts)
                ),
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), values
        )

    return repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", extract_features("text").alias("statistics")
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density, with the Cholesky ``factor`` of its covariance precomputed."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log density, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            np.linalg.solve(self.factor, (features - self.mean).T)
        ).sum(axis=0)
        return -squared_mahalanobis / 2 - np.log(self.factor.diagonal()).sum()


@dataclass(frozen=True)
class Discriminant:
    """A QDA model: the prior log odds of high quality, and the Gaussians for labels 0 and 1 if both were seen."""

    log_odds: float
    classes: tuple[Gaussian, ...]

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> Self:
        """Build a model from ``moments[label]``, the summed outer products of (1, statistics...) over that label's rows."""
        counts = moments[:, 0, 0]
        log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(log_odds, ())
        means = moments[:, 0, 1:] / counts[:, None]
        scatters = [
            class_moments[1:, 1:] - count * np.outer(mean, mean)
            for class_moments, count, mean in zip(moments, counts, means)
        ]
        pooled_cov = sum(scatters) / counts.sum()
        diagonal_cov = np.diag(np.maximum(pooled_cov.diagonal(), _MIN_VARIANCE))
        blended_covs = [
            (1 - pooling) * scatter / count + pooling * pooled_cov
            for scatter, count in zip(scatters, counts)
        ]
        factors = [
            np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * diagonal_cov)
            for cov in blended_covs
        ]
        return cls(log_odds, tuple(map(Gaussian, means, factors)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``features``."""
        log_odds = np.full(len(features), self.log_odds)
        if self.classes:
            low_quality, high_quality = self.classes
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))


def _accumulate_moments(batches: Iterator[pa.RecordBatch], moments: np.ndarray) -> None:
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(batch.num_rows), as_matrix(batch["statistics"])]
        )
        for label, class_moments in enumerate(moments):
            class_rows = design_matrix[batch["quality"].to_numpy() == label]
            class_moments += class_rows.T @ class_rows


def fit(
    doc_features: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> Discriminant:
    """Fit a model on all documents with a ``quality`` of 0 or 1 in ``labels``, in one pass with fixed-size aggregates.

    Each class's covariance is shrunk towards the pooled covariance by ``pooling``, then towards the pooled diagonal by
    ``shrinkage`` (must be positive), which keeps it invertible with few rows or constant features. Null ids and other
    labels are skipped, and labels are deduplicated. If either class is missing, only the smoothed prior is fitted.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "int(quality)")
        .distinct()
    )
    examples = (
        doc_features.select("doc_id", "statistics")
        .join(valid_labels, "doc_id")
        .drop("doc_id")
    )
    num_tasks = doc_features.sparkSession.sparkContext.defaultParallelism
    dim = 1 + len(STATISTICS)
    moments = tree_aggregate_sum(
        examples, num_tasks, _accumulate_moments, (2, dim, dim), float
    )
    return Discriminant.from_moments(moments, pooling, shrinkage)


def score(doc_features: DataFrame, model: Discriminant) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of high quality) and ``predicted`` (1 if the score is at least 0.5).

    Empty and null texts are scored like any other. Duplicate rows and null ids are kept. Empty input returns no rows.
    """

    @arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(
                features.flatten().to_numpy().reshape(-1, len(STATISTICS))
            )
        )

    scored = doc_features.select(
        "doc_id", predict_probability("statistics").alias("score")
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))
