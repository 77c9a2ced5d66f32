"""Test the quadratic discriminant quality model against the textbook formulas and on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS
from tests.support.brute_force import roc_auc
from wardline.llm import jobs, quality_model
from wardline.llm.quality_model import STATISTICS, compute_text_statistics
from wardline.sources.tables import read_table

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_statistics_match_hand_computed_values():
    [actual] = compute_text_statistics(pa.array(["go go GO!\nx1 a|bc.\ngo go GO!"]))
    ratios = np.array([4 / 8, 2 / 8, 1 / 3, 7 / 8, 2 / 8, 1 / 8, 1 / 8, 1 / 8, 2 / 8])
    assert actual == pytest.approx(
        [
            *np.log1p([8, 21 / 8, 8 / 3]),
            np.log(5) / np.log(9),
            *np.arcsin(np.sqrt(ratios)),
        ]
    )


def test_statistics_are_independent_of_batching():
    texts = pa.array([*EDGE_CASE_TEXTS, "ha", "ha"])
    unbatched_stats = [
        compute_text_statistics(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert (
        np.array_equal(compute_text_statistics(texts), unbatched_stats)
        and not unbatched_stats[0].any()
    )


def test_scores_match_regularized_gaussian_posteriors(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=300)
    features = rng.normal(size=(300, len(STATISTICS))).cumsum(axis=1) * (
        1 + labels[:, None] / 4
    )
    train_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(300), "statistics": list(features), "quality": labels}
        )
    )
    model = quality_model.fit(
        train_df.repartition(3), train_df, pooling=0.2, shrinkage=0.1
    )

    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(covariances, axis=0, weights=np.bincount(labels))
    densities = []
    for label, class_cov in enumerate(covariances):
        covariance = 0.9 * (0.8 * class_cov + 0.2 * pooled_cov) + 0.1 * np.diag(
            pooled_cov.diagonal()
        )
        centred = features - features[labels == label].mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            ((labels == label).sum() + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    actual = quality_model.score(train_df, model).sort("doc_id").toPandas()
    assert actual.score.to_numpy() == pytest.approx(densities[1] / sum(densities))
    assert list(actual.predicted) == list(actual.score >= 0.5)


def test_classifies_held_out_documents_accurately(spark, sample):
    scored_df = jobs.score_quality(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert roc_auc(held_out.quality, held_out.score) > 0.97
    assert (held_out.quality == held_out.predicted).mean() > 0.95


def test_scores_edge_cases_and_ignores_invalid_or_duplicate_labels(spark, odd_docs):
    features_df = quality_model.describe(odd_docs)
    valid_labels = [(0, 0), (13, 0), (100, 1), (15, 1)]
    dirty_labels = [
        *valid_labels,
        *valid_labels,
        (None, 1),
        (3, None),
        (4, 7),
        (999, 0),
    ]
    clean_model, dirty_model = (
        quality_model.fit(features_df, spark.createDataFrame(rows, LABEL_SCHEMA))
        for rows in (valid_labels, dirty_labels)
    )
    scores = [
        sorted(row.score for row in quality_model.score(features_df, model).collect())
        for model in (clean_model, dirty_model)
    ]
    assert scores[0] == pytest.approx(scores[1]) and len(scores[0]) == len(
        EDGE_CASE_ROWS
    )
    assert 0 <= scores[0][0] < 0.5 < scores[0][-1] <= 1


@pytest.mark.parametrize(("labels", "prior"), [([], 1 / 2), ([(3, 1), (4, 1)], 3 / 4)])
def test_score_falls_back_to_prior_when_class_is_missing(
    spark, odd_docs, no_docs, labels, prior
):
    features_df = quality_model.describe(odd_docs)
    model = quality_model.fit(features_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert {
        round(row.score, 9) for row in quality_model.score(features_df, model).collect()
    } == {prior}
    assert quality_model.score(quality_model.describe(no_docs), model).collect() == []
