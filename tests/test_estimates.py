"""Tests that approximate jobs stay within their error bounds and that calibration fits converge to the optimum."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from tests.support.tables import append_rows, assert_rows_equal, run_duckdb_query
from wardline.operators import sketches
from wardline.plans import evaluation, exploration
from wardline.plans.encounters_sql import CLEAN_ENCOUNTERS
from wardline.plans.evaluation_sql import LABELLED_SCORES, SCORE_SUMMARY
from wardline.schema import ENCOUNTER_FEATURES


def scores_by_model(data_dir):
    scores_df = run_duckdb_query(data_dir, LABELLED_SCORES).df().sort_values("y_proba")
    return {
        name: (group.y_proba.to_numpy(), group.y_true.to_numpy())
        for name, group in scores_df.groupby("model_name")
    }


def is_within_rank_tolerance(value, sorted_values, rank, tolerance):
    """Return whether the 1-based rank of ``value`` is within ``tolerance`` of ``rank``."""
    return (
        sorted_values.searchsorted(value) + 1 - tolerance
        <= rank
        <= sorted_values.searchsorted(value, "right") + tolerance
    )


def test_approx_patient_counts_are_within_tolerance(spark, tables):
    counts_sql = f"count(*), count(DISTINCT patient_nbr) FROM ({CLEAN_ENCOUNTERS})"
    exact = run_duckdb_query(
        tables,
        f"SELECT 'diagnosis', diag_1, {counts_sql} GROUP BY 2 UNION ALL SELECT 'all', NULL, {counts_sql}",
    )
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact.fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in exploration.approx_patient_counts(spark, tables).collect()
    } == expected


def test_approx_patient_counts_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(300_000).selectExpr(
        "id * 7 AS patient_nbr", "string(id % 3) AS diag_1"
    )
    estimates = sketches.estimate_patient_counts(df).drop("n_encounters").collect()
    assert sorted(row.n_patients for row in estimates) == pytest.approx(
        [100_000] * 3 + [300_000], rel=0.05
    )
    assert_rows_equal(
        sketches.estimate_patient_counts(df.union(df).repartition(5)).drop(
            "n_encounters"
        ),
        estimates,
    )


def test_approx_feature_quantiles_are_within_rank_tolerance(spark, tables):
    encounters_df = run_duckdb_query(tables, CLEAN_ENCOUNTERS).df()
    actual = exploration.approx_feature_quantiles(spark, tables).collect()
    assert len(actual) == len(ENCOUNTER_FEATURES.numbers) * 5
    for feature, percentile, n, value in actual:
        sorted_values = np.sort(encounters_df[feature].dropna().to_numpy(float))
        assert n == len(sorted_values)
        if n:
            assert value in sorted_values and is_within_rank_tolerance(
                value, sorted_values, n * percentile / 100, 0.001 * n + 1
            )
        else:
            assert value is None


def test_approx_frequent_categories_are_within_tolerance(spark, tables):
    encounters_df = run_duckdb_query(tables, CLEAN_ENCOUNTERS).df()
    features = exploration.HIGH_CARDINALITY_FEATURES
    exact = Counter(
        (name, value)
        for name in features
        for value in encounters_df[name].fillna("__MISSING__")
    )
    actual = {
        row[:2]: row.n_estimate
        for row in exploration.approx_frequent_categories(spark, tables).collect()
    }
    assert {
        key for key, n in exact.items() if n >= 0.01 * len(encounters_df)
    } <= actual.keys()
    for key, estimate in actual.items():
        assert exact[key] >= 0.005 * len(encounters_df)
        assert abs(estimate - exact[key]) <= 0.0025 * len(encounters_df)


def assert_ranking_estimates(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        f"SELECT model_name, n, round(n * base_rate), roc_auc, pr_auc FROM ({SCORE_SUMMARY})",
    )
    actual = {
        row.model_name: row[1:]
        for row in evaluation.approx_ranking_metrics(spark, data_dir).collect()
    }
    assert actual == {
        row[0]: pytest.approx(row[1:], abs=0.002) for row in exact.fetchall()
    }


def test_approx_ranking_metrics_are_within_tolerance(spark, tables):
    assert_ranking_estimates(spark, tables)


def test_approx_ranking_metrics_when_scores_fall_in_one_bin(spark, tmp_path):
    rows = [
        (
            n,
            "crowded",
            dt.datetime(2025, 1, 1),
            0.3 + n * 1e-12,
            int(n > 700 or n % 9 == 0),
        )
        for n in range(1_000)
    ]
    append_rows(tmp_path, "risk_scores", rows)
    assert_ranking_estimates(spark, tmp_path)


def test_approx_calibration_is_exact_given_bin_edges(spark, tables):
    bins = evaluation.approx_calibration(spark, tables).sort("bin").collect()
    for name, (scores, labels) in scores_by_model(tables).items():
        model_bins = [row for row in bins if row.model_name == name]
        assert sum(row.n for row in model_bins) == len(scores)
        for row in model_bins:
            in_bin = (scores >= row.min_proba) & (scores <= row.max_proba)
            expected = (in_bin.sum(), scores[in_bin].mean(), labels[in_bin].mean())
            assert (row.n, row.mean_proba, row.observed_rate) == pytest.approx(expected)
            assert is_within_rank_tolerance(
                row.max_proba,
                scores,
                (row.bin + 1) * len(scores) / 10,
                0.005 * len(scores) + 1,
            )


def test_isotonic_calibration_matches_lower_convex_hull(spark, tables):
    expected = []
    for name, (scores, labels) in scores_by_model(tables).items():
        unique_scores, inverse_indices, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        positives, fitted = np.bincount(inverse_indices, labels), []
        while len(fitted) < len(unique_scores):
            means = positives[len(fitted) :].cumsum() / counts[len(fitted) :].cumsum()
            fitted += [float(means.min())] * (len(means) - means[::-1].argmin())
        expected += [
            (name, *point)
            for point in zip(unique_scores.tolist(), counts.tolist(), fitted)
        ]
    assert_rows_equal(evaluation.isotonic_calibration(spark, tables), expected)


def assert_platt_is_optimal(spark, data_dir):
    actual = evaluation.platt_calibration(spark, data_dir).collect()
    model_scores = scores_by_model(data_dir)
    assert sorted(row.model_name for row in actual) == sorted(model_scores)
    for row in actual:
        scores, labels = model_scores[row.model_name]
        assert (row.n, row.brier_before) == pytest.approx(
            (len(scores), np.mean((scores - labels) ** 2))
        )
        pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0]
        if not ((pairwise_diffs > 0).any() and (pairwise_diffs < 0).any()):
            assert (row.slope, row.intercept, row.brier_after) == (None, None, None)
            continue
        proba = 0.5 + 0.5 * np.tanh((row.slope * scores + row.intercept) / 2)
        design = np.column_stack([scores, np.ones(len(scores))])
        newton_step = np.linalg.solve(
            design.T * (proba * (1 - proba)) @ design, design.T @ (labels - proba)
        )
        assert newton_step + (row.slope, row.intercept) == pytest.approx(
            (row.slope, row.intercept), rel=1e-3
        )
        assert row.brier_after == pytest.approx(np.mean((proba - labels) ** 2))


def test_platt_calibration_converges(spark, tables):
    assert_platt_is_optimal(spark, tables)


def test_platt_calibration_converges_on_nearly_separable_labels(spark, tmp_path):
    points = [(0.1, 0), (0.3, 0), (0.50002, 0), (0.50001, 1), (0.6, 1), (0.9, 1)]
    append_rows(
        tmp_path,
        "risk_scores",
        [
            (n, "steep", dt.datetime(2025, 1, 1), *point)
            for n, point in enumerate(points)
        ],
    )
    assert_platt_is_optimal(spark, tmp_path)
