"""Tests for model monitoring: saved thresholds, feature drift and feature associations."""

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support.brute_force import validate_request
from tests.support.design import build_design_columns, load_training_table
from tests.support.tables import append_rows, assert_rows_equal
from wardline.plans import evaluation, exploration, features
from wardline.schema import ENCOUNTER_FEATURES
from wardline.sources.store import Store
from wardline.streaming.scoring import stream_score_monitor


def test_evaluation_jobs_use_threshold_from_model_bundle(spark, tmp_path):
    scored_at = dt.datetime(2025, 3, 1)
    bundle_dir = tmp_path / "bundle"
    append_rows(
        tmp_path,
        "risk_scores",
        [(1, "rf", scored_at, probability, 1) for probability in (0.3, 0.5, 0.65, 0.9)],
    )
    append_rows(tmp_path, "encounters_raw", [{"encounter_id": 1, "gender": "Female"}])
    with pytest.raises(FileNotFoundError):
        evaluation.saved_threshold_evaluation(
            spark, tmp_path, thresholds_dir=bundle_dir
        )
    with Store(spark, bundle_dir).commit() as version:
        version.write_json("decision", {"model_name": "rf", "threshold": 0.6})

    def run(job, *columns, **options):
        return job(spark, tmp_path, thresholds_dir=bundle_dir, **options).select(
            *columns
        )

    assert_rows_equal(
        run(evaluation.confusion_matrix, "y_pred", "n").where("n > 0"), [(0, 2), (1, 2)]
    )
    assert_rows_equal(
        run(evaluation.score_summary, "threshold", "recall"), [(0.6, 0.5)]
    )
    assert_rows_equal(
        run(evaluation.group_diagnostics, "group_value", "recall", min_rows=1),
        [("Female", 0.5)],
    )
    assert_rows_equal(
        run(evaluation.risk_level_outcomes, "risk_level", "n"),
        [("Low", 2), ("Medium", 1), ("High", 1)],
    )
    assert_rows_equal(
        run(evaluation.saved_threshold_evaluation, "threshold", "tp", "fn", "n_high"),
        [(0.6, 2, 2, 1)],
    )
    assert_rows_equal(run(stream_score_monitor, "tp", "fn"), [(2, 2)])


def test_report_tables_are_written_sorted(spark, sample, awkward, tmp_path):
    def read_report(name):
        return pq.read_table(
            Store(spark, tmp_path).latest().locate(f"{name}.parquet")
        ).to_pandas()

    evaluation.saved_threshold_evaluation(spark, sample, tmp_path, min_rows=1)
    groups_pdf = read_report("groups")
    assert groups_pdf.recall.nunique() > 2
    assert groups_pdf.groupby(
        ["model_name", "attribute"]
    ).recall.is_monotonic_decreasing.all()
    exploration.eda_report(spark, awkward, tmp_path)
    assert (
        read_report("status_counts").n.is_monotonic_decreasing
        and read_report("missingness").missing.is_monotonic_decreasing
    )
    assert read_report("rates").factor.is_monotonic_increasing


def make_binner(feature, values):
    if feature in ENCOUNTER_FEATURES.numbers:
        bin_edges = [
            sorted(values)[k * (len(values) - 1) // 10] for k in range(1, 10) if values
        ]
        return lambda value: sum(edge < value for edge in bin_edges)
    counts = Counter(values)
    top_categories = set(sorted(counts, key=lambda value: (-counts[value], value))[:30])
    return lambda value: value if value in top_categories else None


def population_stability_index(baseline, current):
    proportions = (
        [max(counts[key] / counts.total(), 0.0001) for counts in (baseline, current)]
        for key in baseline | current
    )
    return (
        sum((q - p) * math.log(q / p) for p, q in proportions)
        if baseline and current
        else None
    )


def compute_association(x, y):
    categoricals = [values for values in (x, y) if values.dtype.kind == "i"]
    measure = ("pearson", "correlation_ratio", "cramers_v")[len(categoricals)]
    if min(len(set(x)), len(set(y))) < 2:
        return measure, None
    if not categoricals:
        return measure, float(np.corrcoef(x, y)[0, 1])
    if len(categoricals) == 1:
        numeric = pd.Series(y if categoricals[0] is x else x)
        return measure, math.sqrt(
            numeric.groupby(categoricals[0]).transform("mean").var() / numeric.var()
        )
    observed = np.zeros((x.max() + 1, y.max() + 1))
    np.add.at(observed, (x, y), 1)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(x)
    return measure, math.sqrt(
        ((observed - expected) ** 2 / expected).sum()
        / len(x)
        / (min(observed.shape) - 1)
    )


def test_feature_associations_match_pairwise_reference(spark, tables):
    table = load_training_table(tables)
    feature_values = {}
    design_columns = build_design_columns(table, table)
    for name in ENCOUNTER_FEATURES.names:
        feature_columns = [
            values for (feature, _), values in design_columns.items() if feature == name
        ] or [[]]
        feature_values[name] = (
            feature_columns[0]
            if name in ENCOUNTER_FEATURES.numbers
            else np.argmax(feature_columns, axis=0)
        )
    expected = [
        (*pair, *compute_association(*map(feature_values.get, pair)))
        for pair in combinations(sorted(feature_values), 2)
    ]
    assert_rows_equal(features.feature_associations(spark, tables), expected)
