"""Tests for permutation importance against an in-memory reference implementation."""

import time
from pathlib import Path

import numpy as np
import pytest

from tests.support.brute_force import average_precision, read_weights
from tests.support.design import load_training_table
from tests.support.tables import append_rows, read_rows
from wardline.plans import interpretation
from wardline.schema import ENCOUNTER_FEATURES
from wardline.sources.store import Store


def compute_feature_contributions(df, weights):
    """Return each feature's contribution to the log-odds of each encounter."""

    def compute_contribution(name, value):
        if name not in ENCOUNTER_FEATURES.numbers:
            return weights.get(
                (name, "__MISSING__" if value is None else value),
                weights.get((name, "__OTHER__"), 0),
            )
        return (
            weights.get((name, "__MISSING__"), 0)
            if value is None
            else value * weights.get((name, "__VALUE__"), 0)
        )

    values = df.astype(object).where(df.notna(), None)
    return {
        name: np.array(
            [compute_contribution(name, value) for value in values[name]], float
        )
        for name in ENCOUNTER_FEATURES.names
    }


@pytest.fixture(scope="module")
def deployed(spark, sample):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "997")
    try:
        return {
            row.feature: row
            for row in interpretation.deployed_model_importance(spark, sample).collect()
        }
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_importance_matches_independent_permutations(sample, deployed):
    train_df = load_training_table(sample)
    rng = np.random.default_rng(1)
    contributions = compute_feature_contributions(train_df, read_weights(sample))
    scores = sum(contributions.values())
    for name, term in contributions.items():
        permuted_aps = [
            average_precision(train_df.label, scores - term + rng.permutation(term))
            for _ in range(20)
        ]
        expected = deployed[name].baseline_ap - np.mean(permuted_aps)
        assert deployed[name].importance_mean == pytest.approx(
            expected, abs=0.25 / np.sqrt(train_df.label.sum())
        )


def test_predictive_feature_ranks_first_and_constants_have_zero_importance(
    spark, awkward, tmp_path
):
    ranked = (
        interpretation.permutation_importance(spark, awkward, tmp_path)
        .sort("rank")
        .collect()
    )
    assert [row.rank for row in ranked] == list(range(1, 48))
    assert ranked == sorted(ranked, key=lambda row: (-row.importance_mean, row.feature))
    assert ranked[0].feature == "number_inpatient"
    constant_features = {
        "examide",
        "weight",
        "admission_type_id",
        "admission_source_id",
    }
    assert {row[1:3] for row in ranked if row.feature in constant_features} == {
        (0.0, 0.0)
    }
    latest_version = Store(spark, tmp_path).latest()
    assert [entry["feature"] for entry in latest_version.json("top_features")] == [
        row.feature for row in ranked[:20]
    ]
    assert latest_version.report("importance").count() == 47


@pytest.mark.parametrize("size", [0, 3])
def test_metrics_are_null_without_positive_labels(spark, awkward, tmp_path, size):
    negative_rows = [
        row for row in read_rows(awkward, "encounters_raw") if row["readmitted"] == "NO"
    ]
    append_rows(tmp_path, "encounters_raw", negative_rows[:size])
    actual = interpretation.deployed_model_importance(
        spark, [tmp_path, awkward]
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (name, None, None, None) for name in sorted(ENCOUNTER_FEATURES.names)
    ]


def add_varied_encounters(data_dir, num_rows):
    """Write random encounters, and model weights that give nearly every encounter a distinct score."""
    rng = np.random.default_rng(3)
    upper_bounds = {
        "num_medications": 80,
        "num_lab_procedures": 120,
        "time_in_hospital": 14,
        "number_diagnoses": 16,
    }
    upper_bounds |= {"number_inpatient": 10, "number_outpatient": 10}
    rows = [
        dict(
            zip(upper_bounds, values),
            encounter_id=i,
            readmitted="<30" if rng.random() < values[0] / 300 else "NO",
        )
        for i, values in enumerate(
            rng.integers(
                list(upper_bounds.values()), size=(num_rows, len(upper_bounds))
            ).tolist()
        )
    ]
    append_rows(data_dir, "encounters_raw", rows)
    append_rows(
        data_dir,
        "model_weights",
        [
            (name, "__VALUE__", rng.random() / bound)
            for name, bound in upper_bounds.items()
        ],
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }
