"""Check that stratified splits are exact, random and independent of how the input is partitioned."""

from collections import Counter

import numpy as np
import pytest

from tests.support.design import load_training_table
from wardline.ml.dataset import build_labelled_rows
from wardline.ml.splits import Split
from wardline.plans import features
from wardline.sources.tables import read_encounters


def test_fold_sizes_differ_by_at_most_one_per_label(spark, tables):
    labels = load_training_table(tables).label
    rows = features.stratified_folds(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == list(labels.items())
    fold_sizes = Counter(row[1:] for row in rows)
    for label, n in labels.value_counts().items():
        assert all(abs(fold_sizes[label, fold] - n / 5) < 1 for fold in range(5))


@pytest.mark.parametrize("share", [0.2, 0.33])
def test_holdout_contains_requested_fraction_of_each_label(spark, tables, share):
    split_sizes = Counter(
        row[1:] for row in features.stratified_holdout(spark, tables, share).collect()
    )
    for label, n in load_training_table(tables).label.value_counts().items():
        assert abs(split_sizes[label, "test"] - n * share) < 1
        assert split_sizes[label, "test"] + split_sizes[label, "train"] == n


def test_folds_are_uncorrelated_with_id_order_and_across_seeds(spark, sample):
    folds, other_folds = (
        features.stratified_folds(spark, sample, seed=seed)
        .sort("encounter_id")
        .toPandas()
        .fold
        for seed in (42, 43)
    )
    assert abs(np.corrcoef(folds, np.arange(len(folds)))[0, 1]) < 0.04
    assert (folds == folds.shift()).mean() == pytest.approx(0.2, abs=0.02)
    assert (folds == other_folds).mean() == pytest.approx(0.2, abs=0.02)


def test_split_is_invariant_to_partitioning_duplicates_and_slicing(
    spark, awkward, request
):
    df = build_labelled_rows(read_encounters(spark, awkward))
    split = Split(folds=3)
    expected = set(split.assign(df).collect())
    request.getfixturevalue("as_if_large")
    assert set(split.assign(df.union(df).repartition(5)).collect()) == expected
    assert (
        set(
            df.selectExpr(
                "encounter_id", "label", split.segment_rule(df.distinct())
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "settings", [{"folds": 1}, {"test_share": 0}, {"test_share": 1}]
)
def test_split_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Split(**settings)
