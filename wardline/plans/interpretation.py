"""Model interpretation: holdout evaluation and feature importance."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import create_literal_df, run_concurrently, shuffles_removed
from wardline.functions.sql import literal
from wardline.ml import importance
from wardline.ml.bundle import Bundle, Recipe
from wardline.ml.dataset import build_labelled_rows, training_data
from wardline.ml.logistic import LogisticTrainer
from wardline.ml.serving import load_bundle
from wardline.ml.splits import SEED, Split
from wardline.ml.validation import held_out_scores, holdout_importance
from wardline.operators import calibration, decisions, ranking
from wardline.operators.decisions import GROUP_ATTRIBUTES
from wardline.operators.encounters import get_existing_columns
from wardline.sources.store import Store, Version
from wardline.sources.tables import DataDir, read_distinct_encounters

log = logging.getLogger(__name__)

_DESCRIPTION_SCHEMA = (
    "feature string, position int, model_name string, threshold double, n_features int, "
    "importance_mean double, importance_std double, top_rank int"
)


def describe_model(spark: SparkSession, bundle_dir: str, top: int = 20) -> DataFrame:
    """Return one row per feature of a saved bundle, with the model's name and threshold.

    If the bundle has an importance report, include its statistics and rank the ``top`` features.
    """
    saved = Store(spark, bundle_dir).latest()
    bundle, importances = Bundle.load(saved), {}
    if (report := saved.report(f"reports/{bundle.name}/importance")) is not None:
        importance_df = report.selectExpr(
            "feature", "double(importance_mean)", "double(importance_std)"
        )
        importances = {
            name: (mean, std)
            for name, mean, std in importance_df.collect()
            if mean is not None
        }
    feature_names = bundle.features.names
    top_features = sorted(
        (name for name in feature_names if name in importances),
        key=lambda name: -importances[name][0],
    )[:top]
    ranks = {name: rank for rank, name in enumerate(top_features, 1)}
    model_metadata = (bundle.name, bundle.threshold, len(feature_names))
    rows = [
        (
            name,
            position,
            *model_metadata,
            *importances.get(name, (None, None)),
            ranks.get(name),
        )
        for position, name in enumerate(feature_names, 1)
    ]
    return create_literal_df(spark, rows, _DESCRIPTION_SCHEMA)


def permutation_importance(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    repeats: int = 5,
    seed: int = SEED,
    top: int = 20,
) -> DataFrame:
    """Train a logistic regression model and publish its permutation feature importance on a holdout set."""
    split = Split(seed=seed)
    encounters = read_distinct_encounters(spark, data_dir, many_passes=True)
    with training_data(encounters, split, [split.holdout]) as data:
        importance_df = holdout_importance(
            LogisticTrainer().fit(data, split.holdout), data, split, repeats
        )
    top_features = importance_df.orderBy("rank").take(top)
    with Store(spark, output_dir).commit() as version:
        version.write_report("importance", importance_df, order=["rank"])
        version.write_json("top_features", [row.asDict() for row in top_features])
    log.info("Most important features: %s", [row.feature for row in top_features])
    return importance_df


def deployed_model_importance(
    spark: SparkSession,
    data_dir: DataDir,
    bundle_dir: str | None = None,
    repeats: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Compute the deployed model's permutation feature importance over all stored encounters."""
    model = load_bundle(spark, data_dir, bundle_dir).model
    with shuffles_removed(spark):
        labelled_df = build_labelled_rows(read_distinct_encounters(spark, data_dir))
        row_count = labelled_df.count()
    encoded_df = model.encoding.apply(labelled_df)
    return importance.permutation_importance(
        model, encoded_df, model.encoding, row_count, repeats, seed
    ).drop("rank")


def holdout_evaluation(
    spark: SparkSession,
    data_dir: DataDir,
    bundle_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    repeats: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Publish the full evaluation of a saved bundle on a holdout set, and return its summary row.

    The saved model may have been trained on every encounter, so its recipe is refitted without the holdout set
    to avoid data leakage.
    """
    saved = Store(spark, bundle_dir).latest()
    bundle = Bundle.load(saved)
    recipe = Recipe.load(saved)
    split = Split(test_share=test_share, seed=seed)
    encounters = read_distinct_encounters(spark, data_dir, many_passes=True)
    attributes = get_existing_columns(encounters, GROUP_ATTRIBUTES)
    with (
        training_data(
            encounters,
            split,
            [split.holdout],
            recipe.target,
            recipe.top_k,
            keep=attributes,
        ) as data,
        Store(spark, output_dir).commit() as version,
    ):
        model = recipe.trainer.fit(data, split.holdout)
        scores = held_out_scores(
            data, bundle.name, {split.holdout: model}, keep=attributes
        )
        write_tasks = [
            partial(
                _write_score_tables,
                version,
                scores,
                literal(bundle.threshold),
                attributes,
            ),
            lambda: version.write_table(
                "importance", holdout_importance(model, data, split, repeats)
            ),
            partial(_copy_training_reports, saved, version),
        ]
        summary = run_concurrently(spark, write_tasks)[0]["summary"]
    return summary.select(
        "model_name", "threshold", *summary.drop("model_name", "threshold").columns
    )


def _write_score_tables(
    version: Version, scores: DataFrame, threshold: str, attributes: list[str]
) -> dict[str, DataFrame]:
    tables = {
        "summary": decisions.summary(scores, threshold).withColumnRenamed(
            "n", "n_test"
        ),
        "confusion_matrix": decisions.confusion_matrix(scores, threshold),
        "roc_curve": ranking.roc_curve(scores),
        "pr_curve": ranking.precision_recall_curve(scores),
        "calibration": calibration.calibration_curve(scores),
    }
    if attributes:
        tables["groups"] = decisions.sort_by_recall_desc(
            decisions.group_diagnostics(scores, attributes, threshold)
        )
    return version.write_tables(**tables)


def _copy_training_reports(saved: Version, version: Version) -> None:
    """Copy the bundle's cross-validation reports, if any, to the holdout evaluation output."""
    if (leaderboard := saved.report("leaderboard")) is not None:
        version.write_report(
            "cv_leaderboard", leaderboard, order=["-double(pr_auc)", "-double(roc_auc)"]
        )
    if (threshold_sweep := saved.report("thresholds")) is not None:
        version.write_report("cv_thresholds", threshold_sweep, order=["int(step)"])
