"""Jobs that evaluate models from their logged probabilities.

Jobs use the default decision thresholds unless ``thresholds_dir`` points to a model bundle or other saved thresholds.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.sql import literal
from wardline.ml import isotonic, platt
from wardline.operators import calibration, decisions, ranking
from wardline.operators.decisions import (
    GROUP_ATTRIBUTES,
    RECALL_TARGET,
    threshold_by_model,
)
from wardline.sources import files
from wardline.sources.store import Store
from wardline.sources.tables import DataDir, read_encounters, read_table
from wardline.sources.thresholds import (
    load_thresholds,
    save_thresholds,
    get_effective_thresholds,
)

EVALUATION_START = datetime.date(2025, 1, 1)


def _read_labelled_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return ranking.filter_labelled(read_table(spark, data_dir, "risk_scores"))


def _threshold(spark: SparkSession, thresholds_dir: str | None) -> str:
    return threshold_by_model(get_effective_thresholds(spark, thresholds_dir))


def _read_group_attributes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read group attributes, deduplicating on ``encounter_id`` alone so a join on that key reuses the shuffle."""
    return (
        read_encounters(spark, data_dir)
        .select("encounter_id", *GROUP_ATTRIBUTES)
        .dropDuplicates(["encounter_id"])
    )


def roc_auc(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the exact ROC-AUC for each model."""
    return ranking.metrics(
        _read_labelled_scores(spark, data_dir), ["n_positive", "n_negative", "roc_auc"]
    )


def average_precision(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each model's exact average precision and its base rate (the random-classifier baseline)."""
    return ranking.metrics(
        _read_labelled_scores(spark, data_dir), ["n", "base_rate", "pr_auc"]
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: DataDir, tolerance: float = 0.002
) -> DataFrame:
    """Estimate ROC-AUC and average precision within a guaranteed tolerance, without sorting the scores."""
    return ranking.estimate_metrics(
        _read_labelled_scores(spark, data_dir), tolerance=tolerance
    )


def roc_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each model's true and false positive rates at every distinct score."""
    return ranking.roc_curve(_read_labelled_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each model's precision and recall at every distinct score."""
    return ranking.precision_recall_curve(_read_labelled_scores(spark, data_dir))


def monthly_model_performance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute ranking and calibration metrics per model and month, for drift monitoring."""
    scores = _read_labelled_scores(spark, data_dir).selectExpr(
        "*", "trunc(date(scored_at), 'month') AS month"
    )
    metric_names = ["n", "base_rate", "mean_proba", "roc_auc", "pr_auc", "brier"]
    return ranking.metrics(scores, metric_names, keys=["model_name", "month"])


def threshold_sweep(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish each model's precision, recall and F1 at the 91 candidate thresholds, as a table and as CSV per model."""
    with Store(spark, output_dir).commit() as version:
        sweep = version.write_table(
            "thresholds",
            decisions.threshold_sweep(_read_labelled_scores(spark, data_dir)),
        )
        version.write_report(
            "thresholds", sweep, order=["step"], folder_per=["model_name"]
        )
    return sweep


def model_leaderboard(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    recall_target: float = RECALL_TARGET,
) -> DataFrame:
    """Rank models at the thresholds selected by the recall policy, and publish the leaderboard and the best model."""
    scores = _read_labelled_scores(spark, data_dir)
    with Store(spark, output_dir).commit() as version:
        ranked = decisions.build_leaderboard(
            scores, decisions.threshold_sweep(scores), recall_target
        )
        leaderboard = version.write_table("leaderboard", ranked)
        version.write_report("leaderboard", leaderboard, order=["rank"])
        if (
            best_model := leaderboard.filter("rank = 1")
            .select("model_name", "threshold")
            .first()
        ):
            version.write_json("decision", best_model.asDict())
    return leaderboard


def confusion_matrix(
    spark: SparkSession, data_dir: DataDir, thresholds_dir: str | None = None
) -> DataFrame:
    """Compute each model's confusion matrix at its operating threshold."""
    return decisions.confusion_matrix(
        _read_labelled_scores(spark, data_dir), _threshold(spark, thresholds_dir)
    )


def score_summary(
    spark: SparkSession, data_dir: DataDir, thresholds_dir: str | None = None
) -> DataFrame:
    """Return one row per model with its summary metrics at its operating threshold."""
    return decisions.summary(
        _read_labelled_scores(spark, data_dir), _threshold(spark, thresholds_dir)
    )


def group_diagnostics(
    spark: SparkSession,
    data_dir: DataDir,
    thresholds_dir: str | None = None,
    min_rows: int = 500,
) -> DataFrame:
    """Compute each model's precision and recall by gender and by race, to find subgroups where it underperforms."""
    scores = _read_labelled_scores(spark, data_dir).join(
        _read_group_attributes(spark, data_dir), "encounter_id"
    )
    return decisions.group_diagnostics(
        scores, GROUP_ATTRIBUTES, _threshold(spark, thresholds_dir), min_rows
    )


def risk_level_outcomes(
    spark: SparkSession, data_dir: DataDir, thresholds_dir: str | None = None
) -> DataFrame:
    """Count encounters and readmissions per model and risk level (Low, Medium, High)."""
    return decisions.risk_level_outcomes(
        read_table(spark, data_dir, "risk_scores"), _threshold(spark, thresholds_dir)
    )


def _choose_and_save_thresholds(
    scores: DataFrame, thresholds_dir: str, recall_target: float
) -> str:
    selected = decisions.choose_thresholds(
        decisions.threshold_sweep(ranking.filter_labelled(scores)), recall_target
    )
    with Store(scores.sparkSession, thresholds_dir).commit() as version:
        save_thresholds(
            version, dict(selected.select("model_name", "threshold").collect())
        )
    return thresholds_dir


def saved_threshold_evaluation(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    thresholds_dir: str | None = None,
    cutoff: datetime.date = EVALUATION_START,
    recall_target: float = RECALL_TARGET,
    min_rows: int = 500,
) -> DataFrame:
    """Publish each model's performance since ``cutoff`` at its saved threshold, and return its metrics by group.

    If ``thresholds_dir`` is not set, thresholds are tuned on pre-cutoff scores only and saved under ``thresholds``
    in the output directory. Models without a saved threshold are excluded.
    """
    store = Store(spark, output_dir)
    all_scores = read_table(spark, data_dir, "risk_scores")
    is_before_cutoff = f"scored_at < {literal(cutoff)}"
    if not thresholds_dir:
        default_dir = files.join(store.path, "thresholds")
        thresholds_dir = _choose_and_save_thresholds(
            all_scores.filter(is_before_cutoff), default_dir, recall_target
        )
    saved_thresholds = load_thresholds(spark, thresholds_dir)
    holdout = all_scores.filter(f"NOT {is_before_cutoff}").filter(
        all_scores.model_name.isin(*saved_thresholds)
    )
    scores = ranking.filter_labelled(holdout)
    threshold = threshold_by_model(saved_thresholds)
    with_groups = scores.join(
        _read_group_attributes(spark, data_dir), "encounter_id", "left"
    )
    by_group = decisions.decisions_by_group(
        with_groups, GROUP_ATTRIBUTES, threshold, min_rows
    )
    with store.commit() as version:
        written = version.write_tables(
            groups=decisions.sort_by_recall_desc(by_group),
            summary=decisions.summary(scores, threshold),
            confusion_matrix=decisions.confusion_matrix(scores, threshold),
            risk_levels=decisions.risk_level_outcomes(holdout, threshold),
        )
    return written["groups"]


def calibration_curve(
    spark: SparkSession, data_dir: DataDir, bins: int = 10
) -> DataFrame:
    """Compare predicted and observed readmission rates in each model's exact quantile bins (deciles by default)."""
    return calibration.calibration_curve(_read_labelled_scores(spark, data_dir), bins)


def approx_calibration(
    spark: SparkSession, data_dir: DataDir, bins: int = 10
) -> DataFrame:
    """Compare predicted and observed readmission rates in approximate quantile bins, without sorting the scores."""
    return calibration.estimated_calibration_curve(
        _read_labelled_scores(spark, data_dir), bins
    )


def platt_calibration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit Platt scaling to each model's scores and report the improvement."""
    return platt.platt_calibration(_read_labelled_scores(spark, data_dir))


def isotonic_calibration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit an isotonic regression that maps each model's scores to calibrated probabilities."""
    return isotonic.isotonic_calibration(_read_labelled_scores(spark, data_dir))
