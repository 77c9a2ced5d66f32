"""Feature preprocessing steps for encounters. Each runs independently so that its output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.execution import create_literal_df
from wardline.functions.cleaning import count_nulls
from wardline.functions.sql import literal, without_codegen, quote
from wardline.ml import dataset, preparation
from wardline.ml.associations import compute_associations
from wardline.ml.dataset import TARGET, get_feature_set, build_labelled_rows
from wardline.ml.preparation import TOP_K
from wardline.ml.splits import NO_SEGMENTS, SEED, Split
from wardline.operators import statistics
from wardline.operators.requests import upload_values
from wardline.sources.store import Store
from wardline.sources.tables import (
    DataDir,
    read_distinct_encounters,
    read_encounters,
    read_table,
)


def training_frame(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    target: str = TARGET,
) -> DataFrame:
    """Return one row per encounter with its features, label and missing feature count.

    Also publishes the ordered feature list.
    """
    encounters = read_distinct_encounters(spark, data_dir)
    labelled_df = build_labelled_rows(encounters, target)
    features = get_feature_set(encounters, target)
    with Store(spark, output_dir).commit() as version:
        version.write_json("features", features.to_json())
    return labelled_df.selectExpr(
        "*", f"{count_nulls(map(quote, features.names))} AS missing_features"
    )


def class_weights(
    spark: SparkSession, data_dir: DataDir, target: str = TARGET
) -> DataFrame:
    """Compute class weights that balance the minority and majority classes."""
    return dataset.compute_class_weights(
        build_labelled_rows(read_encounters(spark, data_dir), target)
    )


def stratified_holdout(
    spark: SparkSession, data_dir: DataDir, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random train/test split, stratified by label."""
    split = Split(test_share=test_share, seed=seed)
    assigned_df = split.assign(build_labelled_rows(read_encounters(spark, data_dir)))
    return assigned_df.selectExpr("encounter_id", "label", f"{split.side} AS split")


def stratified_folds(
    spark: SparkSession, data_dir: DataDir, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign reproducible random cross-validation folds whose per-label counts differ by at most one."""
    split = Split(folds=folds, seed=seed)
    assigned_df = split.assign(build_labelled_rows(read_encounters(spark, data_dir)))
    return assigned_df.selectExpr(
        "encounter_id", "label", f"{split.fold_number} AS fold"
    )


def numeric_feature_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each numeric feature's exact median, and its mean and standard deviation after median imputation."""
    encounters = read_distinct_encounters(spark, data_dir)
    numeric_features = get_feature_set(encounters).numbers
    counts = statistics.value_counts(
        encounters, preparation.numeric_value_exprs(numeric_features)
    )
    zero_counts = create_literal_df(
        spark,
        [(name, None, 0) for name in numeric_features],
        "feature string, value double, n bigint",
    )
    return statistics.compute_numeric_stats(counts.union(zero_counts))


def impute_median(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Impute nulls in numeric features with the exact median, without scaling."""
    encounters = read_distinct_encounters(spark, data_dir)
    [scalers] = preparation.learn_scales(
        encounters, get_feature_set(encounters).numbers
    )
    imputed_exprs = (
        f"{scaler.fill(quote(name))} AS {quote(name)}"
        for name, scaler in scalers.items()
    )
    return encounters.selectExpr("encounter_id", *imputed_exprs)


def scale_numeric_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Impute numeric features with the median, then standardize them to zero mean and unit variance."""
    encounters = read_distinct_encounters(spark, data_dir)
    [scalers] = preparation.learn_scales(
        encounters, get_feature_set(encounters).numbers
    )
    scaled_exprs = (
        f"{scaler.apply(quote(name))} AS {quote(name)}"
        for name, scaler in scalers.items()
    )
    return encounters.selectExpr("encounter_id", *scaled_exprs)


def top_categories(
    spark: SparkSession, data_dir: DataDir, top_k: int = TOP_K
) -> DataFrame:
    """Return the most frequent values of each categorical feature, with their counts and ranks."""
    encounters = read_distinct_encounters(spark, data_dir)
    counts = statistics.value_counts(
        encounters,
        preparation.categorical_value_exprs(get_feature_set(encounters).texts),
    )
    return statistics.get_top_values(counts, top_k).withColumnRenamed(
        "value", "category"
    )


def reduce_categories(
    spark: SparkSession, data_dir: DataDir, top_k: int = TOP_K
) -> DataFrame:
    """Pool all but each feature's ``top_k`` most frequent categories, to limit the number of one-hot columns."""
    encounters = read_distinct_encounters(spark, data_dir)
    [levels] = preparation.learn_levels(
        encounters, get_feature_set(encounters).texts, top_k
    )
    pooled_exprs = (
        f"{preparation.pool_rare_categories(quote(name), top_levels)} AS {quote(name)}"
        for name, top_levels in levels.items()
    )
    return encounters.selectExpr(
        f"{without_codegen('encounter_id')} AS encounter_id", *pooled_exprs
    )


def impute_mode(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Impute nulls in each categorical feature with its mode."""
    encounters = read_distinct_encounters(spark, data_dir)
    modes = preparation.compute_modes(encounters, get_feature_set(encounters).texts)
    imputed_exprs = (
        f"coalesce({quote(name)}, {literal(mode)}) AS {quote(name)}"
        for name, mode in modes.items()
    )
    return encounters.selectExpr("encounter_id", *imputed_exprs)


def encode_upload_features(
    spark: SparkSession, data_dir: DataDir, top_k: int = TOP_K
) -> DataFrame:
    """Encode uploaded rows as a sparse feature matrix, using preprocessing fitted on the encounters."""
    encounters = read_distinct_encounters(spark, data_dir)
    upload = read_table(spark, data_dir, "upload_rows")
    features = get_feature_set(encounters)
    preprocessor = preparation.learn_preparations(encounters, features, top_k=top_k)[
        NO_SEGMENTS
    ]
    return preprocessor.sparse_matrix(upload, "row_id", upload_values(upload, features))


def feature_associations(
    spark: SparkSession, data_dir: DataDir, top_k: int = TOP_K
) -> DataFrame:
    """Compute pairwise feature associations. Permutation importance understates correlated features."""
    encounters = read_distinct_encounters(spark, data_dir, many_passes=True)
    return compute_associations(encounters, get_feature_set(encounters), top_k)
