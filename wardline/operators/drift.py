"""Feature drift between training and recent data, measured by the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wardline.execution import cached, checkpoint, run_concurrently
from wardline.functions.sql import literal, to_named_columns, quote
from wardline.operators.statistics import (
    get_top_values,
    compute_quantile_cuts,
    value_counts,
)
from wardline.schema import FeatureSet

NUMERIC_BINS = 10
CATEGORICAL_BINS = 30
# Lower bound on bin proportions, so that an empty bin does not make the PSI infinite.
MIN_SHARE = 0.0001


def _value_counts(
    rows: DataFrame, features: FeatureSet, by: Sequence[str] = ()
) -> list[DataFrame]:
    """Return checkpointed value counts for the numeric and categorical features, in that order."""
    names_by_type = {"double": features.numbers, "string": features.texts}
    expr_maps = (
        {name: f"{dtype}({quote(name)})" for name in names}
        for dtype, names in names_by_type.items()
    )
    return run_concurrently(
        rows.sparkSession,
        (partial(checkpoint, value_counts(rows, exprs, by)) for exprs in expr_maps),
    )


def _build_histograms(
    counts: list[DataFrame],
    cuts_df: DataFrame,
    categories_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each feature's row count ``n``, non-null count ``present``, and map of non-null counts by bin."""
    numeric_df, categorical_df = counts
    numeric_bins_df = numeric_df.join(broadcast(cuts_df), "feature", "left").withColumn(
        "bin", expr("array_size(filter(cuts, cut -> cut < value))")
    )
    categorical_bins_df = categorical_df.join(
        broadcast(categories_df), ["feature", "value"], "left"
    )
    columns = (*by, "feature", "IF(value IS NULL, NULL, nvl(bin, 0)) AS bin", "n")
    bins_df = numeric_bins_df.selectExpr(*columns).union(
        categorical_bins_df.selectExpr(*columns)
    )
    bin_counts_df = bins_df.groupBy(*by, "feature", "bin").agg(
        *to_named_columns(n="sum(n)")
    )
    bin_map_expr = "map_from_entries(sort_array(collect_list(IF(bin IS NULL, NULL, struct(bin, n)))))"
    return bin_counts_df.groupBy(*by, "feature").agg(
        *to_named_columns(
            n="sum(n)", present="sum(IF(bin IS NULL, 0, n))", bins=bin_map_expr
        )
    )


def compute_psi(
    train_df: DataFrame, recent_df: DataFrame, features: FeatureSet, period_col: str
) -> DataFrame:
    """Compute the recent row count ``n``, training and recent missing rates, and ``psi`` per period and feature.

    Numeric features are binned by exact training deciles. Categorical features get one bin per top training category
    and one for all others. The PSI is null if either dataset has no non-null values.
    """
    with cached(recent_df):
        tasks = [
            partial(_value_counts, train_df, features),
            partial(_value_counts, recent_df, features, [period_col]),
        ]
        train_counts, recent_counts = run_concurrently(train_df.sparkSession, tasks)
    cuts_df = checkpoint(compute_quantile_cuts(train_counts[0], NUMERIC_BINS))
    top_values_df = get_top_values(
        train_counts[1].filter("value IS NOT NULL"), CATEGORICAL_BINS
    )
    categories_df = checkpoint(
        top_values_df.selectExpr("feature", "value", "rank AS bin")
    )

    expected_df = _build_histograms(train_counts, cuts_df, categories_df).selectExpr(
        "feature", "struct(n, present, bins) AS train"
    )
    joined_df = _build_histograms(
        recent_counts, cuts_df, categories_df, [period_col]
    ).join(broadcast(expected_df), "feature", "left")
    p, q = (
        f"greatest({proportion}, {literal(MIN_SHARE)})"
        for proportion in ("old / train.present", "new / present")
    )
    terms = f"map_values(map_zip_with(train.bins, bins, (bin, old, new) -> ({q} - {p}) * ln({q} / {p})))"
    metric_cols = to_named_columns(
        train_missing="(train.n - train.present) / train.n",
        recent_missing="(n - present) / n",
        psi=f"IF(train.present > 0 AND present > 0, aggregate({terms}, 0D, (total, term) -> total + term), NULL)",
    )
    return joined_df.select(period_col, "feature", "n", *metric_cols)
