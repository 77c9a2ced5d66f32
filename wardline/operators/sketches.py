"""Single-pass approximate aggregations over cleaned encounters. Only fixed-size sketches are shuffled, not raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.functions.cleaning import to_category
from wardline.functions.sql import literal, literals, to_named_columns, quote

# Retaining 2**14 hashes gives exact counts up to 16,384 patients and a standard error of 0.8% above that.
_PATIENT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 5_000


def estimate_patient_counts(encounters: DataFrame) -> DataFrame:
    """Estimate distinct patients per primary diagnosis (scope 'diagnosis') and over the whole table (scope 'all').

    A theta sketch retains the smallest hashes of a set, so row order and duplicates do not affect the estimate.
    """
    sketches = encounters.groupBy(*to_named_columns(diag_code="diag_1")).agg(
        *to_named_columns(
            n="count(*)",
            sketch=f"theta_sketch_agg(patient_nbr, {_PATIENT_SKETCH_BITS})",
        )
    )
    per_code = sketches.selectExpr(
        "'diagnosis' AS scope",
        "diag_code",
        "n AS n_encounters",
        "theta_sketch_estimate(sketch) AS n_patients",
    )
    overall = sketches.selectExpr(
        "'all'",
        "string(NULL)",
        "coalesce(sum(n), 0)",
        f"theta_sketch_estimate(theta_union_agg(sketch, {_PATIENT_SKETCH_BITS}))",
    )
    return per_code.union(overall)


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per column. Each is an observed value with a rank error of at most 0.02% of non-null rows."""
    probabilities = literals(percentile / 100 for percentile in percentiles)
    agg_exprs = ", ".join(
        f"struct({literal(name)} AS feature, count({quote(name)}) AS n, "
        f"approx_percentile({quote(name)}, array({probabilities}), {_QUANTILE_ACCURACY}) AS estimates)"
        for name in columns
    )
    per_column = df.selectExpr(f"array({agg_exprs}) AS results").selectExpr(
        "inline(results)"
    )
    exploded = per_column.selectExpr(
        "*", f"posexplode(array({literals(percentiles)})) AS (place, percentile)"
    )
    return exploded.selectExpr(
        "feature", "percentile", "n", "estimates[place] AS value"
    )


def estimate_frequent_categories(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return every category with a relative frequency of at least ``min_support``, and none below half of that.

    The count error is below 1/8 of ``min_support`` times the row count, so filtering at 3/4 meets both guarantees.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(30 / min_support)
    agg_exprs = ", ".join(
        f"struct({literal(name)} AS feature, approx_top_k({to_category(quote(name))}, {top_k}, {max_tracked}) AS items)"
        for name in columns
    )
    per_column = df.selectExpr(
        "count(*) AS n", f"array({agg_exprs}) AS results"
    ).selectExpr("n", "inline(results)")
    items = per_column.selectExpr(
        "n", "feature", "inline(items) AS (category, n_estimate)"
    )
    return items.filter(f"n_estimate >= {literal(0.75 * min_support)} * n").drop("n")
