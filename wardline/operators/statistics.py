"""Exact statistics for multiple columns, computed from their value counts.

A single scan unpivots any number of columns into (feature, value, n) rows. Partial aggregation reduces the data before
the shuffle, and medians, moments and most frequent values are all derived from the counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardline.execution import checkpoint
from wardline.functions.sql import literal, literals, to_named_columns
from wardline.operators.ordered import SlicedWindow, group_total, sum_before


def value_counts(
    df: DataFrame, feature_exprs: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each ``value`` per ``feature``, including nulls. All ``feature_exprs`` must have the same data type."""
    unpivoted = df.selectExpr(
        *group_cols,
        f"posexplode(array({', '.join(feature_exprs.values())})) AS (place, value)",
    )
    counts = unpivoted.groupBy(*group_cols, "place", "value").count()
    return counts.selectExpr(
        *group_cols,
        f"array({literals(feature_exprs)})[place] AS feature",
        "value",
        "count AS n",
    )


def get_top_values(
    counts: DataFrame, top_k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each feature's ``top_k`` most frequent values with their ``rank``; ties go to the smaller value.

    Spark applies the limit in each task before the shuffle, so no single partition receives all of a feature's values.
    """
    window = (
        f"PARTITION BY {', '.join([*group_cols, 'feature'])} ORDER BY n DESC, value"
    )
    return counts.selectExpr("*", f"row_number() OVER ({window}) AS rank").filter(
        f"rank <= {literal(top_k)}"
    )


def _value_at(position: str) -> str:
    """Build a SQL aggregate for the value at a zero-based position in a feature's sorted non-null rows."""
    return f"max(IF({position} BETWEEN below AND below + present - 1, value, NULL))"


def compute_quantile_cuts(counts: DataFrame, bins: int) -> DataFrame:
    """Compute the exact ``cuts`` between equal-frequency bins per feature, ignoring nulls and all-null features."""
    non_null = counts.filter("value IS NOT NULL").withColumnRenamed("n", "present")
    window = SlicedWindow.fitted_to(non_null, ["feature"], ["value"])
    cumulative = window.apply(
        non_null, below=sum_before("present"), size=group_total("present")
    )
    cuts = ", ".join(
        _value_at(f"{cut} * (size - 1) div {bins}") for cut in range(1, bins)
    )
    return cumulative.groupBy("feature").agg(*to_named_columns(cuts=f"array({cuts})"))


def compute_numeric_stats(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's ``n_missing``, exact ``median``, and median-imputed ``mean`` and population ``std``."""
    keys = [*group_cols, "feature"]
    counts = checkpoint(counts.selectExpr("*", "IF(value IS NULL, 0, n) AS present"))
    cumulative = SlicedWindow.fitted_to(counts, keys, ["value"]).apply(
        counts,
        below=sum_before("present"),
        size=group_total("present"),
        total=group_total("value * n"),
    )
    observed_stats = cumulative.groupBy(*keys).agg(
        *to_named_columns(
            n_rows="sum(n)",
            n_missing="sum(n - present)",
            median=f"({_value_at('(size - 1) div 2')} + {_value_at('size div 2')}) / 2",
            varies="min(value) < max(value)",
            given_mean="max(try_divide(total, size))",
            given_squares="sum(n * pow(value - try_divide(total, size), 2))",
        )
    )
    # The imputed column is a mixture of observed values and the median. Special-case constant columns to keep them exact.
    null_rate = "(n_missing / n_rows)"
    variance = f"given_squares / n_rows + pow(median - given_mean, 2) * {null_rate} * (1 - {null_rate})"
    moments = to_named_columns(
        mean=f"IF(varies, given_mean + (median - given_mean) * {null_rate}, median)",
        std=f"CASE varies WHEN true THEN sqrt({variance}) WHEN false THEN 0D END",
    )
    return observed_stats.select(*keys, "n_missing", "median", *moments)
