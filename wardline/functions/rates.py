"""SQL expressions for percentages, ratios and binary classification."""

from __future__ import annotations

from wardline.functions.sql import literal

# The Medium risk band extends this far above the decision threshold, capped at the ceiling.
MEDIUM_RISK_WIDTH = 0.15
MEDIUM_RISK_CEILING = 0.95


def percent(count: str, total: str) -> str:
    """Return ``100 * count / total``, rounded half up to two decimals, or null if ``total`` is 0.

    Both inputs are counts. Rounding uses integer arithmetic so floating-point error cannot affect exact ties.
    """
    return f"(20000L * ({count}) + ({total})) div nullif(2L * ({total}), 0) / 100D"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def classification_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
    """Compute precision, recall and F1 from confusion matrix counts. Undefined metrics are 0."""
    return {
        "precision": divide_or_zero(tp, f"{tp} + {fp}"),
        "recall": divide_or_zero(tp, f"{tp} + {fn}"),
        "f1": divide_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def sigmoid(logit: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({logit}))))"


def predict_label(probability: str, threshold: str) -> str:
    """Return 1 at or above the threshold and 0 below it, or null if the probability is null."""
    return f"int({probability} >= {threshold})"


def risk_level(probability: str, threshold: str) -> str:
    """Return 'Low' below the threshold, 'Medium' in a band above it, else 'High'. A null probability yields null."""
    high_threshold = f"least({literal(MEDIUM_RISK_CEILING)}, {threshold} + {literal(MEDIUM_RISK_WIDTH)})"
    return (
        f"CASE WHEN {probability} < {threshold} THEN 'Low' WHEN {probability} < {high_threshold} THEN 'Medium' "
        f"WHEN {probability} IS NOT NULL THEN 'High' END"
    )


def log_odds(probability: str) -> str:
    """Convert a probability to log-odds, bounded to about +-32 so the result is finite for 0 and 1."""
    return f"ln(({probability} + 1e-14D) / (1D - {probability} + 1e-14D))"
