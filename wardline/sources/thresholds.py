"""Save and load decision thresholds, keyed by model name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wardline.operators.decisions import MODEL_THRESHOLDS
from wardline.sources.store import Store, Version


def save_thresholds(version: Version, thresholds: Mapping[str, float]) -> None:
    """Write the thresholds to ``version`` without rounding."""
    version.write_json(
        "decisions",
        [
            {"model_name": name, "threshold": value}
            for name, value in thresholds.items()
        ],
    )


def load_thresholds(spark: SparkSession, directory: str) -> dict[str, float]:
    """Load the latest saved thresholds, or the model bundle's threshold. Raises ``FileNotFoundError`` if neither exists."""
    latest_version = Store(spark, directory).latest()
    decisions = (
        latest_version.json("decisions")
        if latest_version.has("decisions.json")
        else [latest_version.json("decision")]
    )
    return {
        decision["model_name"]: float(decision["threshold"]) for decision in decisions
    }


def get_effective_thresholds(
    spark: SparkSession, directory: str | None
) -> dict[str, float]:
    """Return the default thresholds, overridden by those saved in ``directory`` if provided."""
    return MODEL_THRESHOLDS | (load_thresholds(spark, directory) if directory else {})
