"""Training dataset construction."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wardline.execution import cached, run_concurrently
from wardline.functions.cleaning import TARGETS
from wardline.functions.sql import quote
from wardline.ml.encoding import ENCODED_COLUMN, FeatureEncoder
from wardline.ml.preparation import (
    TOP_K,
    InputLayout,
    FittedPreprocessor,
    learn_preparations,
)
from wardline.ml.splits import NO_SEGMENTS, Split, in_segments
from wardline.operators.encounters import require_columns
from wardline.schema import REQUIRED_ENCOUNTER_COLUMNS, FeatureSet

TARGET = "readmission_30d"

# Ids have no clinical meaning, and the readmission status and its derived targets would cause target leakage.
NON_FEATURE_COLUMNS = (*REQUIRED_ENCOUNTER_COLUMNS, *TARGETS)

# Training makes many passes over the data: smaller tasks are mostly overhead, and larger ones cause memory pressure.
_MIN_TASK_ROWS = 5_000
_MAX_TASK_ROWS = 200_000


def get_feature_set(encounters: DataFrame, target: str = TARGET) -> FeatureSet:
    """Return all columns that can be used as features to predict ``target``."""
    return FeatureSet.from_schema(
        encounters.schema, exclude={*NON_FEATURE_COLUMNS, target}
    )


def build_labelled_rows(encounters: DataFrame, target: str = TARGET) -> DataFrame:
    """Select ``encounter_id``, the features and ``label`` from cleaned encounters; raise if the target is unavailable.

    The label is null where the target is neither 0 nor 1, and training rejects such rows.
    """
    require_columns(
        encounters, ["encounter_id", "readmitted" if target in TARGETS else target]
    )
    feature_names = get_feature_set(encounters, target).names
    label_expr = f"try_cast({quote(target)} AS int)"
    return encounters.selectExpr(
        "encounter_id",
        *map(quote, feature_names),
        f"IF({label_expr} IN (0, 1), {label_expr}, NULL) AS label",
    )


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Return the distinct encounter count and balanced class weight for each label."""
    labels_df = df.select("encounter_id", "label").distinct()
    counts_df = labels_df.selectExpr(
        "array(count_if(label = 0), count_if(label = 1)) AS sizes"
    )
    observed_labels_df = counts_df.selectExpr(
        "sizes", "posexplode(sizes) AS (label, n)"
    ).filter("n > 0")
    return observed_labels_df.selectExpr(
        "label",
        "n",
        "(sizes[0] + sizes[1]) / (size(array_remove(sizes, 0L)) * n) AS weight",
    )


@dataclass(frozen=True)
class TrainingData:
    """Encoded encounters with ``label`` and ``segment`` columns, shared by all models in a run.

    ``sizes`` holds the row count per (segment, label). ``preparations`` maps each held-out range of segments to the
    preprocessor fitted on the remaining rows.
    """

    rows: DataFrame
    tasks: int
    encoding: FeatureEncoder
    sizes: dict[tuple[int, int], int]
    preparations: dict[range, FittedPreprocessor]

    @property
    def features(self) -> FeatureSet:
        return self.encoding.features

    @property
    def positive_rate(self) -> float:
        return (
            sum(n for (_, label), n in self.sizes.items() if label == 1) / self.count()
        )

    def count(self, segments: range | None = None) -> int:
        """Return the number of encounters in ``segments``, or in all segments by default."""
        return sum(
            n
            for (segment, _), n in self.sizes.items()
            if segments is None or segment in segments
        )

    def inside(self, segments: range) -> DataFrame:
        return self.rows.filter(in_segments(segments))

    def outside(self, segments: range) -> DataFrame:
        return self.rows.filter(f"NOT {in_segments(segments)}")

    def layout(self, held_out: range) -> InputLayout:
        """Return the layout that maps encoded rows to inputs for the model trained without ``held_out``."""
        return self.preparations[held_out].layout(self.encoding)

    def balanced_weights(self, held_out: range) -> np.ndarray:
        """Return balanced class weights for labels 0 and 1, excluding the held-out rows."""
        label_counts: Counter[int] = Counter()
        for (segment, label), n in self.sizes.items():
            if segment not in held_out:
                label_counts[label] += n
        if label_counts.keys() != {0, 1}:
            raise ValueError(
                f"Training needs exactly the labels 0 and 1, but found {list(label_counts)}"
            )
        return label_counts.total() / (2 * np.array([label_counts[0], label_counts[1]]))


@contextmanager
def training_data(
    encounters: DataFrame,
    split: Split | None = None,
    held_out: Sequence[range] = (NO_SEGMENTS,),
    target: str = TARGET,
    top_k: int = TOP_K,
    keep: Sequence[str] = (),
) -> Iterator[TrainingData]:
    """Split, encode and cache deduplicated, cleaned encounters for the duration of the ``with`` block.

    ``held_out`` lists the segment ranges of ``split`` that models will hold out from training. Columns in ``keep``
    are passed through alongside the encoded features.
    """
    features = get_feature_set(encounters, target)
    labelled_df = build_labelled_rows(encounters, target)
    labelled_df = labelled_df.selectExpr(
        "*", f"{split.segment_rule(labelled_df) if split else 0} AS segment"
    )
    count_rows = labelled_df.groupBy("segment", "label").count().collect
    fit_preprocessors = partial(
        learn_preparations, labelled_df, features, held_out, top_k
    )
    counts, preprocessors = run_concurrently(
        labelled_df.sparkSession, [count_rows, fit_preprocessors]
    )
    row_counts = {(segment, label): n for segment, label, n in counts}
    encoder = FeatureEncoder.covering(
        features, *(preprocessor.levels for preprocessor in preprocessors.values())
    )
    encoded_df = encoder.apply(labelled_df).select(
        "encounter_id", "label", "segment", ENCODED_COLUMN, *keep
    )
    num_rows = sum(row_counts.values())
    num_cores = labelled_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(num_cores, num_rows // _MIN_TASK_ROWS),
        math.ceil(num_rows / _MAX_TASK_ROWS),
    )
    with cached(encoded_df.repartition(num_tasks, "encounter_id")) as cached_df:
        # Materialise the cache now, so models trained concurrently don't each re-encode the table.
        cached_df.count()
        yield TrainingData(cached_df, num_tasks, encoder, row_counts, preprocessors)
