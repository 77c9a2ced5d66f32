"""Isotonic calibration: fit a non-decreasing mapping from model scores to observed positive rates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.execution import checkpoint, staged
from wardline.operators.ordered import SLICE_COLUMN, SlicedWindow, max_before
from wardline.operators.ranking import MODEL_KEYS, count_by_score


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted blocks until rates strictly increase within each ``part``. Blocks are keyed by minimum score.

    Only pooled blocks are carried between batches. Their rates are distinct fractions, so n rows produce at most
    about n^(2/3) blocks.
    """
    pooled = []
    for batch in batches:
        blocks = pa.concat_batches([*pooled, batch])
        part_ids, n, positives = (
            blocks[name].to_numpy() for name in ("part", "n", "positives")
        )
        indices = np.arange(len(blocks))
        while not (
            is_start := (np.diff(positives / n, prepend=-1) > 0)
            | (np.diff(part_ids[indices], prepend=0) != 0)
        ).all():
            starts = np.flatnonzero(is_start)
            indices = indices[starts]
            n = np.add.reduceat(n, starts)
            positives = np.add.reduceat(positives, starts)
        pooled = [
            pa.record_batch(
                [*blocks.take(indices).columns[:-2], n, positives], schema=blocks.schema
            )
        ]
    yield from pooled


def _pool_blocks(blocks_df: DataFrame, *keys: str) -> DataFrame:
    keyed_df = blocks_df.selectExpr(
        f"xxhash64({', '.join(keys)}) AS part",
        "model_name",
        "y_proba",
        "n",
        "positives",
    )
    sorted_df = keyed_df.repartition("part").sortWithinPartitions("part", "y_proba")
    return sorted_df.mapInArrow(_pool_adjacent_violators, keyed_df.schema)


def isotonic_calibration(scores_df: DataFrame) -> DataFrame:
    """Return the row count ``n`` and ``calibrated`` probability for each model and distinct score.

    The result does not depend on the order in which blocks are pooled. Each slice of the score range is therefore
    pooled independently, and the few remaining blocks are then pooled per model.
    """
    counts_df = staged(count_by_score(scores_df))
    window = SlicedWindow.fitted_to(counts_df, MODEL_KEYS, ["y_proba"])
    blocks_df = (
        _pool_blocks(window.with_slice(counts_df), "model_name", SLICE_COLUMN)
        if window.cuts
        else counts_df
    )
    rates_df = checkpoint(
        _pool_blocks(blocks_df, "model_name").selectExpr(
            "model_name", "y_proba", "positives / n AS rate"
        )
    )
    filled_df = window.apply(
        counts_df.join(rates_df, ["model_name", "y_proba"], "left"),
        rate_below=max_before("rate"),
    )
    return filled_df.selectExpr(
        "model_name", "y_proba", "n", "coalesce(rate, rate_below) AS calibrated"
    )
