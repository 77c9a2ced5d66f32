"""Serialization and aggregation of NumPy arrays computed in Spark tasks."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

DOWNCAST_DTYPES = tuple(map(np.dtype, (np.uint8, np.float16, np.float32, np.float64)))

_CODEC = "zstd"
_MAX_FAN_IN = 16
_MAX_MERGED_ELEMENTS = 2**26
_PARTIAL_SCHEMA = "part int, kind string, numbers binary"

BatchAccumulator = Callable[[Iterator[pa.RecordBatch], np.ndarray], None]


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix. Null elements become NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Cast to the first dtype in ``DOWNCAST_DTYPES`` that preserves every value."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (values.astype(dtype) for dtype in DOWNCAST_DTYPES)
        return next(
            candidate
            for candidate in candidates
            if ((candidate == values) | (candidate != candidate)).all()
        )


def serialize_arrays(*arrays: np.ndarray) -> pa.Array:
    """Serialize arrays into a single-row binary column, which is much cheaper for Spark to move than separate rows."""
    return pa.array([pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)], pa.binary())


def deserialize_arrays(payload: pa.BinaryScalar) -> tuple[np.ndarray, ...]:
    """Deserialize arrays written with ``serialize_arrays`` by a task in the same job."""
    return pickle.loads(payload.as_buffer())


def compress(*arrays: np.ndarray) -> bytes:
    """Compress 1-D arrays into a single binary value.

    A *byte plane* holds the same byte position of every element. Planes have different distributions, so each is
    compressed separately.
    """

    def compress_planes(array: np.ndarray) -> list[bytes]:
        planes = (
            np.ascontiguousarray(array)
            .view(np.uint8)
            .reshape(-1, array.itemsize)
            .T.copy()
        )
        return [
            pa.compress(plane, _CODEC, asbytes=True) if np.count_nonzero(plane) else b""
            for plane in planes
        ]

    return pickle.dumps(
        [(array.dtype.str, len(array), compress_planes(array)) for array in arrays],
        pickle.HIGHEST_PROTOCOL,
    )


def decompress(payload: pa.BinaryScalar) -> list[np.ndarray]:
    """Restore, bit for bit, arrays written with ``compress`` by a task in the same job."""
    arrays = []
    for dtype, size, planes in pickle.loads(payload.as_buffer()):
        arrays.append(array := np.zeros(size, dtype))
        for byte_index, plane in enumerate(planes):
            if plane:
                array.view(np.uint8)[byte_index :: len(planes)] = np.frombuffer(
                    pa.decompress(plane, size, _CODEC), np.uint8
                )
    return arrays


def splitmix64_hash(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 output function."""
    keys = keys + 0x9E3779B97F4A7C15
    shifted = np.empty_like(keys)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys ^= np.right_shift(keys, shift, out=shifted)
        keys *= factor
    keys ^= np.right_shift(keys, 31, out=shifted)
    return keys


def _serialize_partial_sum(group_id: int, values: np.ndarray) -> pa.RecordBatch:
    """Serialize a partial sum as a row for the next tree level, downcasting counts to the smallest dtype that fits."""
    if values.dtype.kind != "f":
        values = values.astype(
            np.min_scalar_type(min(values.min(initial=0), -1 - values.max(initial=0)))
        )
    group_col = pa.array([group_id], pa.int32())
    return pa.record_batch(
        {"part": group_col, "kind": [values.dtype.str], "numbers": [values.tobytes()]}
    )


def _merge_partial_sums(partials: pa.Table, size: int, dtype: type) -> np.ndarray:
    total = np.zeros(size, dtype)
    for partial_dtype, payload in zip(
        partials["kind"].to_pylist(), partials["numbers"]
    ):
        total += np.frombuffer(payload.as_buffer(), partial_dtype)
    return total


def tree_aggregate_sum(
    df: DataFrame,
    num_tasks: int,
    accumulate: BatchAccumulator,
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum per-partition arrays using tree aggregation.

    Each of up to ``num_tasks`` partitions calls ``accumulate`` to add its batches into a zeroed array of ``shape``.
    ``dtype`` is float, or int for row counts, which use 32 bits within a task and 64 bits when merged. The tree
    limits each process to at most 16 arrays at a time, or fewer if they are large.
    """
    size = math.prod(shape)
    fan_in = max(2, min(_MAX_FAN_IN, _MAX_MERGED_ELEMENTS // max(size, 1)))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int32 if dtype is int else dtype)
        accumulate((batch for batch in batches if batch.num_rows), total)
        yield _serialize_partial_sum(TaskContext.get().partitionId() // fan_in, total)

    def merge_group(partials: pa.Table) -> pa.Table:
        return pa.table(
            _serialize_partial_sum(
                partials["part"][0].as_py() // fan_in,
                _merge_partial_sums(partials, size, dtype),
            )
        )

    partials_df = df.coalesce(num_tasks).mapInArrow(
        aggregate_partition, _PARTIAL_SCHEMA
    )
    while num_tasks > fan_in:
        num_tasks = math.ceil(num_tasks / fan_in)
        partials_df = (
            partials_df.repartition(num_tasks, "part")
            .groupBy("part")
            .applyInArrow(merge_group, _PARTIAL_SCHEMA)
        )
    return _merge_partial_sums(partials_df.toArrow(), size, dtype).reshape(shape)
