"""Spark execution helpers for shared temporary storage, result reuse and size-checked broadcasts."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from wardline.functions.sql import collection_literal, quote
from wardline.schema import column_names

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_PARALLEL_ACTIONS = 8

# Spark doesn't split files below 4 MB. Below the repartition threshold, a single task is faster than a shuffle.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_REPARTITION_BYTES = 2**18
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="wardline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/wardline-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet so later reads benefit from column pruning."""
    path = new_temp_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection.

    Use this for a series of large shuffles with materialized results, so only one shuffle is on disk at a time.
    Blocks may overlap across threads; the setting stays enabled until the last one exits.
    """
    with _cleanup_lock:
        owns_setting = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
        )
        if owns_setting:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the source files or caches without running a job. Unknown sizes yield a very large value."""
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing if the input files are too small to give every core a task."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if _MIN_REPARTITION_BYTES
        < estimate_input_bytes(rows)
        < cores * _MIN_SPLIT_BYTES
        else rows
    )


def get_num_groups(count: int, group_size: int) -> int:
    """Return the number of groups needed for ``count`` items, with a minimum of one."""
    return max(1, math.ceil(count / group_size))


def apply_to_groups(
    rows: DataFrame,
    key_expr: str,
    groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group rows by the integer ``key_expr`` modulo ``groups`` and apply ``func`` to each group in its own task.

    The partition count is fixed because AQE would coalesce groups that are small in bytes but expensive to process.
    """
    partitioned_df = rows.withColumn(
        "_group", expr(f"int(pmod({key_expr}, {groups}))")
    ).repartitionById(groups, "_group")
    return partitioned_df.groupBy("_group").applyInArrow(
        lambda group: func(group), schema
    )


def repartition_for_reuse(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so all branches of a query reuse one shuffle and the input is computed once.

    Catalyst would otherwise push each branch's filters and projections below the shuffle, preventing exchange reuse.
    A nondeterministic filter that references every column blocks both predicate pushdown and column pruning.
    """
    all_columns = ", ".join(map(quote, rows.columns))
    return rows.repartition(*keys).filter(
        f"spark_partition_id() >= 0 OR hash({all_columns}) = 0"
    )


def fits_broadcast(count: int, row_bytes: int) -> bool:
    """Return whether ``count`` rows, each about ``row_bytes`` in a hash table, fit within the broadcast limit."""
    return count * row_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, row_bytes: int, count: int | None = None
) -> DataFrame:
    """Add a broadcast hint if the materialized rows fit at about ``row_bytes`` each; otherwise use a shuffle join."""
    return (
        broadcast(rows)
        if fits_broadcast(rows.count() if count is None else count, row_bytes)
        else rows
    )


def with_columns_no_pushdown(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns while preventing Catalyst from inlining their expressions into downstream filters.

    Filters are pushed through projections by substitution, but stop at the output of a generator.
    """
    fields = ", ".join(
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model coefficients, without a Python worker."""
    records = [dict(zip(column_names(schema), row)) for row in rows]
    df = spark.sql(
        f"SELECT inline({collection_literal(records, f'array<struct<{schema}>>')})"
    )
    return df if rows else df.limit(0)
