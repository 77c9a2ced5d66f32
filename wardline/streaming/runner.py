"""Read a table as a file stream and commit each micro-batch exactly once.

Micro-batch N is committed as version N of the output store, covering all of the job's tables. If a job stops before
the commit, Spark replays the batch and the partial output is never visible to readers. If it stops after the commit,
the replay finds version N and skips the write.

These jobs don't use watermarks, because duplicates and corrections must be handled however late they arrive.
Streaming state would therefore grow without bound, and would send all rows of a hot key to one task. Instead,
previously processed records are looked up in the stored tables, as in a MERGE: each batch reads the pages containing
its keys and writes only its changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline.schema import TABLE_SCHEMAS
from wardline.sources import files
from wardline.sources.store import Store, Version
from wardline.sources.tables import DataDir, get_table_path

MAX_BATCH_BYTES_KEY = "spark.wardline.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 64 * 2**30

BatchWriter = Callable[[Store, Version, DataFrame], None]


def read_stream(
    spark: SparkSession, data_dir: DataDir, table_name: str, schema: str | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, processing any backlog in size-limited micro-batches."""
    path = get_table_path(spark, data_dir, table_name)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so pass a single file as a glob.
        path = path.removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(MAX_BATCH_BYTES_KEY, str(DEFAULT_MAX_BATCH_BYTES)),
    )
    return reader.schema(schema or TABLE_SCHEMAS[table_name]).parquet(path)


def run_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    output_dir: str | None,
    follow: bool = False,
) -> Store:
    """Run ``write_batch`` on each micro-batch of available input, or until stopped if ``follow`` is set.

    The checkpoint is stored in the output directory, so a later call resumes where this one ended.
    """
    store = Store(stream.sparkSession, output_dir)
    checkpoint_dir = files.join(store.path, "_progress")
    if store.versions and not files.exists(store.spark, checkpoint_dir):
        raise ValueError(
            f"{store.path} holds results, but no record of which input they came from"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == store.next_number:
            with store.commit(incremental=True) as version:
                write_batch(store, version, batch)
        elif batch_id == store.next_number - 1:
            # A replayed batch must still be computed, or a stateful stream would lose that batch's state.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"Batch {batch_id} doesn't follow the versions in {store.path}"
            )

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store
