"""Atomic publishing of job outputs, so an interrupted job never exposes partial results.

A job writes all its outputs to a new *version* directory and commits it by creating one empty marker file. Readers
see only committed versions. Nothing is renamed, overwritten or deleted, so this is as safe on an object store as on
HDFS, and a job can read the same table it replaces. An output directory supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardline.execution import new_temp_path, run_concurrently
from wardline.sources import files
from wardline.sources.csv import read_csv, write_csv

# Every 16th version compacts the previous 15 change sets, every 256th the previous 255, and so on. Read and write
# amplification therefore both grow only logarithmically with the number of versions.
COMPACT_EVERY = 16

_COMMIT_MARKER = ".committed"


@dataclass(frozen=True)
class Version:
    """The outputs of one run: Parquet tables, CSV reports and JSON documents."""

    spark: SparkSession
    path: str

    @property
    def number(self) -> int:
        return int(self.path.rpartition("/")[2].partition("-")[0])

    @property
    def is_full(self) -> bool:
        """Whether this version is a full snapshot rather than a change set."""
        return self.path.endswith("-full")

    @property
    def builds_on(self) -> int:
        """The number of the most recent prior version that isn't compacted into this one."""
        span = 1
        while self.number and self.number % (span * COMPACT_EVERY) == 0:
            span *= COMPACT_EVERY
        return self.number - span

    def locate(self, name: str) -> str:
        return files.join(self.path, name)

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.locate(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        path = self.locate(f"{name}.parquet")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames backed by the written files."""
        write_tasks = (
            partial(self.write_table, name, df) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.locate(f"{name}.parquet"))

    def write_report(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        folder_per: Sequence[str] = (),
    ) -> None:
        """Write a human-readable report of bounded size as one sorted CSV file, or one per ``folder_per`` partition."""
        repartitioned_df = (
            df.repartition(*folder_per) if folder_per else df.repartition(1)
        )
        sorted_df = repartitioned_df.sortWithinPartitions(
            *folder_per, *map(expr, order or df.columns)
        )
        write_csv(sorted_df, self.locate(name), folder_per)

    def report(self, name: str) -> DataFrame | None:
        """Read a CSV report with all columns as strings, or return None if this version has no such report."""
        return (
            read_csv(self.spark, self.locate(name), multiline=True)
            if self.has(name)
            else None
        )

    def write_json(self, name: str, content: Any) -> None:
        files.create_text(
            self.spark, self.locate(f"{name}.json"), json.dumps(content, indent=2)
        )

    def json(self, name: str) -> Any:
        return json.loads(files.read_text(self.spark, self.locate(f"{name}.json")))


class Store:
    """An output directory and its committed versions. Defaults to a new temporary directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else new_temp_path(spark)
        markers = files.list_names(spark, self.path, f"*{_COMMIT_MARKER}")
        self.versions = [
            Version(spark, files.join(self.path, name.removesuffix(_COMMIT_MARKER)))
            for name in markers
        ]

    @property
    def next_number(self) -> int:
        return self.versions[-1].number + 1 if self.versions else 0

    def latest(self) -> Version:
        """Return the latest committed version. Raises ``FileNotFoundError`` if there is none."""
        if not self.versions:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return self.versions[-1]

    def live(self) -> list[Version]:
        """Return the latest full snapshot, followed by its change sets not yet compacted into a later version."""
        live_versions: list[Version] = []
        for version in self.versions:
            retained_versions = [
                prior
                for prior in live_versions
                if prior.is_full or prior.number <= version.builds_on
            ]
            live_versions = (
                [version] if version.is_full else [*retained_versions, version]
            )
        return live_versions

    def merged_into(self, version: Version) -> list[Version]:
        """Return the committed change sets that must be compacted into the new ``version``."""
        return [prior for prior in self.live()[1:] if prior.number > version.builds_on]

    @contextmanager
    def commit(self, incremental: bool = False) -> Iterator[Version]:
        """Yield a new version to write into, and commit it if the block succeeds."""
        number = f"{self.next_number:09d}"
        version_type = "changes" if incremental and self.versions else "full"
        version = Version(
            self.spark,
            files.join(self.path, f"{number}-{uuid.uuid4().hex[:8]}-{version_type}"),
        )
        yield version
        if files.list_names(self.spark, self.path, f"{number}-*{_COMMIT_MARKER}"):
            raise RuntimeError(
                f"Another job has published to {self.path} in the meantime"
            )
        files.create_text(self.spark, version.path + _COMMIT_MARKER, "")
        self.versions.append(version)
