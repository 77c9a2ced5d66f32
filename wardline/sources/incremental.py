"""Incrementally updated tables, where the cost of an update scales with batch size rather than table size.

Each version's data is globally sorted by its lookup id. Lookups push narrow id range predicates down to the scan, so
only the Parquet pages that contain those ids are read.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wardline.execution import (
    broadcast_if_small,
    checkpoint,
    fits_broadcast,
    create_literal_df,
)
from wardline.functions.sql import any_of, literal, to_named_columns
from wardline.operators.keyed import join_null_safe
from wardline.schema import column_names
from wardline.sources.store import Store, Version

MAX_LOOKUP_RANGES = 256

_VERSION_COLUMNS_DDL = ", _version bigint, _removed boolean"


def _compute_covering_ranges(ids: np.ndarray) -> list[tuple[int, int]]:
    """Return inclusive ranges that cover the distinct ``ids``, split at the widest gaps between them."""
    ids = np.sort(ids)
    gaps = np.diff(ids.view(np.uint64))
    widest_indices = np.argsort(gaps)[::-1][: MAX_LOOKUP_RANGES - 1]
    return [
        (run[0], run[-1])
        for run in np.split(ids, np.sort(widest_indices[gaps[widest_indices] > 1]) + 1)
        if len(run)
    ]


def _build_id_filter(
    lookup_keys: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps stored rows whose id ``column`` matches a value in ``lookup_keys``.

    If there are too many ids to broadcast, the filter scans their full range and uses a shuffle join.
    """
    ids = checkpoint(lookup_keys.select(column).dropna().distinct())
    count, low, high = ids.selectExpr(
        "count(*)", f"min({column})", f"max({column})"
    ).first()
    ranges = (
        _compute_covering_ranges(ids.toArrow()[column].to_numpy())
        if fits_broadcast(count, 64)
        else [(low, high)]
    )
    in_range = any_of(
        f"{column} >= {literal(low)} AND {column} <= {literal(high)}"
        for low, high in ranges
    )
    ids = broadcast_if_small(ids, row_bytes=64, count=count)
    return lambda df: join_null_safe(df.filter(in_range), ids, [column], "left_semi")


@dataclass(frozen=True)
class VersionedTable(ABC):
    """A table whose data spans multiple versions of a store."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    @abstractmethod
    def read(self, store: Store) -> DataFrame:
        """Return the committed rows, or an empty DataFrame before the first commit."""

    def _scan(
        self,
        spark: SparkSession,
        versions: Sequence[Version],
        extra_columns_ddl: str = "",
    ) -> DataFrame:
        schema = self.schema + extra_columns_ddl
        paths = [version.locate(f"{self.name}.parquet") for version in versions]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(spark, [], schema)
        )

    def _write(self, version: Version, df: DataFrame) -> DataFrame:
        """Write this version's data and the layout metadata that ``read_published`` needs to reconstruct the table."""
        version.write_json(f"{self.name}.layout", asdict(self))
        return version.write_table(self.name, df)


@dataclass(frozen=True)
class AppendTable(VersionedTable):
    """An append-only table."""

    def read(self, store: Store) -> DataFrame:
        return self._scan(
            store.spark,
            [
                version
                for version in store.versions
                if version.has(f"{self.name}.parquet")
            ],
        )

    def append(self, version: Version, df: DataFrame) -> DataFrame:
        """Append ``df`` and return a DataFrame backed by the written files."""
        return self._write(version, df.selectExpr(*self.columns))


@dataclass(frozen=True)
class ProcessedKeyIndex(VersionedTable):
    """An index of the keys a job has processed, looked up by the first column. Every version must call ``add``."""

    def read(self, store: Store) -> DataFrame:
        return self._scan(store.spark, store.live())

    def unseen(self, store: Store, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key hasn't been processed yet."""
        if not store.versions:
            return df
        return df.join(
            self.read(store).transform(_build_id_filter(df, self.columns[0])),
            self.columns,
            "left_anti",
        )

    def add(self, store: Store, version: Version, df: DataFrame) -> None:
        """Mark the keys in ``df`` as processed. They must be distinct and not already in the index."""
        keys = self._scan(store.spark, store.merged_into(version)).union(
            df.select(*self.columns)
        )
        version.write_table(self.name, keys.sort(*self.columns))


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A merge-on-read table where each version replaces all rows for a set of keys. Keys need not be unique."""

    key: Sequence[str]

    def read(self, store: Store) -> DataFrame:
        return self._current(store, lambda df: df)

    def lookup(self, store: Store, lookup_keys: DataFrame) -> DataFrame:
        """Return the committed rows whose first key column, an id, matches a value in ``lookup_keys``."""
        return (
            self._current(store, _build_id_filter(lookup_keys, self.key[0]))
            if store.versions
            else self.read(store)
        )

    def _current(
        self, store: Store, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply the change sets to the latest full snapshot, only for the keys selected by ``key_filter``."""
        versions = store.live()
        snapshot = key_filter(self._scan(store.spark, versions[:1]))
        if len(versions) <= 1:
            return snapshot
        changes = self._newest(
            key_filter(self._scan(store.spark, versions[1:], _VERSION_COLUMNS_DDL))
        )
        unchanged_df = join_null_safe(
            snapshot, changes.select(*self.key).distinct(), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            changes.filter("NOT _removed").drop("_version", "_removed")
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_versions = changes.groupBy(*self.key).agg(
            *to_named_columns(_version="max(_version)")
        )
        return join_null_safe(
            changes, latest_versions, (*self.key, "_version"), "left_semi"
        )

    def replace(
        self,
        store: Store,
        version: Version,
        df: DataFrame,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows for its keys. Keys in ``cleared`` but not in ``df`` are deleted."""
        if not store.versions:
            self.rewrite(version, df)
            return
        version_expr = f"{version.number}L AS _version"
        changes = df.selectExpr(*self.columns, version_expr, "false AS _removed")
        if cleared is not None:
            tombstones = cleared.selectExpr(*self.key, version_expr, "true AS _removed")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if versions_to_compact := store.merged_into(version):
            changes = self._newest(
                changes.unionByName(
                    self._scan(store.spark, versions_to_compact, _VERSION_COLUMNS_DDL)
                )
            )
        self._write(version, changes.sort(*self.key))

    def rewrite(self, version: Version, df: DataFrame) -> None:
        """Overwrite the table with ``df``. ``version`` must be a full snapshot."""
        self._write(version, df.selectExpr(*self.columns).sort(*self.key))


def read_published(store: Store, name: str) -> DataFrame | None:
    """Return the current rows of a table published to ``store`` by any job, or None if there is no such table."""
    live_versions = store.live()
    for version in reversed(store.versions):
        if version.has(f"{name}.layout.json"):
            layout = version.json(f"{name}.layout")
            if "key" not in layout:
                return AppendTable(**layout).read(store)
            return (
                KeyedTable(**layout).read(store) if version in live_versions else None
            )
        if version.has(f"{name}.parquet"):
            return version.table(name) if version in live_versions else None
    return None
