"""Deduplication of wide Parquet tables that avoids shuffling full rows where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wardline.execution import checkpoint, fits_broadcast, staged
from wardline.functions.sql import to_named_columns

_ROW_LOCATION_COLUMN = "_address"


def with_row_location(df: DataFrame) -> DataFrame:
    """Add a row id based on file path and row index, stable across retries. ``df`` must come directly from Parquet."""
    return df.selectExpr(
        "*",
        f"xxhash64(_metadata.file_path) ^ _metadata.row_index AS {_ROW_LOCATION_COLUMN}",
    )


def deduplicate_by_key(df: DataFrame, key: str, many_passes: bool = False) -> DataFrame:
    """Keep one row per ``key`` from the output of ``with_row_location``. All rows with a null key are kept.

    Only keys and row locations are shuffled to find duplicate keys. If those are few enough to broadcast, an anti
    join filters the duplicates out of the scan. Otherwise rows are ranked per key; Spark reduces each key to one row
    per task before that shuffle, so neither strategy suffers from key skew. With ``many_passes``, the shuffled result
    is materialized once instead of being recomputed on each pass.
    """
    key_counts = df.groupBy(*to_named_columns(_key=key)).agg(
        *to_named_columns(_kept=f"min({_ROW_LOCATION_COLUMN})", _copies="count(*)")
    )
    duplicate_keys = checkpoint(key_counts.filter("_copies > 1").drop("_copies"))
    if fits_broadcast(duplicate_keys.count(), row_bytes=64):
        is_duplicate = expr(f"{key} = _key AND {_ROW_LOCATION_COLUMN} <> _kept")
        return df.join(broadcast(duplicate_keys), is_duplicate, "left_anti").drop(
            _ROW_LOCATION_COLUMN
        )
    window_spec = f"PARTITION BY {key}, IF({key} IS NULL, {_ROW_LOCATION_COLUMN}, NULL) ORDER BY {_ROW_LOCATION_COLUMN}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window_spec}) AS _copy")
    deduplicated_df = ranked_df.filter("_copy = 1").drop(_ROW_LOCATION_COLUMN, "_copy")
    return staged(deduplicated_df) if many_passes else deduplicated_df
