"""Key-based joins, deduplication and upsert detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.functions.sql import to_named_columns, quote


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's copy of the join keys.

    The join never shares a shuffle with an adjacent aggregation, so adaptive execution can always split a hot key.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote(key)} <=> {quote(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def get_latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order``.

    Uses an aggregation instead of a ranking window, so each task emits one row per key regardless of skew.
    """
    value_columns = ", ".join(quote(name) for name in df.columns if name != key)
    latest_df = df.groupBy(key).agg(
        *to_named_columns(
            _last=f"max_by(struct({value_columns}), struct({', '.join(order)}))"
        )
    )
    return latest_df.selectExpr(
        *(quote(name) if name == key else f"_last.{quote(name)}" for name in df.columns)
    )


def find_upserts(
    target_df: DataFrame, source_df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return source rows that have a new key or are newer, by ``order``, than the matching target row.

    Both inputs must have one row per key. The target row is included as the ``replaced`` struct, null for a new key.
    A target row whose ``order`` columns are null is treated as older than any source row.
    """
    existing_df = target_df.selectExpr(key, "struct(*) AS replaced")
    target_order = ", ".join(f"replaced.{name} AS {name}" for name in order)
    upsert_condition = (
        f"replaced IS NULL OR struct({', '.join(order)}) > struct({target_order})"
    )
    return source_df.join(existing_df, key, "left").filter(upsert_condition)
