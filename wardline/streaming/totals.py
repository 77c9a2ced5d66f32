"""Running totals in a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.functions.sql import to_named_columns
from wardline.operators.keyed import join_null_safe
from wardline.sources.incremental import KeyedTable
from wardline.sources.store import Store, Version


def add_to_totals(
    table: KeyedTable, store: Store, version: Version, amounts: DataFrame
) -> None:
    """Add ``amounts``, which may be negative, to the running totals, upserting only the affected keys."""
    sum_exprs = to_named_columns(
        **{name: f"sum({name})" for name in table.columns if name not in table.key}
    )
    deltas = amounts.groupBy(*table.key).agg(*sum_exprs)
    existing_totals = join_null_safe(
        table.read(store), deltas.select(*table.key), table.key, "left_semi"
    )
    table.replace(
        store,
        version,
        existing_totals.unionByName(deltas).groupBy(*table.key).agg(*sum_exprs),
    )
