"""Pairwise comparison of groups too large for one task, by splitting them into partition pairs."""

from __future__ import annotations


def explode_partition_pairs(partition_id: str, num_partitions: str) -> str:
    """Return a SQL generator that emits ``low`` and ``high`` for each partition pair that includes ``partition_id``.

    Any two rows share at least one pair, and each pair holds rows from at most two of the ``num_partitions``.
    """
    pair_expr = f"struct(least({partition_id}, other) AS low, greatest({partition_id}, other) AS high)"
    return f"inline(transform(sequence(0, {num_partitions} - 1), other -> {pair_expr}))"
