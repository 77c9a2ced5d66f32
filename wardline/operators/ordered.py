"""Exact, skew-tolerant window functions over groups of any size.

A standard window sends each group to one task, and a placeholder patient or high-volume model can account for a third
of a table. ``SlicedWindow`` splits these hot groups into contiguous slices of roughly equal size, evaluates the window
within each slice, and combines the result with carry-over values from the group's other slices. Other groups are not
split, and without hot groups the plan is a standard window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct

from wardline.execution import estimate_input_bytes, repartition_for_reuse
from wardline.functions.sql import collection_literal, literals, to_named_columns
from wardline.operators.keyed import join_null_safe

SLICE_COLUMN = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.wardline.minSliceRows"
MIN_SLICE_ROWS = 16_384
MIN_SLICES = 16
MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_STORED_BYTES_PER_ROW = 5
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowFunction:
    """A window function over ``value`` that can be evaluated in two phases.

    ``function`` is first applied over ``frame`` within each slice to get the *local* result. It is then applied to
    one ``summary`` per slice to get the *carried* (carry-over) result. ``combine`` merges the two.
    """

    value: str
    function: str
    frame: str
    summary: str
    combine: str

    def over(
        self, value: str, partition_keys: Sequence[str], order: Sequence[str]
    ) -> str:
        window_spec = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(order)} {self.frame}"
        return f"{self.function}({value}) OVER ({window_spec})"


def sum_before(value: str) -> WindowFunction:
    """Return the sum over the group's preceding rows, or 0 for the first row."""
    return WindowFunction(
        value,
        "sum",
        _PRECEDING_FRAME,
        "sum({value})",
        "coalesce({local}, 0) + coalesce({carried}, 0)",
    )


def max_before(value: str) -> WindowFunction:
    """Return the maximum non-null value over the group's preceding rows."""
    return WindowFunction(
        value, "max", _PRECEDING_FRAME, "max({value})", "greatest({local}, {carried})"
    )


def min_before(value: str) -> WindowFunction:
    """Return the minimum non-null value over the group's preceding rows."""
    return WindowFunction(
        value, "min", _PRECEDING_FRAME, "min({value})", "least({local}, {carried})"
    )


def group_total(value: str) -> WindowFunction:
    """Return the sum over all rows in the group."""
    return WindowFunction(
        value, "sum", _UNBOUNDED_FRAME, "sum({value})", "coalesce({carried}, {local})"
    )


def next_row(*columns: str) -> WindowFunction:
    """Return the next row's columns as a struct, or null for the group's last row."""
    value = f"struct({', '.join(columns)})"
    return WindowFunction(
        value, "lead", "", "min_by({value}, {order})", "coalesce({local}, {carried})"
    )


def previous_row(*columns: str) -> WindowFunction:
    """Return the previous row's columns as a struct, or null for the group's first row."""
    value = f"struct({', '.join(columns)})"
    return WindowFunction(
        value, "lag", "", "max_by({value}, {order})", "coalesce({local}, {carried})"
    )


def _estimate_rows_per_slice(df: DataFrame) -> int | None:
    """Return the target rows per slice, or None if the input is too small to slice. Tiny inputs skip the count."""
    conf = df.sparkSession.conf
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    min_total_rows = MIN_SLICES * min_slice_rows
    if (
        estimate_input_bytes(df) < min_total_rows * _STORED_BYTES_PER_ROW
        or (row_count := df.count()) < min_total_rows
    ):
        return None
    num_slices = min(
        int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
        MAX_SLICES,
    )
    return max(min_slice_rows, row_count // num_slices)


def _global_sort_fields(keys: Sequence[str], order: Sequence[str]) -> dict[str, str]:
    """Return the sort key fields that define a global ordering across all groups."""
    return {
        "owner": f"xxhash64({', '.join(keys)})",
        **{f"c{index}": expr for index, expr in enumerate(order)},
    }


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``: numbers or dates unique within a group.

    ``cuts`` holds the sorted boundaries at which new slices start. A group is *hot* if it contains any boundary.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple] = ()

    @classmethod
    def fitted_to(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Detect the hot groups in ``df`` and compute their slice boundaries.

        Boundaries come from a bounded sample and are embedded in the plan as literals, so slicing is deterministic
        across task retries. They only affect how work is distributed, never the result.
        """
        if (rows_per_slice := _estimate_rows_per_slice(df)) is None:
            return cls(keys, order)
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = (
            df.select(*to_named_columns(**_global_sort_fields(keys, order)))
            .sample(stride / rows_per_slice, seed=0)
            .dropna()
        )
        sample = sorted(map(tuple, sample_df.collect()))
        group_counts = Counter(sort_key[0] for sort_key in sample)
        return cls(
            keys,
            order,
            [
                bound
                for bound in dict.fromkeys(sample[stride::stride])
                if group_counts[bound[0]] > stride
            ],
        )

    @property
    def _is_hot(self) -> str:
        return f"{_global_sort_fields(self.keys, self.order)['owner']} IN ({literals(sorted({bound[0] for bound in self.cuts}))})"

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: 0 outside hot groups, else 1 plus the number of boundaries at or before the row."""
        if not self.cuts:
            return df.withColumn(SLICE_COLUMN, lit(0))
        sort_fields = _global_sort_fields(self.keys, self.order)
        sort_key = struct(*to_named_columns(**sort_fields)).alias("_position")
        search_df = df.select(
            "*", sort_key, *to_named_columns(_hot=self._is_hot, _found="0")
        )
        bounds_type = f"array<{search_df.schema['_position'].dataType.simpleString()}>"
        # Unroll the binary search into one projection per result bit so it runs as generated code.
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = collection_literal(
                [
                    dict(zip(sort_fields, bound))
                    for bound in self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
                ],
                bounds_type,
            )
            bit_expr = f"IF(_hot AND get({midpoints}, _found) <= _position, 1, 0)"
            search_df = search_df.withColumn(
                "_found", F.expr(f"2 * _found + {bit_expr}")
            )
        return search_df.selectExpr(
            *df.columns, f"IF(_hot, 1 + _found, 0) AS {SLICE_COLUMN}"
        )

    def apply(self, df: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per window function. ``SLICE_COLUMN`` may be retained so a later call reuses the shuffle."""
        if self.cuts and SLICE_COLUMN not in df.columns:
            df = repartition_for_reuse(self.with_slice(df), *self.keys, SLICE_COLUMN)
        partition_keys = [*self.keys, SLICE_COLUMN] if self.cuts else self.keys
        local_exprs = {
            f"_local_{name}": func.over(func.value, partition_keys, self.order)
            for name, func in window_funcs.items()
        }
        windowed_df = df.select("*", *to_named_columns(**local_exprs))
        if self.cuts:
            # Safe to broadcast: one row per slice of a hot group, so at most about 2 * MAX_SLICES rows.
            windowed_df = join_null_safe(
                windowed_df,
                broadcast(self._carried(df, window_funcs)),
                partition_keys,
                "left",
            )
        result_exprs = {
            name: func.combine.format(
                local=f"_local_{name}",
                carried=f"_carried_{name}" if self.cuts else "NULL",
            )
            for name, func in window_funcs.items()
        }
        return windowed_df.select(*df.columns, *to_named_columns(**result_exprs))

    def _carried(
        self, df: DataFrame, window_funcs: Mapping[str, WindowFunction]
    ) -> DataFrame:
        order = f"struct({', '.join(self.order)})"
        summary_aggs = {
            name: func.summary.format(value=func.value, order=order)
            for name, func in window_funcs.items()
        }
        carry_exprs = {
            f"_carried_{name}": func.over(name, self.keys, [SLICE_COLUMN])
            for name, func in window_funcs.items()
        }
        summary_df = (
            df.filter(self._is_hot)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*to_named_columns(**summary_aggs))
        )
        return summary_df.select(
            *self.keys, SLICE_COLUMN, *to_named_columns(**carry_exprs)
        )
