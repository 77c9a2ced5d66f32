"""Deterministic, exactly stratified splits based only on the encounter ids and the seed.

Within each label, encounters are sorted by a seeded hash and divided into *segments* at the requested fractions. A
fold or holdout set is a contiguous range of segments. No random number generator is used, so the result is unaffected
by row order, duplicate rows, cluster size and task retries.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from wardline.functions.sql import literals, to_named_columns
from wardline.operators.ordered import SlicedWindow, group_total, sum_before

SEED = 42

# Empty held-out range, for models trained on all rows.
NO_SEGMENTS = range(0)


@dataclass(frozen=True)
class Split:
    """Cross-validation folds and a holdout set sharing one ordering. By default, the holdout is the first fold."""

    folds: int = 5
    test_share: float = 0.2
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.folds < 2 or not 0 < self.test_share < 1:
            raise ValueError(
                "A split needs at least two folds and a test share between 0 and 1"
            )

    @property
    def _test_end(self) -> Fraction:
        return Fraction(self.test_share).limit_denominator(100_000)

    @property
    def _edges(self) -> list[Fraction]:
        return sorted(
            {
                self._test_end,
                *(Fraction(fold, self.folds) for fold in range(self.folds + 1)),
            }
        )

    def _between(self, start: Fraction, end: Fraction) -> range:
        return range(self._edges.index(start), self._edges.index(end))

    @property
    def holdout(self) -> range:
        """Segment range of the test set."""
        return self._between(Fraction(0), self._test_end)

    @property
    def fold_segments(self) -> list[range]:
        """Segment range of each fold."""
        return [
            self._between(Fraction(fold, self.folds), Fraction(fold + 1, self.folds))
            for fold in range(self.folds)
        ]

    @property
    def fold_number(self) -> str:
        """SQL expression mapping a row's ``segment`` to its fold number."""
        fold_by_segment = (
            fold for fold, segments in enumerate(self.fold_segments) for _ in segments
        )
        return f"array({literals(fold_by_segment)})[segment]"

    @property
    def side(self) -> str:
        """SQL expression mapping a row's ``segment`` to 'test' or 'train'."""
        return f"IF({in_segments(self.holdout)}, 'test', 'train')"

    def assign(self, df: DataFrame, has_copies: bool = True) -> DataFrame:
        """Return one row per ``encounter_id`` with its ``label`` and assigned ``segment``."""
        keyed_df = df.selectExpr(
            "encounter_id", "label", f"{random_sort_key(self.seed)} AS draw"
        )
        window = SlicedWindow.fitted_to(keyed_df, ["label"], ["draw"])
        ranked_df = window.apply(
            keyed_df.distinct() if has_copies else keyed_df,
            place=sum_before("1"),
            size=group_total("1"),
        )
        edge_flags = (
            f"int(place >= size * {edge.numerator} div {edge.denominator})"
            for edge in self._edges[1:-1]
        )
        return ranked_df.selectExpr(
            "encounter_id", "label", f"{' + '.join(edge_flags)} AS segment"
        )

    def segment_rule(self, df: DataFrame) -> str:
        """Return a compact SQL expression assigning distinct encounters to segments, avoiding a join on wide rows."""
        grouped = self.assign(df, has_copies=False).groupBy("label", "segment")
        lower_bounds = (
            grouped.agg(*to_named_columns(first=f"min({random_sort_key(self.seed)})"))
            .dropna()
            .collect()
        )
        branches = " ".join(
            f"WHEN label = {label} AND {random_sort_key(self.seed)} >= {lower_bound} THEN {segment}"
            for label, segment, lower_bound in sorted(lower_bounds, reverse=True)
        )
        return f"CASE {branches} END" if branches else "0"


def random_sort_key(seed: int, salt: str = "split") -> str:
    """Return a SQL sort key that hashes the encounter id with a seed. One 64-bit id hashes without collisions."""
    return f"xxhash64(xxhash64({literals([salt, seed])}), encounter_id)"


def in_segments(segments: range) -> str:
    """Return a SQL predicate that checks whether a row's ``segment`` is in ``segments``."""
    return f"(segment >= {segments.start} AND segment < {segments.stop})"
