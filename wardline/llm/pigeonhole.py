"""Find all 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle (Qin et al. 2018).

Split the bits into m partitions and give each a threshold of at least -1, with the thresholds summing to d - m + 1.
Two fingerprints within distance d are then within the threshold in at least one partition. Any such allocation is
exact, so each fingerprint uses the one that produces the fewest candidates, with -1 (no probe) where its own value is
common. Grouping correlated bits makes selectivity vary enough between partitions for this to be worthwhile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from wardline.functions import ragged

FINGERPRINT_BITS = 64
SEGMENT_BITS = 16
# A probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 32

_CANDIDATE_BATCH_SIZE = 2**20

BitPositions = tuple[int, ...]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the partition count with the lowest estimated cost.

    Fewer, wider partitions need more probes but produce fewer false positives, so they are cheaper for large tables.
    """

    def estimate_cost(num_partitions: int) -> float:
        num_probes = sum(
            _hamming_ball_size(
                FINGERPRINT_BITS // num_partitions,
                (max_distance + 1 + i) // num_partitions - 1,
            )
            for i in range(num_partitions)
        )
        return num_probes * (
            PROBE_COST + num_fingerprints / 2 ** (FINGERPRINT_BITS // num_partitions)
        )

    return min(range(1, min(max_distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[BitPositions]:
    """Group bits into partitions of nearly equal width, given the fraction of fingerprints with each pair of bits set.

    Each partition is seeded from the most correlated remaining pair, then greedily adds the bit that correlates most
    with its members.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev)) * (
        1 - np.eye(FINGERPRINT_BITS)
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for partition_index in range(num_partitions):
        members = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(members) < (FINGERPRINT_BITS + partition_index) // num_partitions:
            members.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(tuple(members))
    return partitions


def split_into_segments(partition: BitPositions) -> list[BitPositions]:
    """Split a partition into segments narrow enough for an exact histogram."""
    return [
        partition[start : start + SEGMENT_BITS]
        for start in range(0, len(partition), SEGMENT_BITS)
    ]


def extract_bits(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Pack the given bits of each unsigned fingerprint into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def selectivity_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each segment value."""
    selectivity = np.zeros((max_distance + 1, len(histogram)), np.float32)
    values = np.arange(len(histogram))
    selectivity[0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        selectivity[1:] += selectivity[:-1, values ^ 1 << bit]
    return selectivity


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost exact thresholds by dynamic programming, with shape (partitions, fingerprints).

    ``costs[partition][units]`` is each fingerprint's cost for threshold ``units - 1`` in that partition, for 0 to
    d + 1 units. The units must sum to d + 1 across partitions.
    """
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(len(cost))
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining_units = np.full(min_costs.shape[1], len(min_costs) - 1)
    allocated_units = []
    for best_units in reversed(backpointers):
        allocated_units.append(
            best_units[remaining_units, np.arange(len(remaining_units))]
        )
        remaining_units = remaining_units - allocated_units[-1]
    return np.array([remaining_units, *reversed(allocated_units)]) - 1


@dataclass(frozen=True)
class ProbePlan:
    """The bit partitions for a table of ``size`` fingerprints, with ``selectivity_by_distance`` for each segment."""

    partitions: Sequence[BitPositions]
    shares: dict[BitPositions, np.ndarray]
    size: int
    max_distance: int

    def candidates(
        self, fingerprints: np.ndarray, partition: BitPositions
    ) -> np.ndarray:
        """Estimate the candidate count at each threshold from 0, assuming the partition's segments are independent."""
        selectivity, *other_selectivities = (
            self.shares[bits][:, extract_bits(fingerprints, bits)]
            for bits in split_into_segments(partition)
        )
        for other in other_selectivities:
            selectivity = np.array(
                [
                    (selectivity[: distance + 1] * other[distance::-1]).sum(axis=0)
                    for distance in range(len(selectivity))
                ]
            )
        return self.size * selectivity.cumsum(axis=0, dtype=float)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, with shape (partitions, fingerprints)."""
        costs = []
        for partition in self.partitions:
            probe_costs = [
                [float(PROBE_COST * _hamming_ball_size(len(partition), radius))]
                for radius in range(self.max_distance + 1)
            ]
            costs.append(
                np.vstack(
                    [
                        np.zeros(len(fingerprints)),
                        self.candidates(fingerprints, partition) + probe_costs,
                    ]
                )
            )
        return allocate_thresholds(costs)

    def postings(self, fingerprints: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
        """Yield each fingerprint's postings, flagged ``indexed`` or ``probing``. Its exact-match key may be both."""
        for partition_index, (partition, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(fingerprints))
        ):
            values = extract_bits(fingerprints, partition)
            bit_masks = [1 << bit for bit in range(len(partition))]
            for radius in range(thresholds.max(initial=0) + 1):
                flip_masks = np.fromiter(
                    map(sum, combinations(bit_masks, radius)), np.uint64
                )
                is_active = (thresholds >= radius) | (radius == 0)
                keys = (values[is_active, None] ^ flip_masks).ravel() * len(
                    self.partitions
                ) + partition_index
                yield {
                    "key": keys.view(np.int64),
                    "node": fingerprints[is_active]
                    .repeat(len(flip_masks))
                    .view(np.int64),
                    "indexed": np.full(len(keys), radius == 0),
                    "probing": (thresholds[is_active] >= 0).repeat(len(flip_masks)),
                }


def iter_verified_pairs(
    keys: np.ndarray,
    fingerprints: np.ndarray,
    is_indexed: np.ndarray,
    is_probe: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of probe and indexed postings that share a key and are within ``max_distance``, in bounded batches."""
    sort_order = np.argsort(keys)
    entries = sort_order[is_indexed[sort_order]]
    probes = sort_order[is_probe[sort_order]]
    starts = np.searchsorted(keys[entries], keys[probes])
    counts = np.searchsorted(keys[entries], keys[probes], "right") - starts
    for batch_slice in ragged.iter_batch_slices(counts, _CANDIDATE_BATCH_SIZE):
        left = probes[batch_slice].repeat(counts[batch_slice])
        right = entries[ragged.concat_ranges(starts[batch_slice], counts[batch_slice])]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        ) & (left != right)
        yield left[is_match], right[is_match]
