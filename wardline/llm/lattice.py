"""Subword segmentation lattices over a fixed vocabulary, with forward-backward marginalisation (Kudo 2018)."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from wardline.functions import ragged


def read_pieces(vocab_path: str | Path) -> list[bytes]:
    """Read the byte strings of a ``.tiktoken`` vocabulary, which has one Base64 piece and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(vocab_path).read_bytes().splitlines()
        if line.strip()
    ]


class PieceTrie(NamedTuple):
    """An array-backed trie for vectorised matching at every position of a text. Node 0 is the root.

    Each node has four 64-bit bitmaps in ``branches``, with one bit set per outgoing byte. Nodes are numbered
    breadth-first, so a child's id is its bitmap's ``first_child`` plus the popcount of the lower bits. ``piece`` is -1
    for non-terminal nodes.
    """

    branches: np.ndarray
    first_child: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> Self:
        """Build a trie from distinct, non-empty pieces, using their list indices as piece ids."""
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes, key=len))}
        transitions = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix],
            np.uint64,
        )
        branches = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(branches, transitions >> 6, 1 << (transitions & 63))
        piece_ids = np.full(len(nodes), -1, np.int32)
        piece_ids[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(
            branches,
            (1 + ragged.lengths_to_offsets(np.bitwise_count(branches))[:-1]).astype(
                np.int32
            ),
            piece_ids,
        )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and piece ids of all matches up to ``max_lengths[start]`` bytes, shortest first."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            byte = data[starts + length]
            slot = 4 * nodes + (byte >> 6)
            bit = np.uint64(1) << (byte & 63)
            bitmap = self.branches[slot]
            matched = np.flatnonzero(bitmap & bit)
            starts = starts[matched]
            nodes = (self.first_child[slot] + np.bitwise_count(bitmap & (bit - 1)))[
                matched
            ]
            length += 1
            pieces = self.piece[nodes]
            terminal_idx = np.flatnonzero(pieces >= 0)
            yield starts[terminal_idx], starts[terminal_idx] + length, pieces[
                terminal_idx
            ]
            can_extend = max_lengths[starts] > length
            starts = starts[can_extend]
            nodes = nodes[can_extend]


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece.

    ``depth`` is a node's offset in its word. Every byte must be a piece, so that all nodes are reachable.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    depth: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, trie: PieceTrie) -> Self:
        """Build the lattice for one or more non-empty words."""
        data, offsets = ragged.from_binary(words)
        word_ids = ragged.offsets_to_segment_ids(offsets)
        max_lengths = offsets[word_ids + 1] - np.arange(len(data))
        starts, ends, pieces = map(
            np.concatenate, zip(*trie.matches(data, max_lengths))
        )
        node_counts = np.diff(offsets) + 1
        return cls(
            starts + word_ids[starts],
            ends + word_ids[starts],
            pieces,
            ragged.concat_ranges(0, node_counts),
            ragged.lengths_to_offsets(node_counts),
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over segmentations, for each column of ``log_probs``."""
        return self._sweep(self.sources, self.targets, self.depth, log_probs)[
            self.word_bounds[1:] - 1
        ]

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under a single distribution, weighted by word frequency."""
        forward = self._sweep(self.sources, self.targets, self.depth, log_probs)
        backward = self._sweep(self.targets, self.sources, -self.depth, log_probs)
        word_ids = ragged.offsets_to_segment_ids(self.word_bounds)[self.sources]
        edge_log_probs = (
            forward[self.sources] + log_probs[self.pieces] + backward[self.targets]
        )
        posteriors = np.exp(edge_log_probs - backward[self.word_bounds[word_ids]])
        return np.bincount(
            self.pieces, posteriors * frequencies[word_ids], len(log_probs)
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        levels: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm, returning the log of the total probability of all paths into each node.

        Nodes with the same topological level in ``levels`` are processed together across all words.
        """
        order = np.argsort(levels[targets] * len(levels) + targets)
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        edge_starts = np.flatnonzero(np.diff(targets, prepend=-1))
        nodes = targets[edge_starts]
        edge_offsets = np.append(edge_starts, len(targets))
        level_offsets = [
            0,
            *(np.flatnonzero(np.diff(levels[nodes])) + 1).tolist(),
            len(nodes),
        ]
        log_sums = np.zeros((len(levels), *log_probs.shape[1:]))
        for start, end in zip(level_offsets, level_offsets[1:]):
            edges = slice(edge_offsets[start], edge_offsets[end])
            path_log_probs = log_sums.take(sources[edges], axis=0) + log_probs.take(
                pieces[edges], axis=0
            )
            log_sums[nodes[start:end]] = np.logaddexp.reduceat(
                path_log_probs, edge_starts[start:end] - edges.start
            )
        return log_sums
