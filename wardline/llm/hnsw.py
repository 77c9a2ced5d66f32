"""A hierarchical navigable small world (HNSW) index over one shard's unit vectors (Malkov and Yashunin 2018).

Searches run in batches of hundreds, so each hop is a few vectorised operations rather than a Python loop. Nodes arrive
in random order, and each layer holds the first 1/``DEGREE`` of the layer below. Unused neighbour slots are self-loops.

Large groups of near-duplicates would saturate each other's neighbour lists and any beam that visits them. A new node
very close to another therefore gets no edges: it joins that node's cluster (see ``clumps``) and is found through it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np

from wardline.functions import ragged

DEGREE = 16
BUILD_BEAM_WIDTH = 48
# At this width, beam search costs more than an exact brute-force scan.
SCAN_BEAM_WIDTH = 512

_SEARCH_BATCH_SIZE = 512
# Each beam entry is packed into one sortable integer: distance bits, then node id, then an "expanded" flag.
_EMPTY = np.iinfo(np.int64).max
_NODE_MASK = 2**31 - 1


def _cosine_similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each query to the nodes in the corresponding row of ``nodes``."""
    return np.matmul(vectors.take(nodes, axis=0), queries[:, :, None])[:, :, 0]


def _beam_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Search one layer for each query's ``beam_width`` nearest nodes, nearest first, padding with the nearest."""
    beams = np.full((len(queries), beam_width), _EMPTY)
    visited = np.zeros(len(queries) * len(adjacency), bool)
    active = np.arange(len(queries))
    frontier = entry_points
    while len(active):
        visited_idx = active[:, None] * len(adjacency) + frontier
        distances = (
            (2 - _cosine_similarities(vectors, frontier, queries[active]))
            .view(np.int32)
            .astype(np.int64)
        )
        entries = np.where(
            visited.take(visited_idx), _EMPTY, distances << 32 | frontier << 1
        )
        visited[visited_idx] = True
        merged = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :beam_width]
        best_idx = np.arange(len(active)), (merged & 1).argmin(axis=1)
        selected = merged[best_idx]
        merged[best_idx] |= 1
        beams[active] = merged
        is_unexpanded = selected & 1 == 0
        active = active[is_unexpanded]
        frontier = adjacency[selected[is_unexpanded] >> 1 & _NODE_MASK]
    return (np.where(beams == _EMPTY, beams[:, :1], beams) >> 1 & _NODE_MASK).astype(
        np.int32
    )


def _select_diverse_neighbors(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select each node's nearest candidates, pruning any closer to a selected neighbour so edges span clusters."""
    rows = np.arange(len(nodes))
    candidate_vectors = vectors.take(candidates, axis=0)
    pairwise_sims = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    node_sims = np.matmul(candidate_vectors, vectors[nodes][:, :, None])[:, :, 0]
    node_sims[candidates == nodes[:, None]] = -np.inf
    selected = np.empty((len(nodes), degree), np.int32)
    for slot in range(degree):
        best_idx = node_sims.argmax(axis=1)
        selected[:, slot] = np.where(
            node_sims[rows, best_idx] > -np.inf, candidates[rows, best_idx], nodes
        )
        node_sims[
            (pairwise_sims[rows, best_idx] > node_sims)
            | (candidates == selected[:, slot, None])
        ] = -np.inf
    return selected


def _add_reverse_edges(
    vectors: np.ndarray, adjacency: np.ndarray, nodes: np.ndarray
) -> None:
    """Add edges back to the new ``nodes`` from their neighbours, pruning neighbour lists that overflow."""
    sources = nodes.repeat(DEGREE)
    targets = adjacency[nodes, :DEGREE].ravel()
    is_new = (sources != targets) & (adjacency[targets] != sources[:, None]).all(axis=1)
    sources = sources[is_new][np.argsort(targets[is_new], kind="stable")]
    targets, counts = np.unique(targets[is_new], return_counts=True)
    row = np.repeat(np.arange(len(targets)), counts)
    slot = ragged.concat_ranges(0, counts)
    incoming = np.tile(targets[:, None], DEGREE)
    in_bounds = slot < DEGREE
    incoming[row[in_bounds], slot[in_bounds]] = sources[in_bounds]
    candidates = np.hstack([adjacency[targets], incoming])
    candidates = np.take_along_axis(
        candidates, np.argsort(candidates == targets[:, None], kind="stable"), axis=1
    )
    degree = adjacency.shape[1]
    needs_pruning = candidates[:, degree] != targets
    adjacency[targets] = candidates[:, :degree]
    for start in range(0, len(targets), _SEARCH_BATCH_SIZE):
        batch = start + np.flatnonzero(
            needs_pruning[start : start + _SEARCH_BATCH_SIZE]
        )
        adjacency[targets[batch]] = _select_diverse_neighbors(
            vectors, targets[batch], candidates[batch], degree
        )


def _layer_shapes(num_nodes: int) -> list[tuple[int, int]]:
    """Return each layer's (node count, maximum degree), from the single entry point down to the base layer."""
    shapes = [(num_nodes, 2 * DEGREE)]
    while shapes[0][0] > 1:
        shapes.insert(0, (-(-shapes[0][0] // DEGREE), DEGREE))
    return shapes


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index: float32 unit ``vectors``, per-layer adjacency lists (top first) and each node's cluster."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    clumps: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, clump_cosine: float) -> Self:
        """Build the index, inserting nodes in batches that are small relative to the current graph."""
        graph = cls(
            np.ascontiguousarray(vectors, np.float32), [], np.arange(len(vectors))
        )
        for num_nodes, degree in _layer_shapes(len(vectors)):
            adjacency = np.tile(np.arange(num_nodes, dtype=np.int32)[:, None], degree)
            num_inserted = 1
            if graph.layers:
                num_inserted = len(graph.layers[-1])
                adjacency[:num_inserted, :DEGREE] = graph.layers[-1]
            graph.layers.append(adjacency)
            while num_inserted < num_nodes:
                batch_size = min(
                    max(num_inserted // 2, DEGREE),
                    _SEARCH_BATCH_SIZE,
                    num_nodes - num_inserted,
                )
                graph._insert(
                    np.arange(num_inserted, num_inserted + batch_size, dtype=np.int32),
                    clump_cosine,
                )
                num_inserted += batch_size
        return graph

    def _insert(self, nodes: np.ndarray, clump_cosine: float) -> None:
        """Insert a batch into the current bottom layer. Its nodes aren't searchable yet, so compare them pairwise."""
        new_vectors = self.vectors[nodes]
        neighbors = self.search(new_vectors, BUILD_BEAM_WIDTH)
        pairwise_sims = new_vectors @ new_vectors.T
        joins_existing = (
            _cosine_similarities(self.vectors, neighbors[:, :1], new_vectors)[:, 0]
            >= clump_cosine
        )
        first_peer = (
            (pairwise_sims >= clump_cosine) & ~joins_existing
            | np.eye(len(new_vectors), dtype=bool)
        ).argmax(axis=1)
        batch_clusters = np.where(
            first_peer[first_peer] == first_peer, nodes[first_peer], nodes
        )
        self.clumps[nodes] = np.where(joins_existing, neighbors[:, 0], batch_clusters)

        is_leader = self.clumps[nodes] == nodes
        leaders = nodes[is_leader]
        peers = leaders[
            np.argsort(-pairwise_sims[np.ix_(is_leader, is_leader)])[:, :DEGREE]
        ]
        self.layers[-1][leaders, :DEGREE] = _select_diverse_neighbors(
            self.vectors, leaders, np.hstack([neighbors[is_leader], peers]), DEGREE
        )
        _add_reverse_edges(self.vectors, self.layers[-1], leaders)

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` neighbours for each of a few hundred queries. Upper layers use greedy search."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers:
            nearest = _beam_search(
                self.vectors,
                layer,
                queries,
                nearest,
                beam_width if layer is self.layers[-1] else 1,
            )
        return nearest

    def reach(self, min_cosine: float) -> np.ndarray:
        """Return a lower bound on each node's similarity to any vector within ``min_cosine`` of a cluster member."""
        vectors_f64 = self.vectors.astype(float)
        radii = np.zeros(len(self.vectors))
        chords = np.linalg.norm(vectors_f64 - vectors_f64[self.clumps], axis=1)
        np.maximum.at(radii, self.clumps, 2 * np.arcsin(np.minimum(chords / 2, 1)))
        thresholds = np.cos(np.minimum(radii + np.arccos(min_cosine), np.pi))
        return np.where(
            self.clumps == np.arange(len(thresholds)), thresholds, np.inf
        ).astype(np.float32)

    def matches(
        self, queries: np.ndarray, beam_width: int, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and node ids of search results that meet the per-node similarity ``thresholds``."""
        if beam_width >= min(len(self.vectors), SCAN_BEAM_WIDTH):
            return np.nonzero(queries @ self.vectors.T >= thresholds)
        neighbors = self.search(queries, beam_width)
        query_idx, slots = np.nonzero(
            _cosine_similarities(self.vectors, neighbors, queries)
            >= thresholds[neighbors]
        )
        return query_idx, neighbors[query_idx, slots]

    def node_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Serialise the edges as a ragged array (values, offsets) with one row per node, base layer first."""
        sources = np.concatenate(
            [
                np.arange(len(layer)).repeat(layer.shape[1])
                for layer in reversed(self.layers)
            ]
        )
        values = np.concatenate([layer.ravel() for layer in reversed(self.layers)])
        return values[np.argsort(sources, kind="stable")], ragged.lengths_to_offsets(
            np.bincount(sources)
        )

    @classmethod
    def from_node_links(
        cls,
        vectors: np.ndarray,
        clusters: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
    ) -> Self:
        layers, layer_offset = [], 0
        for num_nodes, degree in reversed(_layer_shapes(len(vectors))):
            layers.insert(
                0, values[offsets[:num_nodes, None] + layer_offset + np.arange(degree)]
            )
            layer_offset += degree
        return cls(np.ascontiguousarray(vectors, np.float32), layers, clusters)
