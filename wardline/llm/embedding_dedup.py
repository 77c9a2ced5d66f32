"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated, then hash-partitioned into shards of bounded size, so large groups don't cause
skew. Each shard's graph is built once and materialized. Every vector then queries every shard: a task loads two
shards and searches in both directions, so a pair is missed only if both searches miss it. The task first increases
the beam width until a recall audit against brute force passes, then verifies candidates in double precision. It
emits only counts and one edge per vector, never the full set of pairs.

The number of searches is vectors times shards, so set ``shard_size`` as high as task memory allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from wardline.execution import broadcast_if_small, staged
from wardline.functions import ragged
from wardline.functions.sql import to_named_columns
from wardline.llm.components import Pairs, label_components, find_local_roots
from wardline.llm.hnsw import SCAN_BEAM_WIDTH, HnswGraph
from wardline.llm.tasks import explode_partition_pairs
from wardline.ml.arrays import as_matrix
from wardline.operators.keyed import join_null_safe

MIN_COSINE = 0.95
MIN_RECALL = 0.95
SHARD_SIZE = 50_000
MIN_SHARDS = 4
INITIAL_BEAM_WIDTH = 16
AUDIT_QUERIES = 200

_QUERY_BATCH_SIZE = 512
_COSINE_BATCH_SIZE = 2**20
# Searches run in single precision, so allow a tolerance to avoid missing pairs due to rounding.
_COSINE_TOLERANCE = 1e-4
_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
)
_SEARCH_RESULT_SCHEMA = (
    "node bigint, parent bigint, n_links bigint, beam int, recall double"
)


def _normalize_embeddings(rows: pa.Table) -> np.ndarray:
    vectors = as_matrix(rows["embedding"].combine_chunks()).astype(float)
    # Scaling by a power of two is exact and prevents overflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_graph(rows: pa.Table, min_cosine: float) -> pa.Table:
    rows = rows.sort_by([("draw", "ascending"), ("node", "ascending")])
    # Two independent near-duplicates, each at min_cosine to the original, have a similarity of about min_cosine**2.
    graph = HnswGraph.build(_normalize_embeddings(rows), clump_cosine=min_cosine**2)
    with_links = rows.append_column("links", ragged.to_binary(*graph.node_links()))
    return with_links.append_column("clump", pa.array(graph.clumps))


@dataclass(frozen=True)
class _Shard:
    """A shard and its graph. A hit on a cluster (``clump``) verifies all its members, regardless of beam width."""

    rows: pa.Table
    exact: np.ndarray
    graph: HnswGraph
    reach: np.ndarray
    min_cosine: float

    @classmethod
    def load(cls, rows: pa.Table, min_cosine: float) -> Self:
        rows = rows.sort_by([("draw", "ascending"), ("node", "ascending")])
        vectors = _normalize_embeddings(rows)
        graph = HnswGraph.from_node_links(
            vectors,
            rows["clump"].to_numpy(),
            *ragged.from_binary(rows["links"], np.int32),
        )
        return cls(
            rows,
            vectors,
            graph,
            graph.reach(min_cosine) - _COSINE_TOLERANCE,
            min_cosine,
        )

    def hits(self, queries: np.ndarray, beam_width: int) -> Iterator[Pairs]:
        """Yield batches of query indices and their matching cluster ids."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_indices, cluster_ids = self.graph.matches(
                queries[start:][:_QUERY_BATCH_SIZE], beam_width, self.reach
            )
            yield start + query_indices, cluster_ids

    def recall(self, queries: np.ndarray, beam_width: int) -> float:
        """Return the mean recall against brute force, over queries with at least one true neighbor."""
        is_neighbor = (
            queries @ self.graph.vectors.T >= self.min_cosine - _COSINE_TOLERANCE / 10
        )
        retrieved = np.zeros_like(is_neighbor)
        for hit in self.hits(queries, beam_width):
            retrieved[hit] = True
        num_neighbors = is_neighbor.sum(axis=1)
        recalls = (is_neighbor & retrieved[:, self.graph.clumps]).sum(axis=1)[
            num_neighbors > 0
        ] / num_neighbors[num_neighbors > 0]
        return float(recalls.mean()) if len(recalls) else 1.0

    def planted_queries(self, rng: np.random.Generator) -> np.ndarray:
        """Generate worst-case synthetic queries by rotating sampled vectors to the ``min_cosine`` threshold."""
        samples = rng.choice(self.exact, AUDIT_QUERIES)
        orthogonal = rng.standard_normal(samples.shape)
        orthogonal -= samples * (orthogonal * samples).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        return (
            self.min_cosine * samples + np.sqrt(1 - self.min_cosine**2) * orthogonal
        ).astype(np.float32)

    def audit(self, queries: np.ndarray, min_recall: float) -> tuple[int, float]:
        """Return the smallest beam width that meets ``min_recall``, and its recall.

        Real queries may have no neighbors, so synthetic queries are checked as well.
        """
        rng, beam_width = np.random.default_rng(0), INITIAL_BEAM_WIDTH
        samples = self.planted_queries(rng), rng.choice(queries, AUDIT_QUERIES)
        while (
            recall := min(self.recall(sample, beam_width) for sample in samples)
        ) < min_recall and beam_width < SCAN_BEAM_WIDTH:
            beam_width *= 2
        return beam_width, recall


def _verify_candidates(
    left: _Shard, right: _Shard, cluster_pairs: np.ndarray
) -> Iterator[Pairs]:
    """Yield each index pair within ``cluster_pairs`` that meets ``min_cosine``, exactly once.

    ``cluster_pairs`` must be sorted and distinct.
    """
    by_cluster = [
        np.argsort(shard.graph.clumps, kind="stable") for shard in (left, right)
    ]
    sizes = [np.bincount(shard.graph.clumps) for shard in (left, right)]
    offsets = [ragged.lengths_to_offsets(size) for size in sizes]
    left_clusters, first_indices = np.unique(cluster_pairs[:, 0], return_index=True)
    for cluster, right_clusters in zip(
        left_clusters, np.split(cluster_pairs[:, 1], first_indices[1:])
    ):
        left_indices = by_cluster[0][offsets[0][cluster] : offsets[0][cluster + 1]]
        right_indices = by_cluster[1][
            ragged.concat_ranges(offsets[1][right_clusters], sizes[1][right_clusters])
        ]
        candidates = right.exact[right_indices].T
        for batch in np.array_split(
            left_indices,
            -(-len(left_indices) * len(right_indices) // _COSINE_BATCH_SIZE),
        ):
            is_match = left.exact[batch] @ candidates >= left.min_cosine
            rows, columns = np.nonzero(
                is_match & (batch[:, None] < right_indices)
                if left is right
                else is_match
            )
            yield batch[rows], right_indices[columns]


def _search_candidates(
    query_shard: _Shard, index_shard: _Shard, beam_width: int
) -> np.ndarray:
    """Return (query cluster, matched cluster) pairs, deduplicated within each query batch."""
    hits = index_shard.hits(query_shard.graph.vectors, beam_width)
    pairs = (
        np.column_stack([query_shard.graph.clumps[query_indices], cluster_ids])
        for query_indices, cluster_ids in hits
    )
    return np.vstack([np.unique(batch, axis=0) for batch in pairs])


def _compare_shards(rows: pa.Table, min_cosine: float, min_recall: float) -> pa.Table:
    """Compare a pair of shards. Return one row per matched vector, plus one row with a null ``node`` per audit."""
    shard_ids = sorted({rows["low"][0].as_py(), rows["high"][0].as_py()})
    shard_tables = [
        rows.filter(pc.equal(rows["shard"], shard_id)) for shard_id in shard_ids
    ]
    if not all(table.num_rows for table in shard_tables):
        return pa.table({})
    shards = [_Shard.load(table, min_cosine) for table in shard_tables]
    left, right = shards[0], shards[-1]
    directions = list(zip(shards, reversed(shards)))
    beam_widths, recalls = zip(
        *(
            index_shard.audit(query_shard.graph.vectors, min_recall)
            for query_shard, index_shard in directions
        )
    )
    candidates = [
        _search_candidates(query_shard, index_shard, beam_width)
        for (query_shard, index_shard), beam_width in zip(directions, beam_widths)
    ]
    cluster_pairs = np.unique(
        np.vstack([candidates[0], candidates[-1][:, ::-1]]), axis=0
    )

    nodes, copies = (
        np.concatenate([shard.rows[name] for shard in shards])
        for name in ("node", "copies")
    )
    sort_order = np.argsort(nodes)
    n_links = np.zeros(len(nodes), np.int64)
    rank = np.argsort(sort_order)

    def count_and_yield_edges() -> Iterator[Pairs]:
        for left_indices, right_indices in _verify_candidates(
            left, right, cluster_pairs
        ):
            right_indices = right_indices + len(nodes) - len(right.exact)
            np.add.at(n_links, left_indices, copies[right_indices])
            np.add.at(n_links, right_indices, copies[left_indices])
            yield rank[left_indices], rank[right_indices]

    parents = nodes[sort_order][find_local_roots(len(nodes), count_and_yield_edges())][
        rank
    ]
    matched = pa.table({"node": nodes, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )
    audits = pa.table({"beam": pa.array(beam_widths, pa.int32()), "recall": recalls})
    return pa.concat_tables([matched, audits], promote_options="default")


def _search_all_shards(
    nodes_df: DataFrame, min_cosine: float, min_recall: float, shard_size: int
) -> DataFrame:
    """Shard the vectors separately for each embedding dimension and compare every pair of those shards.

    Partition counts are set explicitly because data size underestimates the compute cost.
    """
    hashed_df = nodes_df.select(
        "node",
        "copies",
        "embedding",
        *to_named_columns(width="size(embedding)", draw="xxhash64(embedding)"),
    )
    shard_counts_df = staged(
        hashed_df.groupBy("width").agg(
            *to_named_columns(
                shards=f"greatest(ceil(count(*) / {shard_size}), {MIN_SHARDS})"
            )
        )
    )
    num_widths, num_shards, num_pairs = shard_counts_df.selectExpr(
        "count(*)", "sum(shards)", "sum(shards * (shards + 1) DIV 2)"
    ).first()
    sharded_df = hashed_df.join(
        broadcast_if_small(shard_counts_df, row_bytes=32, count=num_widths), "width"
    )
    sharded_df = sharded_df.select("*", *to_named_columns(shard="pmod(draw, shards)"))

    def group_by_task(
        rows: DataFrame, key_expr: str, num_tasks: int | None
    ) -> GroupedData:
        with_task_df = rows.select(
            "*", *to_named_columns(task=f"int({key_expr} + width)")
        )
        return with_task_df.repartitionById(num_tasks or 1, "task").groupBy(
            "task", "width"
        )

    schema = f"{sharded_df.schema.toDDL()}, task int, links binary, clump bigint"
    indexed_df = group_by_task(sharded_df, "shard", num_shards).applyInArrow(
        lambda rows: _build_graph(rows, min_cosine), schema
    )
    graphs_df = staged(indexed_df.drop("task"))
    compare = partial(_compare_shards, min_cosine=min_cosine, min_recall=min_recall)
    shard_pairs = group_by_task(
        graphs_df.selectExpr("*", explode_partition_pairs("shard", "shards")),
        "high * (high + 1) DIV 2 + low",
        num_pairs,
    )
    return staged(
        shard_pairs.applyInArrow(lambda rows: compare(rows), _SEARCH_RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class GroupingResult:
    """``groups`` has one row per vector. ``audits`` has the ``beam`` width and ``recall`` of each shard search."""

    groups: DataFrame
    audits: DataFrame


def group_similar(
    vectors_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    min_recall: float = MIN_RECALL,
    shard_size: int = SHARD_SIZE,
) -> GroupingResult:
    """Group near-duplicate embeddings into connected components.

    Each input row yields its ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (smallest id in
    its component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Every match has a similarity of at least ``min_cosine``. An ``embedding`` that is null, empty or all zeros, or has
    a null or non-finite element, matches nothing. Vectors of different dimensions never match. Duplicate rows are
    preserved and match each other. A row with a null id can connect other rows but is never ``kept``. Empty input
    produces empty output.
    """
    flagged_df = vectors_df.select(
        "vec_id",
        "embedding",
        *to_named_columns(usable=f"({_IS_VALID_EMBEDDING}) <=> true"),
    )
    distinct_df = (
        flagged_df.filter("usable")
        .groupBy("embedding")
        .agg(*to_named_columns(id="min(vec_id)", copies="count(*)"))
    )
    nodes_df = staged(
        distinct_df.select("*", *to_named_columns(node="monotonically_increasing_id()"))
    )
    results_df = _search_all_shards(nodes_df, min_cosine, min_recall, shard_size)

    components_df = label_components(
        nodes_df.select("node", "id"), results_df.filter("parent < node")
    ).drop("id")
    link_counts_df = (
        results_df.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*to_named_columns(n_links="sum(n_links)"))
    )
    labeled_nodes_df = nodes_df.join(components_df, "node").join(
        link_counts_df, "node", "left"
    )
    labeled_rows_df = join_null_safe(
        flagged_df.filter("usable"), labeled_nodes_df, ["embedding"]
    )
    groups_df = labeled_rows_df.selectExpr(
        "vec_id", "copies - 1 + nvl(n_links, 0) AS n_links", "component_id"
    ).unionByName(
        flagged_df.filter("NOT usable").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
    )
    audits_df = results_df.filter("node IS NULL").select("beam", "recall")
    return GroupingResult(
        groups_df.select(
            "*", *to_named_columns(kept="(vec_id = component_id) <=> true")
        ),
        audits_df,
    )
