"""Connected components over the edges produced by near-duplicate searches."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.execution import apply_to_groups, get_num_groups, staged
from wardline.functions.sql import to_named_columns
from wardline.operators.keyed import join_null_safe

# Each edge points from a node to a parent with a smaller id.
EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 2**20

_PAIR_BATCH_SIZE = 2**19

Pairs = tuple[np.ndarray, np.ndarray]


def _union_pairs(roots: np.ndarray, pending: list[Pairs]) -> None:
    left, right = map(np.concatenate, zip(*pending))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_local_roots(num_nodes: int, pairs: Iterable[Pairs]) -> np.ndarray:
    """Return the smallest index in each node's component using union-find. ``pairs`` is consumed in batches."""
    roots = np.arange(num_nodes)
    pending = []
    num_pending = 0
    for batch in pairs:
        pending.append(batch)
        if (num_pending := num_pending + len(batch[0])) >= _PAIR_BATCH_SIZE:
            _union_pairs(roots, pending)
            pending, num_pending = [], 0
    if pending:
        _union_pairs(roots, pending)
    return roots


def build_star_edges(nodes: np.ndarray, pairs: Iterable[Pairs]) -> pa.Table:
    """Return one edge from each non-root node to its root. ``pairs`` indexes ``nodes``, which must be ascending."""
    parents = nodes[find_local_roots(len(nodes), pairs)]
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, indices = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    return build_star_edges(nodes, [tuple(indices.reshape(2, -1))])


def find_component_roots(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component.

    Each iteration contracts every task's edges into stars, then repoints each edge to its grandparent (pointer
    jumping), which halves long chains. Edges are partitioned by their larger node, so high-degree roots don't cause
    skew. Every iteration is materialized to avoid recomputation after executor loss.
    """
    links = staged(links.select("node", "parent").distinct())
    while True:
        num_tasks = get_num_groups(links.count(), links_per_task)
        stars_df = staged(
            apply_to_groups(
                links, "xxhash64(node)", num_tasks, _contract_edges, EDGE_SCHEMA
            )
        )
        if num_tasks == 1:
            return stars_df
        grandparents_df = (
            stars_df.groupBy("node")
            .agg(*to_named_columns(above="min(parent)"))
            .withColumnRenamed("node", "parent")
        )
        grouped_edges = join_null_safe(
            stars_df, grandparents_df, ["parent"], "left"
        ).groupBy("node", *to_named_columns(parent="nvl(above, parent)"))
        links = staged(grouped_edges.agg(*to_named_columns(moved="count(above)")))
        if (
            links.groupBy("node")
            .agg(*to_named_columns(unsettled="count(*) > 1 OR sum(moved) > 0"))
            .filter("unsettled")
            .isEmpty()
        ):
            return links.drop("moved")


def label_components(nodes_df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in each row's connected component. ``node`` must be unique."""
    with_root_df = nodes_df.join(find_component_roots(links), "node", "left").select(
        *nodes_df.columns, *to_named_columns(root="nvl(parent, node)")
    )
    component_ids_df = with_root_df.groupBy("root").agg(
        *to_named_columns(component_id="min(id)")
    )
    return join_null_safe(with_root_df, component_ids_df, ["root"]).drop("root")
