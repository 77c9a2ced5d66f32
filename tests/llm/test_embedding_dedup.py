"""Test HNSW-based embedding deduplication against brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support.tables import assert_rows_equal, read_rows
from wardline.llm import embedding_dedup, jobs
from wardline.llm.hnsw import HnswGraph

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    return adjacency.sum(axis=1) - 1, np.array(
        find_connected_components(len(vectors), np.argwhere(adjacency).tolist())
    )


@pytest.fixture(scope="module")
def planted():
    """Random vectors, near-duplicates on both sides of the threshold, and one cluster with a third of all rows."""
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(3_000, 48)))
    near_duplicates = base[rng.integers(1_000, size=900)] + 0.045 * rng.normal(
        size=(900, 48)
    )
    dense_cluster = base[-1] + 0.02 * rng.normal(size=(2_000, 48))
    return (
        rng.permutation(
            np.vstack([base, near_duplicates, dense_cluster, base[:50], 3 * base[:50]])
        )
        .astype(np.float32)
        .astype(float)
    )


def test_finds_synthetic_groups_without_false_positives(spark, planted):
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(planted)), "embedding": list(planted)})
    )
    grouping = embedding_dedup.group_similar(vectors_df, shard_size=1_200)
    actual, (n_links, roots) = grouping.groups.sort(
        "vec_id"
    ).toPandas(), brute_force_groups(planted)
    assert (actual.n_links <= n_links).all() and (
        roots[actual.component_id] == roots
    ).all()
    is_sparse = n_links < 100
    assert actual.n_links[is_sparse].sum() >= 0.99 * n_links[is_sparse].sum() > 1_000
    assert (
        actual.n_links.sum() >= 0.99 * n_links.sum()
        and (actual.component_id == roots).mean() > 0.995
    )
    assert list(actual.kept) == list(actual.vec_id == actual.component_id)
    audits = grouping.audits.toPandas()
    assert (
        len(audits) == 5 * 5
        and audits.recall.min() >= 0.95
        and audits.beam.max() < 1_000
    )


def test_graph_round_trips_and_finds_nearest_neighbours():
    vectors = normalize_vectors(
        np.random.default_rng(1).normal(size=(2_300, 16))
    ).astype(np.float32)
    original = HnswGraph.build(vectors[300:], 0.99)
    queries = vectors[:300]
    restored = HnswGraph.from_node_links(
        vectors[300:], original.clumps, *original.node_links()
    )
    assert [len(layer) for layer in restored.layers] == [1, 8, 125, 2_000]
    assert all(map(np.array_equal, restored.layers, original.layers))
    assert (
        restored.search(queries, 32)[:, 0]
        == (queries @ restored.vectors.T).argmax(axis=1)
    ).mean() > 0.97


def test_audit_increases_beam_width_for_degraded_graph():
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(1_000, 48)))
    shard = embedding_dedup._Shard(
        None, vectors, HnswGraph.build(vectors, 0.9), np.full(1_000, 0.949), 0.95
    )
    baseline_width, _ = shard.audit(shard.graph.vectors, 0.95)
    shard.graph.layers[-1][:, 4:] = np.arange(1_000)[:, None]
    beam_width, recall = shard.audit(shard.graph.vectors, 0.95)
    assert beam_width > 2 * baseline_width and recall >= 0.95


def test_invalid_vectors_have_no_edges(spark, as_if_large):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 3e299]),
        (22, [1e-300, 6e-301]),
        (23, [-1.0, 0.0]),
    ]
    valid_rows += [(None, [-2.0, 0.0]), (24, [1.0, 0.0, 0.0]), (25, [5.0])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA)
    )
    expected = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 3, 20, False),
        (22, 1, 20, False),
        (23, 1, 23, True),
    ]
    expected += [
        (None, 1, 23, False),
        *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 24, 25)),
    ]
    assert_rows_equal(embedding_dedup.group_similar(vectors_df).groups, expected)


def test_sample_groups_match_brute_force(spark, sample):
    rows = sorted(read_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    ids = [row["vec_id"] for row in rows]
    reference = brute_force_groups(np.array([row["embedding"] for row in rows]))
    expected = [
        (vec_id, int(n_links), ids[root], vec_id == ids[root])
        for vec_id, n_links, root in zip(ids, *reference)
    ]
    assert_rows_equal(jobs.group_similar_embeddings(spark, sample), expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        embedding_dedup.group_similar(
            spark.createDataFrame([], VECTOR_SCHEMA)
        ).groups.collect()
        == []
    )
