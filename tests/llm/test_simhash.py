"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    create_documents_df,
    generate_text,
    words,
    write_documents,
)
from tests.support.tables import assert_rows_equal, read_rows
from wardline.llm import jobs, pigeonhole, simhash
from wardline.llm.components import EDGE_SCHEMA, find_component_roots


def reference_simhash(text):
    tokens = words(text, lower=True)
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def expected_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_simhash(row[1]) for row in rows]
    roots = find_connected_components(len(rows), find_close_pairs(fingerprints, 3))
    return [
        (row[0], fingerprint, rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]


def generate_fingerprint_chains(size):
    """Generate chains of fingerprints a few bits apart, most of which share their lower 32 bits."""
    rng, fingerprints = random.Random(0), []
    for _ in range(size):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        chain_start = rng.getrandbits(64) & rng.choice([-1, -(2**32), -(2**32)])
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if fingerprints and rng.random() < 0.6
            else chain_start
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_sample_groups_match_brute_force(spark, sample):
    groups = expected_groups(
        [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    )
    assert_rows_equal(
        jobs.group_near_copies(spark, sample),
        [(doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in groups],
    )


def test_groups_edge_cases_and_near_duplicates_and_keeps_one_per_group(spark, odd_docs):
    near_duplicates = [
        (200 + i, generate_text(9, 3_000) + " changed" * i) for i in range(12)
    ]
    docs = odd_docs.unionByName(
        create_documents_df(spark, near_duplicates), allowMissingColumns=True
    )
    groups = expected_groups([*EDGE_CASE_ROWS, *near_duplicates])
    assert len({fingerprint for _, fingerprint, root in groups if root == 200}) > 1
    signed_groups = [
        (doc_id, (fingerprint + 2**63) % 2**64 - 2**63, root)
        for doc_id, fingerprint, root in groups
    ]
    assert_rows_equal(simhash.group_near_duplicates(docs), signed_groups)

    deduplicated_df = simhash.drop_near_duplicates(docs)
    fingerprints = [fingerprint for _, fingerprint, _ in groups]
    assert deduplicated_df.columns == docs.columns
    roots = set(
        find_connected_components(len(fingerprints), find_close_pairs(fingerprints, 3))
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [groups[root][:1] for root in roots]
    )


@pytest.mark.parametrize(
    ("distance", "partitions", "part_size"),
    [(3, 4, 50), (3, 3, 9999), (3, 2, 50), (5, 4, 9999)],
)
def test_edge_search_preserves_components_regardless_of_partitioning(
    spark, distance, partitions, part_size
):
    fingerprints = generate_fingerprint_chains(2_000)
    nodes_df = spark.createDataFrame(pa.table({"node": fingerprints.view(np.int64)}))
    plan = simhash.plan_probes(nodes_df, distance, partitions)
    thresholds = plan.thresholds(fingerprints)
    assert set(thresholds.sum(axis=0)) == {distance - partitions + 1}
    # With two partitions, uneven thresholds cost more probes than this table has candidates.
    assert (np.unique(thresholds, axis=1).shape[1] > 1) == (partitions > 2)

    node_index = {
        fingerprint: i for i, fingerprint in enumerate(fingerprints.view(np.int64))
    }
    edges = [
        (node_index[row.node], node_index[row.parent])
        for row in simhash.find_edges(nodes_df, plan, part_size).collect()
    ]
    assert find_connected_components(
        len(fingerprints), edges
    ) == find_connected_components(
        len(fingerprints), find_close_pairs(fingerprints, distance)
    )


def test_deduplication_shuffles_text_once(spark, tmp_path, as_if_large, capsys):
    docs = spark.read.parquet(str(write_documents(tmp_path, [(1, "text")])))
    simhash.drop_near_duplicates(docs).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum("first" in columns or "document" in columns for columns in shuffle_inputs)
        == 1
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 5, 40))
    allocations = pigeonhole.allocate_thresholds(costs) + 1
    candidates = [
        candidate for candidate in product(range(5), repeat=3) if sum(candidate) == 4
    ]
    for query_costs, allocation in zip(costs.transpose(2, 0, 1), allocations.T):
        assert tuple(allocation) == min(
            candidates, key=lambda candidate: query_costs[range(3), candidate].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.integers(2, size=(3_000, 4)), 16) ^ (rng.random((3_000, 64)) < 0.2)
    ).astype(float)
    groups = pigeonhole.group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_selectivity_is_exact_within_segment():
    histogram = np.random.default_rng(0).integers(9, size=64)
    selectivity = pigeonhole.selectivity_by_distance(histogram, 3)
    for value, distance in product(range(64), range(4)):
        neighbours = [
            value ^ sum(bits) for bits in combinations([1, 2, 4, 8, 16, 32], distance)
        ]
        assert selectivity[distance, value] == pytest.approx(
            histogram[neighbours].sum() / histogram.sum()
        )


def test_larger_tables_use_fewer_bit_partitions():
    assert [
        pigeonhole.choose_partition_count(size, 3) for size in (10**5, 10**11)
    ] == [4, 2]


def test_connected_components_converge_across_tasks(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 399) for leaf in range(200, 399)),
        (400, 401),
        (401, 400),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = [
        (node, root)
        for node, root in enumerate(find_connected_components(402, edges))
        if node != root
    ]
    assert_rows_equal(find_component_roots(edges_df, links_per_task=100), expected)


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.group_near_duplicates(no_docs).collect() == []
