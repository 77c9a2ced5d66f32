"""Test source mixing against iterative target redistribution and an in-memory sort of each source."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, words
from tests.support.tables import read_rows
from wardline.llm import jobs, mixing
from wardline.llm.mixing import MixConfig


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        budget_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 3 * source_sizes[source]
            )
    return targets


def assert_meets_targets(allocation_df, texts_and_sources, repeats=1):
    doc_sizes = defaultdict(list)
    sampled_sizes = Counter()
    for text, source in texts_and_sources:
        doc_sizes[source].append(len(words(text)))
    targets = compute_expected_targets(
        {source: sum(sizes) for source, sizes in doc_sizes.items()}
    )
    rows = allocation_df.collect()
    assert sorted(row.size for row in rows) == sorted(
        size for sizes in doc_sizes.values() for size in sizes
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sum(doc_sizes[row.source]),
            pytest.approx(targets[row.source]),
        )
        assert row.copies - row.target // max(row.source_size, 1) in (0, 1)
        assert row.taken == row.copies * row.size <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= repeats * max(doc_sizes[source]) / 2
        for source, target in targets.items()
    )


def test_sample_allocation_meets_targets(spark, sample):
    rows = [(row["text"], row["source"]) for row in read_rows(sample, "documents")]
    assert_meets_targets(jobs.mix_sources(spark, sample), rows)


def test_redistributes_shortfall_from_small_sources_to_dominant_source(
    spark, as_if_large
):
    rng = random.Random(0)
    sources = (
        ["hot"] * 900
        + [f"{rng.choice('aZé😀～')}{rng.randrange(30)}" for _ in range(500)]
        + [None]
    )
    rows = [
        (doc_id, "w " * rng.randrange(40), None, source)
        for doc_id, source in enumerate(sources)
    ]
    assert_meets_targets(
        mixing.allocate_samples(
            create_documents_df(spark, rows), jobs.DEFAULT_MIX_CONFIG
        ),
        [(row[1], row[3]) for row in rows],
    )


def test_edge_case_mixture_matches_allocation_regardless_of_partitioning(odd_docs):
    allocation_df = mixing.allocate_samples(odd_docs, jobs.DEFAULT_MIX_CONFIG)
    mixed_df = mixing.sample_mixture(odd_docs.repartition(5), jobs.DEFAULT_MIX_CONFIG)
    assert_meets_targets(
        allocation_df, [(row[1], row[3]) for row in EDGE_CASE_ROWS], repeats=2
    )
    assert mixed_df.columns == odd_docs.columns
    expected = Counter(
        row.doc_id for row in allocation_df.collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_partial_epoch_samples_lowest_keys_weighted_by_quality(spark):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "'a b' AS text",
        "IF(id < 4000, 'web', 'spam') AS source",
        "IF(id % 2 = 0, 3, 1) AS merit",
    )
    config = MixConfig({"web": 1}, share=1.0, quality_column="merit")
    copies = {
        row.doc_id: row.copies
        for row in mixing.allocate_samples(docs, config).collect()
    }
    sorted_rows = (
        mixing._assign_sampling_keys(docs.filter("source = 'web'"), config, "doc_id")
        .sort("key")
        .collect()
    )
    assert [copies[row.carried] for row in sorted_rows] == [2] * 2_000 + [1] * 2_000
    assert sum(copies.values()) == 6_000
    # Half are sampled when x + x^3 = 1, where x is the probability that a document of weight 1 is not sampled.
    assert sum(
        copies[doc_id] - 1 for doc_id in range(0, 4_000, 2)
    ) / 2_000 == pytest.approx(0.682, abs=0.03)


def test_empty_input_returns_empty_allocation(no_docs):
    assert mixing.allocate_samples(no_docs, jobs.DEFAULT_MIX_CONFIG).collect() == []
