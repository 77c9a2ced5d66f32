"""Near-duplicate detection with SimHash (Charikar 2002), grouping fingerprints by Hamming distance.

Identical fingerprints are deduplicated first, so exact copies add no search cost. The search over distinct
fingerprints is exact, and each task emits one edge per fingerprint instead of every verified pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from wardline.execution import (
    apply_to_groups,
    broadcast_if_small,
    with_columns_no_pushdown,
    get_num_groups,
    repartition_small_input,
    staged,
)
from wardline.functions import ragged
from wardline.functions.sql import to_named_columns
from wardline.llm import pigeonhole
from wardline.llm.components import EDGE_SCHEMA, label_components, build_star_edges
from wardline.llm.pigeonhole import FINGERPRINT_BITS, SEGMENT_BITS, ProbePlan
from wardline.llm.tasks import explode_partition_pairs
from wardline.llm.words import ascii_lower, split_words
from wardline.ml.arrays import tree_aggregate_sum

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Hot keys with more postings are split into partitions of this size, and each partition pair is compared separately.
POSTINGS_PER_PART = 2_048
POSTINGS_PER_TASK = 2**18

_HASH_BATCH_SIZE = 2**16
_POSTING_SCHEMA = "key bigint, node bigint, indexed boolean, probing boolean"


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half the hashes of each consecutive group, with group sizes in ``counts``."""
    offsets = ragged.lengths_to_offsets(counts)
    majority = np.zeros(len(counts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        majority |= (
            2 * ragged.reduce_segments(hashes >> bit & 1, offsets) > counts
        ).astype(np.int64) << bit
    return majority


def _with_fingerprints(docs_df: DataFrame, shingle_size: int) -> DataFrame:
    @arrow_udf("bigint")
    def compute_simhash(hashes: pa.Array) -> pa.Array:
        counts = pc.list_value_length(hashes).to_numpy()
        fingerprints = np.zeros(len(counts), np.int64)
        for chunk in ragged.iter_batch_slices(counts, _HASH_BATCH_SIZE):
            fingerprints[chunk] = _majority_bits(
                hashes[chunk].flatten().to_numpy(), counts[chunk]
            )
        return pa.array(fingerprints)

    words_df = with_columns_no_pushdown(
        repartition_small_input(docs_df.select("doc_id", "text")),
        words=split_words(ascii_lower("text")),
    )
    shingle_expr = f"concat_ws(' ', {', '.join(f'get(words, i + {offset})' for offset in range(shingle_size))})"
    start_words = f"slice(words, 1, greatest(size(words) - {shingle_size - 1}, 1))"
    # Spark's xxhash64 of a string is the XXH64 of its UTF-8 bytes with seed 42.
    hashes = expr(f"transform({start_words}, (w, i) -> xxhash64({shingle_expr}))")
    return words_df.select(
        "doc_id", "text", compute_simhash(hashes).alias("fingerprint")
    )


def _get_unsigned_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["node"].to_numpy().view(np.uint64)


def plan_probes(
    nodes_df: DataFrame, max_distance: int, num_partitions: int | None = None
) -> ProbePlan:
    """Partition the bits and compute their value histograms, in two passes over the staged fingerprints in ``node``."""
    nodes_df, num_nodes = nodes_df.select("node"), nodes_df.count()
    num_tasks = min(
        get_num_groups(num_nodes, POSTINGS_PER_TASK),
        nodes_df.sparkSession.sparkContext.defaultParallelism,
    )

    def accumulate_cooccurrence(
        batches: Iterator[pa.RecordBatch], cooccurrence: np.ndarray
    ) -> None:
        for bits in (
            pigeonhole.to_bit_matrix(_get_unsigned_fingerprints(batch)).astype(float)
            for batch in batches
        ):
            cooccurrence += bits.T @ bits

    cooccurrence = tree_aggregate_sum(
        nodes_df,
        num_tasks,
        accumulate_cooccurrence,
        (FINGERPRINT_BITS, FINGERPRINT_BITS),
        float,
    ) / max(num_nodes, 1)
    num_bit_groups = num_partitions or pigeonhole.choose_partition_count(
        num_nodes, max_distance
    )
    bit_groups = pigeonhole.group_correlated_bits(cooccurrence, num_bit_groups)
    segments = [
        segment
        for group in bit_groups
        for segment in pigeonhole.split_into_segments(group)
    ]

    def accumulate_histograms(
        batches: Iterator[pa.RecordBatch], histograms: np.ndarray
    ) -> None:
        for batch in batches:
            for segment, histogram in zip(segments, histograms):
                np.add.at(
                    histogram,
                    pigeonhole.extract_bits(_get_unsigned_fingerprints(batch), segment),
                    1,
                )

    histograms = tree_aggregate_sum(
        nodes_df,
        num_tasks,
        accumulate_histograms,
        (len(segments), 2**SEGMENT_BITS),
        int,
    )
    selectivities = {
        segment: pigeonhole.selectivity_by_distance(
            histogram[: 2 ** len(segment)], max_distance
        )
        for segment, histogram in zip(segments, histograms)
    }
    return ProbePlan(bit_groups, selectivities, num_nodes, max_distance)


def _split_hot_keys(postings: DataFrame, partition_size: int) -> DataFrame:
    partition_counts_df = postings.groupBy("key").agg(
        *to_named_columns(parts=f"int(ceil(count(*) / {partition_size}))")
    )
    hot_keys_df = staged(partition_counts_df.filter("parts > 1"))
    if not (num_hot_keys := hot_keys_df.count()):
        return postings
    joined_df = postings.join(
        broadcast_if_small(hot_keys_df, row_bytes=32, count=num_hot_keys), "key", "left"
    ).fillna({"parts": 1})
    salted_df = joined_df.selectExpr(
        "*", explode_partition_pairs("pmod(xxhash64(node), parts)", "parts")
    )
    return salted_df.selectExpr(
        "xxhash64(key, low, high) AS key", "node", "indexed", "probing"
    )


def _link_postings(postings: pa.Table, max_distance: int) -> pa.Table:
    keys, indexed, probing = (
        postings[name].to_numpy() for name in ("key", "indexed", "probing")
    )
    nodes, node_indices = np.unique(postings["node"].to_numpy(), return_inverse=True)
    pairs = pigeonhole.iter_verified_pairs(
        keys, _get_unsigned_fingerprints(postings), indexed, probing, max_distance
    )
    return build_star_edges(
        nodes, ((node_indices[left], node_indices[right]) for left, right in pairs)
    )


def find_edges(
    nodes_df: DataFrame, plan: ProbePlan, partition_size: int = POSTINGS_PER_PART
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    They form the same connected components as the full set of pairs within the plan's maximum distance.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns)
            for batch in batches
            for columns in plan.postings(_get_unsigned_fingerprints(batch))
        )

    postings_df = staged(
        nodes_df.select("node").mapInArrow(emit_postings, _POSTING_SCHEMA)
    )
    salted_df = _split_hot_keys(postings_df, partition_size)
    build_edges = partial(_link_postings, max_distance=plan.max_distance)
    return apply_to_groups(
        salted_df,
        "xxhash64(key)",
        get_num_groups(salted_df.count(), POSTINGS_PER_TASK),
        build_edges,
        EDGE_SCHEMA,
    )


def _with_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Assign a ``component_id`` to each distinct fingerprint, given staged rows of ``id`` and fingerprint ``node``."""
    nodes_df = staged(
        fingerprints_df.groupBy("node").agg(*to_named_columns(id="min(id)"))
    )
    return label_components(
        nodes_df, find_edges(nodes_df, plan_probes(nodes_df, max_distance))
    )


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the signed ``fingerprint`` and ``component_id``, the minimum id in the connected component.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes, counting duplicates, after
    ASCII lowercasing. A text shorter than the shingle size forms a single shingle. Null or blank text has
    fingerprint 0 and is matched like any other. Duplicate rows are preserved. A row with a null id still connects
    other rows and gets its component's id, which is null if all member ids are null. Empty input returns no rows.
    """
    fingerprints_df = staged(
        _with_fingerprints(docs_df, shingle_size).selectExpr(
            "doc_id AS id", "fingerprint AS node"
        )
    )
    labelled_df = fingerprints_df.join(
        _with_components(fingerprints_df, max_distance).drop("id"), "node"
    )
    return labelled_df.selectExpr("id AS doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per component, the one with the minimum id, even if ids are duplicated or null."""
    row_key_expr = (
        "struct(doc_id IS NULL AS nameless, doc_id, xxhash64(text) AS content)"
    )
    fingerprints_df = staged(
        _with_fingerprints(docs_df, shingle_size).select(
            *to_named_columns(id=row_key_expr, node="fingerprint")
        )
    )
    canonical_ids_df = (
        _with_components(fingerprints_df, max_distance)
        .filter("id = component_id")
        .select("id")
    )
    # Match the staged key type exactly, since a cast in the join would shuffle the texts a second time.
    join_key = (
        expr(row_key_expr).cast(canonical_ids_df.schema["id"].dataType).alias("id")
    )
    deduplicated_df = docs_df.select(
        join_key, *to_named_columns(document="struct(*)")
    ).dropDuplicates(["id"])
    return deduplicated_df.join(canonical_ids_df, "id", "left_semi").select(
        "document.*"
    )
