"""Test sequence packing against exhaustive search and with pack/unpack round trips."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.test_tokens import WORD_LEVEL_TOKENIZER, reference_token_ids
from tests.support.tables import assert_rows_equal, read_rows
from wardline.llm import jobs, packing
from wardline.sources.tables import read_table


def expected_chunks(doc_ids, texts, capacity):
    for doc_id, token_ids in zip(
        doc_ids, reference_token_ids(WORD_LEVEL_TOKENIZER, texts)
    ):
        ids_with_eos = np.array([*token_ids, 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids_with_eos), capacity)):
            chunk = ids_with_eos[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_contiguous_sequences(packed_df, capacity):
    placements = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values("offset")
    )
    end_offsets = placements.groupby("sequence_id").length.cumsum()
    assert (
        list(end_offsets - placements.length) == list(placements.offset)
        and end_offsets.max() <= capacity
    )
    return placements.sequence_id.nunique()


@pytest.mark.parametrize("seed", range(20))
def test_each_bin_is_optimally_filled_given_longest_chunk(seed):
    remaining = sorted(random.Random(seed).choices(range(1, 101, 1 + seed % 7), k=12))
    for packed_bin in packing.fill_bins(remaining.copy(), 100):
        subset_sums = (
            remaining[-1] + sum(subset)
            for size in range(len(remaining))
            for subset in combinations(remaining[:-1], size)
        )
        assert sum(packed_bin) == max(total for total in subset_sums if total <= 100)
        for length in packed_bin:
            remaining.remove(length)
    assert remaining == []


def test_uses_fewer_bins_than_greedy_best_fit():
    assert list(packing.fill_bins([3, 3, 2, 2, 2, 2], 7)) == [[3, 2, 2], [3, 2, 2]]


@pytest.mark.parametrize("length", [0, 8])
def test_rejects_out_of_range_chunk_length(length):
    with pytest.raises(ValueError, match="1 to 7"):
        list(packing.fill_bins([3, length], 7))


def test_sample_packs_within_one_sequence_of_lower_bound(spark, sample, tmp_path):
    rows = read_rows(sample, "documents")
    packed_df = jobs.pack_sequences(spark, sample, tmp_path)
    chunks = list(
        expected_chunks(
            [row["doc_id"] for row in rows], [row["text"] for row in rows], 4096
        )
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    num_sequences = count_contiguous_sequences(packed_df, 4096)
    assert num_sequences <= math.ceil(sum(chunk[3] for chunk in chunks) / 4096) + 1
    assert read_table(spark, tmp_path, "sequences").count() == num_sequences


def test_edge_cases_round_trip_across_multiple_pools(odd_docs):
    packed_df = packing.pack_chunks(
        packing.tokenize_and_chunk(odd_docs, WORD_LEVEL_TOKENIZER, 1, 301),
        301,
        pool_size=40,
    )
    count_contiguous_sequences(packed_df, 301)
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert Counter(actual) == Counter(
        expected_chunks(
            [row[0] for row in EDGE_CASE_ROWS], [row[1] for row in EDGE_CASE_ROWS], 301
        )
    )


def test_packs_duplicate_rows_separately_and_preserves_columns(spark):
    chunks_df = spark.range(90).selectExpr(
        "1 AS length", "'old' AS offset", "'extra' AS _row", "'extra' AS _group"
    )
    packed_df = packing.pack_chunks(chunks_df, 9)
    assert packed_df.columns == ["length", "_row", "_group", "sequence_id", "offset"]
    assert count_contiguous_sequences(packed_df, 9) == 10


def test_empty_input_returns_no_sequences(no_docs):
    assert (
        packing.assemble_sequences(
            packing.pack_chunks(
                packing.tokenize_and_chunk(no_docs, WORD_LEVEL_TOKENIZER, 1)
            )
        ).collect()
        == []
    )
