"""Pack documents into training sequences using the minimum bin slack heuristic.

A document is split only if it is longer than a sequence. Each sequence starts with the longest remaining chunk and is
filled with the combination of other chunks that leaves the least slack, found exactly by subset-sum on a bitset
(Gupta and Ho 1999; Fleszar and Hindi 2002). Starting with the longest keeps hard-to-fit chunks from accumulating.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.execution import (
    apply_to_groups,
    get_num_groups,
    repartition_small_input,
    staged,
)
from wardline.functions import ragged
from wardline.functions.sql import to_named_columns
from wardline.llm.tokenizer import BroadcastTokenizer
from wardline.llm.words import iter_chunk_slices

SEQUENCE_LENGTH = 4096
# Each pool wastes about one sequence, because its last one is only partly filled.
CHUNKS_PER_POOL = 32_768

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "_row bigint, sequence_id bigint, offset bigint"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of ``sequence_length``; the last may be shorter.

    Returns ``doc_id``, the zero-based chunk index ``piece``, its ``start`` token offset in the document, its
    ``length``, and the ``ids`` as little-endian uint32 values. A null or empty text yields only ``eos_id``. Duplicate
    rows, such as the epochs of a mixture, and rows with a null id are each treated as a separate document.
    """
    tokenizer = BroadcastTokenizer.send(docs.sparkSession, tokenizer_file)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = tokenizer.encoder().encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // sequence_length)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_indices = ragged.concat_ranges(0, chunk_counts)
        starts = chunk_indices * sequence_length
        lengths = np.minimum(doc_lengths[doc_indices] - starts, sequence_length)
        encoded_ids = ragged.to_binary(
            np.insert(ids, offsets[1:], eos_id), ragged.lengths_to_offsets(lengths)
        )
        position_columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
        }
        return pa.record_batch(
            position_columns | {"length": lengths, "ids": encoded_ids}
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk_batch(batch[batch_slice])
            for batch in batches
            for batch_slice in iter_chunk_slices(batch["text"])
        )

    return repartition_small_input(
        docs.selectExpr("bigint(doc_id)", "text")
    ).mapInArrow(chunk_partition, _CHUNK_SCHEMA)


class _RemainingLengths:
    """A multiset of the chunk lengths that have not been packed yet."""

    def __init__(self, lengths: list[int]):
        self.counts = Counter(lengths)
        self.rising = sorted(self.counts)

    def take(self, length: int) -> int:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.rising[bisect_right(self.rising, length) - 1]
        return length

    def falling(self, capacity: int) -> Iterator[int]:
        """Yield lengths in descending order, repeating each for as many remaining copies as fit in ``capacity``."""
        for i in reversed(range(bisect_right(self.rising, capacity))):
            length = self.rising[i]
            yield from [length] * min(self.counts[length], capacity // length)

    def fullest(self, capacity: int) -> list[int]:
        """Return the lengths with the largest sum that fits in ``capacity``. ``sums`` is a bitset of reachable sums."""
        sums = 1
        capacity_mask = (2 << capacity) - 1
        steps = []
        for length in self.falling(capacity):
            steps.append((length, sums))
            sums = (sums | sums << length) & capacity_mask
            if sums >> capacity:
                break
        selected = []
        remaining_sum = sums.bit_length() - 1
        for length, previous_sums in reversed(steps):
            if not previous_sums >> remaining_sum & 1:
                selected.append(length)
                remaining_sum -= length
        return selected


def fill_bins(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Pack all ``lengths`` into bins of size ``capacity``, yielding the lengths in each bin."""
    remaining = _RemainingLengths(lengths)
    if lengths and not 0 < remaining.rising[0] <= remaining.rising[-1] <= capacity:
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long")
    while remaining.rising:
        longest = remaining.take(remaining.rising[-1])
        yield [longest, *map(remaining.take, remaining.fullest(capacity - longest))]


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Assign each row a sequence and offset. A sequence uses its first row's id, which is unique across pools."""
    pool = pool.sort_by([("length", "ascending"), ("_row", "ascending")])
    bins = list(fill_bins(pool["length"].to_pylist(), capacity))
    lengths = np.concatenate(bins)
    bin_offsets = ragged.lengths_to_offsets([len(bin_lengths) for bin_lengths in bins])
    row_ids = np.empty(len(lengths), np.int64)
    row_ids[np.argsort(lengths, kind="stable")] = pool["_row"].to_numpy()
    bin_starts = bin_offsets[ragged.offsets_to_segment_ids(bin_offsets)]
    token_offsets = ragged.lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "_row": row_ids,
            "sequence_id": row_ids[bin_starts],
            "offset": token_offsets - token_offsets[bin_starts],
        }
    )


def pack_chunks(
    chunks: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pool_size: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` of 1 to ``sequence_length``.

    Rows are hash-partitioned into pools of about ``pool_size``, so each pool covers the full range of lengths
    regardless of input order or skew. Only row ids and lengths are shuffled to the pools. Existing ``sequence_id`` and
    ``offset`` columns are replaced and others kept. Duplicate rows are packed separately. Empty input returns no rows.
    """
    payload = chunks.drop("sequence_id", "offset")
    staged_chunks = staged(
        payload.select(
            *to_named_columns(_piece="struct(*)", _row="monotonically_increasing_id()")
        )
    )
    lengths = staged_chunks.selectExpr("_row", "bigint(_piece.length) AS length")
    num_pools = get_num_groups(staged_chunks.count(), pool_size)
    placements = apply_to_groups(
        lengths,
        "xxhash64(_row)",
        num_pools,
        partial(_pack_pool, capacity=sequence_length),
        _PLACEMENT_SCHEMA,
    )
    return staged_chunks.join(placements, "_row").select(
        "_piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    grouped = packed_chunks.groupBy("sequence_id").agg(
        *to_named_columns(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    concat_expr = "aggregate(parts.ids, binary(''), (head, tail) -> concat(head, tail))"
    return grouped.select(
        "sequence_id",
        *to_named_columns(
            ids=concat_expr, doc_ids="parts.doc_id", offsets="parts.offset"
        ),
    )
